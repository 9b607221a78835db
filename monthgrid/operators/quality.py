"""Data-quality views: load errors, completeness audits, versions and duplicates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthgrid.functions import base_name, composed, parse_cell, strip_unicode

#: File names containing these words are free-text yearly reports or merged
#: copies; the completeness audit leaves them out (case-sensitive).
AUDIT_EXCLUDED_WORDS = ("anual", "completo")


def audited_name(source: Column) -> Column:
    """True when a file's name (after the last '/') has none of the excluded words."""
    name = base_name(source)
    keep = F.lit(True)
    for word in AUDIT_EXCLUDED_WORDS:
        keep = keep & ~name.contains(word)
    return keep


def filled_cells(cells: Column) -> Column:
    """How many of the twelve month cells parse to a number, without expanding the row."""
    parsed = F.transform(F.sequence(F.lit(0), F.lit(11)), lambda i: parse_cell(F.get(cells, i)))
    return F.size(F.filter(parsed, lambda v: v.isNotNull()))


def file_fill_counts(classified: DataFrame, keys=("source",), constant=()) -> DataFrame:
    """Per file: recognised rows, distinct indicators, filled and missing cells.

    Files with rows but none recognised get zeros.  ``constant`` names columns
    that are the same in all rows of a file and are kept.
    """
    keys = list(keys)
    rec = F.col("outcome") == "recognised"
    return classified.groupBy(*keys).agg(
        *[F.max(c).alias(c) for c in constant],
        F.count_if(rec).alias("n_recognised"),
        F.count_distinct(F.when(rec, F.col("indicator"))).alias("n_indicators"),
        F.coalesce(F.sum(F.when(rec, filled_cells(F.col("cells")))), F.lit(0)).cast("long").alias("n_filled"),
    ).withColumn("n_missing", F.col("n_recognised") * 12 - F.col("n_filled"))


def archive_completeness(classified: DataFrame) -> DataFrame:
    """Completeness of every audited archive file, registered or not."""
    counts = file_fill_counts(classified.where(audited_name(F.col("source"))), constant=["site_id"])
    return counts.select(
        "source", "site_id", "n_indicators", "n_filled", "n_missing",
        F.when(F.col("n_recognised") == 0, F.lit("empty")).alias("error"),
    )


def select_best_version(counts: DataFrame, registered: DataFrame) -> DataFrame:
    """The registered file with most filled cells per site and registered year.

    ``counts`` has ``source``, ``site_id`` and ``n_filled`` for every file with
    rows; ``registered`` has ``source`` and ``year``.  Ties go to the larger
    source name.
    """
    cand = counts.select("source", "site_id", "n_filled").join(registered.select("source", "year"), "source")
    return cand.groupBy("site_id", "year").agg(
        F.max(F.struct("n_filled", "source")).alias("_best"), F.count("*").alias("n_candidates")
    ).select("site_id", "year", F.col("_best.source").alias("source"), F.col("_best.n_filled").alias("n_filled"),
             "n_candidates")


def load_errors(registered: DataFrame, sources_with_rows: DataFrame, loaded_sources: DataFrame) -> DataFrame:
    """Registered files that contribute no observation: 'missing' or 'empty'."""
    has_rows = sources_with_rows.select("source").distinct().withColumn("_has_rows", F.lit(True))
    out = registered.join(loaded_sources.select("source").distinct(), "source", "left_anti")
    out = out.join(has_rows, "source", "left")
    status = F.when(F.col("_has_rows"), F.lit("empty")).otherwise(F.lit("missing"))
    message = F.when(
        F.col("_has_rows"), F.lit("file has rows but no recognised indicator label")
    ).otherwise(F.lit("registered file has no rows in the archive"))
    return out.select("source", "site_id", "year", status.alias("status"), message.alias("message"))


def duplicate_observation_keys(obs: DataFrame) -> DataFrame:
    """Site-months where one indicator is reported more than once, and by which files."""
    key = ["site_id", "year", "month", "indicator"]
    return (
        obs.groupBy(*key)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("source").alias("n_sources"),
            F.array_sort(F.collect_set("source")).alias("sources"),
            F.count("value").alias("n_values"),
            (F.min("value") != F.max("value")).alias("values_differ"),
        )
        .where(F.col("n_rows") > 1)
        .withColumn("values_differ", F.coalesce("values_differ", F.lit(False)))
    )


CONFLICT_KEYS = ["site_id", "year", "month", "indicator"]
CONFLICT_SCHEMA = (
    "site_id bigint, year int, month int, indicator string, n_sources bigint, min_value double, max_value double"
)


def conflicting_reports(obs: DataFrame) -> DataFrame:
    """Site-months whose indicator is reported by two or more files with values that aren't all equal."""
    # Dealt by month once, both aggregations find their rows together.
    filled = obs.where(F.col("value").isNotNull()).select(*CONFLICT_KEYS, "source", "value").repartition(*CONFLICT_KEYS)
    by_file = filled.groupBy(*CONFLICT_KEYS, "source").agg(F.min("value").alias("low"), F.max("value").alias("high"))
    return by_file.groupBy(*CONFLICT_KEYS).agg(
        F.count("*").alias("n_sources"), F.min("low").alias("min_value"), F.max("high").alias("max_value")
    ).where("n_sources > 1 and min_value <> max_value")


def conflict_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Conflicts that are ``raised``, ``changed`` or ``withdrawn`` from one state to the next."""
    values = ["n_sources", "min_value", "max_value"]
    old = before.select(*CONFLICT_KEYS, F.struct(*values).alias("_old"))
    both = old.join(after.select(*CONFLICT_KEYS, F.struct(*values).alias("_new")), CONFLICT_KEYS, "full")
    change = F.when(F.col("_old").isNull(), "raised").when(F.col("_new").isNull(), "withdrawn").otherwise("changed")
    different = both.where(~F.col("_old").eqNullSafe(F.col("_new")))
    return different.select(*CONFLICT_KEYS, F.coalesce("_new", "_old").alias("_v"), change.alias("change")).select(
        *CONFLICT_KEYS, "_v.*", "change"
    )


def fill_matrix(obs: DataFrame) -> DataFrame:
    """Months filled per site, year and indicator, and the last one filled."""
    filled_month = F.when(F.col("value").isNotNull(), F.col("month"))
    return obs.groupBy("site_id", "year", "indicator").agg(
        F.count_distinct(filled_month).alias("n_months_filled"),
        F.max(filled_month).alias("last_month_filled"),
    )


def last_reported_period(obs: DataFrame, sites: DataFrame) -> DataFrame:
    """Per site, the latest period with any value and how many indicators it holds."""
    filled = obs.where(F.col("value").isNotNull())
    per_period = filled.groupBy("site_id", "period").agg(F.count_distinct("indicator").alias("n"))
    last = per_period.groupBy("site_id").agg(F.max(F.struct("period", "n")).alias("_l"))
    return (
        sites.select("site_id", "site_name")
        .join(last, "site_id", "left")
        .select(
            "site_id", "site_name", F.col("_l.period").alias("last_period"),
            F.coalesce(F.col("_l.n"), F.lit(0)).cast("long").alias("n_indicators"),
        )
    )


#: Version markers at the end of a file name: "_v<N>" and "versão final" (the last one).
VERSION_NUMBER = r"[ _]v([0-9]+)$"
FINAL_VERSION = r"[ _]versão[ _]final$"
#: Above any version number that a name may hold.
FINAL_RANK = "9" * 38
#: Where the name that a document's versions share ends.
VERSION_START = r"(?s)_v([0-9]|ersão).*$"


def version_family(source: Column) -> tuple[Column, Column]:
    """(family, rank) of a file: its lower-cased stem without the version marker, and the version order."""
    source = composed(source)
    stem = F.lower(F.regexp_replace(base_name(source), r"(?i)\.xlsx$", ""))
    family = F.regexp_replace(F.regexp_replace(stem, FINAL_VERSION, ""), VERSION_NUMBER, "")
    family = F.concat(F.regexp_extract(source, r"^(.*)/[^/]*$", 1), F.lit("/"), F.regexp_replace(family, " ", "_"))
    rank = (
        F.when(stem.rlike(FINAL_VERSION), F.lit(FINAL_RANK))
        .when(stem.rlike(VERSION_NUMBER), F.regexp_extract(stem, VERSION_NUMBER, 1))
        .otherwise(F.lit("0"))
    )
    return family, F.coalesce(rank.try_cast("decimal(38,0)"), F.lit(FINAL_RANK).cast("decimal(38,0)"))


def choose_versions(files: DataFrame, registered: DataFrame) -> DataFrame:
    """Which file of each document to load: the one with most filled cells, ties to the larger name.

    ``files`` has ``source``, ``n_filled`` and whatever else to keep.  Files of one
    folder are versions of a document if their names, small and with spaces as
    underscores, agree up to ``_v1``, ``_v2``, ... or ``_versão``; a name without such a
    marker counts whole.  The latest registration (``registered``: ``source``, ``year``,
    ``registered_at``) among a document's files gives its ``year``, ties to the larger
    one.  Adds ``folder``, ``document``, ``year`` and ``choice``: ``chosen``, ``rejected``, or
    ``unregistered`` for all files of a document without a registration.
    """
    name = composed("source")
    document = F.regexp_replace(F.replace(F.lower(base_name(name)), F.lit(" "), F.lit("_")), VERSION_START, "")
    named = files.withColumns({"folder": F.regexp_extract(name, r"(?s)^(.*)/[^/]*$", 1), "document": document})
    found = named.join(registered.select("source", "year", "registered_at"), "source", "left")
    keys = ["folder", "document"]
    best = found.groupBy(*keys).agg(
        F.max(F.when(F.col("year").isNotNull(), F.struct("registered_at", "year"))).alias("_latest"),
        F.max(F.struct("n_filled", "source")).alias("_best"),
    )
    choice = (
        F.when(F.col("_latest").isNull(), "unregistered")
        .when(F.col("_best.source") == F.col("source"), "chosen")
        .otherwise("rejected")
    )
    return named.join(best, keys).select(
        *files.columns, *keys, F.col("_latest.year").alias("year"), choice.alias("choice")
    )


def version_changes(cells: DataFrame) -> DataFrame:
    """Cell-level changes between consecutive versions of one document.

    ``cells`` holds ``site_id``, ``source``, ``indicator``, ``month`` and
    ``value``, one row per recognised cell.  Versions of a document are the
    files of one folder whose names differ only in the version marker
    (``_v1``, ``_v2``, ..., ``versão final``); yearly reports and merged copies
    are not versions.  Each version is compared with the one before it
    (repeated labels within a file averaged first).  Emits cells that are
    filled, cleared or changed, and those of indicators that the earlier
    version lacks (added) or the later one (removed), typed or not.
    """
    family, rank = version_family(F.col("source"))
    names = cells.select("source").distinct().where(audited_name(F.col("source")))
    versions = cells.join(names.select("source", family.alias("family"), rank.alias("version")), "source")
    per_cell = versions.groupBy("site_id", "family", "version", "source", "indicator", "month").agg(
        F.avg("value").alias("value")
    )
    in_order = Window.partitionBy("site_id", "family").orderBy("version", "source")
    files = per_cell.select("site_id", "family", "version", "source").distinct().select(
        "site_id", "family", "source",
        F.lag("source").over(in_order).alias("_before"), F.lead("source").over(in_order).alias("_after"),
    )
    same_cell = Window.partitionBy("site_id", "family", "indicator", "month").orderBy("version", "source")
    seen = per_cell.select(
        "*", F.lag(F.struct("source", "value")).over(same_cell).alias("_last"), F.lead("source").over(same_cell).alias("_next")
    ).join(files, ["site_id", "family", "source"])
    compared = F.col("_last.source").eqNullSafe(F.col("_before"))
    old, value = F.when(compared, F.col("_last.value")), F.col("value")
    change = (
        F.when(~compared, "added")
        .when(old.isNull() & value.isNotNull(), "filled")
        .when(old.isNotNull() & value.isNull(), "cleared")
        .when(old != value, "changed")
    )
    nothing = F.lit(None).cast("double")

    def row(previous_source: Column, source: Column, previous_value: Column, value: Column, change: Column) -> Column:
        return F.struct(
            previous_source.alias("previous_source"), source.alias("source"), previous_value.alias("previous_value"),
            value.alias("value"), change.alias("change"),
        )

    gone = F.col("_after").isNotNull() & ~F.col("_next").eqNullSafe(F.col("_after"))
    found = F.array(
        F.when(F.col("_before").isNotNull(), row(F.col("_before"), F.col("source"), old, value, change)),
        F.when(gone, row(F.col("source"), F.col("_after"), value, nothing, F.lit("removed"))),
    )
    keys = ["site_id", "family", "indicator", "month"]
    changes = seen.select(*keys, F.explode(found).alias("_c")).where(F.col("_c.change").isNotNull())
    return changes.select(*keys, "_c.*")


def entry_errors(recognised: DataFrame) -> DataFrame:
    """Typed entries that loading drops or distorts, one row per cell.

    ``recognised`` has ``site_id``, ``source``, ``year``, ``row_idx``,
    ``indicator`` and ``cells``.  A month's cell is a problem if it is no
    number (``text``), ``infinite``, ``negative`` or a ``fraction``, the first
    that applies; blank cells and ``nan`` are none.  A ``total`` (month NULL)
    is a typed yearly total, the 13th cell, that differs from the sum of the
    months by over 0.001; without months, or with infinite ones, it isn't checked.
    """
    infinity = F.lit(float("inf"))
    months = F.transform(F.sequence(F.lit(1), F.lit(12)), lambda m: F.struct(
        m.alias("month"), F.get("cells", m - 1).alias("raw"), parse_cell(F.get("cells", m - 1)).alias("value")
    ))
    rows = recognised.withColumn("_months", months).withColumn("_total", parse_cell(F.get("cells", F.lit(12))))

    def problem(cell: Column) -> Column:
        text, value = strip_unicode(cell["raw"]), cell["value"]
        return (
            F.when(value.isNull(), F.when((text != "") & (F.lower(text) != "nan"), "text"))
            .when(F.abs(value) == infinity, "infinite")
            .when(value < 0, "negative")
            .when(value % 1 != 0, "fraction")
        )

    typed = F.transform("_months", lambda c: F.struct(c["month"].alias("month"), problem(c).alias("problem"), c["raw"].alias("raw")))
    values = F.filter(F.transform("_months", lambda c: c["value"]), lambda v: v.isNotNull())
    checked = (F.size(values) > 0) & ~F.exists(values, lambda v: F.abs(v) == infinity) & (F.abs("_total") != infinity)
    wrong = checked & (F.abs(F.col("_total") - F.aggregate(values, F.lit(0.0), lambda a, v: a + v)) > 0.001)
    total = F.struct(F.lit(None).cast("int").alias("month"), F.when(wrong, "total").alias("problem"), F.get("cells", F.lit(12)).alias("raw"))
    keys = ["site_id", "source", "year", "row_idx"]
    found = rows.select(*keys, "indicator", F.explode(F.concat(typed, F.array(total))).alias("_e"))
    return found.where(F.col("_e.problem").isNotNull()).select(*keys, "_e.month", "indicator", "_e.problem", "_e.raw")


def reporting_gaps(obs: DataFrame) -> DataFrame:
    """Calendar months between a site's first and last report in which it reported no value at all.

    Each missing month comes with the run of consecutive missing months it
    belongs to (start and length), so a whole missing sheet reads as one run.
    The month spine is generated per site between its own first and last
    reported month, never as a cross join.
    """
    reported = obs.where(F.col("value").isNotNull()).select("site_id", "period").distinct()
    span = reported.groupBy("site_id").agg(F.min("period").alias("_first"), F.max("period").alias("_last"))
    months = span.select(
        "site_id", F.explode(F.sequence("_first", "_last", F.expr("INTERVAL 1 MONTH"))).alias("period")
    )
    missing = months.join(reported, ["site_id", "period"], "left_anti")
    index = F.year("period") * 12 + F.month("period")
    run = index - F.row_number().over(Window.partitionBy("site_id").orderBy("period"))
    missing = missing.withColumn("_run", run)
    w = Window.partitionBy("site_id", "_run")
    return missing.select(
        "site_id", "period", F.min("period").over(w).alias("gap_start"),
        F.count("*").over(w).alias("gap_months"),
    )
