"""Jobs over uploaded workbooks: decoding, validation, folding into the archive.

The decoded landings and their classified rows are stored and shared by every
job below.  When files have been uploaded since, only those are decoded and
classified.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthgrid.config import scratch_path, tune_session
from monthgrid.operators import houses as H
from monthgrid.operators import normalize as N
from monthgrid.operators import quality as Q
from monthgrid.operators import registrations as R
from monthgrid.operators import uploads as U
from monthgrid.plans.archive import ARCHIVE_INPUTS, classified_rows, observation_table
from monthgrid.sources import xlsx
from monthgrid.sources.store import YearlyTable, input_digest, stored_parts, stored_table
from monthgrid.sources.tables import Tables, as_instants, table_path

LANDING = U.LANDING


def decoded_parts(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """Stored: grid rows and status rows of every landing, in parts by when they were first seen.

    A landing is known by its file name, time and content, and is decoded once.
    """
    tune_session(spark)

    def read(files: Sequence[str]) -> DataFrame:
        return as_instants(spark.read.parquet(*files)).withColumn("digest", xlsx.content_digest(F.col("content")))

    return stored_parts(spark, "decoded_workbooks", table_path(tables_dir, "workbooks"), read, LANDING, "digest",
                        xlsx.decode_workbooks)


def decoded_landings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grid rows and status rows of every landing."""
    return reduce(DataFrame.unionByName, decoded_parts(spark, tables_dir).values())


def classified_landings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The kept (non-blank, non-title, non-section) rows of every landing, classified; stored for each decoded part."""
    t = Tables(spark, tables_dir)

    def build(decoded: DataFrame) -> DataFrame:
        rows = N.classify_rows(xlsx.grid_rows(decoded), N.Layout.from_rules(t.layout_rules), t.aliases, keys=LANDING,
                               keep_skipped=False)
        return rows.select(*LANDING, "row_idx", "cells", "outcome", "resolved_label", "indicator")

    settings = [table_path(tables_dir, n) for n in ("aliases", "layout_rules")]
    return reduce(DataFrame.unionByName, [
        stored_table(spark, "classified_workbooks", [folder, *settings], partial(build, part))
        for folder, part in decoded_parts(spark, tables_dir).items()
    ])


def _status(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return U.upload_status(t.workbooks, xlsx.landing_status(decoded_landings(spark, tables_dir)),
                           classified_landings(spark, tables_dir))


# ----------------------------------------------------------------- queries


def decode_workbooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grid rows of the first sheet of every landed workbook, in sheet order."""
    return xlsx.grid_rows(decoded_landings(spark, tables_dir))


def upload_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each landing is accepted, and why; rejected landings are quarantined."""
    status = _status(spark, tables_dir)
    inputs = [table_path(tables_dir, n) for n in ("workbooks", "aliases", "layout_rules")]
    stored_table(spark, "upload_quarantine", inputs, lambda: status.where(~F.col("accepted")))
    return status


def upsert_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The observation table with every accepted upload folded in, replacing by file name.

    Stores the merged table by year, the accepted registrations
    ``(source, year)`` and the quarantined landings next to it.  When files have
    been uploaded since, only the years that they touch are written again.
    """
    catalog = Tables(spark, tables_dir).catalog
    archive, status, landed = observation_table(spark, tables_dir), upload_status(spark, tables_dir), classified_landings(spark, tables_dir)
    inputs = [[table_path(tables_dir, n) for n in names] for names in (ARCHIVE_INPUTS, ("workbooks",))]
    state = [input_digest(spark, own) for own in inputs]
    merged = YearlyTable(spark, "merged_observations", tables_dir.rstrip("/"))
    before, registrations = merged.made_from or ([None, None], None)
    if before == state:
        return merged.read().select(*N.OBS_COLUMNS)

    digests = decoded_landings(spark, tables_dir).where("record = 'status'").groupBy(*LANDING).agg(F.max("digest").alias("digest"))
    winners = U.latest_accepted(status).join(digests, LANDING, "left")
    target = scratch_path(spark, "tables", "accepted_registrations")
    winners.write.parquet(target)
    winners = spark.read.schema(winners.schema).parquet(target)
    if before[0] == state[0]:
        changed = U.changed_files(spark.read.schema(winners.schema).parquet(registrations), winners)
        old = merged.read()
        years = sorted(r.year for r in U.touched_years(old, archive, winners, changed).collect())  # a few dozen at most
        merged.replace(U.merged_years(old, archive, landed, winners, changed, years, catalog), [state, target], years)
    else:
        merged.replace(U.upsert(archive, landed, status, catalog), [state, target])
    return merged.read().select(*N.OBS_COLUMNS)


def version_choices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored: for each file of the archive and of accepted uploads, whether it is its document's fullest version.

    An accepted upload stands for the archive file of its name, even if it can't be
    read.  Yearly reports and merged copies aren't versions of anything.
    """
    t = Tables(spark, tables_dir)
    names = ("sheet_rows", "manifest", "workbooks", "aliases", "layout_rules")

    def build() -> DataFrame:
        landed = U.latest_accepted(_status(spark, tables_dir)).select(*LANDING)
        filled = Q.file_fill_counts(classified_landings(spark, tables_dir), keys=LANDING)
        uploads = landed.join(filled, LANDING, "left").select(*LANDING, F.coalesce("n_filled", F.lit(0)).alias("n_filled"))
        archive = Q.file_fill_counts(classified_rows(spark, tables_dir)).join(landed, "source", "left_anti")
        files = uploads.unionByName(archive.select("source", F.lit(None).cast("timestamp").alias("landed_at"), "n_filled"))
        events = R.registration_events(t.manifest, t.workbooks)
        return Q.choose_versions(files.where(Q.audited_name(F.col("source"))), R.current_registrations(events))

    return stored_table(spark, "version_choices", [table_path(tables_dir, n) for n in names], build)


def consolidate_best_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The observations of the fullest version of each document, from archive and uploads.

    ``version_choices`` tells the rejected files and the documents that lack a registration.
    """
    chosen = version_choices(spark, tables_dir).where("choice = 'chosen'").select(*LANDING, "year")
    archive = classified_rows(spark, tables_dir).where("outcome = 'recognised'").join(
        chosen.where("landed_at is null").select("source", "year"), "source")
    landed = classified_landings(spark, tables_dir).where("outcome = 'recognised'").join(
        chosen.join(Tables(spark, tables_dir).workbooks.select(*LANDING, "site_id").distinct(), LANDING), LANDING)
    columns = ["site_id", "source", "year", "indicator", "cells"]
    return N.observations(archive.select(columns).unionByName(landed.select(columns)), Tables(spark, tables_dir).catalog)


def house_resident_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month by month, whether each house's residents agree with its admissions and departures.

    Stores the loaded files that belong to no house under ``runs/files_without_house``.
    """
    t = Tables(spark, tables_dir)
    obs = upsert_uploads(spark, tables_dir)
    H.files_without_house(obs, t.house_files).write.parquet(scratch_path(spark, "runs", "files_without_house"))
    return H.resident_balance(obs, t.house_files, t.houses)


def volume_revisions(spark: SparkSession, tables_dir: str, years: Sequence[int] = range(2021, 2028)) -> DataFrame:
    """How the volume per area and year changed from one New Year to the next, as files arrived late or replaced others."""
    t = Tables(spark, tables_dir)
    recognised = F.col("outcome") == "recognised"
    archive = U.file_volumes(classified_rows(spark, tables_dir).where(recognised), t.catalog, ["source"])
    uploads = U.file_volumes(classified_landings(spark, tables_dir).where(recognised), t.catalog, LANDING)
    accepted = t.workbooks.where(R.valid_year(F.col("year"))).select(*LANDING, "year")
    return U.volume_revisions(archive, uploads, t.manifest.select("source", "registered_at", "year"), accepted, years)


def audit_upload_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completeness of each uploaded file's latest landing, with errors for unreadable files."""
    t = Tables(spark, tables_dir)
    latest = t.workbooks.where(Q.audited_name(F.col("source"))).groupBy("source").agg(
        F.max("landed_at").alias("landed_at")
    )
    st = xlsx.landing_status(decoded_landings(spark, tables_dir)).groupBy(*LANDING).agg(
        F.max(F.col("status") == "unreadable").alias("_unreadable")
    )
    counts = Q.file_fill_counts(classified_landings(spark, tables_dir), keys=LANDING)
    out = latest.join(st, LANDING, "left").join(counts, LANDING, "left")
    unreadable = F.coalesce(F.col("_unreadable"), F.lit(True))
    n_rec = F.coalesce(F.col("n_recognised"), F.lit(0))
    error = F.when(unreadable, "unreadable").when(n_rec == 0, "empty")

    def count(c: str):
        return F.when(unreadable, F.lit(None).cast("long")).otherwise(F.coalesce(F.col(c), F.lit(0)).cast("long"))

    return out.select(
        "source", "landed_at", count("n_indicators").alias("n_indicators"), count("n_filled").alias("n_filled"),
        count("n_missing").alias("n_missing"), error.alias("error"),
    )


def current_registrations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The one year currently registered for each file, from the log and accepted uploads.

    Stored as the resolved manifest table.
    """
    t = Tables(spark, tables_dir)
    inputs = [table_path(tables_dir, n) for n in ("manifest", "workbooks")]
    events = R.registration_events(t.manifest, t.workbooks.select("source", "site_id", "year", "landed_at"))
    return stored_table(spark, "current_registrations", inputs, lambda: R.current_registrations(events))


def discover_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidate files to audit, from the archive and the uploads, skipping reports and merged copies."""
    t = Tables(spark, tables_dir)
    archive = t.sheet_rows.select("source").distinct().withColumn("_a", F.lit(1))
    uploads = t.workbooks.select("source").distinct().withColumn("_a", F.lit(0))
    both = archive.unionByName(uploads).groupBy("source").agg(F.max("_a").alias("_a"))
    return both.where(Q.audited_name(F.col("source"))).select(
        "source", F.when(F.col("_a") == 1, "archive").otherwise("upload").alias("channel")
    ).orderBy("source")


def upload_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many days after the end of the declared year uploads arrive."""
    return U.upload_latency(Tables(spark, tables_dir).workbooks.select("year", "landed_at"))


# ------------------------------------------------- DuckDB cross-check SQL
# Jobs that decode workbook bytes have no SQL statement; tests build small
# workbooks instead.

CURRENT_REGISTRATIONS_SQL = """
SELECT source, arg_max(site_id, k) AS site_id, arg_max(year, k) AS year, arg_max(via, k) AS via,
       max(registered_at) AS registered_at
FROM (
  SELECT *, (epoch_us(registered_at)::HUGEINT * 2 + prio) * 100000 + year AS k FROM (
    SELECT source, site_id, year, 'manifest' AS via, registered_at, 0 AS prio FROM manifest
    UNION ALL
    SELECT source, site_id, year, 'upload', landed_at, 1 FROM workbooks WHERE year BETWEEN 2020 AND 2035))
GROUP BY source
"""
DISCOVER_SOURCES_SQL = """
SELECT source, CASE WHEN max(a) = 1 THEN 'archive' ELSE 'upload' END AS channel FROM (
  SELECT DISTINCT source, 1 AS a FROM sheet_rows UNION ALL SELECT DISTINCT source, 0 FROM workbooks)
WHERE NOT contains(regexp_extract(source, '([^/]*)$', 1), 'anual')
  AND NOT contains(regexp_extract(source, '([^/]*)$', 1), 'completo')
GROUP BY source ORDER BY source
"""
UPLOAD_LATENCY_SQL = """
SELECT year, count(*) AS n_uploads, count(*) FILTER (WHERE days > 90) AS n_late,
       max(days) AS max_days, min(days) AS min_days
FROM (SELECT year, (CAST(landed_at AS DATE) - make_date(year + 1, 1, 1))::BIGINT AS days FROM workbooks
      WHERE year BETWEEN 2020 AND 2035)
GROUP BY year
"""
