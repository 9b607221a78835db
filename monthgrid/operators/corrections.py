"""Loading the rows that misspelt labels keep out of the observations.

A typing error costs a site more than its own row: a misspelt parent also leaves
the children below it without one.  So labels are corrected first, and the whole
sheets that hold such labels are then classified again.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthgrid.config import ship_package
from monthgrid.operators import normalize as N
from monthgrid.operators.sketches import nfc_lower

#: Typing errors in a label that are corrected at most.
MAX_DISTANCE = 2


def known_texts(layout: N.Layout, aliases: DataFrame) -> list[str]:
    """Every text that a sheet's label may be: configuration, so a short list."""
    labels = {r.label for r in aliases.select("label").distinct().collect()}
    return sorted(labels | {*layout.sections, *layout.parents, *layout.children})


def nearest_texts(labels: DataFrame, texts: Iterable[str], max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``clean_label`` and the nearest of ``texts``, ``corrected``, for labels with one close enough.

    The distance is Levenshtein's over code points, between lower-cased NFC forms.
    Of equally near texts the smaller counts.  Each different label is compared once.
    """
    spark = labels.sparkSession
    ship_package(spark)
    known = spark.createDataFrame([(text,) for text in texts], "text string")
    known = [F.struct(F.lit(r.text).alias("text"), F.lit(r.form).alias("form")) for r in known.withColumn("form", nfc_lower("text")).collect()]
    if not known:
        return spark.createDataFrame([], "clean_label string, corrected string")
    compared = F.transform(
        F.array(*known),
        lambda k: F.struct(F.levenshtein(F.col("_form"), k["form"], max_distance).alias("distance"), k["text"].alias("text")),
    )
    nearest = F.array_min(F.filter(compared, lambda c: c["distance"] >= 0))  # -1: further away than asked for
    found = labels.select("clean_label").distinct().withColumn("_form", nfc_lower("clean_label"))
    return found.select("clean_label", nearest["text"].alias("corrected")).where(F.col("corrected").isNotNull())


def recovered_rows(
    classified: DataFrame, layout: N.Layout, aliases: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Rows that map to an indicator once misspelt labels are corrected, but didn't before.

    ``classified`` comes from ``normalize.classify_rows``.  Returns ``source``,
    ``row_idx``, ``site_id``, ``corrected`` and ``indicator``.  Child texts stay as
    they are: it is their parent that is unknown.  Rows that were recognised before
    can't change, as an unknown label never lies between them and their parent.
    """
    rows = classified.select("source", "row_idx", "site_id", "clean_label", "outcome")
    unknown = rows.where((F.col("outcome") == "unknown") & ~F.col("clean_label").isin(list(layout.children)))
    fixes = nearest_texts(unknown, known_texts(layout, aliases), max_distance)
    # Whether a label is unknown depends on the label alone, so fixes can be joined by it.
    sheets = unknown.join(fixes, "clean_label", "left_semi").select("source").distinct()
    fixed = rows.join(sheets, "source", "left_semi").join(fixes, "clean_label", "left").select(
        "source", "row_idx", "site_id", F.coalesce("corrected", "clean_label").alias("label"),
        (F.col("outcome") == "recognised").alias("loaded"),
    )
    gained = N.recognised_rows(fixed, layout, aliases).where(~F.col("loaded"))
    return gained.select("source", "row_idx", "site_id", F.col("clean_label").alias("corrected"), "indicator")
