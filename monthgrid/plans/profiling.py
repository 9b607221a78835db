"""Profiling the archive at scale with bounded-memory sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthgrid.operators import sketches as SK
from monthgrid.plans.archive import classified_rows, unknown_labels
from monthgrid.sources.tables import Tables


def approx_distinct_labels_by_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many distinct raw labels each site uses: drift from the template."""
    return SK.distinct_labels_by_site(Tables(spark, tables_dir).sheet_rows.select("site_id", "label"))


def approx_frequent_unknown_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most frequent unknown labels, found with bounded memory."""
    unknown = classified_rows(spark, tables_dir).where(F.col("outcome") == "unknown")
    return SK.frequent_items(unknown, "resolved_label").select(
        F.col("item").alias("resolved_label"), F.col("est_count").alias("est_rows")
    )


def alias_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest known label for each unknown label, to extend the alias list."""
    labels = unknown_labels(spark, tables_dir).select("resolved_label", "n_rows")
    out = SK.nearest_alias(labels, Tables(spark, tables_dir).aliases)
    return out.select("resolved_label", "n_rows", "suggestion", "indicator", F.col("distance").cast("int"))
