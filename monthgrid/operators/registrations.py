"""Which year each file is registered for.

The registration log may list a file several times (a wrong year corrected
later, a duplicated log line); the latest registration holds.  Accepted
uploads register through their own declared year.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Declared years outside this range are rejected.
YEAR_BOUNDS = (2020, 2035)


def valid_year(year: Column, bounds: tuple[int, int] = YEAR_BOUNDS) -> Column:
    return year.isNotNull() & year.between(bounds[0], bounds[1])


def latest_registration(manifest: DataFrame) -> DataFrame:
    """One row per source: ``site_id``, ``year`` and ``registered_at`` of its latest registration.

    Ties on time go to the larger year.  A partial aggregate per task keeps a
    file registered many times from concentrating in one task.
    """
    latest = F.max(F.struct("registered_at", "year", "site_id")).alias("r")
    return manifest.groupBy("source").agg(latest).select(
        "source", F.col("r.site_id").alias("site_id"), F.col("r.year").alias("year"),
        F.col("r.registered_at").alias("registered_at"),
    )


def registration_events(manifest: DataFrame, workbooks: DataFrame, bounds=YEAR_BOUNDS) -> DataFrame:
    """Registration log and accepted uploads as one event stream."""
    m = manifest.select(
        "source", "site_id", "year", F.lit("manifest").alias("via"), F.col("registered_at"), F.lit(0).alias("_prio")
    )
    u = workbooks.where(valid_year(F.col("year"), bounds)).select(
        "source", "site_id", "year", F.lit("upload").alias("via"),
        F.col("landed_at").alias("registered_at"), F.lit(1).alias("_prio"),
    )
    return m.unionByName(u)


def current_registrations(events: DataFrame) -> DataFrame:
    """The latest event per source; ties go to the upload, then to the larger year."""
    latest = F.max(F.struct("registered_at", "_prio", "year", "site_id", "via")).alias("r")
    return events.groupBy("source").agg(latest).select(
        "source", F.col("r.site_id").alias("site_id"), F.col("r.year").alias("year"),
        F.col("r.via").alias("via"), F.col("r.registered_at").alias("registered_at"),
    )


def registration_corrections(manifest: DataFrame) -> DataFrame:
    """Sources registered under two or more years, with first and final year."""
    return (
        manifest.groupBy("source")
        .agg(
            F.count_distinct("year").alias("_years"),
            F.min(F.struct("registered_at", "year")).alias("_first"),
            F.max(F.struct("registered_at", "year", "site_id")).alias("_final"),
            F.count_distinct("year", "registered_at").alias("n_registrations"),
        )
        .where(F.col("_years") >= 2)
        .select(
            "source", F.col("_final.site_id").alias("site_id"), F.col("_first.year").alias("first_year"),
            F.col("_final.year").alias("final_year"), "n_registrations",
        )
    )


def unregistered_files(sheet_rows: DataFrame, manifest: DataFrame) -> DataFrame:
    """Archive files with rows but no registration at all; ``n_rows`` distinct row positions."""
    files = sheet_rows.groupBy("source", "site_id").agg(F.count_distinct("row_idx").alias("n_rows"))
    return files.join(manifest.select("source").distinct(), "source", "left_anti")
