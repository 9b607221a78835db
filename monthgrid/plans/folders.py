"""Jobs over a folder of workbook files: loading the registered ones, auditing all.

By default a file's name is its path within the folder, as in ``s12/2024/report.xlsx``.
Where files are stored under other names, ``names`` tells them: a table of ``path``,
``source`` (the registered name) and ``site_id``.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthgrid.config import scratch_path, tune_session
from monthgrid.operators import normalize as N
from monthgrid.operators import quality as Q
from monthgrid.sources import xlsx
from monthgrid.sources.folders import decode_files, list_files


class Load(NamedTuple):
    """What a folder yields, and what keeps files from yielding anything."""

    observations: DataFrame
    errors: DataFrame


class _Sheets(NamedTuple):
    files: DataFrame
    status: DataFrame
    rows: DataFrame


def _stored(df: DataFrame, name: str) -> DataFrame:
    """Written once to the work folder, so that files are decoded once."""
    path = scratch_path(df.sparkSession, "folders", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _named(files: DataFrame, names: DataFrame | None) -> DataFrame:
    if names is None:
        return files.withColumns({"source": F.col("path"), "site_id": F.lit(None).cast("long")})
    return files.join(names.select("path", "source", "site_id"), "path", "left").withColumn("source", F.coalesce("source", "path"))


def _sheets(files: DataFrame, folder: str, aliases: DataFrame, layout_rules: DataFrame) -> _Sheets:
    """The files with their reading status and their classified sheet rows."""
    decoded = _stored(decode_files(files, folder), "decoded")
    rows = N.classify_rows(
        xlsx.grid_rows(decoded).drop("landed_at"), N.Layout.from_rules(layout_rules), aliases, keep_skipped=False
    )
    return _Sheets(files, xlsx.landing_status(decoded).drop("landed_at"), rows)


def load_folder(
    spark: SparkSession, folder: str, registrations: DataFrame, aliases: DataFrame, catalog: DataFrame,
    layout_rules: DataFrame, names: DataFrame | None = None,
) -> Load:
    """The observations of a folder's registered files, and an error for each that yields none.

    ``registrations`` has one row per ``source`` with its ``year`` and ``site_id``; years
    come from nowhere else, and files without a registration aren't read.  A
    file that ``names`` gives a site keeps that one.  Errors are ``missing`` (no such
    file), ``unreadable`` (zero bytes or no workbook) and ``empty`` (no known label); one bad
    file never affects the others.
    """
    tune_session(spark)
    registered = registrations.select("source", "year", F.col("site_id").alias("_site"))
    files = _named(list_files(spark, folder), names).join(registered, "source")
    files = _stored(files.withColumn("site_id", F.coalesce("site_id", "_site")).drop("_site"), "files")
    sheets = _sheets(files, folder, aliases, layout_rules)
    recognised = sheets.rows.where("outcome = 'recognised'").select("source", "indicator", "cells")
    observations = N.observations(recognised.join(files.select("source", "year", "site_id"), "source"), catalog)

    known = registered.join(files.select("source", "site_id"), "source", "left").join(sheets.status, "source", "left")
    failed = known.join(recognised.select("source").distinct(), "source", "left_anti")
    status = F.when(F.col("status").isNull(), "missing").when(F.col("status") == "unreadable", "unreadable").otherwise("empty")
    message = F.coalesce("message", F.when(F.col("status").isNull(), "registered file isn't in the folder").otherwise(
        "file has no recognised indicator label"))
    errors = failed.select("source", F.coalesce("site_id", "_site").alias("site_id"), "year", status.alias("status"), message.alias("message"))
    return Load(observations, errors)


def consolidate_folder(
    spark: SparkSession, folder: str, registrations: DataFrame, aliases: DataFrame, catalog: DataFrame,
    layout_rules: DataFrame, names: DataFrame | None = None,
) -> DataFrame:
    """The observations of ``load_folder``; its errors are stored in the work folder, under ``runs/folder_errors``."""
    load = load_folder(spark, folder, registrations, aliases, catalog, layout_rules, names)
    load.errors.write.parquet(scratch_path(spark, "runs", "folder_errors"))
    return load.observations


def audit_folder(
    spark: SparkSession, folder: str, aliases: DataFrame, layout_rules: DataFrame, names: DataFrame | None = None
) -> DataFrame:
    """Size and completeness of every file in a folder, to choose the official versions.

    Yearly free-text reports and merged copies are left out by their names.  A file that
    can't be read, zero-byte ones included, has no counts; one without a
    recognised row has zeros.
    """
    tune_session(spark)
    files = _stored(_named(list_files(spark, folder), names).where(Q.audited_name(F.col("source"))), "files")
    sheets = _sheets(files, folder, aliases, layout_rules)
    counts = Q.file_fill_counts(sheets.rows)
    found = files.join(sheets.status, "source", "left").join(counts, "source", "left")
    unreadable = F.col("status") == "unreadable"
    numbers = [F.when(~unreadable, F.coalesce(F.col(c), F.lit(0))).cast("long").alias(c) for c in ("n_indicators", "n_filled", "n_missing")]
    error = F.when(unreadable, "unreadable").when(F.coalesce("n_recognised", F.lit(0)) == 0, "empty")
    return found.select("source", "n_bytes", *numbers, error.alias("error"))
