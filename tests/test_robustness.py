"""Damaged files, nothing to load, infinite values, and text that must stay whole."""

from __future__ import annotations

import csv
import glob
import tempfile

import pytest
from pyspark.sql import functions as F

from monthgrid.config import tune_session
from monthgrid.operators.models import MONTH_COLS, cluster_profiles
from monthgrid.plans import dashboard

INF = float("inf")


def test_clusters_of_one_site(spark):
    shapes = spark.createDataFrame([(1, *[1.0] * 12)], ["site_id", *MONTH_COLS])
    assert cluster_profiles(shapes).count() == 1


def test_years_select_partitions(spark, sf0001):
    """Selecting years skips the partitions of others and equals filtering the full result."""
    chosen = dashboard.volume_by_area_year(spark, sf0001, years=(2023, 2024))
    assert "PartitionFilters: [isnotnull(year" in (plan := chosen._jdf.queryExecution().toString()) or "PartitionFilters: [year" in plan
    every = dashboard.volume_by_area_year(spark, sf0001)
    assert {tuple(r) for r in chosen.collect()} == {tuple(r) for r in every.collect() if r.year in (2023, 2024)}


def test_dashboard_for_years(spark, sf0001):
    found = dashboard.dashboard_for_years(spark, sf0001).collect()
    assert len({r.figure for r in found}) == 15
    assert all(r.value is None or r.value == r.value for r in found)
    volumes = {(r.item, r.year): r.value for r in found if r.figure == "volume_by_area_year"}
    assert volumes == {(r.area, r.year): r.volume for r in dashboard.volume_by_area_year(spark, sf0001, years=(2023, 2024)).collect()}


def test_large_shuffles_are_divided_whatever_the_usual_number_of_parts(spark):
    """Else a task would hold more rows the larger the tables are."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    for size in ("advisoryPartitionSizeInBytes", "coalescePartitions.minPartitionSize"):
        session.conf.set(f"spark.sql.adaptive.{size}", "10k")
    groups = tune_session(session).range(200_000).groupBy(F.xxhash64("id").alias("key")).count()
    assert groups.select(F.spark_partition_id().alias("part")).distinct().count() > 20
