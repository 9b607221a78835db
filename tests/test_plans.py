"""Physical plans: analytics stay in the JVM and filters reach the Parquet scan."""

from __future__ import annotations

import contextlib
import inspect
import io
import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthgrid.config import tune_session
from monthgrid.operators import quality as Q
from monthgrid.plans import archive, dashboard, models
from monthgrid.sources.tables import Tables

PYTHON_NODES = ("MapInPandas", "MapInArrow", "ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "PythonUDF")


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


JOBS = [(n, f) for n, f in inspect.getmembers(dashboard, inspect.isfunction)
        if f.__module__ == dashboard.__name__ and not n.startswith("_")
        and list(inspect.signature(f).parameters)[:2] == ["spark", "tables_dir"]]


@pytest.mark.parametrize("name,job", JOBS, ids=[n for n, _ in JOBS])
def test_dashboard_jobs_have_no_python_in_their_plans(spark, sf0001, name, job):
    plan = plan_text(job(spark, sf0001))
    assert not [n for n in PYTHON_NODES if n in plan], name


PAIR_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")
ARCHIVE_JOBS = [(n, f) for n, f in inspect.getmembers(archive, inspect.isfunction)
                if f.__module__ == archive.__name__ and not n.startswith(("_", "build_"))
                and list(inspect.signature(f).parameters)[:2] == ["spark", "tables_dir"]]


def _jobs_of(module):
    """Functions of (spark, tables_dir) declared to return a DataFrame."""
    return [(n, f) for n, f in inspect.getmembers(module, inspect.isfunction)
            if f.__module__ == module.__name__ and not n.startswith(("_", "build_"))
            and list(inspect.signature(f).parameters)[:2] == ["spark", "tables_dir"]
            and str(inspect.signature(f).return_annotation) in ("DataFrame", str(DataFrame))]


def test_indicator_filter_is_pushed_to_the_scan(spark, sf0001):
    plan = plan_text(dashboard.month_year_matrix(spark, sf0001))
    assert "PushedFilters: [IsNotNull(indicator), EqualTo(indicator,care_individual)" in plan


def test_flow_filter_and_pruned_columns(spark, sf0001):
    plan = plan_text(dashboard.volume_by_area_year(spark, sf0001))
    assert "EqualTo(kind,flow)" in plan
    assert "ReadSchema: struct<year:int,value:double,area:string,kind:string>" in plan \
        or "ReadSchema: struct<value:double,area:string,kind:string>" in plan


def test_classification_shuffles_the_rows_once(spark, sf0001):
    plan = plan_text(archive.build_classified_rows(Tables(spark, sf0001)))
    # The full rows (with their cells) cross the network once; the block
    # summary is aggregated map-side before its own small exchange.
    assert plan.count("REPARTITION_BY_COL") == 1
    assert "BroadcastExchange" in plan


def test_a_table_that_compresses_well_is_not_taken_for_small(spark, tmp_path):
    tune_session(spark)
    path = tmp_path / "rows"
    spark.range(50_000, numPartitions=1).write.parquet(str(path))
    size, usual = sum(f.stat().st_size for f in path.glob("*.parquet")), spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    rows = spark.read.parquet(str(path))
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", str(2 * size))
        plan = rows.join(rows.withColumnRenamed("id", "other"), F.col("id") == F.col("other"))._jdf.queryExecution().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
    assert "BroadcastHashJoin" not in plan and "SortMergeJoin" in plan


def test_rows_are_not_sorted_to_be_written_by_year(spark, tmp_path):
    tune_session(spark)
    spark.sql(f"CREATE TABLE by_year (value LONG, year INT) USING parquet PARTITIONED BY (year) LOCATION '{tmp_path}/by_year'")
    try:
        plan = spark.sql("EXPLAIN INSERT INTO by_year SELECT id, CAST(id % 8 AS INT) FROM range(100)").first()[0]
    finally:
        spark.sql("DROP TABLE by_year")
    assert "Sort" not in plan


def test_rows_are_dealt_by_year_before_each_becomes_twelve(spark, sf0001):
    t = Tables(spark, sf0001)
    obs = archive.build_observations(archive.classified_rows(spark, sf0001), t.manifest, t.catalog)
    plan = obs._jdf.queryExecution().optimizedPlan().toString()
    assert 0 < plan.index("Generate") < plan.index("RebalancePartitions")


def test_conflicts_move_the_observations_once(spark, sf0001):
    plan = plan_text(Q.conflicting_reports(archive.observation_table(spark, sf0001)))
    assert plan.count("hashpartitioning") == 1


def moved_columns(df) -> list[str]:
    """The columns that each shuffle of a plan moves."""
    return re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan_text(df))


def test_imputing_moves_observations_once(spark, sf0001):
    limit, usual = "spark.sql.autoBroadcastJoinThreshold", spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set(limit, "-1")  # as with tables too large to send to every task
        moved = moved_columns(models.impute_missing_months(spark, sf0001))
    finally:
        spark.conf.set(limit, usual)
    assert sum("source#" in columns for columns in moved) == 1


def test_rolling_totals_move_years_not_months(spark, sf0001):
    moved = moved_columns(dashboard.rolling_twelve_month_volume(spark, sf0001))
    assert moved and not any("period#" in columns for columns in moved)


def test_tasks_read_a_few_files_however_many_there_are(spark, tmp_path):
    tune_session(spark)
    spark.range(40, numPartitions=40).write.parquet(str(tmp_path / "rows"))
    assert spark.read.parquet(str(tmp_path / "rows")).rdd.getNumPartitions() >= 20
