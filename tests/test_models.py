"""Seasonal models on series whose answer the test knows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from monthgrid.operators import models as MO
from monthgrid.plans import models

SHAPE_A = [1.5, 1.4, 1.2, 1.0, 0.8, 0.6, 0.6, 0.8, 1.0, 1.2, 1.4, 1.5]
SHAPE_B = [0.6, 0.7, 0.9, 1.1, 1.3, 1.5, 1.5, 1.3, 1.1, 0.9, 0.6, 0.5]


def _obs(spark, rows):
    """Made-up observations: (site_id, year, month, indicator, value, kind, area)."""
    data = [
        (s, f"s{s}/{y}.xlsx", y, m, dt.date(y, m, 1), ind, v, ind, area, kind)
        for s, y, m, ind, v, kind, area in rows
    ]
    return spark.createDataFrame(
        data, "site_id long, source string, year int, month int, period date, indicator string, value double, "
              "name string, area string, kind string",
    )


def test_clusters_separate_seasonal_shapes(spark):
    rows = []
    for s in range(20):
        shape = SHAPE_A if s < 10 else SHAPE_B
        size = 10 + 5 * s  # sizes differ; only the shape should matter
        for y in (2023, 2024):
            for m in range(12):
                rows.append((s, y, m + 1, "care_individual", size * shape[m], "flow", "A"))
    shapes = MO.seasonal_shape(_obs(spark, rows), ["site_id"])
    got = {r["site_id"]: r["cluster"] for r in MO.cluster_profiles(shapes, k=2).collect()}
    assert len({got[s] for s in range(10)}) == 1 and len({got[s] for s in range(10, 20)}) == 1
    assert got[0] != got[10]


def test_imputation_recovers_held_out_months(spark):
    rows, hidden = [], {}
    for s in range(6):
        level = 20 + 10 * s
        for y in (2023, 2024):
            for m in range(12):
                v = level * SHAPE_A[m]
                if s == 0 and y == 2024 and m in (3, 7):
                    hidden[(y, m + 1)] = v
                    v = None
                rows.append((s, y, m + 1, "care_individual", v, "flow", "A"))
    obs = _obs(spark, rows)
    sites = spark.createDataFrame([(s, "Sul") for s in range(6)], "site_id long, region string")
    out = MO.impute_months(obs, sites)
    est = {(r["year"], r["month"]): r["estimate"] for r in out.where("is_estimate").collect()}
    assert set(est) == set(hidden)
    # The site's 2024 level is computed over the ten filled months, so recovery is close, not exact.
    for k, v in hidden.items():
        assert abs(est[k] - v) / v < 0.08
    assert out.where(F.col("value").isNotNull() & F.col("is_estimate")).count() == 0


def test_forecast_follows_trend_and_shares(spark):
    rows = []
    for i, y in enumerate((2021, 2022, 2023)):
        total = 1200 + 120 * i
        for m in range(12):
            rows.append((1, y, m + 1, "care_individual", total * SHAPE_A[m] / sum(SHAPE_A), "flow", "A"))
    out = {r["month"]: r for r in MO.forecast_next_year(_obs(spark, rows)).collect()}
    assert {r["year"] for r in out.values()} == {2024}
    assert abs(out[1]["forecast_total"] - 1560) < 1e-6
    for m in range(12):
        assert abs(out[m + 1]["forecast"] - 1560 * SHAPE_A[m] / sum(SHAPE_A)) < 1e-6


def test_model_jobs_run_on_tables(spark, sf0001):
    assert models.site_profile_clusters(spark, sf0001).count() > 0
    imputed = models.impute_missing_months(spark, sf0001)
    assert imputed.where(F.col("is_estimate") & F.col("value").isNotNull()).count() == 0
    assert models.forecast_next_year_volume(spark, sf0001).where(F.col("forecast") < 0).count() == 0
