"""Dashboard figures from sums equal those from the observations, also after files are taken back."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from monthgrid.operators import summary as SU
from monthgrid.plans import archive, dashboard

ONE_ROW = ("kpi_scorecard", "mental_health_trendline")
VALUES = {
    "volume_by_area_year": ("area", "volume"), "area_share": ("area", "share_pct"), "top_flow_indicators": ("indicator", "total"),
    "correlation_matrix": (("x", "y"), "r"), "seasonal_baseline": ("occasion", "mean"), "seasonal_profile": ("indicator", "mean"),
    "conversion_funnels": (("funnel", "stage_no"), "value"), "bottleneck_funnel": (("funnel", "stage_no"), "value"),
    "vocational_annual_totals": ("name", "total"), "house_movement_totals": ("name", "total"), "education_stock_pairs": ("indicator", "mean"),
    "month_year_matrix": (None, "mean"), "top_volatile_indicators": ("name", "cv"),
}


def defined(value):
    return None if value is None or math.isnan(value) else pytest.approx(value, rel=1e-7, abs=1e-9)


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
@pytest.mark.parametrize("years", [(2023, 2024), ()])
def test_figures_equal_their_own_jobs(spark, request, tables, years):
    folder = request.getfixturevalue(tables)
    found: dict = {}
    for r in dashboard.dashboard_for_years(spark, folder, years).collect():
        found.setdefault(r.figure, {})[r.item, r.year, r.month] = r.value
    for name in ONE_ROW:
        row = getattr(dashboard, name)(spark, folder, years=years).first().asDict()
        assert found.pop(name) == {(column, None, None): defined(value) for column, value in row.items()}
    for name, (item, value) in VALUES.items():
        rows = [r.asDict() for r in getattr(dashboard, name)(spark, folder, years=years).collect()]
        if name == "top_volatile_indicators":  # infinite values leave no volatility, and aren't ranked here
            rows = [r for r in dashboard.volatility_by_indicator(spark, folder, years=years).collect() if not math.isnan(r.cv)]
            rows = sorted((r.asDict() for r in rows), key=lambda r: (-r["cv"], r["name"]))[:12]

        def key(r, item=item):
            own = "|".join(str(r[c]) for c in item) if isinstance(item, tuple) else item and r[item]
            return own, r.get("year"), r.get("month")

        assert found.pop(name) == {key(r): defined(r[value]) for r in rows}, name
    assert not found


def test_sums_of_a_file_can_be_taken_back(spark, odd):
    obs = archive.observation_table(spark, odd)
    gone = F.crc32("source") % 3 == 0
    sums = SU.added(SU.monthly_sums(obs).unionByName(SU.taken_back(SU.monthly_sums(obs.where(gone)))))
    left = {tuple(r[:6]): r[6:] for r in SU.monthly_sums(obs.where(~gone)).collect()}
    found = {tuple(r[:6]): r[6:] for r in sums.collect()}
    assert found.keys() == left.keys()
    assert all(own == pytest.approx(left[key]) for key, own in found.items())
