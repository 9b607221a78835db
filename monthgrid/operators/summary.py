"""Sums that stand for the observations, and every dashboard figure computed from them.

There is one row for each indicator, year and month, however many files report
it.  Sums of different files add up, and those of a replaced file can be taken
back.  Infinite values are counted rather than added, so that these can go, too.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthgrid.operators import funnels as FU
from monthgrid.operators import metrics as M
from monthgrid.operators import seasonal as SE
from monthgrid.operators import stats as ST

KEYS = ["indicator", "name", "area", "kind", "year", "month"]
#: Rows, values, infinite values of either sign, and sum and sum of squares of the finite ones.
SUMS = ["n_rows", "n", "n_above", "n_below", "total", "squares"]
SUMS_SCHEMA = (
    "indicator string, name string, area string, kind string, year int, month int, "
    "n_rows bigint, n bigint, n_above bigint, n_below bigint, total double, squares double"
)
#: Indicator of the seasonal heat map, that of the baseline, and those totalled by year.
HEATMAP_CODE = "care_individual"
BASELINE_CODE = "hlt_mental"
VOCATIONAL_CODES = ("voc_course_referred", "voc_course_placed", "voc_job_referred", "voc_job_placed")
HOUSE_MOVEMENT_CODES = ("house_admissions", "house_runaways", "house_exits")


def monthly_sums(obs: DataFrame) -> DataFrame:
    """The sums of observations."""
    value, infinity = F.col("value"), F.lit(float("inf"))
    finite = F.when(F.abs(value) != infinity, value)
    return obs.groupBy(*KEYS).agg(
        F.count("*").alias("n_rows"), F.count(value).alias("n"), F.count_if(value == infinity).alias("n_above"),
        F.count_if(value == -infinity).alias("n_below"), F.coalesce(F.sum(finite), F.lit(0.0)).alias("total"),
        F.coalesce(F.sum(finite * finite), F.lit(0.0)).alias("squares"),
    )


def added(sums: DataFrame) -> DataFrame:
    """One row for each key again; keys without a row left are gone."""
    return _grouped(sums, *KEYS).where("n_rows > 0")


def taken_back(sums: DataFrame) -> DataFrame:
    """Sums that take the given ones away when added."""
    return sums.select(*KEYS, *[(-F.col(c)).alias(c) for c in SUMS])


def changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """What to add to sums that hold ``old`` so that they hold ``new`` instead."""
    return _grouped(new.unionByName(taken_back(old)), *KEYS)


def _grouped(sums: DataFrame, *by: str) -> DataFrame:
    return sums.groupBy(*by).agg(*[F.sum(c).alias(c) for c in SUMS])


def _total() -> Column:
    """The sum as adding the values gives it."""
    above, below = F.col("n_above") > 0, F.col("n_below") > 0
    infinite = F.when(above & below, F.lit(float("nan"))).when(above, F.lit(float("inf"))).when(below, F.lit(float("-inf")))
    return F.when(F.col("n") > 0, F.coalesce(infinite, F.col("total")))


def monthly_totals(sums: DataFrame) -> DataFrame:
    """The sum of each key, as ``value``; what adds up observations gives the same over these."""
    return sums.select(*KEYS, _total().alias("value"))


def _means(sums: DataFrame, *by: str) -> DataFrame:
    """The mean of all values of each group, as ``value``."""
    return _grouped(sums, *by).select(*by, (_total() / F.col("n")).alias("value"))


def volatility(sums: DataFrame) -> DataFrame:
    """``stats.volatility`` from sums; names with infinite values, which have none, are left out."""
    named = _grouped(M.flows(sums), "name").where("n >= 2 and n_above = 0 and n_below = 0 and total <> 0")
    mean = F.col("total") / F.col("n")
    spread = F.greatest(F.col("squares") - F.col("total") * mean, F.lit(0.0)) / (F.col("n") - 1)
    found = named.select("name", mean.alias("mean"), F.sqrt(spread).alias("std"))
    return found.withColumn("cv", F.col("std") * 100.0 / F.col("mean"))


class Config(NamedTuple):
    """The small configuration tables that figures need."""

    catalog: DataFrame
    funnel_stages: DataFrame
    month_marks: DataFrame


def dashboard_figures(sums: DataFrame, config: Config) -> DataFrame:
    """Every figure of the dashboard, one row per value: ``figure``, ``item``, ``year``, ``month``, ``value``.

    ``item`` says what the value is of.  What infinite values leave undefined is
    NULL, and indicators without a defined volatility aren't ranked.
    """
    totals = monthly_totals(sums)
    monthly = _means(sums, "indicator", "year", "month")
    whole = _means(sums.where(F.col("indicator").isin(list(M.KPI_MEANS))), "indicator")
    header = totals.where(~F.col("indicator").isin(list(M.KPI_MEANS))).select("indicator", "value").unionByName(whole)
    matrix = ST.indicator_matrix(monthly)

    def stages(funnels: tuple[str, ...]) -> list[FU.Stage]:
        return FU.load_stages(config.funnel_stages, funnels)

    stage = F.concat_ws("|", "funnel", "stage_no")
    figures = [
        _figure("kpi_scorecard", _columns(M.kpi_scorecard(header)), "item", "value"),
        _figure("mental_health_trendline", _columns(ST.trendline(matrix)), "item", "value"),
        _figure("volume_by_area_year", M.volume_by_area(totals), "area", "volume"),
        _figure("area_share", M.area_share(totals), "area", "share_pct"),
        _figure("top_flow_indicators", M.top_indicators(totals), "indicator", "total"),
        _figure("correlation_matrix", ST.correlation_matrix(matrix), F.concat_ws("|", "x", "y"), "r"),
        _figure("seasonal_baseline", SE.seasonal_baseline(_means(sums, "indicator", "month"), BASELINE_CODE, config.month_marks), "occasion", "mean"),
        _figure("seasonal_profile", SE.profile_of_totals(sums.select("indicator", "month", _total().alias("total"), "n"), ["indicator"]), "indicator", "mean"),
        _figure("conversion_funnels", FU.funnel(totals, stages(FU.CONVERSION_FUNNELS)), stage, "value"),
        _figure("bottleneck_funnel", FU.funnel(totals, stages(FU.BOTTLENECK_FUNNELS)), stage, "value"),
        _figure("vocational_annual_totals", M.annual_totals(totals, VOCATIONAL_CODES), "name", "total"),
        _figure("house_movement_totals", M.annual_totals(totals, HOUSE_MOVEMENT_CODES), "name", "total"),
        _figure("education_stock_pairs", M.stock_pairs(_means(sums, "indicator"), config.catalog), "indicator", "mean"),
        _figure("month_year_matrix", SE.month_year_matrix(monthly, HEATMAP_CODE), F.lit(None), "mean"),
        _figure("top_volatile_indicators", ST.top_volatile(volatility(sums)), "name", "cv"),
    ]
    return reduce(DataFrame.unionByName, figures)


def _columns(df: DataFrame) -> DataFrame:
    """One row for each column of a one-row result."""
    cells = [F.struct(F.lit(c).alias("item"), F.col(c).cast("double").alias("value")) for c in df.columns]
    return df.select(F.inline(F.array(*cells)))


def _figure(name: str, df: DataFrame, item: Column | str, value: str) -> DataFrame:
    item = F.col(item) if isinstance(item, str) else item
    when = [(F.col(c) if c in df.columns else F.lit(None)).cast("int").alias(c) for c in ("year", "month")]
    defined = F.nanvl(F.col(value).cast("double"), F.lit(None).cast("double"))
    return df.select(F.lit(name).alias("figure"), item.cast("string").alias("item"), *when, defined.alias("value"))
