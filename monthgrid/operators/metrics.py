"""Totals, means, volumes, shares and rankings over the observation table.

Every function takes the observation table and optional extra grouping keys
``by`` (a site, a year, a region), so one job serves many entities; the empty
default gives the institution-wide figure.  Sums and means skip missing values
and are NULL, not 0, when nothing is filled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Dashboard header: indicators shown as totals, and the stock shown as a mean.
KPI_TOTALS = ("care_individual", "care_family", "voc_job_placed")
KPI_MEANS = ("res_current",)


def flows(obs: DataFrame) -> DataFrame:
    """Flows only: events that add up over time (stocks are levels)."""
    return obs.where(F.col("kind") == "flow")


def stocks(obs: DataFrame) -> DataFrame:
    return obs.where(F.col("kind") == "stock")


def filter_years(obs: DataFrame, years: Sequence[int]) -> DataFrame:
    """Keep the selected years; an empty selection keeps everything."""
    years = list(years)
    return obs.where(F.col("year").isin(years)) if years else obs


def filter_indicators(obs: DataFrame, codes: Sequence[str]) -> DataFrame:
    return obs.where(F.col("indicator").isin(list(codes)))


def value_of(code: str) -> Column:
    """The value on rows of one indicator, NULL elsewhere (for conditional aggregates)."""
    return F.when(F.col("indicator") == code, F.col("value"))


def indicator_totals(obs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Total and filled count per indicator."""
    return obs.groupBy(*by, "indicator").agg(F.sum("value").alias("total"), F.count("value").alias("n_filled"))


def indicator_means(obs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return obs.groupBy(*by, "indicator").agg(F.avg("value").alias("mean"))


def kpi_scorecard(
    obs: DataFrame, by: Sequence[str] = (), totals: Sequence[str] = KPI_TOTALS, means: Sequence[str] = KPI_MEANS
) -> DataFrame:
    """One row per ``by`` group: a total column per total code, ``<code>_mean`` per mean code."""
    aggs = [F.sum(value_of(c)).alias(c) for c in totals]
    aggs += [F.avg(value_of(c)).alias(f"{c}_mean") for c in means]
    if not by:  # every group keeps its row; without groups other indicators needn't be read
        obs = filter_indicators(obs, [*totals, *means])
    return obs.groupBy(*by).agg(*aggs)


def volume_by_area(obs: DataFrame, by: Sequence[str] = ("year",)) -> DataFrame:
    """Flow volume per area (and ``by``)."""
    return flows(obs).groupBy("area", *by).agg(F.sum("value").alias("volume"))


def share_pct(part: Column, whole: Column) -> Column:
    """100 x part / whole; NULL when either is NULL or the whole is 0."""
    return F.try_divide(part * 100.0, F.when(whole != 0, whole))


def area_share(obs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Each area's flow volume and its share of the ``by`` group's total."""
    vol = volume_by_area(obs, by=by)
    whole = F.sum("volume").over(Window.partitionBy(*by)) if by else F.sum("volume").over(Window.partitionBy())
    return vol.select(*by, "area", "volume", share_pct(F.col("volume"), whole).alias("share_pct"))


def rank_rows(df: DataFrame, order: Sequence[Column], k: int, by: Sequence[str] = ()) -> DataFrame:
    """Keep the first ``k`` rows by ``order`` per ``by`` group, with a 1-based ``rank``."""
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def top_indicators(obs: DataFrame, k: int = 10) -> DataFrame:
    """Flows with the largest totals; NULL totals last, ties by code."""
    totals = flows(obs).groupBy("indicator", "name").agg(F.sum("value").alias("total"))
    ranked = rank_rows(totals, [F.col("total").desc_nulls_last(), F.col("indicator").asc()], k)
    return ranked.select("rank", "indicator", "name", "total")


def annual_totals(obs: DataFrame, codes: Sequence[str]) -> DataFrame:
    """Yearly totals per indicator name for a set of codes."""
    return filter_indicators(obs, codes).groupBy("year", "name").agg(F.sum("value").alias("total"))


def stock_pairs(obs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Mean of every catalog stock with a level (enrolled / waiting per education level).

    Driven by the catalog, so every pair has a row even without data.
    """
    levels = catalog.where(F.col("level").isNotNull()).select("level", "status", "indicator")
    means = obs.join(levels.select("indicator"), "indicator", "left_semi").groupBy("indicator").agg(
        F.avg("value").alias("mean")
    )
    return levels.join(means, "indicator", "left").select("level", "status", "indicator", "mean")


def region_rollup(obs: DataFrame, sites: DataFrame) -> DataFrame:
    """Flow volume per region, site and year, with region subtotals and yearly totals."""
    per_site = flows(obs).groupBy("year", "site_id").agg(F.sum("value").alias("value"))
    f = per_site.join(sites.select("site_id", "region"), "site_id", "left")
    g = f.rollup("year", "region", "site_id").agg(F.sum("value").alias("volume"), F.grouping_id().alias("_g"))
    level = F.when(F.col("_g") == 0, "site").when(F.col("_g") == 1, "region").when(F.col("_g") == 3, "all")
    return g.where(F.col("_g").isin(0, 1, 3)).select(level.alias("level"), "region", "site_id", "year", "volume")


def year_over_year(volume: DataFrame, keys: Sequence[str] = ("area",)) -> DataFrame:
    """Volume beside the same keys' volume one calendar year earlier."""
    w = Window.partitionBy(*keys).orderBy("year")
    prev = F.when(F.lag("year").over(w) == F.col("year") - 1, F.lag("volume").over(w))
    out = volume.withColumn("prev_volume", prev)
    change = F.try_divide((F.col("volume") - F.col("prev_volume")) * 100.0,
                          F.when(F.col("prev_volume") != 0, F.col("prev_volume")))
    return out.withColumn("change_pct", change).select(*keys, "year", "volume", "prev_volume", "change_pct")


def month_index(period: Column) -> Column:
    """Months since year 0, so that calendar-month windows are plain ranges."""
    return F.year(period) * 12 + F.month(period) - 1


def rolling_twelve_months(obs: DataFrame, keys: Sequence[str] = ("site_id", "indicator")) -> DataFrame:
    """Trailing twelve-calendar-month total per keys and month present.

    Rows are first reduced to one per key and year that holds its twelve sums: a trailing
    total takes months of two years at most, so twelve times fewer rows are moved and sorted.
    """
    month = F.coalesce(F.month("period"), F.lit(1))  # rows without a period make a total of their own
    yearly = obs.groupBy(*keys, F.year("period").alias("_year")).agg(
        F.array(*[F.sum(F.when(month == m, F.col("value"))) for m in range(1, 13)]).alias("_sums"),
        F.bit_or(F.call_function("shiftleft", F.lit(1), month)).alias("_present"),
    )
    before = Window.partitionBy(*keys).orderBy("_year").rangeBetween(-1, -1)
    earlier = F.coalesce(F.first("_sums").over(before), F.array_repeat(F.lit(None).cast("double"), 12))
    present = F.filter(F.sequence(F.lit(1), F.lit(12)), lambda m: F.getbit("_present", m) == 1)
    months = yearly.withColumn("_sums", F.concat(earlier, "_sums")).select("*", F.explode(present).alias("_month"))
    trailing = months.withColumn("_filled", F.array_compact(F.slice("_sums", F.col("_month") + 1, 12)))
    total = F.aggregate("_filled", F.lit(0.0), lambda a, b: a + b)
    return trailing.select(
        *keys, F.make_date("_year", "_month", F.lit(1)).alias("period"),
        F.when(F.size("_filled") > 0, total).alias("total_12m"), F.size("_filled").cast("long").alias("n_months"),
    )


def stock_levels(obs: DataFrame) -> DataFrame:
    """Monthly level of each stock per site: mean of repeated reports."""
    return stocks(obs).groupBy("site_id", "indicator", "period").agg(
        F.avg("value").alias("level"), F.count("*").alias("n_reports")
    )


def latest_stock(obs: DataFrame) -> DataFrame:
    """Last filled level of each stock (mean over reports of that period)."""
    per = stocks(obs).where(F.col("value").isNotNull()).groupBy("indicator", "period").agg(
        F.avg("value").alias("value")
    )
    return per.groupBy("indicator").agg(F.max(F.struct("period", "value")).alias("_l")).select(
        "indicator", F.col("_l.period").alias("period"), F.col("_l.value").alias("value")
    )
