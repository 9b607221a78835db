"""Seasonal models over the observation table: clusters, imputation, forecasts.

All three rest on one idea: a monthly series is a *level* times a *seasonal
index* (the month's mean relative to the level).  Levels and indices are
grouped aggregates, so every step is a Spark aggregation or join on keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthgrid.operators.metrics import flows
from monthgrid.operators.stats import finite

#: Indicators that make up a site's care volume.
CARE_CODES = ("care_individual", "care_family")
MONTH_COLS = [f"m{m:02d}" for m in range(1, 13)]


def fit_value():
    """The value where it is finite; typed infinities take no part in fitting."""
    return F.when(finite(F.col("value")), F.col("value"))


def seasonal_shape(obs: DataFrame, keys: Sequence[str], codes: Sequence[str] = CARE_CODES) -> DataFrame:
    """Per keys: the mean monthly volume of ``codes`` divided by its own average month.

    Volume per key, year and month is summed first, then averaged per calendar
    month; a month without data takes the average (index 1).  Returns ``keys``,
    ``level`` (the average month) and ``m01``..``m12``.
    """
    keys = list(keys)
    vol = (
        obs.where(F.col("indicator").isin(list(codes)) & finite(F.col("value")))
        .groupBy(*keys, "year", "month").agg(F.sum("value").alias("v"))
    )
    per_month = vol.groupBy(*keys).pivot("month", list(range(1, 13))).avg("v")
    per_month = per_month.select(*keys, *[F.col(str(m)).alias(c) for m, c in zip(range(1, 13), MONTH_COLS)])
    level = sum((F.coalesce(F.col(c), F.lit(0.0)) for c in MONTH_COLS), F.lit(0.0)) / F.greatest(
        sum((F.col(c).isNotNull().cast("int") for c in MONTH_COLS), F.lit(0)), F.lit(1)
    )
    out = per_month.withColumn("level", level)
    return out.select(
        *keys, "level",
        *[F.coalesce(F.try_divide(F.col(c), F.when(F.col("level") != 0, F.col("level"))), F.lit(1.0)).alias(c)
          for c in MONTH_COLS],
    )


def cluster_profiles(shapes: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """K-means over the twelve-month shapes; adds ``cluster`` and the cluster's centre."""
    profile = F.array(*MONTH_COLS).alias("profile")
    if shapes.select(profile).distinct().limit(2).count() < 2:  # k-means needs two different shapes
        own = [c for c in shapes.columns if c not in MONTH_COLS]
        return shapes.select(*own, F.lit(0).alias("cluster"), profile, profile.alias("centre"))
    vec = VectorAssembler(inputCols=MONTH_COLS, outputCol="features").transform(shapes)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster", maxIter=20).fit(vec)
    out = model.transform(vec).drop("features")
    centres = out.sparkSession.createDataFrame(
        [(i, [float(x) for x in c]) for i, c in enumerate(model.clusterCenters())], "cluster int, centre array<double>"
    )
    return out.join(F.broadcast(centres), "cluster").select(
        *[c for c in shapes.columns if c not in MONTH_COLS], "cluster",
        profile, "centre",
    )


def impute_months(obs: DataFrame, sites: DataFrame) -> DataFrame:
    """Estimates for missing monthly values, flagged as such.

    estimate = level x index, where level is the mean of the same site,
    indicator and year (else of the same site and indicator over all years),
    and index is the month's mean ratio to the level over the sites of the same
    region (else over all sites) for that indicator.  Filled values are kept.

    Each site, indicator and year gets its twelve estimates from sums; only observations
    without a value are joined to them, once.
    """
    # A NULL region is its own group; a sentinel key makes that a plain equi-join.
    region_key = F.coalesce(F.max("region"), F.lit("\u0000"))
    regions = sites.groupBy("site_id").agg(region_key.alias("_rk"))

    def sums(value: Column) -> list[Column]:
        return [F.sum(value).alias("_sum"), F.count(value).alias("_n")]

    months = [F.struct(F.lit(m).alias("month"), *sums(F.when(F.col("month") == m, fit_value()))) for m in range(1, 13)]
    yearly = obs.groupBy("site_id", "indicator", "year").agg(*sums(fit_value()), F.array(*months).alias("_months"))
    yearly = yearly.join(regions, "site_id", "left").fillna("\u0000", "_rk")
    own = F.when(F.col("year").isNotNull(), F.try_divide("_sum", "_n"))
    every_year = Window.partitionBy("site_id", "indicator")
    level = F.coalesce(own, F.try_divide(F.sum("_sum").over(every_year), F.sum("_n").over(every_year)))

    months = yearly.where("site_id is not null").select("_rk", "indicator", own.alias("_own"), F.inline("_months")).where("_n > 0 and _own <> 0")
    ratios = months.groupBy("_rk", "indicator", "month").agg(F.sum(F.col("_sum") / F.col("_own")).alias("_sum"), F.sum("_n").alias("_n"))

    def index(name: str, *by: str) -> DataFrame:
        """The index of each month, as a map."""
        means = ratios.groupBy(*by, "month").agg(F.try_divide(F.sum("_sum"), F.sum("_n")).alias("_idx"))
        return means.groupBy(*by).agg(F.map_from_entries(F.collect_list(F.struct("month", "_idx"))).alias(name))

    levels = yearly.select("site_id", "indicator", "year", "_rk", level.alias("_level"))
    levels = levels.join(index("_of_region", "_rk", "indicator"), ["_rk", "indicator"], "left").join(index("_of_all", "indicator"), "indicator", "left")
    estimates = F.array(*[F.col("_level") * F.coalesce(F.col("_of_region")[m], F.col("_of_all")[m], F.lit(1.0)) for m in range(1, 13)])
    levels = levels.select(F.col("site_id").alias("_site"), F.col("indicator").alias("_code"), F.col("year").alias("_year"), estimates.alias("_estimates"))
    same = (F.col("site_id") == F.col("_site")) & (F.col("indicator") == F.col("_code")) & F.col("year").eqNullSafe(F.col("_year"))
    missing = obs.where("value is null").join(levels, same, "left").select(
        *obs.columns, F.get("_estimates", F.col("month") - 1).alias("estimate")
    )
    filled = obs.where("value is not null").withColumn("estimate", F.lit(None).cast("double"))
    estimate = F.col("estimate")
    return filled.unionByName(missing).select(
        "site_id", "source", "year", "month", "period", "indicator", "kind", "value",
        estimate.alias("estimate"), (F.col("value").isNull() & estimate.isNotNull()).alias("is_estimate"),
        F.coalesce(F.col("value"), estimate).alias("filled_value"),
    )


def forecast_next_year(obs: DataFrame, keys: Sequence[str] = ("area",)) -> DataFrame:
    """Monthly flow volume for the year after the last observed one, per keys.

    The yearly total follows a least-squares line over the observed years (the
    last total when there is a single year); it is spread over the months by
    each month's mean share of its year's total.
    """
    keys = list(keys)
    monthly = flows(obs).groupBy(*keys, "year", "month").agg(F.sum(fit_value()).alias("v"))
    yearly = monthly.groupBy(*keys, "year").agg(F.sum("v").alias("total"))
    shares = (
        monthly.join(yearly, keys + ["year"])
        .where(F.col("total") != 0)
        .withColumn("_share", F.col("v") / F.col("total"))
        .groupBy(*keys, "month").agg(F.avg("_share").alias("_share"))
    )
    fit = yearly.where(F.col("total").isNotNull()).groupBy(*keys).agg(
        F.max("year").alias("_last"), F.count("*").alias("n_years"),
        F.regr_slope("total", "year").alias("_slope"), F.regr_intercept("total", "year").alias("_icpt"),
        F.max_by("total", "year").alias("_last_total"),
    )
    nxt = F.col("_last") + 1
    total = F.when(F.col("n_years") >= 2, F.col("_icpt") + F.col("_slope") * nxt).otherwise(F.col("_last_total"))
    fit = fit.withColumn("year", nxt.cast("int")).withColumn(
        "forecast_total", F.when(total.isNotNull(), F.greatest(total, F.lit(0.0)))
    )
    spine = fit.select(*keys, "year", "n_years", "forecast_total",
                       F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"))
    out = spine.join(shares, keys + ["month"], "left")
    return out.select(
        *keys, "year", "month", (F.col("forecast_total") * F.coalesce(F.col("_share"), F.lit(0.0))).alias("forecast"),
        "forecast_total", "n_years",
    )
