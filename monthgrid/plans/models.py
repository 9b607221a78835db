"""Seasonal models: site clusters, imputed months and next-year forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from monthgrid.operators import models as MO
from monthgrid.plans.archive import observation_table
from monthgrid.sources.tables import Tables


def site_profile_clusters(spark: SparkSession, tables_dir: str, k: int = 4) -> DataFrame:
    """Sites grouped by the shape of their care volume over the calendar year.

    Each site's profile is its mean monthly care volume (individual plus
    family care) divided by its average month, so sites cluster by seasonal
    shape rather than by size.
    """
    obs = observation_table(spark, tables_dir)
    shapes = MO.seasonal_shape(obs, ["site_id"])
    sites = Tables(spark, tables_dir).sites.select("site_id", "site_name", "region")
    clustered = MO.cluster_profiles(shapes, k=k)
    return clustered.join(sites, "site_id", "left").select(
        "site_id", "site_name", "region", "cluster", "level", "profile", "centre"
    )


def impute_missing_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every observation with an estimate where its value is missing, flagged as an estimate."""
    return MO.impute_months(observation_table(spark, tables_dir), Tables(spark, tables_dir).sites)


def forecast_next_year_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each area's monthly flow volume forecast for the year after the last observed one."""
    return MO.forecast_next_year(observation_table(spark, tables_dir))
