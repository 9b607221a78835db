"""Whether each house's counts agree from month to month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthgrid.operators.metrics import month_index
from monthgrid.operators.stats import finite


def resident_balance(obs: DataFrame, house_files: DataFrame, houses: DataFrame) -> DataFrame:
    """Residents of each house and month beside those of the month before plus admissions minus departures.

    A file reports for the house that ``house_files`` names; others are left out.
    Repeated reports of a month are averaged, infinite values don't count, and what
    lacks a part is NULL.  ``gap`` is how many residents there are too many.
    """
    reported = obs.join(house_files.select("source", "house_id"), "source")

    def figure(code: str) -> Column:
        return F.avg(F.when((F.col("indicator") == code) & finite(F.col("value")), F.col("value")))

    monthly = reported.groupBy("house_id", "period").agg(
        figure("res_current").alias("residents"), figure("house_admissions").alias("admissions"),
        (figure("house_exits") + figure("house_runaways")).alias("departures"),
    )
    before = Window.partitionBy("house_id").orderBy(month_index(F.col("period"))).rangeBetween(-1, -1)
    expected = F.first("residents").over(before) + F.col("admissions") - F.col("departures")
    balanced = monthly.withColumn("expected", expected)
    return balanced.join(houses.select("house_id", "site_id", "house_name"), "house_id", "left").select(
        "house_id", "site_id", "house_name", "period", "residents", "admissions", "departures", "expected",
        F.round(F.col("residents") - F.col("expected"), 6).alias("gap"),
    )


def files_without_house(obs: DataFrame, house_files: DataFrame) -> DataFrame:
    """Loaded files that belong to no house."""
    return obs.select("site_id", "source", "year").distinct().join(house_files.select("source"), "source", "left_anti")
