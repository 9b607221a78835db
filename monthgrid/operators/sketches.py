"""Bounded-memory profiling: distinct counts, frequent items, nearest labels."""

from __future__ import annotations

import math
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthgrid.config import ship_package

#: HyperLogLog++ relative standard deviation for label counts.
DISTINCT_RSD = 0.01
#: Groups whose estimate is below this are counted exactly instead.
EXACT_BELOW = 200


def distinct_labels_by_site(sheet_rows: DataFrame) -> DataFrame:
    """Rows and (approximately) distinct non-NULL raw labels per site.

    Every site gets a HyperLogLog++ estimate (about 1% standard error, so within
    5% with overwhelming probability); sites whose estimate is small are then
    counted exactly, over their own rows only, so small counts are exact.
    """
    est = sheet_rows.groupBy("site_id").agg(
        F.count("*").alias("n_rows"), F.approx_count_distinct("label", DISTINCT_RSD).alias("_est")
    )
    small = est.where(F.col("_est") < EXACT_BELOW).select("site_id")
    exact = (
        sheet_rows.where(F.col("label").isNotNull())
        .join(small, "site_id", "left_semi")
        .select("site_id", "label").distinct()
        .groupBy("site_id").agg(F.count("*").alias("_exact"))
    )
    return est.join(exact, "site_id", "left").select(
        "site_id", "n_rows",
        F.when(F.col("_est") < EXACT_BELOW, F.coalesce(F.col("_exact"), F.lit(0))).otherwise(F.col("_est"))
        .cast("long").alias("n_labels"),
    )


def frequent_items(df: DataFrame, col: str, support: float = 0.01) -> DataFrame:
    """Items of ``col`` seen more than ``support`` of the time, with bounded memory.

    One frequent-items sketch counts them.  It tracks so many items that its counts
    are at most a quarter of ``support`` off, so every item above ``support`` is
    reported, and none below half of it.  Returns ``item`` and ``est_count``; NULL
    isn't an item.
    """
    tracked = math.ceil(16 / support)
    top = df.agg(
        F.count(col).alias("n"), F.expr(f"approx_top_k(`{col}`, {math.ceil(2 / support)}, {tracked})").alias("top")
    )
    found = top.select("n", F.inline("top"))
    return found.where(F.col("count") >= F.col("n") * (0.75 * support)).select("item", F.col("count").alias("est_count"))


def nfc_lower_series(s: pd.Series) -> pd.Series:
    """Unicode NFC form, lower-cased (NULL stays NULL)."""
    return s.map(lambda v: None if v is None else unicodedata.normalize("NFC", v).lower())


def nfc_lower(col: Column) -> Column:
    """Column version of ``nfc_lower_series``, evaluated in Arrow batches."""
    return F.pandas_udf(nfc_lower_series, "string")(col)


def nearest_alias(labels: DataFrame, aliases: DataFrame, label_col: str = "resolved_label") -> DataFrame:
    """For each label, the alias label at the smallest Levenshtein distance (ties: smaller label).

    Both sides are compared lower-cased in NFC form.  The alias list is small
    configuration, so it is carried as a literal array and scanned inside one
    expression per label, with no join.
    """
    rows = aliases.select("label", "indicator").collect()
    ship_package(labels.sparkSession)
    cands = sorted((r["label"], r["indicator"]) for r in rows)
    arr = F.array(*[
        F.struct(F.lit(unicodedata.normalize("NFC", lab).lower()).alias("norm"), F.lit(lab).alias("label"),
                 F.lit(ind).alias("indicator"))
        for lab, ind in cands
    ])
    norm = nfc_lower(F.col(label_col))

    def pick(best: Column, c: Column) -> Column:
        d = F.levenshtein(F.col("_norm"), c["norm"])
        better = best.isNull() | (d < best["distance"]) | ((d == best["distance"]) & (c["label"] < best["label"]))
        return F.when(better, F.struct(d.alias("distance"), c["label"].alias("label"),
                                        c["indicator"].alias("indicator"))).otherwise(best)

    empty = F.lit(None).cast("struct<distance:int,label:string,indicator:string>")
    out = labels.withColumn("_norm", norm).withColumn("_best", F.aggregate(arr, empty, pick))
    return out.withColumn("suggestion", F.col("_best.label")).withColumn(
        "indicator", F.col("_best.indicator")
    ).withColumn("distance", F.col("_best.distance")).drop("_norm", "_best")
