"""Sketch-based profiling against brute-force answers."""

from __future__ import annotations

import math
import unicodedata
from collections import Counter

from pyspark.sql import functions as F

from monthgrid.operators import sketches as SK
from monthgrid.plans import archive, dashboard, profiling


def levenshtein(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_distinct_labels_exact_when_small(spark, sf001):
    got = {r["site_id"]: (r["n_rows"], r["n_labels"]) for r in profiling.approx_distinct_labels_by_site(spark, sf001).collect()}
    rows = spark.read.parquet(f"{sf001}/sheet_rows.parquet").select("site_id", "label").collect()
    want: dict = {}
    for r in rows:
        n, labels = want.setdefault(r["site_id"], [0, set()])
        want[r["site_id"]][0] += 1
        if r["label"] is not None:
            labels.add(r["label"])
    assert got == {k: (v[0], len(v[1])) for k, v in want.items()}


def test_distinct_labels_estimate_on_a_large_site(spark):
    # One site with 20,000 distinct labels and a third of all rows, plus small sites.
    big = spark.range(60_000).select(F.lit(7).cast("long").alias("site_id"), (F.col("id") % 20_000).cast("string").alias("label"))
    small = spark.range(120_000).select((F.col("id") % 40 + 100).alias("site_id"), (F.col("id") % 13).cast("string").alias("label"))
    got = {r["site_id"]: r["n_labels"] for r in SK.distinct_labels_by_site(big.unionByName(small)).collect()}
    assert abs(got[7] - 20_000) / 20_000 < 0.05
    assert all(got[s] == 13 for s in range(100, 140))


def _check_frequent(got: dict, exact: Counter):
    total = sum(exact.values())
    for label, n in exact.items():
        if n > 0.01 * total:
            assert label in got, label
    for label, est in got.items():
        assert exact[label] >= 0.005 * total
        assert exact[label] - 0.005 * total <= est <= exact[label]


def test_frequent_unknown_labels(spark, sf001):
    got = {r["resolved_label"]: r["est_rows"] for r in profiling.approx_frequent_unknown_labels(spark, sf001).collect()}
    rows = archive.classified_rows(spark, sf001).where(F.col("outcome") == "unknown").select("resolved_label").collect()
    _check_frequent(got, Counter(r[0] for r in rows))


def test_frequent_items_with_a_hot_item_and_long_tail(spark):
    n = 90_000
    df = spark.range(n).repartition(7).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot"))
        .when(F.col("id") % 3 == 1, (F.col("id") % 50).cast("string"))
        .otherwise(F.concat(F.lit("tail"), F.col("id").cast("string"))).alias("x")
    )
    got = {r["item"]: r["est_count"] for r in SK.frequent_items(df, "x").collect()}
    exact = Counter(r[0] for r in df.collect())
    _check_frequent(got, exact)
    assert "hot" in got


def test_alias_suggestions_brute_force(spark, sf001):
    got = {r["resolved_label"]: (r["suggestion"], r["distance"]) for r in profiling.alias_suggestions(spark, sf001).collect()}
    aliases = [(r["label"], r["indicator"]) for r in spark.read.parquet(f"{sf001}/aliases.parquet").collect()]
    assert got
    for label, (suggestion, distance) in got.items():
        norm = unicodedata.normalize("NFC", label).lower()
        best = min(aliases, key=lambda a: (levenshtein(norm, unicodedata.normalize("NFC", a[0]).lower()), a[0]))
        assert (suggestion, distance) == (best[0], levenshtein(norm, unicodedata.normalize("NFC", best[0]).lower()))


def test_value_quantiles_rank_error(spark, sf001):
    got = {r["indicator"]: r for r in dashboard.approx_value_quantiles(spark, sf001).collect()}
    obs = archive.observation_table(spark, sf001).where(F.col("value").isNotNull()).select("indicator", "value").collect()
    by: dict = {}
    for r in obs:
        by.setdefault(r["indicator"], []).append(r["value"])
    assert set(got) == set(by)
    for ind, values in by.items():
        values.sort()
        n = len(values)
        assert got[ind]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            v = got[ind][col]
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (ind, col)
