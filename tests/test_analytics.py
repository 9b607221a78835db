"""Analytic operators on small made-up observation tables with hand-computed answers."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from monthgrid.functions import format_count, format_decimal
from monthgrid.operators import metrics as M

SCHEMA = ("site_id long, source string, year int, month int, period date, indicator string, value double, "
          "name string, area string, kind string")


def obs(spark, rows):
    """Rows of (indicator, year, month, value[, kind]); other columns are filled in."""
    data = []
    for r in rows:
        ind, y, m, v = r[:4]
        kind = r[4] if len(r) > 4 else "flow"
        data.append((1, "f.xlsx", y, m, dt.date(y, m, 1), ind, v, ind.upper(), "A", kind))
    return spark.createDataFrame(data, SCHEMA)


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_totals_and_means_skip_missing(spark):
    o = obs(spark, [("a", 2024, 1, 1.0), ("a", 2024, 2, None), ("a", 2024, 3, 3.0),
                    ("b", 2024, 1, None), ("b", 2024, 2, None)])
    t = {r["indicator"]: (r["total"], r["n_filled"]) for r in M.indicator_totals(o).collect()}
    m = {r["indicator"]: r["mean"] for r in M.indicator_means(o).collect()}
    assert t == {"a": (4.0, 2), "b": (None, 0)}
    assert m == {"a": 2.0, "b": None}


def test_latest_stock_skips_missing_levels(spark):
    o = obs(spark, [("s", 2024, 1, 5.0, "stock"), ("s", 2024, 2, None, "stock")])
    r = one(M.latest_stock(o))
    assert (r["period"], r["value"]) == (dt.date(2024, 1, 1), 5.0)


def test_display_formats(spark):
    df = spark.createDataFrame([(3106.9,), (None,), (2.25,), (-1234567.8,), (float("inf"),)], "v double")
    got = [(r[0], r[1]) for r in df.select(format_count("v"), format_decimal("v", 1)).collect()]
    assert got == [("3.106", "3106.9"), ("—", "—"), ("2", "2.2"), ("-1.234.567", "-1234567.8"), ("∞", "∞")]


def test_rolling_window_ignores_missing_months(spark):
    rows = [("a", 2023, 1, 1.0), ("a", 2023, 12, 2.0), ("a", 2024, 12, 4.0), ("a", 2024, 6, None)]
    got = {(r["period"].year, r["period"].month): (r["total_12m"], r["n_months"])
           for r in M.rolling_twelve_months(obs(spark, rows)).collect()}
    assert got == {(2023, 1): (1.0, 1), (2023, 12): (3.0, 2), (2024, 6): (2.0, 1), (2024, 12): (4.0, 1)}


def test_year_over_year_needs_the_previous_year(spark):
    vol = spark.createDataFrame([("A", 2021, 10.0), ("A", 2022, 15.0), ("A", 2024, 5.0), ("B", 2022, 0.0),
                                 ("B", 2023, 3.0)], "area string, year int, volume double")
    got = {(r["area"], r["year"]): r["change_pct"] for r in M.year_over_year(vol).collect()}
    assert got == {("A", 2021): None, ("A", 2022): 50.0, ("A", 2024): None, ("B", 2022): None, ("B", 2023): None}


def test_version_changes_compare_consecutive_versions_only(spark):
    from monthgrid.operators import quality as Q

    cells = spark.createDataFrame(
        [
            (1, "s1/2024/rmi_2024_v1.xlsx", "a", 1, 5.0),
            (1, "s1/2024/rmi_2024_v2.xlsx", "a", 1, 6.0),
            (1, "s1/2024/rmi_2024_v2.xlsx", "a", 2, 7.0),
            (1, "s1/2024/RMI 2024 versão final.xlsx", "a", 1, 6.0),
            (1, "s1/2024/RMI 2024 versão final.xlsx", "a", 2, None),
            (1, "s1/2024/rmi_2024_v10.xlsx", "a", 1, 6.0),
            (1, "s1/2024/rmi_2024_completo.xlsx", "a", 1, 99.0),
            # A second house's file in the same folder is another document.
            (1, "s1/2024/casa_001_rmi_2024_v1.xlsx", "a", 1, 50.0),
            (1, "s1/2024/casa_001_rmi_2024_v2.xlsx", "a", 1, 50.0),
        ],
        "site_id long, source string, indicator string, month int, value double",
    )
    got = sorted(
        (r["previous_source"].rsplit("/", 1)[1], r["source"].rsplit("/", 1)[1], r["month"], r["change"])
        for r in Q.version_changes(cells).collect()
    )
    assert got == [
        ("rmi_2024_v1.xlsx", "rmi_2024_v2.xlsx", 1, "changed"),
        ("rmi_2024_v1.xlsx", "rmi_2024_v2.xlsx", 2, "added"),
        ("rmi_2024_v10.xlsx", "RMI 2024 versão final.xlsx", 2, "added"),
        ("rmi_2024_v2.xlsx", "rmi_2024_v10.xlsx", 2, "removed"),
    ]


def test_reporting_gaps_are_runs_of_missing_months(spark):
    from monthgrid.operators import quality as Q

    o = obs(spark, [("a", 2023, 11, 1.0), ("a", 2024, 1, None), ("b", 2024, 2, 2.0), ("a", 2024, 4, 3.0),
                    ("a", 2024, 6, 4.0)])
    got = sorted((r["period"].year, r["period"].month, r["gap_start"].month, r["gap_months"])
                 for r in Q.reporting_gaps(o).collect())
    assert got == [(2023, 12, 12, 2), (2024, 1, 12, 2), (2024, 3, 3, 1), (2024, 5, 5, 1)]


def test_entry_errors(spark):
    from monthgrid.operators import quality as Q

    blank = [None] * 12
    rows = [
        (1, "f", 2024, 0, "a", ["1,5", " nan ", "-inf", "-2", "2.5", "3.0", "-0", "", "12d"]),
        (1, "f", 2024, 1, "a", ["1", "2", *blank[2:], "4"]),
        (1, "f", 2024, 2, "a", ["1", "2", *blank[2:], "3.0005", "x"]),
        (1, "f", 2024, 3, "a", [*blank, "4"]),
        (1, "f", 2024, 4, "a", ["inf", *blank[1:], "4"]),
    ]
    cells = spark.createDataFrame(rows, "site_id long, source string, year int, row_idx int, indicator string, cells array<string>")
    assert {(r.row_idx, r.month, r.problem, r.raw) for r in Q.entry_errors(cells).collect()} == {
        (0, 1, "text", "1,5"), (0, 3, "infinite", "-inf"), (0, 4, "negative", "-2"), (0, 5, "fraction", "2.5"), (0, 9, "text", "12d"),
        (1, None, "total", "4"), (4, 1, "infinite", "inf"),
    }
