"""Comparing a Spark result with an expected pandas frame, order-insensitively."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = (
    "sheet_rows", "manifest", "aliases", "catalog", "layout_rules", "sites", "funnel_stages", "month_marks",
    "workbooks",
)


class Rows:
    """Column names and rows as Python values (NULL and NaN stay distinct)."""

    def __init__(self, columns, rows):
        self.columns = list(columns)
        self.rows = [tuple(_norm(v) for v in r) for r in rows]


def duck_query(tables_dir: str, sql: str) -> Rows:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    return Rows([d[0] for d in cur.description], cur.fetchall())


def spark_rows(df) -> Rows:
    return Rows(df.columns, [tuple(r) for r in df.collect()])


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float | np.floating):
        if math.isnan(v):
            return "nan"
        return float(v)
    if isinstance(v, np.integer):
        return int(v)
    if isinstance(v, np.bool_):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, list | tuple | np.ndarray):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if isinstance(v, float) and math.isfinite(v):
            v = float(f"{v:.6g}")
        out.append((v is None, str(type(v)), str(v)))
    return out


def assert_sorted_by(actual: Rows, keys: list[str]):
    """Rows come in ascending order of ``keys`` (ties in any order)."""
    idx = [actual.columns.index(k) for k in keys]
    rows = [tuple(r[i] for i in idx) for r in actual.rows]
    assert rows == sorted(rows), f"not ordered by {keys}"


def assert_same_rows(actual: Rows, expected: Rows, rel: float = 1e-9):
    assert actual.columns == expected.columns, (actual.columns, expected.columns)
    a, e = list(actual.rows), list(expected.rows)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    a, e = sorted(a, key=_sort_key), sorted(e, key=_sort_key)
    for ra, re_ in zip(a, e):
        for x, y in zip(ra, re_):
            if isinstance(x, float) and isinstance(y, float):
                assert x == y or math.isclose(x, y, rel_tol=rel, abs_tol=1e-9), (ra, re_)
            elif isinstance(x, dt.date) and isinstance(y, dt.date):
                assert str(x)[:10] == str(y)[:10] or x == y, (ra, re_)
            else:
                assert x == y, (ra, re_)
