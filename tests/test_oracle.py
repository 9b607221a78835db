"""Every job against its DuckDB statement of the same result."""

from __future__ import annotations

import pytest

from monthgrid.plans import archive, dashboard, uploads
from tests.frames import assert_same_rows, assert_sorted_by, duck_query, spark_rows

ORDERED = {
    "indicator_time_series": ["period", "site_id", "source"],
    "available_years": ["year"],
    "discover_sources": ["source"],
}


def registry() -> list[tuple[str, object, str]]:
    out = []
    for module in (archive, dashboard, uploads):
        for name in dir(module):
            if name.endswith("_SQL") and not name.startswith("_"):
                fn = getattr(module, name[:-4].lower(), None)
                if callable(fn):
                    out.append((name[:-4].lower(), fn, getattr(module, name)))
    return sorted(out, key=lambda t: t[0])


CASES = registry()


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, request, dataset, name, job, sql):
    tables_dir = request.getfixturevalue(dataset)
    actual = spark_rows(job(spark, tables_dir))
    expected = duck_query(tables_dir, sql)
    assert_same_rows(actual, expected)
    if name in ORDERED:
        assert_sorted_by(actual, ORDERED[name])


def test_registry_covers_jobs():
    assert len(CASES) >= 45
