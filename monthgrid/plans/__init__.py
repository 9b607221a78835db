"""End-to-end jobs.  Each takes ``(spark, tables_dir)`` and returns a DataFrame.

* ``archive``    consolidation of the archive sheets, its errors, audits and versions
* ``dashboard``  the dashboard's questions per institution, site, region and year
* ``uploads``    decoding, validating and folding in uploaded workbooks
* ``streams``    the same as restartable Structured Streaming jobs
* ``exports``    CSV exports and the batch command-line run
* ``profiling``  bounded-memory sketches over the archive
* ``models``     site clusters, imputed months and next-year forecasts

DuckDB statements that cross-check the jobs live beside them (``*_SQL``
constants, and the ``sql/`` folder for the shared observation table).
"""

from pathlib import Path

_SQL_DIR = Path(__file__).parent / "sql"


def sql_text(name: str) -> str:
    """A DuckDB query shipped beside the jobs, used to cross-check them."""
    return (_SQL_DIR / f"{name}.sql").read_text()


def over_observations(select_sql: str) -> str:
    """Wrap a query over ``obs`` (and ``classified``) with the DuckDB definitions of both."""
    head = f"WITH classified AS ({sql_text('classified_rows')}\n),\nobs AS ({sql_text('observations')}\n)"
    body = select_sql.lstrip()
    if body[:4].upper() == "WITH":
        return f"{head},\n{body[4:]}"
    return f"{head}\n{body}"
