"""Reading the input tables of a deployment folder.

A deployment folder holds one Parquet table per name: the decoded archive grid
(``sheet_rows``), uploaded workbook files (``workbooks``), the registration log
(``manifest``), ``sites``, and the fixed configuration (``aliases``,
``catalog``, ``layout_rules``, ``funnel_stages``, ``month_marks``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from monthgrid.config import tune_session

def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def as_instants(df: DataFrame) -> DataFrame:
    """Read time-zone-less timestamps as UTC instants (the tables record UTC times).

    Sessions run in UTC (``tune_session``), so the cast keeps the wall-clock value.
    """
    cols = [
        F.col(f.name).cast("timestamp").alias(f.name) if isinstance(f.dataType, TimestampNTZType) else F.col(f.name)
        for f in df.schema.fields
    ]
    return df.select(*cols)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Lazily scan one table; filters and projections push into the Parquet scan."""
    tune_session(spark)
    return as_instants(spark.read.parquet(table_path(tables_dir, name)))


class Tables:
    """Named access to a deployment folder's tables, loaded lazily."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir.rstrip("/")

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.dir, name)
