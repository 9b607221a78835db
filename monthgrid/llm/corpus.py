"""Shared steps: reading tables, storing an intermediate result, splitting batches."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from monthgrid.config import scratch_path, ship_package

#: Rows turned into Python strings at a time.
ROWS = 512
#: Bytes sent to a Python worker at a time.  Every worker and its executor hold a few such batches beside the heap.
BATCH_BYTES = "8m"


def _small_batches(spark: SparkSession) -> None:
    """Texts are long, so the usual 64 MB batches would take a good part of an executor's memory.

    A limit that the session has already stays.
    """
    limit = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(limit, None) is None:
        spark.conf.set(limit, BATCH_BYTES)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``."""
    ship_package(spark)
    _small_batches(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def settled(df: DataFrame, name: str) -> DataFrame:
    """``df``, written once to the shared work folder and read back.

    Later steps may then read it several times and see the same rows each
    time, also when executors are lost.  The files can be expired by age.
    """
    _small_batches(df.sparkSession)
    path = scratch_path(df.sparkSession, "llm", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_of(column: str = "text") -> Column:
    """The text column, with null as the empty text."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def slices(batches: Iterator[pa.RecordBatch], rows: int = ROWS) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
