"""Workbook files in a folder, listed and read on the executors.

Spark's own file sources leave out files of zero bytes.  An audit must see those
too, so the folder is listed level by level: each task lists some of the
subfolders that the level before found.  A folder is a local or mounted path, or
a URI that Arrow can open (``s3://``, ``gs://``, ``hdfs://``, ``abfs://``).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthgrid.config import scratch_path, ship_package
from monthgrid.sources import xlsx

ENTRY_SCHEMA = "path string, n_bytes long, is_folder boolean"


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds ``folder``, and its path there."""
    if "://" in folder:
        return fs.FileSystem.from_uri(folder)
    return fs.LocalFileSystem(), folder.removeprefix("file:")


def _entries(folder: str, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """What lies directly in each of the subfolders ``path`` of ``folder``."""
    system, root = _open(folder)
    root = root.rstrip("/")
    for batch in batches:
        for path in batch["path"]:
            found = system.get_file_info(fs.FileSelector(f"{root}/{path}".rstrip("/")))
            rows = [(f"{path}/{f.base_name}".lstrip("/"), f.size, f.type == fs.FileType.Directory) for f in found]
            yield pd.DataFrame(rows, columns=["path", "n_bytes", "is_folder"]).astype({"n_bytes": "Int64"})


def list_files(spark: SparkSession, folder: str, suffix: str = ".xlsx") -> DataFrame:
    """Every file under ``folder`` whose name ends in ``suffix``, of any size: ``path`` (relative) and ``n_bytes``."""
    ship_package(spark)
    level, files = spark.createDataFrame([("",)], "path string"), []
    while True:
        target = scratch_path(spark, "listings")
        level.repartition("path").mapInPandas(partial(_entries, folder), ENTRY_SCHEMA).write.parquet(target)
        entries = spark.read.schema(ENTRY_SCHEMA).parquet(target)
        files.append(entries.where(~F.col("is_folder") & F.lower("path").endswith(suffix)).select("path", "n_bytes"))
        level = entries.where("is_folder").select("path")
        if level.isEmpty():
            return reduce(DataFrame.unionByName, files)


def _contents(folder: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The files one by one, so that a task never holds more than one."""
    system, root = _open(folder)
    for batch in batches:
        for n, path in enumerate(batch.column("path").to_pylist()):
            with system.open_input_stream(f"{root.rstrip('/')}/{path}") as file:
                columns = [batch.column("source").slice(n, 1), pa.nulls(1, pa.timestamp("us", "UTC")), pa.array([file.read()], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["source", "landed_at", "content"])


def _decoded(folder: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return xlsx.decode_batches(_contents(folder, batches))


def decode_files(files: DataFrame, folder: str) -> DataFrame:
    """Grid rows and a status row for each of the ``files`` (``path``, ``source``), as ``xlsx.decode_workbooks`` gives them."""
    tasks = xlsx.decoding_tasks(files.sparkSession, files.count())
    return files.select("path", "source").repartition(tasks, "path").mapInArrow(partial(_decoded, folder), xlsx.DECODED_SCHEMA)
