"""Stored derived tables in the shared work folder.

A derived table (the consolidated observations, say) is written once per
version of its inputs and read back by every job that needs it, the way a
data team keeps a curated table next to the raw ones.  The version is a digest
of the input tables' paths, sizes and modification times, so new or replaced
input tables produce a new table instead of a stale read.  A table becomes
visible only when its ready marker is written, after the data commit.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from monthgrid.config import work_dir


@functools.cache
def code_fingerprint() -> str:
    """Digest of this package's source, so stored results follow code changes."""
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    h = hashlib.sha1()
    for folder, _, files in sorted(os.walk(root)):
        for name in sorted(files):
            if name.endswith((".py", ".sql")):
                with open(os.path.join(folder, name), "rb") as f:
                    h.update(name.encode())
                    h.update(f.read())
    return h.hexdigest()


def input_digest(spark: SparkSession, paths: Sequence[str]) -> str:
    """Digest of the code and of the state of the tables at ``paths``.

    A table that is one file, or that a Spark job wrote, tells its state by itself
    (see ``_stamp``), so no job runs over it.  The files of others are listed.
    """
    h = hashlib.sha1(code_fingerprint().encode())
    for path in paths:
        h.update(f"{path}|{_stamp(spark, path) or _listing_digest(spark, path)}|".encode())
    return h.hexdigest()


#: File systems that keep the time of a folder's last change; object stores don't.
FOLDER_TIMES = ("file", "hdfs", "viewfs")


def _stamp(spark: SparkSession, path: str) -> str | None:
    """Size and time of a single file; for a folder, its time and that of the marker every Spark job leaves when it commits.

    None for a folder without such times, or where the session can't ask the file system.
    """
    try:
        jvm, conf = spark._jvm, spark._jsparkSession.sessionState().newHadoopConf()
    except AttributeError:  # Spark Connect
        return None
    where = jvm.org.apache.hadoop.fs.Path(path)
    files = where.getFileSystem(conf)
    if not files.exists(where):
        return None
    table = files.getFileStatus(where)
    if table.isFile():
        return f"{table.getLen()}|{table.getModificationTime()}"
    marker = jvm.org.apache.hadoop.fs.Path(where, "_SUCCESS")
    if files.getUri().getScheme() not in FOLDER_TIMES or not files.exists(marker):
        return None
    return f"{table.getModificationTime()}|{files.getFileStatus(marker).getModificationTime()}"


def _listing_digest(spark: SparkSession, path: str) -> str:
    """Digest of name, size and time of every file under ``path``.

    Only file metadata is read (the binary file source prunes the content),
    and it is reduced on the executors to an order-independent fingerprint
    (count, XOR and sum of per-file hashes), so a table of millions of files
    never passes through the driver as a list.
    """
    return hashlib.sha1(content_digest(_files(spark, path)).encode()).hexdigest()


def content_digest(df: DataFrame) -> str:
    """Digest of the rows of a small table, whatever files hold them."""
    rows = df.select(F.xxhash64(*df.columns).alias("h")).agg(F.count("*"), F.bit_xor("h"), F.sum(F.col("h").cast("decimal(38,0)")))
    return "|".join(map(str, rows.first()))


def read_if_there(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """The Parquet files under ``path``, or None when there is no such folder; anything else that fails is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def read_note(spark: SparkSession, path: str) -> str | None:
    """A line of text that ``write_note`` left at ``path``, if any."""
    try:
        rows = spark.read.text(path).collect()
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    return rows[0][0] if rows else None


def write_note(spark: SparkSession, path: str, note: str) -> None:
    spark.createDataFrame([(note,)], "value string").coalesce(1).write.mode("overwrite").text(path)


def _ready_path(root: str) -> str:
    return root + ".ready"


#: Published folder and schema per root.  A root already encodes the code and input
#: digests, and a published folder is never rewritten, so this cannot go stale.
_PUBLISHED: dict[str, str] = {}


def read_stored(spark: SparkSession, root: str) -> DataFrame | None:
    """The published table under ``root``, or None when none is ready."""
    if root not in _PUBLISHED:
        note = read_note(spark, _ready_path(root))
        if note is None:
            return None
        _PUBLISHED[root] = note
    return _read(spark, _PUBLISHED[root])


def _read(spark: SparkSession, published: str) -> DataFrame:
    """Read a published table by its own schema: one without rows may have no file to tell it."""
    target, schema = json.loads(published)
    return spark.read.schema(StructType.fromJson(schema)).parquet(target)


def arranged(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rows of a partition together, so that it gets a few files of good size rather than one from every task."""
    return df.hint("rebalance", *[F.col(c) for c in partition_by])


def publish(df: DataFrame, root: str, partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` under a fresh folder of ``root`` and note the folder and its schema in the ready marker.

    Rows to be partitioned come ``arranged``, or each task writes a file for each partition.
    """
    spark = df.sparkSession
    target = f"{root}/{uuid.uuid4().hex}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    published = json.dumps([target, df.schema.jsonValue()])
    write_note(spark, _ready_path(root), published)
    _PUBLISHED[root] = published
    return published


def stored_table(
    spark: SparkSession,
    name: str,
    inputs: Sequence[str],
    build: Callable[[], DataFrame],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Read the stored ``name`` table for these inputs, building and writing it if needed."""
    root = f"{work_dir(spark)}/monthgrid/tables/{name}/{input_digest(spark, inputs)}"
    found = read_stored(spark, root)
    if found is not None:
        return found
    return _read(spark, publish(build(), root, partition_by))


#: A table stored in this many parts is rewritten as one.
MAX_PARTS = 20
#: New input files are read by name up to this many; beyond that the whole input is.
MAX_NAMED_FILES = 1000


def stored_parts(
    spark: SparkSession, name: str, path: str, read: Callable[[Sequence[str]], DataFrame], keys: Sequence[str], version: str,
    build: Callable[[DataFrame], DataFrame],
) -> dict[str, DataFrame]:
    """The stored parts, by folder, that together hold ``build`` of all rows, for an input table that grows.

    ``path`` is the input table's path, and ``read`` gives the rows of some of its
    files, with ``keys``, which tell them apart, and ``version``, a column that changes with
    their content; ``build`` must return all of these for each row.  When files
    have been added, only these are read, and their rows built as one more part.
    When files were replaced, all rows are read to find the new ones.  If rows have gone
    from the input or changed, or a new one has the keys of another, all are built again.
    """
    root = f"{work_dir(spark)}/monthgrid/tables/{name}/{hashlib.sha1(f'{code_fingerprint()}{path}'.encode()).hexdigest()}"
    # Files may land here without a Spark job, so they are always listed.
    digest, keys = _listing_digest(spark, path), list(keys)
    note = read_note(spark, _ready_path(root))
    before, parts, known, listed = json.loads(note) if note else (None, [], [], None)
    if before != digest:
        listing = publish(_files(spark, path), f"{root}/{digest}-files")
        added = _added_files(_read(spark, listed), _read(spark, listing)) if listed else None
        rows = read(added or [path])
        if parts:
            built = _union(spark, known)
            new = rows.join(built, [*keys, version], "left_anti")
            gone = not added and not built.join(rows, [*keys, version], "left_anti").isEmpty()
            if gone or not new.join(built, keys, "left_semi").isEmpty():
                parts, known, rows = [], [], read([path])
            else:
                rows = new
        if not parts or not rows.select(*keys).isEmpty():
            parts = [*parts, publish(build(rows), f"{root}/{digest}")]
            known = [*known, publish(_read(spark, parts[-1]).select(*keys, version).distinct(), f"{root}/{digest}-keys")]
        if len(parts) > MAX_PARTS:
            parts, known = ([publish(_union(spark, own), f"{root}/{digest}-{kind}")] for kind, own in (("whole", parts), ("known", known)))
        write_note(spark, _ready_path(root), json.dumps([digest, parts, known, listing]))
    return {json.loads(part)[0]: _read(spark, part) for part in parts}


def _files(spark: SparkSession, path: str) -> DataFrame:
    """Name, size and time of the files of a table; their content isn't read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.select("path", "length", "modificationTime")


def _added_files(before: DataFrame, now: DataFrame) -> list[str] | None:
    """The files added since, or None if others have changed or gone too, or if there are very many."""
    if not before.join(now, before.columns, "left_anti").isEmpty():
        return None
    added = [r.path for r in now.join(before, before.columns, "left_anti").select("path").limit(MAX_NAMED_FILES + 1).collect()]
    return added if len(added) <= MAX_NAMED_FILES else None


def _union(spark: SparkSession, parts: Sequence[str]) -> DataFrame:
    return functools.reduce(DataFrame.unionByName, [_read(spark, part) for part in parts])


class YearlyTable:
    """A stored table of which single years can be replaced.

    Each year's rows lie in a folder for the version that wrote them.  A note says
    which version of each year counts, so a change becomes visible all at once,
    and other years stay as they are.
    """

    def __init__(self, spark: SparkSession, name: str, path: str) -> None:
        self.spark = spark
        self.root = f"{work_dir(spark)}/monthgrid/tables/{name}/{hashlib.sha1(path.encode()).hexdigest()}"
        note = read_note(spark, _ready_path(self.root))
        #: What the table was made from, the schema, and the version of each year.
        self.made_from, self.schema, self.versions = json.loads(note) if note else (None, None, {})

    def read(self) -> DataFrame:
        schema = StructType.fromJson(self.schema)
        paths = [f"{self.root}/year={year}/version={version}" for year, version in self.versions.items()]
        if not paths:
            return self.spark.createDataFrame([], schema)
        found = self.spark.read.schema(schema.add("version", "string")).option("basePath", self.root).parquet(*paths)
        return found.drop("version")

    def replace(self, rows: DataFrame, made_from: object, years: Sequence[int] | None = None) -> None:
        """Put ``rows`` in place of these ``years``, or of the whole table."""
        version, schema = uuid.uuid4().hex, rows.schema.jsonValue()
        arranged(rows, ["year"]).withColumn("version", F.lit(version)).write.mode("append").partitionBy("year", "version").parquet(self.root)
        written = self.spark.read.schema(rows.schema.add("version", "string")).parquet(self.root).where(F.col("version") == version)
        kept = {} if years is None else {y: v for y, v in self.versions.items() if int(y) not in years}
        versions = kept | {str(r.year): version for r in written.select("year").distinct().collect()}
        write_note(self.spark, _ready_path(self.root), json.dumps([made_from, schema, versions]))
        self.made_from, self.schema, self.versions = made_from, schema, versions
