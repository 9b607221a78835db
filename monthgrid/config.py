"""Session-level settings and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid
import warnings

from pyspark.sql import SparkSession

_LOCAL_WORK: dict[str, str] = {}


def work_dir(spark: SparkSession) -> str:
    """Return the shared folder for stored tables, checkpoints and stream state.

    The cluster names it in ``spark.checkpoint.dir``; otherwise the folder
    given to ``setCheckpointDir`` is used.  Only a local session with neither
    gets a fresh private folder (tests, notebooks).
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if path:
        return path.rstrip("/")
    app = app_id(spark)
    if app not in _LOCAL_WORK:
        try:
            _LOCAL_WORK[app] = spark.sparkContext.getCheckpointDir() or ""
        except Exception:  # Spark Connect sessions have no SparkContext
            _LOCAL_WORK[app] = ""
        if not _LOCAL_WORK[app]:
            if not spark.conf.get("spark.master", "").startswith("local"):
                raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
            _LOCAL_WORK[app] = tempfile.mkdtemp(prefix="monthgrid-")
    return _LOCAL_WORK[app].rstrip("/")


def app_id(spark: SparkSession) -> str:
    """The application id, also on a Spark Connect session."""
    return spark.conf.get("spark.app.id", None) or spark.sparkContext.applicationId


def default_parallelism(spark: SparkSession) -> int:
    """Cores available to the application (a guess from settings on Spark Connect)."""
    try:
        return spark.sparkContext.defaultParallelism
    except Exception:  # Spark Connect sessions have no SparkContext
        value = spark.conf.get("spark.default.parallelism", None)
        return int(value) if value else int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A new, unique folder name under the work folder (not created yet)."""
    return "/".join([work_dir(spark), "monthgrid", *parts, uuid.uuid4().hex])


def tune_session(spark: SparkSession) -> SparkSession:
    """Settings every job here relies on; safe to call on a shared session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    # Repetitive sheets shrink to a small part of their size in Parquet.  Taken for small,
    # millions of rows would be broadcast through the driver.
    spark.conf.set("spark.sql.sources.fileCompressionFactor", "30")
    # They shrink as much when shuffled, so tasks of the usual 64 MB would hold gigabytes.
    # A size that the session has already stays.
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    if spark.conf.get(size, None) is None:
        spark.conf.set(size, "16m")
    # Small parts of a shuffle are joined up to that size, but large ones aren't divided: with a
    # fixed number of parts, the memory of each task would grow with the tables.
    parts = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    if spark.conf.get(parts, None) is None:
        spark.conf.set(parts, "1000")
    # Nor may tasks read the usual 128 MB of a table: unpacked, these are tens of millions of rows.
    read = "spark.sql.files.maxPartitionBytes"
    if spark.conf.get(read, None) is None:
        spark.conf.set(read, "8m")
    # Rows are written by year; with a file open for each year they needn't be sorted first.
    spark.conf.set("spark.sql.maxConcurrentOutputFileWriters", "30")
    return spark


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, once per application.

    Operators that run Python on executors (the workbook decoder, sketches)
    need the package there.  A cluster normally installs it; otherwise it is
    zipped into the shared work folder and added with ``addPyFile``.
    """
    import os
    import zipfile

    app = app_id(spark)
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    target = scratch_path(spark, "py") + ".zip"
    local = target[len("file:"):] if target.startswith("file:") else target
    if "://" in local:
        # A cluster with shared remote storage installs the package on its
        # executors; nothing is written to a machine-local folder here.
        warnings.warn("monthgrid is expected to be installed on the executors", stacklevel=2)
        _SHIPPED.add(app)
        return
    os.makedirs(os.path.dirname(local), exist_ok=True)
    with zipfile.ZipFile(local, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    try:
        spark.sparkContext.addPyFile(local)
    except Exception:  # Spark Connect: ship through the artifact manager
        spark.addArtifacts(local, pyfile=True)
    _SHIPPED.add(app)
