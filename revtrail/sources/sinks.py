"""Publishing tables so that readers never see a half-written version.

A published table is a folder holding immutable versions::

    <table>/_versions/<version>/part-*.parquet
    <table>/_commits/<version>          (empty marker, written last)

``publish_table`` writes a complete new version and only then creates its
commit marker; ``read_published`` reads the newest committed version.  A job
stopped part-way leaves an uncommitted version that no reader ever sees, and a
rerun simply commits a fresh one, so a rerun after a stop gives the same table
as an uninterrupted run.  Old versions stay in place for time travel and are
removed by the owner's retention policy, not by this library.

Scratch space comes from the session's ``spark.checkpoint.dir``, the shared
folder a cluster names for lineage cuts and streaming state.  Only on a local
master with no such setting does the library create a private temporary folder.
"""

from __future__ import annotations

import posixpath
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_WORKSPACE_KEY = "spark.checkpoint.dir"


def workspace(spark: SparkSession) -> str:
    """Shared scratch folder: ``spark.checkpoint.dir`` of the session.

    On a local master with no setting, a fresh temporary folder is created and
    registered as the checkpoint folder.  On a cluster the setting is required,
    because a machine-local folder would not survive the loss of an executor.
    """
    folder = spark.conf.get(_WORKSPACE_KEY, None)
    if folder:
        return folder.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="revtrail-")
        spark.conf.set(_WORKSPACE_KEY, folder)
        spark.sparkContext.setCheckpointDir(folder)
        return folder
    raise RuntimeError(f"set {_WORKSPACE_KEY} to a folder shared by the cluster")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` writes to the session's shared workspace."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(posixpath.join(workspace(spark), "rdd-checkpoints"))


def new_version_id() -> str:
    """Sortable, unique version name: UTC microseconds, then a random suffix."""
    return f"{time.time_ns() // 1000:020d}-{uuid.uuid4().hex[:8]}"


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared workspace."""
    return posixpath.join(workspace(spark), "revtrail-runs", job, new_version_id())


def _filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system."""
    fs, hpath = _filesystem(spark, path)
    return bool(fs.exists(hpath))


def matching_files(spark: SparkSession, pattern: str) -> list:
    """Statuses of the files and folders that match a pattern; empty if there are none."""
    fs, hpath = _filesystem(spark, pattern)
    return list(fs.globStatus(hpath) or [])


def _versions_folder(path: str, version: str) -> str:
    return posixpath.join(path, "_versions", version)


def publish_table(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    version: str | None = None,
) -> str:
    """Write ``df`` as a new committed version of the table at ``path``.

    Readers see the version whose id sorts last; ``version`` is a new id by
    default.  Returns the id.  The commit marker is created only after Spark has
    committed every task of the write.
    """
    spark = df.sparkSession
    version = version or new_version_id()
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(_versions_folder(path, version))
    fs, marker = _filesystem(spark, posixpath.join(path, "_commits", version))
    fs.create(marker, False).close()
    return version


def current_version(spark: SparkSession, path: str) -> str | None:
    """Newest committed version of the table at ``path``, or None."""
    fs, commits = _filesystem(spark, posixpath.join(path, "_commits"))
    if not fs.exists(commits):
        return None
    names = [status.getPath().getName() for status in fs.listStatus(commits)]
    return max(names) if names else None


def read_published(
    spark: SparkSession, path: str, schema: T.StructType | None = None
) -> DataFrame:
    """Read the newest committed version of the table at ``path``.

    With a ``schema``, a table that has never been published reads as empty.
    """
    version = current_version(spark, path)
    if version is None:
        if schema is None:
            raise FileNotFoundError(f"no committed version under {path}")
        return spark.createDataFrame([], schema)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(_versions_folder(path, version))


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as a temporary view for SQL users; returns ``df``.

    Views stay lazy: every query against the view re-plans from the sources,
    as a view model would.
    """
    df.createOrReplaceTempView(name)
    return df
