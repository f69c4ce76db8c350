"""Building blocks of the incremental jobs.

State that must survive restarts lives in two places only: Structured
Streaming checkpoints (offsets) and Parquet tables partitioned by micro-batch.
A batch writes folders of its own and never those of another, and what it writes
is a pure function of the batch and of the rows stored before it.  Replaying a
batch after a failure therefore writes the same folders again, so the result is
exactly-once even though the file sink itself is not transactional.
"""

from __future__ import annotations

import posixpath
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from revtrail.functions.ordering import pick_one
from revtrail.sources.sinks import (
    current_version,
    matching_files,
    new_version_id,
    path_exists,
    publish_table,
    read_published,
)

BUCKET = "_bucket"
BATCH = "_batch"

#: Default number of key buckets of an upsert table.
DEFAULT_BUCKETS = 64


def bucket_of(cols: Sequence[str | Column], buckets: int) -> Column:
    """Stable hash bucket of one or more key columns (NULLs hash consistently)."""
    exprs = [F.col(c) if isinstance(c, str) else c for c in cols]
    return F.pmod(F.xxhash64(*exprs), F.lit(buckets)).cast("int")


def stream_source(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """A streaming read of Parquet files at ``path`` with a declared schema.

    ``path`` is normally a landing folder that new files are added to; a single
    file is accepted too and read as a one-file pattern.  ``files_per_batch``
    caps the files of one micro-batch.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    fs_path = path
    if not _is_directory(spark, path):
        fs_path = path[:-1] + "[" + path[-1] + "]"
    return reader.parquet(fs_path)


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


#: Session setting: writer tasks per rewritten partition (default 1).  Raise it
#: when a partition of a big table - a busy day, a bucket of a large bridge - is
#: more than one task should write.
SLICES_SETTING = "revtrail.write.slicesPerPartition"


def replace_partitions(
    df: DataFrame, path: str, partition_by: Sequence[str], spread: Sequence[str] = ()
) -> None:
    """Overwrite exactly the partitions of ``path`` that ``df`` has rows for.

    Rows are shuffled by the partition columns first, so each partition is
    written as a few files rather than one small file per task; with
    ``revtrail.write.slicesPerPartition`` above 1, a hash of ``spread`` (default:
    every column) splits each partition over that many writers.
    """
    slices = int(df.sparkSession.conf.get(SLICES_SETTING, "1"))
    by = [F.col(c) for c in partition_by]
    if slices > 1:
        cols = list(spread) or [c for c in df.columns if c not in partition_by]
        by.append(F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(slices)))
    (
        df.repartition(*by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a partitioned table, or an empty frame of ``schema`` if none exists yet."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


class KeyedTable:
    """A table of one row per key, kept as the rows that each micro-batch added.

    A batch writes only folders of its own, so nothing stored before it is ever
    overwritten: a batch that stops half-way is simply written again, and a
    replay still finds the table as it stood before (``before``).  Reading keeps,
    per key, the first row under ``order``, or with no ``order`` the row of the
    newest batch, so late rows, replays and resent copies all converge.

    ``compact`` publishes the merged rows as a new version; later reads start
    from it and skip the batches it covers.  A batch that was under way when its
    stream stopped is never covered, as the next run writes it again.  Rows are spread over partitions by
    ``partition``: a hash bucket of the key, or any column that is a function of
    the key, such as the day of an event.
    """

    def __init__(
        self,
        path: str,
        schema: T.StructType,
        keys: Sequence[str],
        order: Sequence[tuple[str, str]] = (),
        partition: Column | None = None,
        partition_type: T.DataType = T.IntegerType(),
        buckets: int = DEFAULT_BUCKETS,
    ):
        self.base = posixpath.dirname(path)
        self.log = posixpath.join(path, "batches")
        self.compacted = posixpath.join(path, "compacted")
        self.schema = schema
        self.keys = list(keys)
        self.order = list(order) or [(BATCH, "desc")]
        self.partition = partition if partition is not None else bucket_of(self.keys, buckets)
        self.stored_schema = T.StructType(
            [
                *schema.fields,
                T.StructField(BATCH, T.LongType(), True),
                T.StructField(BUCKET, partition_type, True),
            ]
        )

    def append(self, batch: DataFrame, batch_id: int) -> None:
        """Add the rows of a micro-batch; adding it again changes nothing."""
        staged = (
            batch.select(*self.schema.fieldNames())
            .withColumn(BATCH, F.lit(batch_id).cast("long"))
            .withColumn(BUCKET, self.partition)
        )
        replace_partitions(self._merged(staged), self.log, [BATCH, BUCKET], self.keys)

    def _merged(self, rows: DataFrame) -> DataFrame:
        picked = pick_one(rows, [*self.keys, BUCKET], self.order)
        return picked.select(*self.stored_schema.fieldNames())

    def _stored(self, spark: SparkSession, before: int | None) -> DataFrame:
        """Every stored row of batches below ``before``, the compacted ones first."""
        added = read_table(spark, self.log, self.stored_schema)
        version = current_version(spark, self.compacted)
        if version is not None:
            merged = read_published(spark, self.compacted, self.stored_schema)
            added = merged.unionByName(added.filter(F.col(BATCH) > int(version.split("-")[0])))
        return added if before is None else added.filter(F.col(BATCH) < before)

    def read(self, spark: SparkSession) -> DataFrame:
        """The table's rows."""
        return self.read_partitions(spark, None)

    def read_partitions(
        self, spark: SparkSession, values: list | None, before: int | None = None
    ) -> DataFrame:
        """Rows of the given partitions (all when None), as of just before a batch."""
        stored = self._stored(spark, before)
        if values is not None:
            stored = stored.filter(partition_filter(values))
        return self._merged(stored).drop(BATCH, BUCKET)

    def touched(self, spark: SparkSession, batch_id: int) -> list:
        """Partitions that a batch added rows to."""
        added = read_table(spark, self.log, self.stored_schema).filter(F.col(BATCH) == batch_id)
        return [row[0] for row in added.select(BUCKET).distinct().collect()]

    def stored_matching(self, batch: DataFrame, before: int) -> DataFrame:
        """Rows as of just before a batch whose key (NULL-safe) appears in ``batch``.

        Reads only the partitions that the batch's keys fall into.
        """
        partitions = batch.select(self.partition.alias(BUCKET)).distinct().collect()
        stored = self.read_partitions(batch.sparkSession, [row[0] for row in partitions], before)
        same_key = reduce(Column.__and__, (stored[k].eqNullSafe(batch[k]) for k in self.keys))
        return stored.join(batch.select(*self.keys), same_key, "left_semi")

    def next_batch(self, spark: SparkSession) -> int:
        """A batch number above every stored one, for rows that come from no stream."""
        newest = self._stored(spark, None).agg(F.max(BATCH)).first()[0]
        return 0 if newest is None else newest + 1

    def compact(self, spark: SparkSession) -> None:
        """Merge the finished batches into a new version.  Run it between runs of the stream.

        A batch is finished once the stream whose checkpoint lies beside the table has
        committed it; rows that come from no stream are finished when written.  Batches
        stay in place; the owner may remove those that a version covers.
        """
        through = self.next_batch(spark) - 1
        committed = last_committed(spark, self.base)
        if committed is not None:
            through = min(through, committed)
        if through >= 0:
            publish_table(
                self._merged(self._stored(spark, through + 1)),
                self.compacted,
                version=f"{through:020d}-{new_version_id()}",
            )


def last_committed(spark: SparkSession, base: str) -> int | None:
    """Last batch committed by the stream that keeps its checkpoint in ``base``.

    -1 when it has committed none, None when there is no checkpoint.
    """
    found = [
        int(name) if (name := status.getPath().getName()).isdigit() else -1
        for status in matching_files(spark, posixpath.join(base, "_checkpoint*", "commits", "*"))
    ]
    if found:
        return max(found)
    return -1 if matching_files(spark, posixpath.join(base, "_checkpoint*")) else None


def partition_filter(values: list) -> Column:
    """Filter on the partition column matching ``values`` (NULL included when listed)."""
    present = [v for v in values if v is not None]
    cond = F.col(BUCKET).isin(present) if present else F.lit(False)
    if any(v is None for v in values):
        cond = cond | F.col(BUCKET).isNull()
    return cond


def run_available(query_builder, checkpoint: str) -> StreamingQuery:
    """Start a stream that processes everything available now, then stops.

    ``query_builder`` is a ``DataStreamWriter`` without a trigger or checkpoint.
    The checkpoint folder makes a stopped run resume where it left off.
    """
    query = (
        query_builder.option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query
