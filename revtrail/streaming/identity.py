"""Identity groups kept current as links arrive.

A node never changes the label it got when it was first seen: the smallest node of its
group at that time.  When groups meet, only their labels are pointed at the smallest one,
so a batch that joins two groups of millions writes as many rows as they have labels, not
nodes.  Three keyed tables hold the state:

* ``members`` - node and label
* ``roots`` - label and the smallest node of the group that it belongs to now
* ``followers`` - the same pairs by root, to find the labels of a group that moves

What a batch writes depends on its rows and on the state before it alone, so a stopped
batch is written again with the same result.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revtrail.functions.skew import splittable_join
from revtrail.operators import identity_graph as graph
from revtrail.sources.schemas import IDENTITY_LINKS, TOUCHES, WEB_SESSIONS
from revtrail.sources.sinks import ensure_checkpoint_dir
from revtrail.streaming.common import DEFAULT_BUCKETS, KeyedTable, bucket_of, run_available, stream_source


def _texts(*names: str) -> T.StructType:
    return T.StructType([T.StructField(name, T.StringType(), True) for name in names])


class IdentityGroups:
    """Stored identity groups under the folder ``base``."""

    def __init__(self, base: str):
        self.members = KeyedTable(
            posixpath.join(base, "members"), _texts("node", "label"), ["node"]
        )
        self.roots = KeyedTable(posixpath.join(base, "roots"), _texts("label", "root"), ["label"])
        self.followers = KeyedTable(
            posixpath.join(base, "followers"),
            _texts("root", "label"),
            ["root", "label"],
            partition=bucket_of(["root"], DEFAULT_BUCKETS),
        )

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Add a batch of node arrays; adding it again changes nothing."""
        ensure_checkpoint_dir(rows.sparkSession)
        edges, nodes = graph.edges_and_nodes(rows)
        nodes = nodes.checkpoint()
        known = _stored_for(self.members, nodes, "node", batch_id)
        known = self._with_root(known, batch_id).select("node", "root").checkpoint()
        links = edges.unionByName(known.select(F.col("node").alias("u"), F.col("root").alias("v")))
        groups = graph.connected_components(
            links, nodes.union(known.select("root")).distinct()
        ).checkpoint()

        new = groups.join(nodes, "node", "left_semi").join(known, "node", "left_anti")
        self.members.append(new.select("node", F.col("component").alias("label")), batch_id)
        moved = (
            known.select(F.col("root").alias("node"))
            .distinct()
            .join(groups.filter("node != component"), "node")
            .withColumnRenamed("node", "root")
        )
        led = _stored_for(self.followers, moved.select("root"), "root", batch_id)
        pointed = (
            led.join(moved, "root")
            .select("label", F.col("component").alias("root"))
            .unionByName(moved.select(F.col("root").alias("label"), F.col("component").alias("root")))
            .checkpoint()
        )
        self.roots.append(pointed, batch_id)
        self.followers.append(pointed, batch_id)

    def _with_root(self, members: DataFrame, before: int | None) -> DataFrame:
        """``members`` with the smallest node of each one's group."""
        roots = self.roots.read_partitions(members.sparkSession, None, before)
        if before is not None:
            roots = _stored_for(self.roots, members.select("label").distinct(), "label", before)
        return splittable_join(members, roots, ["label"], "left").withColumn(
            "root", F.coalesce("root", "label")
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Every node with its group's smallest node and size."""
        labels = self._with_root(self.members.read(spark), None)
        return graph.with_component_size(labels.select("node", F.col("root").alias("component")))

    def compact(self, spark: SparkSession) -> None:
        """Merge the finished batches of all three tables.  Run it between runs."""
        for table in (self.members, self.roots, self.followers):
            table.compact(spark)


def _stored_for(table: KeyedTable, keys: DataFrame, column: str, before: int) -> DataFrame:
    """Rows of ``table`` for these keys as of just before a batch, from their partitions."""
    partitions = keys.select(table.partition.alias("bucket")).distinct().collect()
    stored = table.read_partitions(keys.sparkSession, [row[0] for row in partitions], before)
    return stored.join(keys.distinct(), column, "left_semi")


def identity_groups_stream(
    spark: SparkSession,
    touches_path: str,
    sessions_path: str,
    links_path: str,
    base: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Keep identity groups current from touches, web sessions and identity links.

    Processes every file that has arrived since the last call and returns ``node``,
    ``component`` and ``component_size`` of all nodes so far: the groups that the batch
    job finds in the same rows, whatever the order in which they arrive.
    """
    groups = IdentityGroups(base)
    rows = graph.identity_rows(
        stream_source(spark, touches_path, TOUCHES, files_per_batch),
        stream_source(spark, sessions_path, WEB_SESSIONS, files_per_batch),
        stream_source(spark, links_path, IDENTITY_LINKS, files_per_batch),
    )
    run_available(
        rows.writeStream.foreachBatch(groups.add), posixpath.join(base, "_checkpoint_identity")
    )
    return groups.read(spark)
