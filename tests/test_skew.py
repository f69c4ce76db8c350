"""A click, session, visitor or user with half of all rows is split over several tasks.

All rows are made up for the test.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from revtrail.functions.skew import splittable_join
from revtrail.operators import attribution as attr
from revtrail.operators.identity_graph import with_component_size

#: Thresholds as low as the test's few rows need.
SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture()
def low_thresholds(spark):
    before = {k: spark.conf.get(k, None) for k in SETTINGS}
    for k, v in SETTINGS.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def split_joins(frame):
    """Joins of a finished plan that had a hot key split."""
    frame.collect()
    return frame._jdf.queryExecution().executedPlan().toString().count("skew=true")


def half_hot(spark, rows=20_000):
    key = F.when(F.col("id") % 2 == 0, F.lit("hot")).otherwise(F.col("id").cast("string"))
    return spark.range(rows, numPartitions=16).select("id", key.alias("key"))


def test_only_the_splittable_join_splits_a_hot_key(spark, low_thresholds):
    rows = half_hot(spark)
    values = rows.groupBy("key").agg(F.min("id").alias("lowest"))
    assert split_joins(rows.join(values, "key", "left")) == 0
    for how in ("left", "inner"):
        joined = splittable_join(rows, values, ["key"], how)
        assert joined.columns == ["key", "id", "lowest"]
        assert split_joins(joined) == 1
        assert joined.filter("key = 'hot'").agg(F.count("*"), F.max("lowest")).first() == (10_000, 0)


@pytest.mark.parametrize("column", ["click_id", "affiliate_session_id", "tracknow_user_id"])
def test_orders_of_a_hot_key_are_split_in_attribution(spark, low_thresholds, column):
    names = ["click_id", "affiliate_session_id", "tracknow_user_id"]
    orders = half_hot(spark).select(
        F.col("id").cast("string").alias("tracknow_order_id"),
        *[(F.col("key") if n == column else F.lit(None).cast("string")).alias(n) for n in names],
    )
    bridge = spark.range(40).select(
        F.when(F.col("id") == 0, "hot").otherwise(F.col("id").cast("string")).alias("affiliate_click_id"),
        F.when(F.col("id") == 0, "hot").otherwise("other").alias("affiliate_session_id"),
        F.concat(F.lit("s"), "id").alias("posthog_session_id"),
        F.concat(F.lit("v"), "id").alias("posthog_distinct_id"),
        F.concat(F.lit("e"), "id").alias("event_id"),
        F.timestamp_seconds("id").alias("event_at"),
    )
    links = spark.createDataFrame([("hot", "v0")], "tracknow_user_id string, posthog_distinct_id string")
    won = attr.attach_winners(orders, bridge, links)
    assert split_joins(won) >= 1
    hot = won.filter(F.col(column) == "hot").select("winner.posthog_session_id").distinct().collect()
    assert [r[0] for r in hot] == ["s0"]


def test_orders_of_a_hot_session_are_split_in_the_lookup(spark, low_thresholds):
    orders = half_hot(spark).withColumn("id", F.col("id").cast("string"))
    sessions = orders.groupBy("key").agg(F.max("id").alias("found")).withColumnRenamed("key", "session")
    joined = attr.lookup_by_key(orders, "key", sessions, "session", "id")
    assert split_joins(joined) == 1
    assert joined.count() == 20_000


def test_a_large_component_is_split_when_its_size_is_added(spark, low_thresholds):
    labels = half_hot(spark).select(F.col("id").alias("node"), F.col("key").alias("component"))
    sized = with_component_size(labels)
    assert split_joins(sized) == 1
    assert sized.agg(F.max("component_size")).first()[0] == 10_000
