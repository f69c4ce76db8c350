"""Looking up the newest value that held at a row's own time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revtrail.functions.columns import DAY_MICROS
from revtrail.functions.skew import splittable_join

#: Time of a value that holds before any other.
ALWAYS = -(2**62)

_HOUR = DAY_MICROS // 24


def with_newest(rows: DataFrame, marks: DataFrame, key: str, value: str) -> DataFrame:
    """Add to each row the value that its key's newest mark up to the row's time gives.

    ``rows`` has ``key`` and ``at``, a time in microseconds; ``marks`` has ``key``, ``at``
    and ``value``, with one row per key and time.  A mark counts from its own time on.
    Rows without an earlier mark, and rows whose key is NULL, get NULL.

    Rows meet marks within one hour of a key.  What held when the hour began comes from
    the hours before, of which only the newest mark is kept.  So neither a key with a
    large share of the rows nor a mark that holds for months fills a task.
    """
    columns = rows.columns
    hour = F.floor(F.col("at") / _HOUR)
    # A mark's value may itself be NULL, which a struct around it tells from no mark.
    both = (
        rows.filter(F.col(key).isNotNull())
        .select(key, "at", F.struct(*columns).alias("_row"))
        .unionByName(
            marks.select(key, "at", F.struct(value).alias("_mark")), allowMissingColumns=True
        )
        .withColumn("_hour", hour)
    )
    so_far = (
        Window.partitionBy(key, "_hour")
        .orderBy("at", F.col("_row").isNotNull())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    inside = both.withColumn("_mark", F.last("_mark", ignorenulls=True).over(so_far)).filter(
        F.col("_row").isNotNull()
    )
    hours_before = (
        Window.partitionBy(key).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    )
    opening = (
        both.groupBy(key, "_hour")
        .agg(F.max_by("_mark", F.when(F.col("_mark").isNotNull(), F.col("at"))).alias("_newest"))
        .select(
            key, "_hour", F.last("_newest", ignorenulls=True).over(hours_before).alias("_opening")
        )
    )
    found = splittable_join(inside, opening, [key, "_hour"], "left").select(
        "_row.*", F.coalesce("_mark", "_opening")[value].alias(value)
    )
    unkeyed = rows.filter(F.col(key).isNull())
    return found.unionByName(unkeyed, allowMissingColumns=True)
