"""How long visitors take to place a first order, counting those who have not yet.

Visitors who came last week have had little time to order.  Leaving them out, or
counting them as lost, would misstate every channel that is growing.  A survival curve
counts each visitor for as long as it was observed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revtrail.functions.columns import acquisition_channel
from revtrail.operators.journeys import one_row_per_session


def time_to_first_order(web_sessions: DataFrame) -> DataFrame:
    """Share of each channel's visitors who order within a number of days.

    A visitor belongs to the channel of its first session, NULL included, orders on the
    day of its first converting session, and is otherwise observed until the newest
    session date of the table.  Returns one row per channel and number of days after
    which anyone orders: ``channel``, ``days``, ``at_risk`` (visitors who order or stop
    being observed then or later), ``ordered`` and ``share_ordered`` up to then, by the
    product-limit estimate.  Channels without orders have no rows.
    """
    newest = web_sessions.agg(F.max("session_date")).first()[0]
    sessions = one_row_per_session(
        web_sessions.withColumn("channel", acquisition_channel()),
        ["distinct_id", "session_date", "session_start_at", "channel", "has_tracknow_conversion"],
    )
    place = F.struct(
        "session_date",
        F.col("session_start_at").isNull().alias("unknown"),
        "session_start_at",
        "session_id",
    )
    visitors = sessions.groupBy("distinct_id").agg(
        F.min_by(F.struct("channel"), place)["channel"].alias("channel"),
        F.min("session_date").alias("first_date"),
        F.min(F.when(F.col("has_tracknow_conversion"), F.col("session_date"))).alias("order_date"),
    )
    leaving = (
        visitors.select(
            "channel",
            F.date_diff(
                F.coalesce("order_date", F.lit(newest).cast("date")), "first_date"
            ).cast("long").alias("days"),
            F.col("order_date").isNotNull().alias("orders"),
        )
        .groupBy("channel", "days")
        .agg(F.count("*").alias("leaving"), F.count_if("orders").alias("ordered"))
    )
    # A channel has at most one row for each day of the calendar here.
    later = Window.partitionBy("channel").orderBy(F.desc("days"))
    sooner = Window.partitionBy("channel").orderBy("days")
    left = leaving.withColumn("at_risk", F.sum("leaving").over(later)).filter("ordered > 0")
    remaining = F.product(1 - F.col("ordered") / F.col("at_risk")).over(sooner)
    return left.select(
        "channel", "days", "at_risk", "ordered", (1 - remaining).alias("share_ordered")
    )
