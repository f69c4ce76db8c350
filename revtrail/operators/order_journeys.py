"""The web sessions that led to each order, on whatever device they were held.

A visitor stands for a browser, which changes hands: it belongs to the user whose
sign-in or checkout was seen there last.  Sessions are credited to the user who held
the visitor at the time, and from there to that user's next order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revtrail.functions.asof import ALWAYS, with_newest
from revtrail.functions.columns import acquisition_channel
from revtrail.operators.attribution import latest_conversions
from revtrail.operators.journeys import one_row_per_session
from revtrail.operators.staging import stage_checkouts


def visitor_holders(identity_links: DataFrame) -> DataFrame:
    """Who holds each visitor from when on: ``distinct_id``, ``at`` and ``user_id``.

    Of links made at the same time the smallest user counts.  The first link also holds
    for all the time before it.  Links without a visitor or a time are left out.
    """
    holders = (
        identity_links.filter("posthog_distinct_id is not null and linked_at is not null")
        .groupBy(F.col("posthog_distinct_id").alias("distinct_id"), "linked_at")
        .agg(F.min("tracknow_user_id").alias("user_id"))
        .withColumn("at", F.unix_micros("linked_at"))
        .drop("linked_at")
    )
    first = holders.groupBy("distinct_id").agg(F.min_by(F.struct("user_id"), "at").alias("first"))
    return holders.unionByName(
        first.select("distinct_id", F.lit(ALWAYS).alias("at"), "first.user_id")
    )


def order_journeys(
    checkouts: DataFrame, web_sessions: DataFrame, identity_links: DataFrame
) -> DataFrame:
    """The buyer's sessions since their last earlier order, for each order.

    Returns one row per order: ``tracknow_order_id``, ``user_id`` of its newest version,
    ``ordered_at`` (when its first version was made), ``channels`` of the sessions in
    order of start, NULL channels included, ``visitors`` (how many held these sessions)
    and ``first_session_at``.  Orders of one user at the same moment share a journey.  An
    order without a user or sessions has an empty list, 0 and NULL.  Sessions without a
    start or a visitor are left out, and those exported several times count once.

    A journey is one row, so the sessions between two orders of a user must fit into it.
    """
    placed = checkouts.groupBy(F.col("id").alias("tracknow_order_id")).agg(
        F.min("created_at").alias("ordered_at")
    )
    newest = latest_conversions(stage_checkouts(checkouts)).select(
        "tracknow_order_id", F.col("tracknow_user_id").alias("user_id")
    )
    orders = newest.join(placed, "tracknow_order_id")
    sessions = (
        one_row_per_session(
            web_sessions.withColumn("channel", acquisition_channel()),
            ["distinct_id", "session_start_at", "channel"],
        )
        .filter("session_start_at is not null and distinct_id is not null")
        .withColumn("at", F.unix_micros("session_start_at"))
    )
    held = with_newest(sessions, visitor_holders(identity_links), "distinct_id", "user_id")
    # Looking back in time from a session, the newest order is the next one.
    moments = (
        orders.filter("user_id is not null and ordered_at is not null")
        .select("user_id", "ordered_at", (-F.unix_micros("ordered_at")).alias("at"))
        .distinct()
    )
    journeys = (
        with_newest(
            held.filter("user_id is not null").withColumn("at", -F.col("at")),
            moments,
            "user_id",
            "ordered_at",
        )
        .filter("ordered_at is not null")
        .groupBy("user_id", "ordered_at")
        .agg(
            F.array_sort(
                F.collect_list(F.struct("session_start_at", "session_id", "channel"))
            ).alias("steps"),
            F.count_distinct("distinct_id").alias("visitors"),
        )
    )
    return orders.join(journeys, ["user_id", "ordered_at"], "left").select(
        "tracknow_order_id",
        "user_id",
        "ordered_at",
        F.coalesce("steps.channel", F.array().cast("array<string>")).alias("channels"),
        F.coalesce("visitors", F.lit(0)).cast("long").alias("visitors"),
        F.get("steps.session_start_at", F.lit(0)).alias("first_session_at"),
    )
