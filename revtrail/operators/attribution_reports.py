"""Reports and diagnostics over the attribution models.

All functions take DataFrames and return DataFrames; none triggers an action.
Grouped reports use hash aggregation with partial (map-side) aggregation, so a
firm holding a fifth of all orders or a monitoring session holding a tenth of
all touches adds no skew to the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revtrail.functions.columns import (
    acquisition_channel,
    any_present,
    hours_between,
    safe_ratio,
    sum_or_zero,
    utc_date,
)
from revtrail.operators import attribution as attr
from revtrail.operators import staging


def anti_by_key(left: DataFrame, left_key: str, keys: DataFrame, key: str, spread: str) -> DataFrame:
    """Rows of ``left`` whose ``left_key`` equals no non-NULL ``keys.key``.

    A NULL ``left_key`` matches nothing, so the row is kept; such rows join on
    the unique ``spread`` column under a flag no key row carries, which keeps
    them from piling into one NULL hash bucket.
    """
    flag, k = "_anti_null", "_anti_key"
    lhs = left.withColumn(flag, F.col(left_key).isNull()).withColumn(
        k, F.coalesce(F.col(left_key), F.col(spread))
    )
    rhs = (
        keys.select(F.col(key).alias(k))
        .filter(F.col(k).isNotNull())
        .distinct()
        .withColumn(flag, F.lit(False))
    )
    return lhs.join(rhs, [flag, k], "left_anti").drop(flag, k)


def bridge_lost_links(staged_touches: DataFrame, bridge: DataFrame) -> DataFrame:
    """Affiliate sessions in the touches that appear in no bridge row.

    ``touch_rows`` counts the touches carrying the ID, copies included, and
    ``web_sessions_seen`` the distinct web sessions on those rows.  These are
    the links the bridge loses by keeping one row per click and web session.
    """
    seen = (
        staged_touches.filter(F.col("affiliate_session_id").isNotNull())
        .groupBy("affiliate_session_id")
        .agg(
            F.count(F.lit(1)).alias("touch_rows"),
            F.count_distinct("posthog_session_id").alias("web_sessions_seen"),
        )
    )
    kept = bridge.select("affiliate_session_id").filter(F.col("affiliate_session_id").isNotNull())
    return seen.join(kept.distinct(), "affiliate_session_id", "left_anti").select(
        "affiliate_session_id", "touch_rows", "web_sessions_seen"
    )


def attributed_missing_session(winners: DataFrame, web_sessions: DataFrame) -> DataFrame:
    """Attributed orders whose winning touch names no web session in the table.

    ``winners`` is the output of ``winning_touches``.  The winner's session may
    be NULL or absent from ``web_sessions``; either way the fact row carries
    NULL in all nine web fields while still attributed.
    """
    attributed = winners.filter(F.col("winner").isNotNull()).select(
        "tracknow_order_id",
        F.col("winner.method").alias("attribution_method"),
        F.col("winner.event_id").alias("winner_event_id"),
        F.col("winner.posthog_session_id").alias("winner_session_id"),
    )
    return anti_by_key(
        attributed, "winner_session_id", web_sessions, "session_id", "tracknow_order_id"
    )


def touch_to_order_lag(conversions: DataFrame, winners: DataFrame) -> DataFrame:
    """Hours from the winning touch to the order, per attribution method.

    A negative lag means the touch came after the order, which the attribution
    allows because it has no lookback limit.
    """
    lagged = (
        conversions.select("tracknow_order_id", "created_at")
        .join(winners.filter(F.col("winner").isNotNull()), "tracknow_order_id")
        .select(
            F.col("winner.method").alias("attribution_method"),
            hours_between("created_at", "winner.event_at").alias("lag"),
        )
    )
    return lagged.groupBy("attribution_method").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("lag") < 0).alias("touch_after_order"),
        F.avg("lag").alias("avg_lag_hours"),
        F.min("lag").alias("min_lag_hours"),
        F.max("lag").alias("max_lag_hours"),
    )


def conversion_status_history(raw_checkouts: DataFrame) -> DataFrame:
    """Orders with several versions: statuses, time span and the kept status.

    ``kept_status`` is the status of the version ``latest_conversions`` keeps;
    ``changed`` is true when the order went through two or more statuses.
    """
    history = (
        raw_checkouts.groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.array_sort(F.collect_set("status")).alias("statuses"),
            F.min("created_at").alias("first_created_at"),
            F.max("created_at").alias("last_created_at"),
        )
        .filter(F.col("versions") >= 2)
    )
    kept = attr.latest_conversions(staging.stage_checkouts(raw_checkouts)).select(
        F.col("tracknow_order_id").alias("id"), F.col("status").alias("kept_status")
    )
    return history.join(kept, "id", "left").select(
        "id",
        "versions",
        "statuses",
        "first_created_at",
        "last_created_at",
        "kept_status",
        (F.size("statuses") >= 2).alias("changed"),
    )


def attribution_status_counts(facts: DataFrame) -> DataFrame:
    """Orders per attribution status, largest group first."""
    return (
        facts.groupBy("attribution_status")
        .agg(F.count(F.lit(1)).alias("conversions"))
        .orderBy(F.desc("conversions"), F.asc_nulls_last("attribution_status"))
    )


def match_method_counts(facts: DataFrame) -> DataFrame:
    """Orders per match method; unattributed orders form the NULL group."""
    return (
        facts.groupBy(F.col("attribution_method").alias("match_method"))
        .agg(F.count(F.lit(1)).alias("conversions"))
        .orderBy(F.desc("conversions"), F.asc_nulls_last("match_method"))
    )


def attributed_orders(facts: DataFrame) -> DataFrame:
    """Attributed orders with method, affiliate session and affiliate user."""
    return facts.filter(F.col("attribution_status") == "attributed").select(
        "tracknow_order_id",
        "attribution_status",
        F.col("attribution_method").alias("match_method"),
        "affiliate_session_id",
        "tracknow_user_id",
    )


def unattributed_commission_by_firm(facts: DataFrame) -> DataFrame:
    """Per firm, orders and commission that no touch could be credited with."""
    unattributed = F.col("attribution_status") == "unattributed"
    return (
        facts.groupBy("firm_id")
        .agg(
            F.any_value("firm_name").alias("firm_name"),
            F.count(F.lit(1)).alias("orders"),
            F.count_if(unattributed).alias("unattributed_orders"),
            sum_or_zero(F.when(unattributed, F.col("commission_gbp"))).alias(
                "unattributed_commission"
            ),
            sum_or_zero("commission_gbp").alias("total_commission"),
        )
        .withColumn(
            "unattributed_share", safe_ratio("unattributed_commission", "total_commission")
        )
    )


def channel_commission_summary(facts: DataFrame) -> DataFrame:
    """Orders, attributed orders and commission per conversion day and channel."""
    return facts.groupBy(
        utc_date("conversion_at").alias("conversion_date"), F.col("channel")
    ).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("attribution_status") == "attributed").alias("attributed_orders"),
        sum_or_zero("commission_gbp").alias("commission"),
        sum_or_zero(F.when(F.col("conversion_status") == "active", F.col("commission_gbp"))).alias(
            "active_commission"
        ),
    )


def refund_rate_by_firm(facts: DataFrame) -> DataFrame:
    """Refunded and denied shares of each firm's orders (newest versions)."""
    status = F.col("conversion_status")
    known = status.isin("active", "refunded", "denied")
    return (
        facts.groupBy("firm_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count_if(status == "refunded").alias("refunded"),
            F.count_if(status == "denied").alias("denied"),
            F.count_if(status.isNull() | ~known).alias("other_status"),
            sum_or_zero(F.when(status == "refunded", F.col("commission_gbp"))).alias(
                "refunded_commission"
            ),
        )
        .select(
            "firm_id",
            "orders",
            "refunded",
            "denied",
            "other_status",
            safe_ratio("refunded", "orders").alias("refund_rate"),
            "refunded_commission",
        )
    )


_CAMPAIGN = ["utm_source", "utm_medium", "utm_campaign"]


def campaign_performance(web_sessions: DataFrame, facts: DataFrame) -> DataFrame:
    """Sessions, attributed orders, commission and conversion rate per campaign.

    The key is the exact UTM source, medium and campaign, NULL equal to NULL.
    Both sides are aggregated first and then stacked and summed, so no join on
    the (possibly NULL) campaign key is needed.
    """
    sessions = web_sessions.groupBy(*_CAMPAIGN).agg(
        F.count_distinct("session_id").alias("sessions"),
        F.lit(0).cast("long").alias("orders"),
        F.lit(None).cast("decimal(18,3)").alias("commission"),
    )
    orders = (
        facts.filter(F.col("attribution_status") == "attributed")
        .groupBy(*_CAMPAIGN)
        .agg(
            F.lit(0).cast("long").alias("sessions"),
            F.count(F.lit(1)).alias("orders"),
            F.sum("commission_gbp").alias("commission"),
        )
    )
    combined = sessions.unionByName(orders).groupBy(*_CAMPAIGN).agg(
        F.sum("sessions").alias("sessions"),
        F.sum("orders").alias("orders"),
        sum_or_zero("commission").alias("commission"),
    )
    return combined.withColumn(
        "conversion_rate", safe_ratio("orders", "sessions")
    ).select(*_CAMPAIGN, "sessions", "orders", "commission", "conversion_rate")


def session_channel_mix(web_sessions: DataFrame) -> DataFrame:
    """Distinct and converting web sessions per session day and channel."""
    return web_sessions.groupBy(
        "session_date", acquisition_channel().alias("channel")
    ).agg(
        F.count_distinct("session_id").alias("sessions"),
        F.count_distinct(
            F.when(F.col("has_tracknow_conversion"), F.col("session_id"))
        ).alias("converting_sessions"),
    )


def locate_identifier_loss(conversions: DataFrame, touches: DataFrame) -> DataFrame:
    """Where orders without an affiliate session lost it, and whether it can be recovered.

    An order's touches are those with its click ID.  ``loss_stage`` is ``no_click``,
    ``click_not_tracked`` (no touches), ``session_not_captured`` (touches without
    an affiliate session) or ``lost_after_capture``.  ``recovered_session_id`` is the
    touches' affiliate session where they agree on one.
    """
    # The smallest and largest ID tell whether there is one, several or none.
    tracked = (
        touches.filter(F.col("affiliate_click_id").isNotNull())
        .groupBy("affiliate_click_id")
        .agg(
            F.min("affiliate_session_id").alias("_lowest"),
            F.max("affiliate_session_id").alias("_highest"),
            F.lit(True).alias("_tracked"),
        )
    )
    lost = conversions.filter(F.col("affiliate_session_id").isNull()).select(
        "tracknow_order_id", "click_id", F.col("referral_bonus").alias("commission_gbp")
    )
    found = attr.lookup_by_key(lost, "click_id", tracked, "affiliate_click_id", "tracknow_order_id")
    return found.select(
        "tracknow_order_id",
        "click_id",
        "commission_gbp",
        F.when(F.col("click_id").isNull(), F.lit("no_click"))
        .when(F.col("_tracked").isNull(), F.lit("click_not_tracked"))
        .when(F.col("_lowest").isNull(), F.lit("session_not_captured"))
        .otherwise(F.lit("lost_after_capture"))
        .alias("loss_stage"),
        F.when(F.col("_lowest") == F.col("_highest"), F.col("_lowest")).alias(
            "recovered_session_id"
        ),
    )


def rebuild_sessions(touches: DataFrame, web_sessions: DataFrame) -> DataFrame:
    """Web sessions that tracking saw but the session export lacks.

    Each is built from all its events, copies counted once: its span, its first
    visitor, and the campaign of the first event that carries any ad click ID or
    UTM value.
    """
    campaign = ["fbclid", "gclid", "utm_source", "utm_medium", "utm_campaign", "utm_content"]
    place = F.struct("event_at", "event_id")
    in_campaign = F.when(any_present(*campaign), place)
    first, last = F.min("event_at"), F.max("event_at")
    started = F.lower("event_type") == "checkout_started"
    seen = (
        touches.filter(F.col("posthog_session_id").isNotNull())
        .groupBy(F.col("posthog_session_id").alias("session_id"))
        .agg(
            F.min_by(
                "posthog_distinct_id", F.when(F.col("posthog_distinct_id").isNotNull(), place)
            ).alias("distinct_id"),
            first.alias("session_start_at"),
            F.floor((F.unix_micros(last) - F.unix_micros(first)) / 1_000_000).alias(
                "session_duration_seconds"
            ),
            F.min_by(F.struct(*campaign), in_campaign).alias("campaign"),
            F.bool_or(started).alias("has_checkout_started"),
            F.count_distinct("event_id").alias("events_in_session"),
        )
    )
    return seen.join(web_sessions.select("session_id"), "session_id", "left_anti").select(
        "session_id",
        "distinct_id",
        utc_date("session_start_at").alias("session_date"),
        "session_start_at",
        "session_duration_seconds",
        "campaign.*",
        "has_checkout_started",
        "events_in_session",
    )
