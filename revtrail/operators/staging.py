"""Staging models: typed, renamed views of the raw sources.

Staging fixes names and types once, so that every later model reads the same
columns.  Nothing here filters or deduplicates; that is left to the models and
to the data-quality rules, which report what staging lets through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revtrail.functions.columns import acquisition_channel, money

#: Columns of the staged orders.
STAGED_CHECKOUT_COLUMNS = [
    "tracknow_order_id",
    "created_at",
    "click_id",
    "affiliate_session_id",
    "firm_id",
    "status",
    "order_price",
    "referral_bonus",
    "coupon_used",
    "trading_platform",
    "first_order",
    "tracknow_user_id",
    "is_active_conversion",
]


def stage_checkouts(raw: DataFrame) -> DataFrame:
    """Affiliate orders with model names and the ``is_active_conversion`` flag.

    ``id`` becomes ``tracknow_order_id`` and ``user_id`` becomes
    ``tracknow_user_id``.  The flag is true only for a status of exactly
    ``active``; other spellings and NULL give false.
    """
    return raw.select(
        F.col("id").alias("tracknow_order_id"),
        "created_at",
        "click_id",
        "affiliate_session_id",
        "firm_id",
        "status",
        "order_price",
        "referral_bonus",
        "coupon_used",
        "trading_platform",
        "first_order",
        F.col("user_id").alias("tracknow_user_id"),
        F.col("status").eqNullSafe(F.lit("active")).alias("is_active_conversion"),
    )


def stage_sessions(raw: DataFrame) -> DataFrame:
    """Web sessions with ``distinct_id`` renamed and the acquisition ``channel``."""
    return raw.select(
        "session_id",
        F.col("distinct_id").alias("posthog_distinct_id"),
        "session_date",
        "session_start_at",
        "session_duration_seconds",
        "click_id_from_url",
        "fbclid",
        "gclid",
        "utm_source",
        "utm_medium",
        "utm_campaign",
        "utm_content",
        "country_code",
        "session_entry_pathname",
        "has_checkout_started",
        "has_tracknow_conversion",
        "events_in_session",
        acquisition_channel().alias("channel"),
    )


def stage_ledger(raw: DataFrame) -> DataFrame:
    """The finance commission sheet, five columns passed through."""
    return raw.select(
        "commission_date", "firm_id", "firm_name", "sales_amount", "commission_amount"
    )


def stage_touches(raw: DataFrame) -> DataFrame:
    """Tracking events, thirteen columns passed through."""
    return raw.select(
        "event_id",
        "event_at",
        "event_type",
        "posthog_distinct_id",
        "posthog_session_id",
        "affiliate_click_id",
        "affiliate_session_id",
        "gclid",
        "fbclid",
        "utm_source",
        "utm_medium",
        "utm_campaign",
        "utm_content",
    )


def stage_invoices(raw: DataFrame) -> DataFrame:
    """Accounting invoices typed and normalised.

    The ISO date text becomes a date and the amount text a decimal; currency is
    upper-cased and status lower-cased, neither trimmed.
    """
    return raw.select(
        "invoice_id",
        F.to_date(F.col("invoice_date"), "yyyy-MM-dd").alias("invoice_date"),
        "firm_id",
        money("invoice_amount_gbp").alias("invoice_amount_gbp"),
        F.upper("currency").alias("currency"),
        F.lower("status").alias("status"),
        "updated_at",
    )


def session_attributes(staged_sessions: DataFrame) -> DataFrame:
    """Session fields used for attribution, keyed by ``posthog_session_id``.

    Drops the duration and the landing-page click ID, which no model reads.
    """
    return staged_sessions.select(
        F.col("session_id").alias("posthog_session_id"),
        "posthog_distinct_id",
        "session_date",
        "session_start_at",
        "fbclid",
        "gclid",
        "utm_source",
        "utm_medium",
        "utm_campaign",
        "utm_content",
        "country_code",
        "session_entry_pathname",
        "has_checkout_started",
        "has_tracknow_conversion",
        "events_in_session",
        "channel",
    )
