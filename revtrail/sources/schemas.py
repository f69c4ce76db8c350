"""Declared schemas of the raw sources.

Types are declared once here and applied when a table is read, so the models
never depend on what a file format happens to infer.  Money is
``decimal(18,3)`` in GBP, timestamps are instants (``timestamp``), and every
column is nullable so that the data-quality rules can report violations instead
of the reader failing.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 3)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


S, TS, D, L, B = T.StringType(), T.TimestampType(), T.DateType(), T.LongType(), T.BooleanType()

#: Affiliate orders, one row per order version.
CHECKOUTS = _schema(
    ("id", S),
    ("created_at", TS),
    ("click_id", S),
    ("affiliate_session_id", S),
    ("firm_id", S),
    ("status", S),
    ("order_price", MONEY),
    ("referral_bonus", MONEY),
    ("coupon_used", S),
    ("trading_platform", S),
    ("first_order", B),
    ("user_id", S),
    ("account_size", S),
)

#: Paid web sessions from the product-analytics export.
WEB_SESSIONS = _schema(
    ("session_id", S),
    ("distinct_id", S),
    ("session_date", D),
    ("session_start_at", TS),
    ("session_duration_seconds", L),
    ("click_id_from_url", S),
    ("fbclid", S),
    ("gclid", S),
    ("utm_source", S),
    ("utm_medium", S),
    ("utm_campaign", S),
    ("utm_content", S),
    ("country_code", S),
    ("session_entry_pathname", S),
    ("has_checkout_started", B),
    ("has_tracknow_conversion", B),
    ("events_in_session", L),
)

#: First-party tracking events linking browser, web session, click and ad IDs.
TOUCHES = _schema(
    ("event_id", S),
    ("event_at", TS),
    ("event_type", S),
    ("posthog_distinct_id", S),
    ("posthog_session_id", S),
    ("affiliate_click_id", S),
    ("affiliate_session_id", S),
    ("gclid", S),
    ("fbclid", S),
    ("utm_source", S),
    ("utm_medium", S),
    ("utm_campaign", S),
    ("utm_content", S),
)

#: The finance team's daily commission sheet.
LEDGER = _schema(
    ("commission_date", D),
    ("firm_id", S),
    ("firm_name", S),
    ("sales_amount", MONEY),
    ("commission_amount", MONEY),
)

#: Accounting invoices as landed: date and amount are still text.
INVOICES = _schema(
    ("invoice_id", S),
    ("invoice_date", S),
    ("firm_id", S),
    ("invoice_amount_gbp", S),
    ("currency", S),
    ("status", S),
    ("updated_at", TS),
)

#: Firm master data.
FIRMS = _schema(("id", S), ("name", S), ("country_code", S))

#: Links between affiliate users and web visitors.
IDENTITY_LINKS = _schema(
    ("tracknow_user_id", S),
    ("posthog_distinct_id", S),
    ("linked_at", TS),
    ("link_source", S),
)

#: Raw source name -> declared schema.
SOURCES: dict[str, T.StructType] = {
    "checkouts": CHECKOUTS,
    "web_sessions": WEB_SESSIONS,
    "touches": TOUCHES,
    "ledger": LEDGER,
    "invoices": INVOICES,
    "firms": FIRMS,
    "identity_links": IDENTITY_LINKS,
}

#: Export headers of the order and session exports, mapped to raw column names.
EXPORT_RENAMES: dict[str, dict[str, str]] = {
    "checkouts": {
        "tracknow_order_id": "id",
        "created_date": "created_at",
        "tracknow_user_id": "user_id",
        "order_price_gbp": "order_price",
        "referral_bonus_gbp": "referral_bonus",
    },
    "web_sessions": {"posthog_distinct_id": "distinct_id"},
}


def export_schema(source: str) -> T.StructType:
    """Declared schema of a source under its export headers."""
    back = {raw: header for header, raw in EXPORT_RENAMES.get(source, {}).items()}
    return T.StructType(
        [T.StructField(back.get(f.name, f.name), f.dataType, True) for f in SOURCES[source].fields]
    )
