"""Small hand-built raw tables for unit tests.

All IDs, names and amounts here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from revtrail.sources.schemas import SOURCES

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    """A UTC timestamp from ``YYYY-MM-DD HH:MM[:SS]``."""
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def money(x) -> Decimal | None:
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.001"))


def table(spark, name: str, rows: list[dict]):
    """A raw table of ``name`` from dicts; missing columns are NULL."""
    schema = SOURCES[name]
    data = [tuple(row.get(f.name) for f in schema.fields) for row in rows]
    return spark.createDataFrame(data, schema)


def order(id, created, click=None, aff=None, firm="f1", status="active", bonus=10, user=None, **extra):
    row = {
        "id": id,
        "created_at": ts(created),
        "click_id": click,
        "affiliate_session_id": aff,
        "firm_id": firm,
        "status": status,
        "order_price": money(100),
        "referral_bonus": money(bonus),
        "user_id": user,
    }
    row.update(extra)
    return row


def touch(event_id, at, click=None, aff=None, session=None, visitor=None, **extra):
    row = {
        "event_id": event_id,
        "event_at": ts(at),
        "event_type": "pageview",
        "affiliate_click_id": click,
        "affiliate_session_id": aff,
        "posthog_session_id": session,
        "posthog_distinct_id": visitor,
    }
    row.update(extra)
    return row


def web_session(session_id, visitor="v1", day="2026-05-01", **extra):
    row = {
        "session_id": session_id,
        "distinct_id": visitor,
        "session_date": d(day),
        "session_start_at": ts(day + " 10:00"),
        "has_tracknow_conversion": False,
        "events_in_session": 3,
    }
    row.update(extra)
    return row
