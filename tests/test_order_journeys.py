"""Values that held at a row's time, and the sessions that led to each order."""

from __future__ import annotations

import random

from revtrail.functions.asof import ALWAYS, with_newest
from revtrail.operators.order_journeys import order_journeys
from tests.builders import order, table, ts, web_session

HOUR = 3_600_000_000


def test_newest_value_equals_a_search_of_all_marks(spark):
    rng = random.Random(3)
    times = [0, 1, HOUR - 1, HOUR, HOUR + 1, *(rng.randrange(-90 * HOUR, 90 * HOUR) for _ in range(60))]
    # One key holds most rows and a mark for all time; another one's marks are NULL at times.
    rows = [(n, rng.choice("aaaabcd") if n % 9 else None, rng.choice(times)) for n in range(500)]
    marks = {(rng.choice("abbc"), rng.choice(times)): rng.choice(["x", "y", None]) for _ in range(60)}
    marks["a", ALWAYS] = "first"
    found = with_newest(
        spark.createDataFrame(rows, "n int, k string, at long"),
        spark.createDataFrame([(*m, v) for m, v in marks.items()], "k string, at long, v string"),
        "k",
        "v",
    ).collect()
    assert len(found) == len(rows)
    for n, key, at, value in found:
        assert rows[n] == (n, key, at)
        earlier = [m for m in marks if m[0] == key and m[1] <= at]
        assert value == (marks[max(earlier)] if earlier else None)


def session(k, visitor, start, channel):
    return web_session(f"s{k}", visitor, start[:10], session_start_at=ts(start), utm_source=channel)


def test_visitors_change_hands_between_orders(spark):
    links = [
        {"tracknow_user_id": u, "posthog_distinct_id": v, "linked_at": ts(at)}
        for u, v, at in [
            ("ann", "phone", "2026-05-02 12:00"),
            ("ann", "laptop", "2026-05-01 12:00"),
            ("bob", "laptop", "2026-05-04 00:00"),
            ("cat", "laptop", "2026-05-04 00:00"),
        ]
    ]
    sessions = [
        session(1, "phone", "2026-05-01 08:00", "A"),  # before its first link: Ann's
        session(2, "laptop", "2026-05-02 08:00", None),
        session(3, "laptop", "2026-05-03 10:00", "b"),  # at the moment of the order
        session(4, "phone", "2026-05-03 10:01", "c"),
        session(5, "laptop", "2026-05-04 00:00", "d"),  # Bob's from now on
        session(6, "other", "2026-05-02 08:00", "e"),
    ]
    orders = [
        order("o1", "2026-05-03 10:00", user="ann"),
        order("o1", "2026-05-09 10:00", user="ann", status="refunded"),
        order("o2", "2026-05-05 10:00", user="ann"),
        order("o3", "2026-05-05 10:00", user="bob"),
        order("o4", "2026-05-05 10:00", user="cat"),
        order("o5", "2026-05-05 10:00"),
    ]
    found = {
        r["tracknow_order_id"]: (r["channels"], r["visitors"], r["first_session_at"] is None)
        for r in order_journeys(
            table(spark, "checkouts", orders),
            table(spark, "web_sessions", sessions + sessions[:1]),
            table(spark, "identity_links", links),
        ).collect()
    }
    assert found == {
        "o1": (["a", None, "b"], 2, False),
        "o2": (["c"], 1, False),
        "o3": (["d"], 1, False),
        "o4": ([], 0, True),
        "o5": ([], 0, True),
    }
