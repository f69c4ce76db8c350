"""Survival of visitors until their first order, against a hand-worked table."""

from __future__ import annotations

import pytest

from revtrail.operators.first_orders import time_to_first_order
from tests.builders import table, web_session


def test_hand_worked_curve(spark):
    # Five visitors of one channel: orders after 0, 2 and 2 days; one is observed for a day
    # and one for four.  The last one comes from a channel without orders.
    visits = [
        ("v1", "A", "2026-05-01", True),
        ("v2", "a", "2026-05-01", False),
        ("v2", "b", "2026-05-03", True),
        ("v2", "b", "2026-05-04", True),
        ("v3", "a", "2026-05-02", False),
        ("v3", None, "2026-05-04", True),
        ("v4", "a", "2026-05-04", False),
        ("v5", "a", "2026-05-01", False),
        ("v6", None, "2026-05-05", False),
    ]
    rows = [
        web_session(f"s{k}", v, day, utm_source=c, has_tracknow_conversion=won)
        for k, (v, c, day, won) in enumerate(visits)
    ]
    found = time_to_first_order(table(spark, "web_sessions", rows + rows[:2])).collect()
    assert sorted(tuple(r)[:4] for r in found) == [("a", 0, 5, 1), ("a", 2, 3, 2)]
    shares = {r["days"]: r["share_ordered"] for r in found}
    assert shares == pytest.approx({0: 1 / 5, 2: 1 - 4 / 5 * 1 / 3})
    assert time_to_first_order(table(spark, "web_sessions", [])).collect() == []
