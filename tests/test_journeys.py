"""Credit shared by removal effects: hand-solved journeys and the reference SQL."""

from __future__ import annotations

import numpy as np
import pytest

from revtrail.operators import journeys
from tests.builders import table, ts, web_session
from tests.support import duck_rows


def session(k, visitor, channel, day, won=False, **extra):
    return web_session(
        f"s{k:03}", visitor, day, utm_source=channel, has_tracknow_conversion=won, **extra
    )


def effects(spark, rows):
    found = journeys.channel_removal_effects(table(spark, "web_sessions", rows)).collect()
    return {r["channel"]: tuple(r)[1:] for r in found}


def test_three_channels_solved_by_hand(spark):
    # Journeys: a b won | a lost | b c won | c lost.  From the start, half of the journeys
    # begin in a and a quarter each in b and c; a leads to b or is lost, b converts or leads
    # to c, c converts or is lost.
    rows = [
        session(1, "v1", "A", "2026-05-01"),
        session(2, "v1", "b", "2026-05-03", won=True),
        session(3, "v1", "a", "2026-05-04"),
        session(4, "v2", "b", "2026-05-01"),
        session(5, "v2", "c", "2026-05-02", won=True),
        session(6, "v3", "c", "2026-05-02"),
    ]
    rows.append(dict(rows[0], utm_source="c", events_in_session=1))  # an older export
    found = effects(spark, rows)
    at_c = 1 / 2
    at_b = 1 / 2 + 1 / 2 * at_c
    at_a = 1 / 2 * at_b
    whole = at_a / 2 + at_b / 4 + at_c / 4
    without = {
        "a": at_b / 4 + at_c / 4,
        "b": at_c / 4,
        "c": (1 / 2 * 1 / 2) / 2 + 1 / 2 / 4,
    }
    lost = {c: 1 - q / whole for c, q in without.items()}
    assert {c: r[0] for c, r in found.items()} == {"a": 2, "b": 2, "c": 2}
    for c, effect in lost.items():
        assert found[c][1:] == pytest.approx((effect, 2 * effect / sum(lost.values())))


def test_without_conversions_nothing_is_credited(spark):
    rows = [session(1, "v", None, "2026-05-01"), session(2, "v", "a", "2026-05-02")]
    assert effects(spark, rows) == {None: (1, None, 0.0), "a": (1, None, 0.0)}
    assert effects(spark, []) == {}


def test_sessions_follow_each_other_across_hours(spark):
    starts = ["10:00", "10:59", "11:00", "13:30", None]
    rows = [
        dict(session(k, "v", str(k), "2026-05-01"), session_start_at=t and ts(f"2026-05-01 {t}"))
        for k, t in enumerate(starts)
    ] + [session(9, "v", "9", "2026-05-02")]
    frame = table(spark, "web_sessions", rows).selectExpr("*", "struct(utm_source as name) as state")
    pairs = [
        (b and b["name"], a and a["name"], n)
        for b, a, n in journeys.successive_sessions(frame).collect()
    ]
    order = [None, "0", "1", "2", "3", "4", "9", None]
    assert sorted(pairs, key=str) == sorted([(b, a, 1) for b, a in zip(order, order[1:])], key=str)


def test_too_many_channels_are_refused(spark, monkeypatch):
    monkeypatch.setattr(journeys, "MOST_CHANNELS", 1)
    rows = [session(k, "v", str(k), "2026-05-01") for k in range(2)]
    with pytest.raises(ValueError, match="utm_source"):
        effects(spark, rows)
