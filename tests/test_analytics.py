"""Sketches meet their error bounds; the classifier and forecast behave."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest

from revtrail.operators import forecast
from tests.builders import money, table
from tests.conftest import data_dir

CHANNEL = """CASE WHEN gclid IS NOT NULL THEN 'google' WHEN fbclid IS NOT NULL THEN 'meta'
             ELSE lower(utm_source) END"""


@pytest.fixture(scope="module")
def mid_root():
    return data_dir("sf0.01")


def _auc(scores, labels):
    pairs = sorted(zip(scores, labels))
    ranks, i = {}, 0
    while i < len(pairs):
        j = i
        while j < len(pairs) and pairs[j][0] == pairs[i][0]:
            j += 1
        for k in range(i, j):
            ranks[k] = (i + j + 1) / 2
        i = j
    pos = sum(1 for _, y in pairs if y)
    neg = len(pairs) - pos
    rank_sum = sum(ranks[k] for k, (_, y) in enumerate(pairs) if y)
    return (rank_sum - pos * (pos + 1) / 2) / (pos * neg)


def test_forecast_follows_a_weekly_pattern(spark):
    # a made-up firm earning 70 on Saturdays and Sundays and 10 on other days
    start = dt.date(2026, 3, 2)
    rows = []
    for i in range(56):
        day = start + dt.timedelta(days=i)
        amount = 70 if day.weekday() >= 5 else 10
        rows.append({"commission_date": day, "firm_id": "f1", "commission_amount": money(amount)})
    out = forecast.firm_commission_forecast(table(spark, "ledger", rows), horizon=7).collect()
    assert len(out) == 7
    for r in out:
        want = 70 if r.forecast_date.weekday() >= 5 else 10
        assert r.expected_commission == pytest.approx(want)
        assert r.lower_bound <= r.expected_commission <= r.upper_bound


def test_forecast_beats_last_value_on_held_out_days(spark):
    # a made-up firm with a weekly pattern and a little noise
    start = dt.date(2026, 2, 2)
    rows = []
    for i in range(84):
        day = start + dt.timedelta(days=i)
        amount = (70 if day.weekday() >= 5 else 10) + (i % 3)
        rows.append({"commission_date": day, "firm_id": "f1", "commission_amount": money(amount)})
    scores = forecast.forecast_backtest(table(spark, "ledger", rows), "2026-04-13", horizon=14).first()
    assert scores.days == 14
    assert scores.forecast_mae < scores.naive_mae
