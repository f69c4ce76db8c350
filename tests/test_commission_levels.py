"""Periods of steady commission: an exhaustive search and planted shifts."""

from __future__ import annotations

import datetime as dt
import random
import statistics

import pytest
from pyspark.sql import functions as F

from revtrail.operators import commission_levels as levels
from revtrail.plans import finance
from revtrail.sources.tables import read_source
from tests.builders import d, money, table
from tests.conftest import data_dir


def distance(amounts):
    middle = statistics.median(amounts)
    return sum(abs(a - middle) for a in amounts)


def every_cut(n):
    """Starts of all ways to cut n days into periods of seven or more."""
    yield [0]
    for last in range(7, n - 6):
        for before in every_cut(last):
            yield [*before, last]


def test_distances_from_running_medians():
    amounts = [random.Random(2).randint(-9, 9) for _ in range(40)]
    expected = [distance(amounts[: k + 1]) for k in range(40)]
    assert levels.distances(amounts) == pytest.approx(expected)


def test_cuts_equal_an_exhaustive_search():
    rng = random.Random(6)
    for _ in range(120):
        n = rng.randint(1, 30)
        shift = rng.randint(0, n)
        amounts = [rng.choice([4, 5, 6, 5, 40]) * (1 if k < shift else rng.choice([2, 3])) for k in range(n)]
        cost = 2.8 * sum(amounts) / n

        def rank(starts):
            parts = zip(starts, [*starts[1:], n])
            total = sum(distance(amounts[a:b]) for a, b in parts) + cost * (len(starts) - 1)
            return round(total, 6), len(starts), starts

        assert levels.cut_at_shifts(amounts) == min(map(rank, every_cut(n)))[2]


def test_planted_shift_is_found_and_odd_days_are_not(spark):
    def day(firm, k, amount):
        date = d("2026-03-01") + dt.timedelta(days=k)
        return {"firm_id": firm, "commission_date": date, "commission_amount": money(amount)}

    rows = [day("drops", k, 100 + k % 3 if k < 20 else 50) for k in range(40)]
    rows += [day("steady", k, 900 if k == 11 else 100 + k % 5) for k in range(40)]
    rows += [day("new", k, 0) for k in range(3)] + [day("new", 3, None), day(None, 1, 5)]
    rows += [rows[0], day("drops", 39, 52)]  # a copy, and a second amount for the last day
    found = levels.commission_level_periods(table(spark, "ledger", rows)).collect()
    assert sorted((r["firm_id"], r["days"], r["level"], r["change"]) for r in found) == [
        ("drops", 20, 50.0, pytest.approx(-51 / 101)),
        ("drops", 20, 101.0, None),
        ("new", 3, 0.0, None),
        ("steady", 40, 102.0, None),
    ]


def test_ten_steady_years_are_one_period():
    rng = random.Random(1)
    assert levels.cut_at_shifts([rng.gauss(100, 5) for _ in range(3650)]) == [0]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_day_is_in_one_period(spark, folder):
    root = data_dir(folder)
    days = read_source(spark, root, "ledger").filter("commission_amount is not null")
    counted = finance.commission_level_periods(spark, root).agg(F.sum("days")).first()[0]
    assert counted == days.select("firm_id", "commission_date").distinct().count()
