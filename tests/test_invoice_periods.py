"""Periods of invoices against every possible way to cut a firm's days."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from revtrail.operators import invoice_periods, staging
from revtrail.operators.invoice_periods import cut_into_periods
from revtrail.plans import finance
from revtrail.sources.tables import read_source
from tests.builders import d, money, table
from tests.conftest import data_dir


def every_cut(n):
    """Lengths of periods that add up to n days."""
    if n == 0:
        yield []
    for first in range(1, n + 1):
        for rest in every_cut(n - first):
            yield [first, *rest]


def test_cuts_equal_an_exhaustive_search():
    rng = random.Random(5)
    for _ in range(300):
        n = rng.randint(1, 9)
        days = sorted(rng.sample(range(45), n))
        variance = [rng.choice([0, 0, 5, 1000, -1000, 2000, -995]) for _ in range(n)]
        settled = [abs(v) <= 10 for v in variance]

        def rank(lengths):
            at = unsettled = 0
            for length in lengths:
                last = at + length - 1
                if length == 1:
                    unsettled += not settled[at]
                elif days[last] - days[at] > 30 or abs(sum(variance[at : last + 1])) > 10:
                    return None
                at += length
            return unsettled, -len(lengths), lengths

        expected = min(r for r in map(rank, every_cut(n)) if r)[2]
        starts = cut_into_periods(np.array(days), np.array(variance), np.array(settled))
        assert np.diff([*starts, n]).tolist() == expected


def test_a_weekly_invoice_settles_its_days(spark):
    ledger = [
        {"firm_id": firm, "commission_date": d(f"2026-05-0{k}"), "commission_amount": money(amount)}
        for firm, k, amount in [("a", 1, 10), ("a", 2, 20), ("a", 4, 30), ("a", 6, 7), ("b", 1, None)]
    ]
    invoices = [
        {"invoice_id": i, "firm_id": firm, "invoice_date": date, "invoice_amount_gbp": x, "status": s}
        for i, firm, date, x, s in [
            ("i1", "a", "2026-05-05", "60.00", "Paid"),
            ("i2", "a", "2026-05-06", "9.00", "VOID"),
            ("i3", None, "2026-05-06", "9.00", "Paid"),
        ]
    ]
    found = invoice_periods.reconcile_invoice_periods(
        staging.stage_ledger(table(spark, "ledger", ledger)),
        staging.stage_invoices(table(spark, "invoices", invoices)),
    )
    assert sorted(map(tuple, found.collect())) == [
        ("a", d("2026-05-01"), d("2026-05-05"), 4, money(60), money(60), True),
        ("a", d("2026-05-06"), d("2026-05-06"), 1, money(7), money(0), False),
        ("b", d("2026-05-01"), d("2026-05-01"), 1, money(0), money(0), True),
    ]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_day_and_amount_is_in_one_period(spark, folder):
    root = data_dir(folder)
    found = finance.reconcile_invoice_periods(spark, root)
    periods = found.agg(F.sum("ledger_commission"), F.sum("invoice_commission"), F.sum("days"))
    ledger = read_source(spark, root, "ledger").select("firm_id", F.col("commission_date").alias("at"))
    live = staging.stage_invoices(read_source(spark, root, "invoices")).filter(
        "status not in ('void', 'cancelled') and firm_id is not null and invoice_date is not null"
    )
    days = ledger.union(live.select("firm_id", "invoice_date")).distinct().count()
    paid = read_source(spark, root, "ledger").agg(F.sum("commission_amount")).first()[0]
    assert tuple(periods.first()) == (paid, live.agg(F.sum("invoice_amount_gbp")).first()[0], days)
