"""Matching the ledger with invoices that cover several days.

An invoice may settle a week of commission or carry a late date.  Day by day such
amounts never agree, but over a few successive days they even out.  Each firm's days
are cut into the periods that leave the fewest days unsettled.
"""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revtrail.functions.columns import money, sum_or_zero
from revtrail.operators.reconciliation import grade, live_invoices

#: Most days from the first to the last date of a period.
LONGEST_DAYS = 30
#: Most that the sums of a longer period may differ, in thousandths.
TOLERANCE = 10


def cut_into_periods(days: np.ndarray, variance: np.ndarray, settled: np.ndarray) -> list[int]:
    """Where the periods of a firm's days begin.

    ``days`` are day numbers in order, ``variance`` invoices less ledger in thousandths
    and ``settled`` whether a day agrees by itself.  Fewest unsettled days come first,
    then most periods, then shorter periods before longer ones.
    """
    n = len(days)
    so_far = np.append(0, np.cumsum(variance))
    # The best way to cut the days from each one on: unsettled days, fewer periods, length.
    best: list[tuple[int, int]] = [(0, 0)] * (n + 1)
    length = [1] * n
    for i in range(n - 1, -1, -1):
        unsettled, periods = best[i + 1]
        best[i] = (unsettled + (not settled[i]), periods - 1)
        reach = np.searchsorted(days, days[i] + LONGEST_DAYS, side="right")
        even = np.abs(so_far[i + 2 : reach + 1] - so_far[i]) <= TOLERANCE
        for end in np.flatnonzero(even) + i + 2:
            unsettled, periods = best[end]
            if (unsettled, periods - 1) < best[i]:
                best[i] = (unsettled, periods - 1)
                length[i] = int(end) - i
    starts, at = [], 0
    while at < n:
        starts.append(at)
        at += length[at]
    return starts


def _firm_periods(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("day", ignore_index=True)
    variance = (rows["invoiced"] - rows["ledger"]).to_numpy()
    starts = cut_into_periods(rows["day"].to_numpy(), variance, rows["settled"].to_numpy())
    period = np.zeros(len(rows), dtype=np.int64)
    period[starts] = 1
    found = rows.groupby(np.cumsum(period)).agg(
        firm_id=("firm_id", "first"),
        first_day=("day", "first"),
        last_day=("day", "last"),
        days=("day", "size"),
        ledger=("ledger", "sum"),
        invoiced=("invoiced", "sum"),
        settled=("settled", "first"),
    )
    found["settled"] |= found["days"] > 1
    return found


def _thousandths(amount: str) -> Column:
    return (F.col(amount) * 1000).cast("long")


def _amount(thousandths: str) -> Column:
    return money(F.col(thousandths).cast("decimal(18,0)") * F.lit(Decimal("0.001")))


def reconcile_invoice_periods(daily: DataFrame, staged_invoices: DataFrame) -> DataFrame:
    """Periods of successive days in which a firm's invoices and ledger agree.

    A firm's days are those with a ledger row or a live invoice.  Returns one row per
    period: ``firm_id``, ``first_date``, ``last_date``, ``days``, both sums and
    ``is_settled``.  A single day is settled unless its sums are graded a mismatch;
    longer periods exist only where the sums agree to the penny, within 30 days of the
    first date.  Every day is in one period.  NULL amounts count 0; rows without a date
    or firm are left out.

    Amounts are summed per firm and day first, so a task holds a firm's calendar at
    most, however many rows it has.
    """
    nothing = F.lit(Decimal("0"))
    rows = daily.select(
        "firm_id",
        F.col("commission_date").alias("date"),
        F.col("commission_amount").alias("ledger"),
        nothing.alias("invoiced"),
    ).unionByName(
        live_invoices(staged_invoices).select(
            "firm_id",
            F.col("invoice_date").alias("date"),
            nothing.alias("ledger"),
            F.col("invoice_amount_gbp").alias("invoiced"),
        )
    )
    by_day = (
        rows.filter("firm_id is not null and date is not null")
        .groupBy("firm_id", "date")
        .agg(sum_or_zero("ledger").alias("ledger"), sum_or_zero("invoiced").alias("invoiced"))
    )
    graded = grade(F.col("ledger"), F.col("invoiced"), F.col("invoiced") - F.col("ledger"))
    return (
        by_day.select(
            "firm_id",
            F.unix_date("date").cast("long").alias("day"),
            _thousandths("ledger").alias("ledger"),
            _thousandths("invoiced").alias("invoiced"),
            (graded != "mismatch").alias("settled"),
        )
        .groupBy("firm_id")
        .applyInPandas(
            _firm_periods,
            "firm_id string, first_day int, last_day int, days long, ledger long, "
            "invoiced long, settled boolean",
        )
        .select(
            "firm_id",
            F.date_from_unix_date("first_day").alias("first_date"),
            F.date_from_unix_date("last_day").alias("last_date"),
            "days",
            _amount("ledger").alias("ledger_commission"),
            _amount("invoiced").alias("invoice_commission"),
            F.col("settled").alias("is_settled"),
        )
    )
