"""Periods in which a firm's commission stays at one level.

A report of single odd days does not tell a bad day from the start of a worse month.
Here each firm's history is cut where its level shifts for good: a cut has to save more
distance from the level than it costs, so one odd day never makes a period.
"""

from __future__ import annotations

from heapq import heappush, heappushpop

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revtrail.functions.columns import safe_ratio

#: Fewest days of a period, unless the firm has fewer.
SHORTEST_DAYS = 7
#: What a further period costs, in mean amounts: a shift by 40% that lasts seven days.
SHIFT_COST = 2.8


def distances(amounts: list[float]) -> list[float]:
    """Summed distance of the first 1, 2, ... amounts from their median."""
    lower: list[float] = []  # negated, so that the largest comes first
    upper: list[float] = []
    below = above = 0.0
    found = []
    for amount in amounts:
        # The new amount passes through one half; what leaves it joins the other.
        if len(lower) == len(upper):
            moved = heappushpop(upper, amount)
            above += amount - moved
            heappush(lower, -moved)
            below += moved
        else:
            moved = -heappushpop(lower, -amount)
            below += amount - moved
            heappush(upper, moved)
            above += moved
        middle = -lower[0] if len(lower) > len(upper) else 0.0
        found.append(above - below + middle)
    return found


def cut_at_shifts(amounts: list[float]) -> list[int]:
    """Where the periods of steady level begin in a firm's amounts, in date order.

    The cheapest cut wins, then fewer periods, then earlier starts.
    """
    n = len(amounts)
    if n < 2 * SHORTEST_DAYS:
        return [0]
    cost = SHIFT_COST * float(np.mean(np.abs(amounts)))
    # From each day on: distance and number of periods of the best cut, and its first length.
    # Both are kept apart so that equal cuts compare equal.
    best: list[tuple[float, int] | None] = [None] * n + [(0.0, 0)]
    length = [0] * n
    for i in range(n - SHORTEST_DAYS, -1, -1):
        least = None
        for size, distance in enumerate(distances(amounts[i:]), 1):
            rest = best[i + size]
            if size < SHORTEST_DAYS or rest is None:
                continue
            total, periods = distance + rest[0], rest[1] + 1
            rank = (total + cost * periods, periods)
            if least is None or rank < least:
                least, best[i], length[i] = rank, (total, periods), size
    starts, at = [], 0
    while at < n:
        starts.append(at)
        at += length[at]
    return starts


def _firm_levels(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("day", ignore_index=True)
    starts = np.zeros(len(rows), dtype=np.int64)
    starts[cut_at_shifts(rows["amount"].tolist())] = 1
    found = rows.groupby(np.cumsum(starts)).agg(
        firm_id=("firm_id", "first"),
        first_day=("day", "first"),
        last_day=("day", "last"),
        days=("day", "size"),
        level=("amount", "median"),
    )
    found["level"] /= 1000
    found["previous"] = found["level"].shift()
    return found


def commission_level_periods(daily: DataFrame) -> DataFrame:
    """Each firm's commission history as periods of steady level.

    Returns one row per period: ``firm_id``, ``first_date``, ``last_date``, ``days``,
    ``level`` (the median daily commission) and ``change`` from the level before,
    relative to it; NULL for a firm's first period and after a level of 0.  A day with
    several different amounts counts with their mean.  Days without an amount and rows
    without a firm or date are left out.

    Rows are reduced to one per firm and day first, so a task holds a firm's calendar at
    most.  Its time grows with the square of the firm's days: seconds for ten years.
    """
    amounts = (
        daily.filter("firm_id is not null and commission_date is not null")
        .filter("commission_amount is not null")
        .select("firm_id", "commission_date", "commission_amount")
        .distinct()
        .groupBy("firm_id", "commission_date")
        # In thousandths, sums of amounts are exact.
        .agg(
            F.sum((F.col("commission_amount") * 1000).cast("long")).alias("total"),
            F.count("*").alias("n"),
        )
        .select(
            "firm_id",
            F.unix_date("commission_date").alias("day"),
            (F.col("total") / F.col("n")).alias("amount"),
        )
    )
    return (
        amounts.groupBy("firm_id")
        .applyInPandas(
            _firm_levels,
            "firm_id string, first_day int, last_day int, days long, level double, previous double",
        )
        .select(
            "firm_id",
            F.date_from_unix_date("first_day").alias("first_date"),
            F.date_from_unix_date("last_day").alias("last_date"),
            "days",
            "level",
            safe_ratio(F.col("level") - F.col("previous"), F.abs("previous")).alias("change"),
        )
    )
