"""Joins whose hot keys Spark can split while it runs.

A hash join sends all rows of a key to one task.  Adaptive execution splits such a
partition once it has measured it, but only where both sides were shuffled for the
join.  A side that was just aggregated by the same key is not: Spark reuses its
partitioning, and a hot key on the other side stays in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_HASH = "_join_hash"


def splittable_join(
    rows: DataFrame, values: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` with ``values``, which has one row per key, on the columns ``on``.

    The result is that of a plain join.  A hash of the key joins along with it, so the
    partitioning of an aggregate never serves the join and both sides are shuffled:
    ``values`` once more, in return for hot keys in ``rows`` that are split.
    """
    hashed = F.hash(*on)
    return (
        rows.withColumn(_HASH, hashed)
        .join(values.withColumn(_HASH, hashed), [_HASH, *on], how)
        .drop(_HASH)
    )
