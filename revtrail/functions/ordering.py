"""Pick one row per key by an ordering, as an aggregate combined map-side.

``pick_one`` is the building block for "newest version per order", "newest
event per click and web session" and "best candidate per order".  A window
``row_number() == 1`` would sort every partition and send all rows of a hot key
to one task; ``min_by`` / ``max_by`` over a sort-key struct is a declarative
aggregate, so Spark combines partial results map-side before the shuffle and a
key holding a third of all rows costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NEGATABLE = (
    T.ByteType,
    T.ShortType,
    T.IntegerType,
    T.LongType,
    T.FloatType,
    T.DoubleType,
    T.DecimalType,
)


def _sort_elements(df: DataFrame, name: str, direction: str, for_max: bool) -> list[Column]:
    """Struct fields that order ``name`` in ``direction`` with NULLs last."""
    c = F.col(name)
    if for_max:
        # Under max a larger struct wins: present values beat NULL.
        return [c.isNotNull(), c]
    if direction == "asc":
        return [c.isNull(), c]
    dtype = df.schema[name].dataType
    if isinstance(dtype, T.TimestampType | T.TimestampNTZType):
        neg = -F.unix_micros(c)
    elif isinstance(dtype, T.DateType):
        neg = -F.unix_date(c)
    elif isinstance(dtype, T.BooleanType):
        neg = ~c
    elif isinstance(dtype, _NEGATABLE):
        neg = -c
    else:
        raise ValueError(f"descending order on {dtype} needs an all-descending ordering")
    return [c.isNull(), neg]


def pick_one(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[tuple[str, str]],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Keep one row per ``keys``: the first under ``order``, NULLs last.

    ``order`` is a list of ``(column, "asc" | "desc")``.  Grouping treats NULL
    keys as equal, as SQL ``GROUP BY`` does.  Rows that tie on every order column
    are interchangeable; include enough columns in ``order`` to make the choice
    deterministic.  ``columns`` lists the output columns besides the keys
    (default: all others, in input order).
    """
    keys = list(keys)
    if columns is None:
        columns = [c for c in df.columns if c not in keys]
    directions = {d for _, d in order}
    if not directions <= {"asc", "desc"}:
        raise ValueError(f"unknown direction in {order}")
    for_max = directions == {"desc"}
    elements: list[Column] = []
    for name, direction in order:
        elements.extend(_sort_elements(df, name, direction, for_max))
    sort_key = F.struct(*[e.alias(f"k{i}") for i, e in enumerate(elements)])
    payload = F.struct(*[F.col(c) for c in columns])
    agg = F.max_by(payload, sort_key) if for_max else F.min_by(payload, sort_key)
    return df.groupBy(*keys).agg(agg.alias("_picked")).select(*keys, "_picked.*")
