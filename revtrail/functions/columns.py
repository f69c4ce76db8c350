"""Column expressions shared by the operators.

All helpers return ``Column`` objects built from ``pyspark.sql.functions`` so
they stay inside whole-stage code generation; none of them is a Python UDF.
Date and time helpers work on epoch arithmetic rather than the session time
zone, so results are the same whatever ``spark.sql.session.timeZone`` a caller
has set.
"""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Money is held as an exact decimal with three places, in GBP.
MONEY = "decimal(18,3)"

#: Microseconds in one day.
DAY_MICROS = 86_400_000_000

_HOUR_MICROS = 3_600_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: str | Column) -> Column:
    """Cast to the money type, decimal(18,3)."""
    return _col(c).cast(MONEY)


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, independent of the session zone."""
    micros = F.unix_micros(_col(ts))
    days = (micros - F.pmod(micros, F.lit(DAY_MICROS))) / F.lit(DAY_MICROS)
    return F.date_from_unix_date(days.cast("int"))


def utc_midnight(d: str | Column) -> Column:
    """Timestamp of midnight UTC at the start of a date."""
    return F.timestamp_micros(F.unix_date(_col(d)).cast("long") * F.lit(DAY_MICROS))


def utc_timestamp_literal(value: str | _dt.datetime | _dt.date) -> Column:
    """A timestamp literal read as UTC.

    Accepts a ``datetime`` (naive values are taken as UTC), a ``date`` (midnight
    UTC) or ISO text such as ``"2026-06-01 00:00:00"``.
    """
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value)
    if isinstance(value, _dt.date) and not isinstance(value, _dt.datetime):
        value = _dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    epoch = _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)
    delta = value - epoch
    micros = (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
    return F.timestamp_micros(F.lit(micros))


def date_literal(value: str | _dt.date) -> Column:
    """A date literal from a ``date`` or ISO text."""
    if isinstance(value, str):
        value = _dt.date.fromisoformat(value)
    return F.lit(value).cast("date")


def hours_between(later: str | Column, earlier: str | Column) -> Column:
    """``later - earlier`` in hours, as a double; negative when reversed."""
    diff = F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))
    return diff.cast("double") / F.lit(float(_HOUR_MICROS))


def acquisition_channel(
    gclid: str | Column = "gclid",
    fbclid: str | Column = "fbclid",
    utm_source: str | Column = "utm_source",
) -> Column:
    """Acquisition channel of a web session.

    ``google`` when a Google ad click ID is present, else ``meta`` when a
    Facebook click ID is present, else the lower-cased UTM source, untrimmed and
    possibly NULL.  An empty string counts as present.
    """
    return (
        F.when(_col(gclid).isNotNull(), F.lit("google"))
        .when(_col(fbclid).isNotNull(), F.lit("meta"))
        .otherwise(F.lower(_col(utm_source)))
    )


def any_present(*cols: str | Column) -> Column:
    """True when at least one of the columns is not NULL."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | _col(c).isNotNull()
    return cond


def safe_ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """``numerator / denominator`` as a double; NULL when the divisor is NULL or 0."""
    num = _col(numerator).cast("double")
    den = _col(denominator).cast("double")
    return F.when(den != F.lit(0.0), num / den)


def half_even_pct(part: str | Column, whole: str | Column) -> Column:
    """``100 * part / whole`` rounded half to even to one decimal.

    The rounding is decided on the exact quotient with integer arithmetic, so
    1 of 16 gives 6.2 and no floating-point error can move a value across a
    rounding boundary.  NULL when ``whole`` is NULL or 0.
    """
    p = _col(part).cast("long") * F.lit(1000)
    w = _col(whole).cast("long")
    w = F.when(w > 0, w)  # NULL divisor keeps pmod away from a zero
    r = F.pmod(p, w)
    q = ((p - r) / w).cast("long")
    rounded = (
        F.when(r * 2 > w, q + 1)
        .when((r * 2 == w) & (F.pmod(q, F.lit(2)) == 1), q + 1)
        .otherwise(q)
    )
    return rounded.cast("double") / F.lit(10.0)


def count_where(cond: Column) -> Column:
    """Number of rows where ``cond`` is true (NULL counts as false)."""
    return F.count_if(cond)


def sum_or_zero(c: str | Column) -> Column:
    """Sum of a money column, NULLs adding nothing and an empty sum giving 0."""
    return F.coalesce(F.sum(_col(c)), F.lit(Decimal("0"))).cast(MONEY)


def decimal_text(c: str | Column) -> Column:
    """Money as plain text with exactly three decimals and no exponent."""
    return money(c).cast("string")


def matches(c: str | Column, text: str) -> Column:
    """Case-insensitive substring test; NULL is false."""
    return F.coalesce(F.lower(_col(c)).contains(text.lower()), F.lit(False))
