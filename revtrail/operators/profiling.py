"""Profiling: where tracking identifiers are missing and how much money is affected.

Each profile is a lazy aggregate.  Wide profiles (NULL counts of every column,
completeness of several identifiers) compute all counts in one pass over the
table and then ``unpivot`` the single result row, so a table is scanned once
however many columns it has.  Nothing is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revtrail.functions.columns import (
    half_even_pct,
    safe_ratio,
    sum_or_zero,
    utc_date,
    utc_midnight,
)


def null_profile(df: DataFrame, source: str) -> DataFrame:
    """Columns of ``df`` holding NULLs, with count and percentage, most first.

    ``null_pct`` is rounded half to even to one decimal on the exact quotient.
    Empty strings are values, not NULLs.
    """
    cols = df.columns
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in cols],
    )
    long = counts.unpivot("_rows", cols, "column_name", "null_count")
    return (
        long.filter(F.col("null_count") > 0)
        .select(
            F.lit(source).alias("source"),
            "column_name",
            F.col("null_count").cast("long").alias("null_count"),
            half_even_pct("null_count", "_rows").alias("null_pct"),
        )
        .orderBy(F.desc("null_count"), "column_name")
    )


def identifier_completeness(tables: Mapping[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Share of rows carrying each identifier, one row per ``table column``.

    ``tables`` maps a table name to ``(frame, columns)``.  Each table is
    scanned once.
    """
    parts = []
    for name, (df, cols) in tables.items():
        counts = df.agg(
            F.count(F.lit(1)).alias("total"),
            *[F.count(F.col(c)).alias(c) for c in cols],
        )
        long = counts.unpivot("total", list(cols), "column", "non_null")
        parts.append(
            long.select(
                F.concat(F.lit(name + " "), F.col("column")).alias("field"),
                F.col("non_null").cast("long").alias("non_null"),
                F.col("total").cast("long").alias("total"),
            )
        )
    stacked = reduce(DataFrame.unionByName, parts)
    return stacked.withColumn("completeness_pct", half_even_pct("non_null", "total"))


def gap_summary(
    df: DataFrame, id_col: str = "affiliate_session_id", amount_col: str = "referral_bonus"
) -> DataFrame:
    """Rows missing ``id_col``, the gap rate and the amount affected, as one row."""
    missing = F.col(id_col).isNull()
    return df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(missing).alias("missing_rows"),
        sum_or_zero(F.when(missing, F.col(amount_col))).alias("affected_commission"),
        sum_or_zero(amount_col).alias("total_commission"),
    ).select(
        "total_rows",
        "missing_rows",
        safe_ratio("missing_rows", "total_rows").alias("gap_rate"),
        "affected_commission",
        "total_commission",
        safe_ratio("affected_commission", "total_commission").alias("affected_share"),
    )


def key_overlap(left: DataFrame, left_key: str, right: DataFrame, right_key: str) -> DataFrame:
    """Distinct non-NULL keys on each side, compared as exact text, and the shared count.

    Both sides are tagged and stacked, then grouped once by key - one shuffle
    of distinct keys, with no join.
    """
    lhs = left.select(
        F.col(left_key).cast("string").alias("_key"), F.lit(1).alias("_l"), F.lit(0).alias("_r")
    )
    rhs = right.select(
        F.col(right_key).cast("string").alias("_key"), F.lit(0).alias("_l"), F.lit(1).alias("_r")
    )
    per_key = (
        lhs.unionByName(rhs)
        .filter(F.col("_key").isNotNull())
        .groupBy("_key")
        .agg(F.max("_l").alias("_l"), F.max("_r").alias("_r"))
    )
    return per_key.agg(
        F.coalesce(F.sum("_l"), F.lit(0)).cast("long").alias("left_keys"),
        F.coalesce(F.sum("_r"), F.lit(0)).cast("long").alias("right_keys"),
        F.count_if((F.col("_l") == 1) & (F.col("_r") == 1)).alias("shared_keys"),
    )


def date_coverage(dated: Mapping[str, tuple[DataFrame, object]]) -> DataFrame:
    """First and last date per source, and the inclusive span in days.

    ``dated`` maps a source name to ``(frame, date column or expression)``.
    """
    parts = []
    for name, (df, expr) in dated.items():
        d = F.col(expr) if isinstance(expr, str) else expr
        parts.append(
            df.agg(F.min(d).alias("min_date"), F.max(d).alias("max_date")).select(
                F.lit(name).alias("source"), "min_date", "max_date"
            )
        )
    return reduce(DataFrame.unionByName, parts).withColumn(
        "days_inclusive", (F.datediff("max_date", "min_date") + 1).cast("int")
    )


def pre_coverage_gap(
    orders: DataFrame,
    sessions: DataFrame,
    ts_col: str = "created_at",
    id_col: str = "affiliate_session_id",
    date_col: str = "session_date",
) -> DataFrame:
    """Orders before web-session coverage begins, and how many lack ``id_col``.

    The cutoff is the earliest session date, as midnight UTC; it is a scalar
    subquery computed once and compared with every order.
    """
    cutoff = sessions.agg(F.min(date_col)).scalar()
    before = F.col(ts_col) < utc_midnight(cutoff)
    return orders.agg(
        F.count_if(before).alias("orders_before"),
        F.count_if(before & F.col(id_col).isNull()).alias("missing_before"),
    ).select(cutoff.alias("cutoff"), "orders_before", "missing_before")


def missingness_patterns(
    df: DataFrame,
    id_cols: Mapping[str, str] | None = None,
) -> DataFrame:
    """Rows per combination of missing identifiers, largest first.

    ``id_cols`` maps an output flag name to the column it tests.
    """
    id_cols = id_cols or {
        "missing_click_id": "click_id",
        "missing_affiliate_session": "affiliate_session_id",
        "missing_user_id": "user_id",
    }
    flags = [F.col(c).isNull().alias(name) for name, c in id_cols.items()]
    return (
        df.groupBy(*flags)
        .agg(F.count(F.lit(1)).alias("conversions"))
        .orderBy(F.desc("conversions"), *id_cols.keys())
    )


def distribution_by_flag(
    df: DataFrame,
    dimensions: Sequence[str] = ("status", "first_order", "account_size"),
    flag_col: str = "affiliate_session_id",
    flag_name: str = "missing_affiliate_session",
) -> DataFrame:
    """Percent of each category within each flag value, per dimension.

    For a dimension, rows with a NULL category are left out; the flag is
    ``flag_col IS NULL``.  Every category occurring is reported under every
    flag value occurring, a pair that never occurs giving 0.  All dimensions are
    counted in one pass over the rows, with one column per flag value, so zero
    cells need no join.
    """
    missing = F.col(flag_col).isNull()
    values = F.array(
        *[
            F.struct(F.lit(dim).alias("dimension"), F.col(dim).cast("string").alias("category"))
            for dim in dimensions
        ]
    )
    counts = (
        df.select(missing.alias("_missing"), F.explode(values).alias("_value"))
        .select("_missing", "_value.*")
        .filter(F.col("category").isNotNull())
        .groupBy("dimension", "category")
        .agg(F.count_if("_missing").alias("_t"), F.count_if(~F.col("_missing")).alias("_f"))
    )
    whole = Window.partitionBy("dimension")

    def cell(flag: bool, count: str) -> Column:
        return F.struct(
            F.lit(flag).alias("flag"),
            F.col(count).alias("n"),
            F.sum(count).over(whole).alias("total"),
        )

    return (
        counts.select("dimension", "category", F.array(cell(True, "_t"), cell(False, "_f")).alias("_c"))
        .select("dimension", "category", F.explode("_c").alias("_cell"))
        .filter(F.col("_cell.total") > 0)
        .select(
            "dimension",
            F.col("_cell.flag").alias(flag_name),
            "category",
            half_even_pct("_cell.n", "_cell.total").alias("pct"),
        )
    )


def daily_gap(
    df: DataFrame,
    ts_col: str = "created_at",
    id_col: str = "affiliate_session_id",
    amount_col: str = "referral_bonus",
) -> DataFrame:
    """Orders and commission per UTC day among rows missing ``id_col``."""
    return (
        df.filter(F.col(id_col).isNull())
        .groupBy(utc_date(ts_col).alias("created_date"))
        .agg(
            F.count(F.lit(1)).alias("conversions"),
            sum_or_zero(amount_col).alias("commission"),
        )
    )


def affected_rows(df: DataFrame, id_col: str = "affiliate_session_id") -> DataFrame:
    """Orders missing ``id_col``: nine columns, oldest first, largest commission first."""
    return (
        df.filter(F.col(id_col).isNull())
        .select(
            F.col("id").alias("tracknow_order_id"),
            "created_at",
            "click_id",
            "affiliate_session_id",
            F.col("user_id").alias("tracknow_user_id"),
            "status",
            "referral_bonus",
            "first_order",
            "account_size",
        )
        .orderBy(F.asc_nulls_last("created_at"), F.desc_nulls_last("referral_bonus"))
    )


def integrity_summary(checkouts: DataFrame, sessions: DataFrame) -> DataFrame:
    """One-row integrity summary of the order and session sources."""
    overlap = key_overlap(checkouts, "click_id", sessions, "click_id_from_url")
    return checkouts.agg(
        F.count(F.lit(1)).alias("checkout_rows"),
        F.count_if(F.col("affiliate_session_id").isNull()).alias("missing_affiliate_session"),
        F.count_if(F.col("click_id").isNull()).alias("missing_click_id"),
    ).select(
        "checkout_rows",
        sessions.agg(F.count(F.lit(1))).scalar().alias("session_rows"),
        "missing_affiliate_session",
        "missing_click_id",
        sessions.agg(F.count_if(F.col("has_tracknow_conversion"))).scalar().alias(
            "converting_sessions"
        ),
        overlap.select("shared_keys").scalar().alias("exact_click_matches"),
    )


def _duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    return (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.count_if(F.col("n") > 1).alias("observed"))
    )


def sample_assertions(
    checkouts: DataFrame,
    sessions: DataFrame,
    expected_checkouts: int = 100,
    expected_sessions: int = 200,
) -> DataFrame:
    """Row counts, key uniqueness and click-ID overlap against expected values.

    All five assertions are reported even when some fail.
    """
    def row(name, frame, expected):
        return frame.select(
            F.lit(name).alias("assertion"),
            F.col("observed").cast("long").alias("observed"),
            F.lit(expected).cast("long").alias("expected"),
        )

    overlap = key_overlap(checkouts, "click_id", sessions, "click_id_from_url")
    parts = [
        row("checkout_rows", checkouts.agg(F.count(F.lit(1)).alias("observed")), expected_checkouts),
        row("session_rows", sessions.agg(F.count(F.lit(1)).alias("observed")), expected_sessions),
        row("duplicate_order_ids", _duplicate_keys(checkouts, "id"), 0),
        row("duplicate_session_ids", _duplicate_keys(sessions, "session_id"), 0),
        row("exact_click_matches", overlap.select(F.col("shared_keys").alias("observed")), 0),
    ]
    return reduce(DataFrame.unionByName, parts).withColumn(
        "result",
        F.when(F.col("observed") == F.col("expected"), F.lit("PASS")).otherwise(F.lit("FAIL")),
    )


def distribution_table(long: DataFrame, flag_name: str = "missing_affiliate_session") -> DataFrame:
    """The long output of ``distribution_by_flag`` pivoted to one column per flag value.

    The flag has two values, so the pivot list is given explicitly and Spark
    needs no extra pass to discover it.
    """
    return (
        long.groupBy("dimension", "category")
        .pivot(flag_name, [True, False])
        .agg(F.first("pct"))
        .withColumnRenamed("true", f"{flag_name}_pct")
        .withColumnRenamed("false", f"not_{flag_name}_pct")
    )
