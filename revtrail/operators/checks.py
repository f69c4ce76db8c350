"""Row-level validation and check-result producers.

Check results share one shape - ``check_name, check_run_at, severity,
observed_value, threshold, status, details`` - so that every check lands in the
same monitoring table as the reconciliation checks.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revtrail.functions.columns import (
    date_literal,
    hours_between,
    sum_or_zero,
    utc_date,
    utc_timestamp_literal,
)
from revtrail.operators.quality import ORDER_STATUSES, check_unique
from revtrail.operators.reconciliation import CHECK_COLUMNS, live_invoices, run_time

def quarantine_rules() -> dict[str, Column]:
    """Row rules applied to raw orders before staging: name -> broken-when."""
    return {
        "firm_id_null": F.col("firm_id").isNull(),
        "id_null": F.col("id").isNull(),
        "status_not_accepted": F.col("status").isNotNull()
        & ~F.col("status").isin(*ORDER_STATUSES),
    }


def quarantine_reasons(raw_checkouts: DataFrame) -> DataFrame:
    """Every raw order with ``reasons``: the names of the rules it breaks, sorted."""
    rules = quarantine_rules()
    flags = F.array(*[F.when(rules[n], F.lit(n)) for n in sorted(rules)])
    return raw_checkouts.withColumn("reasons", F.array_compact(flags))


def quarantined(raw_checkouts: DataFrame) -> DataFrame:
    """Orders that break at least one staging rule, copies kept, with reasons."""
    return quarantine_reasons(raw_checkouts).filter(F.size("reasons") > 0)


def clean_orders(raw_checkouts: DataFrame) -> DataFrame:
    """Orders that break no staging rule, in the raw columns."""
    return (
        quarantine_reasons(raw_checkouts)
        .filter(F.size("reasons") == 0)
        .drop("reasons")
    )


def unique_violations(keyed: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Key values occurring more than once, per model.

    ``keyed`` maps a model name to ``(frame, key column)``.  NULL keys never
    violate; values are compared as exact text.
    """
    parts = [
        check_unique(df, key).select(
            F.lit(model).alias("model"),
            F.col(key).cast("string").alias("key_value"),
            F.col("occurrences").cast("long").alias("occurrences"),
        )
        for model, (df, key) in keyed.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def accepted_value_violations(rules: list[tuple[str, DataFrame, str, tuple]]) -> DataFrame:
    """Values outside each accepted list, with row counts; NULL passes.

    ``rules`` holds ``(model, frame, column, allowed values)``.
    """
    parts = []
    for model, df, column, allowed in rules:
        c = F.col(column)
        parts.append(
            df.filter(c.isNotNull() & ~c.isin(*allowed))
            .groupBy(c.cast("string").alias("value"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(
                F.lit(model).alias("model"), F.lit(column).alias("column_name"), "value", "rows"
            )
        )
    return reduce(DataFrame.unionByName, parts)


def source_freshness(
    newest: Mapping[str, tuple[DataFrame, Column]],
    as_of: str | _dt.datetime,
    max_age_hours: float = 24.0,
) -> DataFrame:
    """Age of the newest row of each source against a limit.

    ``newest`` maps a source name to ``(frame, timestamp expression)``.  A source
    with no value fails with NULL newest time and age.
    """
    anchor = utc_timestamp_literal(as_of)
    parts = [
        df.agg(F.max(expr).alias("newest_at")).select(F.lit(name).alias("source"), "newest_at")
        for name, (df, expr) in newest.items()
    ]
    stacked = reduce(DataFrame.unionByName, parts)
    age = hours_between(anchor, F.col("newest_at"))
    return stacked.select(
        "source",
        "newest_at",
        age.alias("age_hours"),
        F.when(age <= F.lit(max_age_hours), F.lit("PASS")).otherwise(F.lit("FAIL")).alias("status"),
    )


def commission_completeness(
    staged_ledger: DataFrame,
    firms: DataFrame,
    start: str | _dt.date,
    end: str | _dt.date,
) -> DataFrame:
    """Expected firm-days with no ledger row, or only NULL commission.

    Expected firm-days are every master firm on every date of the range,
    generated per firm with ``sequence`` and ``explode`` (no join).  The ledger
    is reduced to one flag row per firm-day before the lookup.
    """
    expected = firms.select(
        F.col("id").alias("firm_id"),
        F.explode(F.sequence(date_literal(start), date_literal(end))).alias("commission_date"),
    ).filter(F.col("firm_id").isNotNull())
    seen = staged_ledger.groupBy("firm_id", "commission_date").agg(
        F.count(F.col("commission_amount")).alias("_amounts")
    )
    joined = expected.join(seen, ["firm_id", "commission_date"], "left")
    return joined.filter(F.coalesce(F.col("_amounts"), F.lit(0)) == 0).select(
        "firm_id",
        "commission_date",
        F.when(F.col("_amounts").isNull(), F.lit("missing_row"))
        .otherwise(F.lit("null_amount"))
        .alias("issue"),
    )


def duplicate_conversions(
    raw_checkouts: DataFrame, run_at: str | _dt.datetime | Column | None = None
) -> DataFrame:
    """Check rows (P2, FAIL) for order IDs that occur more than once."""
    dupes = check_unique(raw_checkouts, "id")
    return dupes.select(
        F.lit("duplicate_conversions").alias("check_name"),
        run_time(run_at).alias("check_run_at"),
        F.lit("P2").alias("severity"),
        F.col("occurrences").cast("double").alias("observed_value"),
        F.lit(1.0).alias("threshold"),
        F.lit("FAIL").alias("status"),
        F.concat(
            F.lit("Order: "), F.col("id"), F.lit(", rows: "), F.col("occurrences").cast("string")
        ).alias("details"),
    )


def attribution_completeness(
    facts: DataFrame,
    run_at: str | _dt.datetime | Column | None = None,
    min_rate: float = 0.5,
) -> DataFrame:
    """Daily attributed share against a floor, as check rows."""
    daily = facts.groupBy(utc_date("conversion_at").alias("_day")).agg(
        F.count(F.lit(1)).alias("_orders"),
        F.count_if(F.col("attribution_status") == "attributed").alias("_attributed"),
    )
    rate = F.col("_attributed").cast("double") / F.col("_orders").cast("double")
    ok = rate >= F.lit(float(min_rate))
    return daily.select(
        F.lit("attribution_completeness").alias("check_name"),
        run_time(run_at).alias("check_run_at"),
        F.when(ok, F.lit("P3")).otherwise(F.lit("P2")).alias("severity"),
        rate.alias("observed_value"),
        F.lit(float(min_rate)).alias("threshold"),
        F.when(ok, F.lit("PASS")).otherwise(F.lit("FAIL")).alias("status"),
        F.concat_ws(
            "",
            F.lit("Date: "),
            F.col("_day").cast("string"),
            F.lit(", attributed: "),
            F.col("_attributed").cast("string"),
            F.lit(" of "),
            F.col("_orders").cast("string"),
        ).alias("details"),
    ).select(*CHECK_COLUMNS)


def orphan_firm_references(sources: Mapping[str, DataFrame], firms: DataFrame) -> DataFrame:
    """Firm IDs used by a source but missing from the firm master data.

    Each source is counted per firm first, so the anti-join sees one row per
    distinct firm and source, never the raw rows.
    """
    counted = reduce(
        DataFrame.unionByName,
        [
            df.filter(F.col("firm_id").isNotNull())
            .groupBy("firm_id")
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(name).alias("source"), "firm_id", "rows")
            for name, df in sources.items()
        ],
    )
    known = firms.select(F.col("id").alias("firm_id")).filter(F.col("firm_id").isNotNull())
    return counted.join(known.distinct(), "firm_id", "left_anti").select(
        "source", "firm_id", "rows"
    )


def foreign_currency_invoices(staged_invoices: DataFrame) -> DataFrame:
    """Live invoices not in GBP, per invoice date, firm and currency.

    Reconciliation sums invoice amounts as GBP whatever their currency, so these
    rows show where a firm-day total mixes currencies.  Currency is the staged,
    upper-cased text; NULL currency is reported as its own group.
    """
    foreign = live_invoices(staged_invoices).filter(
        F.col("currency").isNull() | (F.col("currency") != "GBP")
    )
    return foreign.groupBy("invoice_date", "firm_id", "currency").agg(
        F.count(F.lit(1)).alias("invoices"),
        sum_or_zero("invoice_amount_gbp").alias("amount"),
    )


def identity_link_fanout(identity_links: DataFrame) -> DataFrame:
    """Visitors linked to several users, and users linked to several visitors.

    One row per identifier with two or more distinct partners: ``side`` is
    ``visitor`` or ``user``, ``partners`` the number of distinct partners and
    ``links`` the link rows, repeats included.  A visitor shared by many users
    is a monitor or a shared device; user-fallback attribution through it
    should be read with care.
    """
    pairs = identity_links.filter(
        F.col("tracknow_user_id").isNotNull() & F.col("posthog_distinct_id").isNotNull()
    )
    by_visitor = pairs.groupBy(F.col("posthog_distinct_id").alias("identifier")).agg(
        F.count_distinct("tracknow_user_id").alias("partners"), F.count(F.lit(1)).alias("links")
    ).select(F.lit("visitor").alias("side"), "identifier", "partners", "links")
    by_user = pairs.groupBy(F.col("tracknow_user_id").alias("identifier")).agg(
        F.count_distinct("posthog_distinct_id").alias("partners"), F.count(F.lit(1)).alias("links")
    ).select(F.lit("user").alias("side"), "identifier", "partners", "links")
    return by_visitor.unionByName(by_user).filter(F.col("partners") >= 2)


def click_session_splits(staged_touches: DataFrame) -> DataFrame:
    """Affiliate clicks seen in two or more web sessions, with their touch span.

    The bridge keeps one row per click and web session, so such a click has
    several candidate touches; attribution credits the newest.
    """
    clicks = staged_touches.filter(F.col("affiliate_click_id").isNotNull())
    return (
        clicks.groupBy("affiliate_click_id")
        .agg(
            F.count_distinct("posthog_session_id").alias("web_sessions"),
            F.count(F.lit(1)).alias("touches"),
            F.min("event_at").alias("first_event_at"),
            F.max("event_at").alias("last_event_at"),
        )
        .filter(F.col("web_sessions") >= 2)
    )
