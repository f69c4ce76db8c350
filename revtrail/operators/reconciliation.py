"""Commission reconciliation: the finance sheet against accounting invoices.

``reconcile_commission`` sums live invoices per firm and day, aligns them with
the ledger's firm-days and grades each variance.  Tolerances are tested exactly
in decimal; only the reported ratio is a double.  The invoice side is reduced
to one row per firm-day before the join, so the join never multiplies rows:
each ledger row, duplicates included, meets its firm-day's whole total.
"""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revtrail.functions.columns import (
    decimal_text,
    money,
    safe_ratio,
    sum_or_zero,
    utc_date,
    utc_timestamp_literal,
)

#: Invoice statuses (after lower-casing) that do not count as live.
DEAD_INVOICE_STATUSES = ("void", "cancelled")

#: Columns of the reconciliation fact table.
RECONCILIATION_COLUMNS = [
    "commission_date",
    "firm_id",
    "firm_name",
    "tracknow_commission",
    "quickbooks_commission",
    "variance",
    "variance_pct",
    "reconciliation_status",
]

#: Columns of a data-quality check result.
CHECK_COLUMNS = [
    "check_name",
    "check_run_at",
    "severity",
    "observed_value",
    "threshold",
    "status",
    "details",
]


def commission_daily(staged_ledger: DataFrame) -> DataFrame:
    """The firm-day commission mart: the finance sheet, unaggregated and unchanged."""
    return staged_ledger.select(
        "commission_date", "firm_id", "firm_name", "sales_amount", "commission_amount"
    )


def is_live_status(status: str | Column) -> Column:
    """True for a lower-cased invoice status that counts in reconciliation.

    ``void``, ``cancelled`` and NULL are dropped; other spellings such as
    ``canceled`` stay in.
    """
    s = F.col(status) if isinstance(status, str) else status
    return F.coalesce(~s.isin(*DEAD_INVOICE_STATUSES), F.lit(False))


def live_invoices(staged_invoices: DataFrame) -> DataFrame:
    """Invoices that count: every revision and copy whose status is live."""
    return staged_invoices.filter(is_live_status("status"))


def invoice_totals(staged_invoices: DataFrame) -> DataFrame:
    """Live invoice amount per (invoice_date, firm_id); NULL keys form own groups."""
    return (
        live_invoices(staged_invoices)
        .groupBy("invoice_date", "firm_id")
        .agg(F.sum("invoice_amount_gbp").alias("invoice_total"))
    )


def grade(
    ledger_amount: Column,
    invoice_amount: Column,
    variance: Column,
    abs_tol: Decimal = Decimal("0.01"),
    rel_tol: Decimal = Decimal("0.02"),
) -> Column:
    """``matched``, ``within_tolerance`` or ``mismatch``; first match wins."""
    both_zero = (ledger_amount == 0) & (invoice_amount == 0)
    return (
        F.when(both_zero | (F.abs(variance) <= F.lit(abs_tol)), F.lit("matched"))
        .when(F.abs(variance) <= F.lit(rel_tol) * F.abs(ledger_amount), F.lit("within_tolerance"))
        .otherwise(F.lit("mismatch"))
    )


def reconcile_commission(
    daily: DataFrame,
    staged_invoices: DataFrame,
    abs_tol: Decimal = Decimal("0.01"),
    rel_tol: Decimal = Decimal("0.02"),
) -> DataFrame:
    """Align ledger firm-days with live invoice totals and grade the variance.

    Full outer join on date and firm (NULL never equal).  ``tracknow_commission``
    is the ledger amount and ``quickbooks_commission`` the invoice total, a
    missing side counting 0; ``variance`` is invoices minus ledger and
    ``variance_pct`` the variance over the ledger amount, NULL when that is 0.
    Invoice-only rows have no firm name.
    """
    ledger = daily.select(
        F.col("commission_date").alias("_l_date"),
        F.col("firm_id").alias("_l_firm"),
        "firm_name",
        F.col("commission_amount").alias("_l_amount"),
        F.lit(True).alias("_l_present"),
    )
    totals = invoice_totals(staged_invoices)
    cond = (F.col("_l_date") == F.col("invoice_date")) & (F.col("_l_firm") == F.col("firm_id"))
    joined = ledger.join(totals, cond, "full")
    tracknow = money(F.coalesce(F.col("_l_amount"), F.lit(Decimal("0"))))
    quickbooks = money(F.coalesce(F.col("invoice_total"), F.lit(Decimal("0"))))
    step = joined.select(
        F.when(F.col("_l_present"), F.col("_l_date"))
        .otherwise(F.col("invoice_date"))
        .alias("commission_date"),
        F.when(F.col("_l_present"), F.col("_l_firm")).otherwise(F.col("firm_id")).alias("firm_id"),
        "firm_name",
        tracknow.alias("tracknow_commission"),
        quickbooks.alias("quickbooks_commission"),
    ).withColumn("variance", money(F.col("quickbooks_commission") - F.col("tracknow_commission")))
    return step.select(
        "commission_date",
        "firm_id",
        "firm_name",
        "tracknow_commission",
        "quickbooks_commission",
        "variance",
        safe_ratio("variance", "tracknow_commission").alias("variance_pct"),
        grade(
            F.col("tracknow_commission"),
            F.col("quickbooks_commission"),
            F.col("variance"),
            abs_tol,
            rel_tol,
        ).alias("reconciliation_status"),
    )


def reconciliation_facts(reconciled: DataFrame) -> DataFrame:
    """The published reconciliation columns."""
    return reconciled.select(*RECONCILIATION_COLUMNS)


def run_time(run_at: str | _dt.datetime | Column | None) -> Column:
    """Check run time: a given instant, or the current timestamp when None."""
    if run_at is None:
        return F.current_timestamp()
    if isinstance(run_at, Column):
        return run_at
    return utc_timestamp_literal(run_at)


def reconciliation_checks(
    facts: DataFrame,
    run_at: str | _dt.datetime | Column | None = None,
    threshold: float = 0.02,
) -> DataFrame:
    """One data-quality check row per reconciliation row.

    A mismatch is severity P1 and FAIL, anything else P3 and PASS; the observed
    value is the absolute variance ratio, which may be NULL on a FAIL or above
    the threshold on a one-penny PASS.  Details read
    ``Firm: <id>, date: <YYYY-MM-DD>, variance: <v>`` with three decimals; a NULL
    part prints as empty text.
    """
    mismatch = F.col("reconciliation_status") == "mismatch"
    details = F.concat_ws(
        "",
        F.lit("Firm: "),
        F.col("firm_id"),
        F.lit(", date: "),
        F.col("commission_date").cast("string"),
        F.lit(", variance: "),
        decimal_text("variance"),
    )
    return facts.select(
        F.lit("quickbooks_reconciliation").alias("check_name"),
        run_time(run_at).alias("check_run_at"),
        F.when(mismatch, F.lit("P1")).otherwise(F.lit("P3")).alias("severity"),
        F.abs(F.col("variance_pct")).alias("observed_value"),
        F.lit(threshold).cast("double").alias("threshold"),
        F.when(mismatch, F.lit("FAIL")).otherwise(F.lit("PASS")).alias("status"),
        details.alias("details"),
    )


def rollup_commission(raw_checkouts: DataFrame, firms: DataFrame) -> DataFrame:
    """A stand-in daily commission sheet rolled up from raw orders.

    Groups every order row - copies and status changes included, no filter -
    by the UTC date of ``created_at`` and ``firm_id``; rows without a firm are
    left out.  Sums treat NULL as nothing and an all-NULL sum as 0.
    """
    daily = (
        raw_checkouts.filter(F.col("firm_id").isNotNull())
        .groupBy(utc_date("created_at").alias("commission_date"), "firm_id")
        .agg(
            sum_or_zero("order_price").alias("sales_amount"),
            sum_or_zero("referral_bonus").alias("commission_amount"),
        )
    )
    names = firms.select(F.col("id").alias("firm_id"), F.col("name").alias("firm_name"))
    return daily.join(names, "firm_id", "left").select(
        "commission_date", "firm_id", "firm_name", "sales_amount", "commission_amount"
    )


def observed_firms(raw_checkouts: DataFrame) -> DataFrame:
    """Distinct firm keys seen in orders, NULL included, exact text."""
    return raw_checkouts.select("firm_id").distinct()


def monthly_reconciliation_rollup(facts: DataFrame) -> DataFrame:
    """Monthly ledger and invoice totals and grade counts per firm."""
    status = F.col("reconciliation_status")
    return facts.groupBy(
        F.trunc("commission_date", "month").alias("month"), F.col("firm_id")
    ).agg(
        money(F.sum("tracknow_commission")).alias("tracknow_commission"),
        money(F.sum("quickbooks_commission")).alias("quickbooks_commission"),
        money(F.sum("variance")).alias("variance"),
        F.count_if(status == "matched").alias("matched"),
        F.count_if(status == "within_tolerance").alias("within_tolerance"),
        F.count_if(status == "mismatch").alias("mismatch"),
    )


def three_way_commission_check(
    facts: DataFrame, staged_ledger: DataFrame, staged_invoices: DataFrame
) -> DataFrame:
    """Per firm-day: commission of active orders, the ledger and live invoices.

    The three sides are aggregated separately, stacked and summed per key, so
    there is no three-way outer join; an absent side counts 0 and NULL keys are
    left out.
    """
    zero = F.lit(Decimal("0")).cast("decimal(18,3)")
    orders = (
        facts.filter(F.col("conversion_status") == "active")
        .select(
            utc_date("conversion_at").alias("commission_date"),
            "firm_id",
            money("commission_gbp").alias("o"),
            zero.alias("l"),
            zero.alias("i"),
        )
    )
    ledger = staged_ledger.select(
        "commission_date", "firm_id", zero.alias("o"), money("commission_amount").alias("l"),
        zero.alias("i"),
    )
    invoices = live_invoices(staged_invoices).select(
        F.col("invoice_date").alias("commission_date"),
        "firm_id",
        zero.alias("o"),
        zero.alias("l"),
        money("invoice_amount_gbp").alias("i"),
    )
    stacked = orders.unionByName(ledger).unionByName(invoices).filter(
        F.col("commission_date").isNotNull() & F.col("firm_id").isNotNull()
    )
    sums = stacked.groupBy("commission_date", "firm_id").agg(
        sum_or_zero("o").alias("order_commission"),
        sum_or_zero("l").alias("ledger_commission"),
        sum_or_zero("i").alias("invoice_commission"),
    )
    return sums.select(
        "commission_date",
        "firm_id",
        "order_commission",
        "ledger_commission",
        "invoice_commission",
        money(F.col("ledger_commission") - F.col("order_commission")).alias(
            "ledger_minus_orders"
        ),
        money(F.col("invoice_commission") - F.col("ledger_commission")).alias(
            "invoices_minus_ledger"
        ),
    )


def invoice_status_counts(raw_invoices: DataFrame) -> DataFrame:
    """Invoices per lower-cased status, whether it is live, and the amounts."""
    status = F.lower("status")
    return (
        raw_invoices.groupBy(status.alias("status"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            sum_or_zero(money("invoice_amount_gbp")).alias("amount"),
        )
        .select("status", "rows", is_live_status("status").alias("is_live"), "amount")
    )


def ledger_grain_violations(staged_ledger: DataFrame) -> DataFrame:
    """Firm-days the finance sheet holds more than once, and whether they disagree.

    ``amounts_differ`` treats NULL as a value unequal to every number and equal
    to NULL.
    """
    amount = F.col("commission_amount")
    return (
        staged_ledger.filter(F.col("commission_date").isNotNull() & F.col("firm_id").isNotNull())
        .groupBy("commission_date", "firm_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            (F.count_distinct(amount) + F.max(amount.isNull().cast("int"))).alias("_values"),
            money(F.sum(amount)).alias("total_commission"),
        )
        .filter(F.col("rows") >= 2)
        .select(
            "commission_date",
            "firm_id",
            "rows",
            (F.col("_values") > 1).alias("amounts_differ"),
            "total_commission",
        )
    )


def duplicate_invoice_versions(raw_invoices: DataFrame) -> DataFrame:
    """Invoices landed more than once: versions, exact copies and update span."""
    whole_row = F.struct(*[F.col(c) for c in raw_invoices.columns])
    return (
        raw_invoices.groupBy("invoice_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(whole_row).alias("_distinct"),
            F.min("updated_at").alias("first_updated_at"),
            F.max("updated_at").alias("last_updated_at"),
            F.array_sort(F.collect_set("status")).alias("statuses"),
        )
        .filter(F.col("rows") >= 2)
        .select(
            "invoice_id",
            "rows",
            (F.col("rows") - F.col("_distinct")).alias("exact_copies"),
            "first_updated_at",
            "last_updated_at",
            "statuses",
        )
    )


def reconcile_dates(
    daily: DataFrame,
    staged_invoices: DataFrame,
    first: str | _dt.date,
    last: str | _dt.date,
) -> DataFrame:
    """Reconciliation rows dated ``first`` to ``last`` inclusive.

    Because the two sides are joined on equal dates, cutting both inputs to the
    range first gives exactly the in-range rows of the full reconciliation, and
    the date filters reach both Parquet scans.
    """
    lo, hi = F.lit(first).cast("date"), F.lit(last).cast("date")
    return reconciliation_facts(
        reconcile_commission(
            daily.filter(F.col("commission_date").between(lo, hi)),
            staged_invoices.filter(F.col("invoice_date").between(lo, hi)),
        )
    )
