"""Finance jobs: the daily commission mart, reconciliation, checks and anomalies.

Every function takes a ``SparkSession`` and the folder holding the raw Parquet
tables.  Clock-dependent jobs take their anchor as a parameter; the defaults
pin them to the end of the data's span so that reruns give the same rows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revtrail.operators import anomalies as anom
from revtrail.operators import commission_levels, invoice_periods
from revtrail.operators import finance_reports as freports
from revtrail.operators import reconciliation as recon
from revtrail.operators import staging
from revtrail.plans.common import (
    order_facts_from,
    output_path,
    publish,
    run_and_report,
    sibling,
)
from revtrail.sources.sinks import publish_table, read_published
from revtrail.sources.tables import read_source

#: Report date of the anomaly report (the live report uses today).
AS_OF = "2026-05-31"
#: Run time stamped on check rows (the live job uses the current time).
RUN_AT = "2026-06-01 00:00:00"


def _daily(spark: SparkSession, root: str) -> DataFrame:
    return recon.commission_daily(staging.stage_ledger(read_source(spark, root, "ledger")))


def _invoices(spark: SparkSession, root: str) -> DataFrame:
    return staging.stage_invoices(read_source(spark, root, "invoices"))


def reconciliation_from(spark: SparkSession, root: str) -> DataFrame:
    """Reconciliation facts computed from the raw ledger and invoices at ``root``."""
    return recon.reconciliation_facts(
        recon.reconcile_commission(_daily(spark, root), _invoices(spark, root))
    )


def build_commission_daily(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Publish the finance sheet as the firm-day commission mart, unchanged.

    Runs the not-null tests on date, firm and commission and logs failures
    without failing the write.
    """
    staged = staging.stage_ledger(read_source(spark, root, "ledger"))
    path = output_path(spark, "f_commission_daily", out)
    daily = publish(recon.commission_daily(staged), path)
    run_and_report(
        {"stg_ledger": staged, "commission_daily": daily},
        ["stg_ledger", "commission_daily"],
        sibling(path, "f_commission_daily_tests"),
    )
    return daily


def build_commission_reconciliation(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    daily: DataFrame | None = None,
) -> DataFrame:
    """Reconcile daily commission with live invoices and publish the facts.

    ``daily`` is the published daily mart when the caller has one; otherwise the
    mart's rows are taken straight from the raw ledger.
    """
    daily = daily if daily is not None else _daily(spark, root)
    facts = recon.reconciliation_facts(recon.reconcile_commission(daily, _invoices(spark, root)))
    return publish(facts, output_path(spark, "f_commission_reconciliation", out))


def build_dq_commission_checks(
    spark: SparkSession,
    root: str,
    run_at: str | _dt.datetime | None = RUN_AT,
    out: str | None = None,
    facts: DataFrame | None = None,
) -> DataFrame:
    """Turn each reconciliation row into a check result and publish the table.

    Tests severity and status against their accepted values and logs failures.
    """
    facts = facts if facts is not None else reconciliation_from(spark, root)
    path = output_path(spark, "f_dq_commission_checks", out)
    checks = publish(recon.reconciliation_checks(facts, run_at), path)
    run_and_report({"dq_checks": checks}, ["dq_checks"], sibling(path, "f_dq_checks_tests"))
    return checks


def commission_anomaly_report(
    spark: SparkSession, root: str, as_of: str | _dt.date = AS_OF
) -> DataFrame:
    """Firm-days of the last 30 days far from the trailing seven-row mean."""
    return anom.commission_anomalies(_daily(spark, root), as_of)


def latest_commission_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Anomalies over all history, within 30 days of the newest ledger date."""
    return anom.latest_anomalies(_daily(spark, root))


def top_commission_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """The ten largest recent anomalies and the total count of recent anomalies."""
    return anom.top_anomalies(anom.latest_anomalies(_daily(spark, root)))


def all_commission_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Every anomaly over the whole ledger history."""
    return anom.all_anomalies(_daily(spark, root))


def rolling_commission_7d(spark: SparkSession, root: str) -> DataFrame:
    """Per firm and ledger day, commission over the trailing seven calendar days."""
    return anom.rolling_commission(staging.stage_ledger(read_source(spark, root, "ledger")))


def reconciliation_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Reconciliation rows per status, largest group first."""
    return freports.reconciliation_status_counts(reconciliation_from(spark, root))


def reconciliation_detail(spark: SparkSession, root: str) -> DataFrame:
    """All reconciliation rows, newest date first, then by firm."""
    return freports.reconciliation_detail(reconciliation_from(spark, root))


def monthly_reconciliation_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Monthly ledger and invoice totals and grade counts per firm."""
    return recon.monthly_reconciliation_rollup(reconciliation_from(spark, root))


def three_way_commission_check(spark: SparkSession, root: str) -> DataFrame:
    """Per firm-day: active order commission, ledger commission, live invoices."""
    facts = order_facts_from(spark, root)
    ledger = staging.stage_ledger(read_source(spark, root, "ledger"))
    return recon.three_way_commission_check(facts, ledger, _invoices(spark, root))


def invoice_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Invoices per normalised status, liveness and amounts."""
    return recon.invoice_status_counts(read_source(spark, root, "invoices"))


def ledger_grain_violations(spark: SparkSession, root: str) -> DataFrame:
    """Firm-days held more than once in the finance sheet."""
    return recon.ledger_grain_violations(staging.stage_ledger(read_source(spark, root, "ledger")))


def duplicate_invoice_versions(spark: SparkSession, root: str) -> DataFrame:
    """Invoices landed more than once, with versions, copies and update span."""
    return recon.duplicate_invoice_versions(read_source(spark, root, "invoices"))


def seed_ledger_from_checkouts(
    spark: SparkSession, root: str, out: str | None = None
) -> DataFrame:
    """Roll raw orders up per date and firm into a stand-in ledger; publish it."""
    rolled = recon.rollup_commission(
        read_source(spark, root, "checkouts"), read_source(spark, root, "firms")
    )
    return publish(rolled, output_path(spark, "ledger_seed", out))


def seed_firms_from_checkouts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct firm keys of the orders, NULL included."""
    return recon.observed_firms(read_source(spark, root, "checkouts"))


def firm_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """One line per firm: orders, refunds, ledger, invoices and anomalies."""
    daily = _daily(spark, root)
    return freports.firm_scorecard(
        read_source(spark, root, "firms"),
        order_facts_from(spark, root),
        daily,
        _invoices(spark, root),
        anom.all_anomalies(daily),
    )


#: Date range of the default reconciliation refresh.
REFRESH_FIRST = "2026-05-01"
REFRESH_LAST = "2026-05-31"


def store_reconciliation(facts: DataFrame, path: str) -> None:
    """Publish a stored reconciliation table; ``refresh_stored_reconciliation`` keeps it current."""
    publish_table(facts, path)


def refresh_stored_reconciliation(
    spark: SparkSession, root: str, path: str, first: str, last: str
) -> DataFrame:
    """Recompute the stored reconciliation for ``first``..``last`` and replace those dates.

    Stored rows of the range go, whether or not their dates have fresh rows; rows
    of other dates and without a date stay as stored.  The table is published as a
    new version, so readers see the old rows or the new ones and never a mix.
    """
    fresh = recon.reconcile_dates(_daily(spark, root), _invoices(spark, root), first, last)
    in_range = F.col("commission_date").between(
        F.lit(first).cast("date"), F.lit(last).cast("date")
    )
    others = read_published(spark, path).filter(~F.coalesce(in_range, F.lit(False)))
    publish_table(others.unionByName(fresh.select(*others.columns)), path)
    return read_published(spark, path).filter(in_range).select(*recon.RECONCILIATION_COLUMNS)


def refresh_reconciliation_dates(
    spark: SparkSession, root: str, first: str = REFRESH_FIRST, last: str = REFRESH_LAST
) -> DataFrame:
    """Build the stored reconciliation, then refresh the dates of the range.

    Returns the stored rows of the range after the refresh.
    """
    path = output_path(spark, "reconciliation_store", None)
    store_reconciliation(reconciliation_from(spark, root), path)
    return refresh_stored_reconciliation(spark, root, path, first, last)


def reconciliation_incidents(spark: SparkSession, root: str) -> DataFrame:
    """One row per run of successive mismatches of a firm."""
    return freports.reconciliation_incidents(reconciliation_from(spark, root))


def commission_restatements(spark: SparkSession, root: str) -> DataFrame:
    """Monthly commission per firm at month end against what is left of it now."""
    staged = staging.stage_checkouts(read_source(spark, root, "checkouts"))
    return freports.commission_restatements(staged)


def explain_reconciliation_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Which known data fault would settle each reconciliation mismatch."""
    return freports.explain_mismatches(
        reconciliation_from(spark, root), read_source(spark, root, "invoices")
    )


def reconcile_invoice_periods(spark: SparkSession, root: str) -> DataFrame:
    """Periods in which a firm's ledger and its invoices even out."""
    return invoice_periods.reconcile_invoice_periods(_daily(spark, root), _invoices(spark, root))


def commission_level_periods(spark: SparkSession, root: str) -> DataFrame:
    """Each firm's commission history as periods of steady level."""
    return commission_levels.commission_level_periods(_daily(spark, root))
