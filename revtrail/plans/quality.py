"""Data-quality jobs: contract tests, quarantine, violations and freshness.

Every function takes a ``SparkSession`` and the folder holding the raw Parquet
tables.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revtrail.functions.columns import utc_midnight
from revtrail.operators import checks, staging
from revtrail.operators.attribution import LINK_COLUMNS, identity_bridge
from revtrail.operators import reconciliation as recon
from revtrail.operators.quality import (
    BRIDGE_METHODS,
    BRIDGE_PRIORITIES,
    CHECK_SEVERITIES,
    CHECK_STATUSES,
    ORDER_STATUSES,
    PROJECT_RULES,
    contract_results,
)
from revtrail.plans.common import (
    attribution_models,
    conversion_facts_from,
    output_path,
    publish,
)
from revtrail.plans.finance import RUN_AT, reconciliation_from
from revtrail.sources.tables import read_source, read_sources

#: Time the freshness check is evaluated at.
FRESHNESS_AS_OF = "2026-06-01 00:00:00"
#: Reporting range of the ledger completeness check.
COMPLETENESS_START = "2026-02-01"
COMPLETENESS_END = "2026-05-31"

_ALL = ["checkouts", "touches", "web_sessions", "firms", "ledger", "invoices"]


def project_models(spark: SparkSession, root: str, run_at=RUN_AT) -> dict[str, DataFrame]:
    """Every model the project's contract tests cover, built from ``root``."""
    raw = read_sources(spark, root, _ALL)
    models = attribution_models(raw)
    models["bridge"] = models["links"]
    models["stg_ledger"] = staging.stage_ledger(raw["ledger"])
    models["commission_daily"] = recon.commission_daily(models["stg_ledger"])
    facts = recon.reconciliation_facts(
        recon.reconcile_commission(models["commission_daily"], staging.stage_invoices(raw["invoices"]))
    )
    models["dq_checks"] = recon.reconciliation_checks(facts, run_at)
    return models


def run_contract_tests(spark: SparkSession, root: str) -> DataFrame:
    """The project's 34 column tests, one pass-or-fail row each."""
    return contract_results(project_models(spark, root), PROJECT_RULES)


def quarantine_checkouts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Set aside raw orders that break the staging contract, with reasons.

    Publishes the quarantined rows and the clean rows (the staged orders) as two
    tables under ``out`` and returns the quarantined rows.
    """
    raw = read_source(spark, root, "checkouts")
    path = output_path(spark, "checkouts_quarantine", out)
    bad = publish(checks.quarantined(raw), path + "/quarantine")
    publish(staging.stage_checkouts(checks.clean_orders(raw)), path + "/stg_checkouts")
    return bad


def unique_violations(spark: SparkSession, root: str) -> DataFrame:
    """Repeated keys of the staged orders, sessions and tracking events."""
    raw = read_sources(spark, root, ["checkouts", "web_sessions", "touches"])
    return checks.unique_violations(
        {
            "stg_checkouts": (raw["checkouts"], "id"),
            "stg_sessions": (raw["web_sessions"], "session_id"),
            "stg_touches": (raw["touches"], "event_id"),
        }
    )


def accepted_value_violations(spark: SparkSession, root: str) -> DataFrame:
    """Values outside the declared lists of status, bridge labels and check results."""
    raw = read_sources(spark, root, ["checkouts", "touches"])
    bridge = identity_bridge(staging.stage_touches(raw["touches"]), columns=LINK_COLUMNS)
    dq = recon.reconciliation_checks(reconciliation_from(spark, root), RUN_AT)
    return checks.accepted_value_violations(
        [
            ("stg_checkouts", raw["checkouts"], "status", ORDER_STATUSES),
            ("bridge", bridge, "match_method", BRIDGE_METHODS),
            ("bridge", bridge, "match_priority", BRIDGE_PRIORITIES),
            ("dq_checks", dq, "severity", CHECK_SEVERITIES),
            ("dq_checks", dq, "status", CHECK_STATUSES),
        ]
    )


def source_freshness(
    spark: SparkSession,
    root: str,
    as_of: str | _dt.datetime = FRESHNESS_AS_OF,
    max_age_hours: float = 24.0,
) -> DataFrame:
    """Age of the newest row of each raw source against a 24-hour limit."""
    raw = read_sources(spark, root, ["checkouts", "touches", "web_sessions", "ledger", "invoices"])
    return checks.source_freshness(
        {
            "checkouts": (raw["checkouts"], F.col("created_at")),
            "touches": (raw["touches"], F.col("event_at")),
            "web_sessions": (raw["web_sessions"], F.col("session_start_at")),
            "ledger": (raw["ledger"], utc_midnight("commission_date")),
            "invoices": (raw["invoices"], F.col("updated_at")),
        },
        as_of,
        max_age_hours,
    )


def commission_completeness(
    spark: SparkSession,
    root: str,
    start: str = COMPLETENESS_START,
    end: str = COMPLETENESS_END,
) -> DataFrame:
    """Firm-days of the range with no ledger row or only NULL commission."""
    return checks.commission_completeness(
        staging.stage_ledger(read_source(spark, root, "ledger")),
        read_source(spark, root, "firms"),
        start,
        end,
    )


def duplicate_conversions(spark: SparkSession, root: str, run_at=RUN_AT) -> DataFrame:
    """Check rows for order IDs that appear more than once."""
    return checks.duplicate_conversions(read_source(spark, root, "checkouts"), run_at)


def attribution_completeness(
    spark: SparkSession, root: str, run_at=RUN_AT, min_rate: float = 0.5
) -> DataFrame:
    """Daily attributed share against a floor, as check rows."""
    return checks.attribution_completeness(conversion_facts_from(spark, root), run_at, min_rate)


def orphan_firm_references(spark: SparkSession, root: str) -> DataFrame:
    """Firm IDs used by orders, ledger or invoices but missing from the firm table."""
    raw = read_sources(spark, root, ["checkouts", "ledger", "invoices", "firms"])
    return checks.orphan_firm_references(
        {"checkouts": raw["checkouts"], "ledger": raw["ledger"], "invoices": raw["invoices"]},
        raw["firms"],
    )


def foreign_currency_invoices(spark: SparkSession, root: str) -> DataFrame:
    """Live invoices not in GBP that reconciliation sums as GBP."""
    return checks.foreign_currency_invoices(staging.stage_invoices(read_source(spark, root, "invoices")))


def identity_link_fanout(spark: SparkSession, root: str) -> DataFrame:
    """Visitors and users linked to several partners in the identity links."""
    return checks.identity_link_fanout(read_source(spark, root, "identity_links"))


def click_session_splits(spark: SparkSession, root: str) -> DataFrame:
    """Affiliate clicks seen in two or more web sessions."""
    return checks.click_session_splits(staging.stage_touches(read_source(spark, root, "touches")))
