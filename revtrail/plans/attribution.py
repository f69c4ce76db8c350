"""Attribution jobs over a folder of raw tables.

Every function takes a ``SparkSession`` and the folder holding the raw Parquet
tables, and returns a DataFrame.  The ``build_*`` jobs also publish their mart
(to ``out`` or to a fresh run folder under the session's workspace) and return
the committed table.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from revtrail.operators import attribution as attr
from revtrail.operators import attribution_reports as reports
from revtrail.operators import staging
from revtrail.plans.common import (
    attribution_models,
    conversion_facts_from,
    order_facts_from,
    output_path,
    publish,
    run_and_report,
    sibling,
)
from revtrail.sources.tables import read_source, read_sources

_ATTRIBUTION_SOURCES = ["checkouts", "touches", "web_sessions", "firms"]
_TESTED_MODELS = [
    "stg_checkouts",
    "stg_sessions",
    "stg_touches",
    "conversions",
    "session_attributes",
    "bridge",
    "attribution",
    "conversion_facts",
]


def build_conversion_attribution(
    spark: SparkSession, root: str, out: str | None = None
) -> DataFrame:
    """Credit each order to its touch, web session and campaign; publish the facts.

    Stages orders, touches and sessions with declared types, builds the fact
    table, replaces the published version at ``out``, then runs the declared
    tests of every model in the chain and keeps their results next to the mart.
    Failed tests are logged and never stop the build.
    """
    raw = read_sources(spark, root, _ATTRIBUTION_SOURCES)
    models = attribution_models(raw)
    # The bridge - the largest aggregation, over the touches - feeds both the
    # facts and its own tests; keep it for the second use instead of rebuilding.
    bridge = models["links"].persist(StorageLevel.MEMORY_AND_DISK)
    try:
        path = output_path(spark, "f_conversion_attribution", out)
        facts = publish(models["conversion_facts"], path)
        tested = dict(models, conversion_facts=facts, bridge=bridge)
        run_and_report(tested, _TESTED_MODELS, sibling(path, "f_conversion_attribution_tests"))
    finally:
        bridge.unpersist()
    return facts


def identity_bridge(spark: SparkSession, root: str) -> DataFrame:
    """Link clicks and affiliate sessions to web sessions, strongest identifier first."""
    return attr.identity_bridge(staging.stage_touches(read_source(spark, root, "touches")))


def attribute_with_user_fallback(spark: SparkSession, root: str) -> DataFrame:
    """Attribution with a third tier through identity links from user to visitor."""
    raw = read_sources(spark, root, _ATTRIBUTION_SOURCES + ["identity_links"])
    m = attribution_models(raw)
    attributed = attr.attribute_conversions(
        m["conversions"], m["links"], m["session_attributes"], raw["identity_links"]
    )
    return attr.conversion_facts(attributed, raw["firms"])


def bridge_lost_links(spark: SparkSession, root: str) -> DataFrame:
    """Affiliate sessions seen in touches that the bridge drops."""
    touches = staging.stage_touches(read_source(spark, root, "touches"))
    return reports.bridge_lost_links(touches, attr.identity_bridge(touches, columns=attr.LINK_COLUMNS))


def attributed_missing_session(spark: SparkSession, root: str) -> DataFrame:
    """Attributed orders whose winning touch names no known web session."""
    raw = read_sources(spark, root, ["checkouts", "touches", "web_sessions"])
    staged = staging.stage_checkouts(raw["checkouts"])
    bridge = attr.identity_bridge(
        staging.stage_touches(raw["touches"]), columns=attr.LINK_COLUMNS
    )
    winners = attr.winning_touches(attr.latest_conversions(staged), bridge)
    return reports.attributed_missing_session(winners, raw["web_sessions"])


def touch_to_order_lag(spark: SparkSession, root: str) -> DataFrame:
    """Hours from the winning touch to the order, per attribution method."""
    raw = read_sources(spark, root, ["checkouts", "touches"])
    conversions = attr.latest_conversions(staging.stage_checkouts(raw["checkouts"]))
    bridge = attr.identity_bridge(
        staging.stage_touches(raw["touches"]), columns=attr.LINK_COLUMNS
    )
    return reports.touch_to_order_lag(conversions, attr.winning_touches(conversions, bridge))


def conversion_status_history(spark: SparkSession, root: str) -> DataFrame:
    """Orders that arrived in several versions, and the status the models keep."""
    return reports.conversion_status_history(read_source(spark, root, "checkouts"))


def attribution_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Attributed and unattributed orders, largest group first."""
    return reports.attribution_status_counts(conversion_facts_from(spark, root))


def match_method_counts(spark: SparkSession, root: str) -> DataFrame:
    """Orders per match method, unattributed orders as a NULL group."""
    return reports.match_method_counts(conversion_facts_from(spark, root))


def attributed_orders(spark: SparkSession, root: str) -> DataFrame:
    """Attributed orders with method, affiliate session and affiliate user."""
    return reports.attributed_orders(conversion_facts_from(spark, root))


def unattributed_commission_by_firm(spark: SparkSession, root: str) -> DataFrame:
    """Per firm, orders and commission the attribution could not credit."""
    return reports.unattributed_commission_by_firm(conversion_facts_from(spark, root))


def channel_commission_summary(spark: SparkSession, root: str) -> DataFrame:
    """Orders, attributed orders and commission per conversion day and channel."""
    return reports.channel_commission_summary(conversion_facts_from(spark, root))


def refund_rate_by_firm(spark: SparkSession, root: str) -> DataFrame:
    """Refunded and denied shares of orders per firm, newest version of each order."""
    return reports.refund_rate_by_firm(order_facts_from(spark, root))


def campaign_performance(spark: SparkSession, root: str) -> DataFrame:
    """Sessions, attributed orders, commission and conversion rate per campaign."""
    facts = conversion_facts_from(spark, root)
    return reports.campaign_performance(read_source(spark, root, "web_sessions"), facts)


def session_channel_mix(spark: SparkSession, root: str) -> DataFrame:
    """Web sessions and converting sessions per day and acquisition channel."""
    return reports.session_channel_mix(read_source(spark, root, "web_sessions"))


def locate_identifier_loss(spark: SparkSession, root: str) -> DataFrame:
    """Where orders without an affiliate session lost it, and what can be recovered."""
    raw = read_sources(spark, root, ["checkouts", "touches"])
    conversions = attr.latest_conversions(staging.stage_checkouts(raw["checkouts"]))
    return reports.locate_identifier_loss(conversions, raw["touches"])


def backfill_missing_sessions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Publish the web sessions that tracking saw but the session export lacks.

    The columns are named and typed as in ``web_sessions``, so attribution can
    read both tables as one with ``unionByName(..., allowMissingColumns=True)``.
    """
    raw = read_sources(spark, root, ["touches", "web_sessions"])
    rebuilt = reports.rebuild_sessions(raw["touches"], raw["web_sessions"])
    return publish(rebuilt, output_path(spark, "backfilled_sessions", out))
