"""Streaming jobs run over the raw tables as file streams.

Each function streams the named tables (landing folders in production; here
the table files themselves), processes everything available, and returns the
maintained table.  State and checkpoints go to a fresh folder under the
session's workspace, so every call starts from an empty state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revtrail.sources.sinks import run_folder
from revtrail.sources.tables import read_source, source_path
from revtrail.streaming import identity, jobs


def stream_identity_bridge(spark: SparkSession, root: str) -> DataFrame:
    """The identity bridge maintained from the touch stream."""
    return jobs.identity_bridge_stream(
        spark, source_path(root, "touches"), run_folder(spark, "stream_bridge")
    )


def stream_conversion_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Conversion attribution facts maintained from order and touch streams."""
    return jobs.conversion_attribution_stream(
        spark,
        source_path(root, "checkouts"),
        source_path(root, "touches"),
        read_source(spark, root, "web_sessions"),
        read_source(spark, root, "firms"),
        run_folder(spark, "stream_attribution"),
    )


def stream_touch_counts_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Hourly events and visitors per event type from the touch stream."""
    return jobs.touch_counts_stream(
        spark, source_path(root, "touches"), run_folder(spark, "stream_touch_counts")
    )


def stream_invoice_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Current invoices merged from the stream of landed invoice versions."""
    return jobs.invoice_upsert_stream(
        spark, source_path(root, "invoices"), run_folder(spark, "stream_invoices")
    )


def merge_conversion_updates(spark: SparkSession, root: str) -> DataFrame:
    """Canonical conversions merged from the stream of order versions."""
    return jobs.conversion_updates_stream(
        spark, source_path(root, "checkouts"), run_folder(spark, "stream_conversions")
    )


def stream_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Reconciliation maintained from ledger and invoice streams."""
    return jobs.reconciliation_stream(
        spark,
        source_path(root, "ledger"),
        source_path(root, "invoices"),
        run_folder(spark, "stream_reconciliation"),
    )


def stream_anomaly_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Anomaly flags maintained from the ledger stream."""
    return jobs.anomaly_alert_stream(
        spark, source_path(root, "ledger"), run_folder(spark, "stream_anomalies")
    )


def stream_identity_graph_components(spark: SparkSession, root: str) -> DataFrame:
    """Identity groups maintained from touch, web session and identity link streams."""
    return identity.identity_groups_stream(
        spark,
        source_path(root, "touches"),
        source_path(root, "web_sessions"),
        source_path(root, "identity_links"),
        run_folder(spark, "stream_identity_groups"),
    )
