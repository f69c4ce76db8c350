"""Shared plumbing for the runnable jobs: model graphs and published outputs."""

from __future__ import annotations

import logging
import posixpath
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revtrail.operators import attribution as attr
from revtrail.operators import staging
from revtrail.operators.quality import contract_results, rules_for
from revtrail.sources.sinks import publish_table, read_published, run_folder
from revtrail.sources.tables import read_sources

log = logging.getLogger("revtrail")


def attribution_models(raw: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Staged and intermediate attribution models from raw frames.

    Needs ``checkouts``, ``touches``, ``web_sessions`` and ``firms``; adds the
    user-fallback tier when ``identity_links`` is present.  All frames are lazy;
    Spark builds one plan per output that uses them.
    """
    m: dict[str, DataFrame] = {}
    m["stg_checkouts"] = staging.stage_checkouts(raw["checkouts"])
    m["stg_touches"] = staging.stage_touches(raw["touches"])
    m["stg_sessions"] = staging.stage_sessions(raw["web_sessions"])
    m["conversions"] = attr.latest_conversions(m["stg_checkouts"])
    m["bridge"] = attr.identity_bridge(m["stg_touches"])
    # The same rows with only the columns that matching orders needs.
    m["links"] = attr.identity_bridge(m["stg_touches"], columns=attr.LINK_COLUMNS)
    m["session_attributes"] = staging.session_attributes(m["stg_sessions"])
    m["attribution"] = attr.attribute_conversions(
        m["conversions"], m["links"], m["session_attributes"]
    )
    m["conversion_facts"] = attr.conversion_facts(m["attribution"], raw["firms"])
    return m


def conversion_facts_from(spark: SparkSession, root: str) -> DataFrame:
    """The conversion attribution fact table computed from the raw tables at ``root``."""
    raw = read_sources(spark, root, ["checkouts", "touches", "web_sessions", "firms"])
    return attribution_models(raw)["conversion_facts"]


def order_facts_from(spark: SparkSession, root: str) -> DataFrame:
    """Per-order commercial columns of the fact table, without attribution.

    The fact table has one row per order, carrying the newest version's firm,
    time, status and commission unchanged; reports that need only those
    columns read them from the newest versions directly and skip the bridge
    and session joins.
    """
    conversions = attr.latest_conversions(
        staging.stage_checkouts(read_sources(spark, root, ["checkouts"])["checkouts"])
    )
    return conversions.select(
        "tracknow_order_id",
        F.col("created_at").alias("conversion_at"),
        "firm_id",
        "order_price",
        F.col("referral_bonus").alias("commission_gbp"),
        F.col("status").alias("conversion_status"),
    )


def publish(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Publish ``df`` as a new version at ``path`` and return the committed table."""
    publish_table(df, path, partition_by)
    return read_published(df.sparkSession, path)


def output_path(spark: SparkSession, job: str, out: str | None) -> str:
    """``out`` when given, else a fresh folder for this run under the workspace."""
    return out if out else run_folder(spark, job)


def run_and_report(
    models: Mapping[str, DataFrame], model_names: list[str], results_path: str | None
) -> DataFrame:
    """Run the declared tests of ``model_names``; keep and log the results.

    Failing tests are logged as warnings and never stop the job.
    """
    results = contract_results(models, rules_for(model_names))
    if results_path is not None:
        results = publish(results, results_path)
    for row in results.filter("result = 'FAIL'").collect():
        log.warning(
            "contract test failed: %s.%s %s (%d failures)",
            row.model,
            row.column_name,
            row.rule,
            row.failures,
        )
    return results


def sibling(path: str, name: str) -> str:
    """A path next to ``path`` for a companion table."""
    return posixpath.join(posixpath.dirname(path.rstrip("/")), name)
