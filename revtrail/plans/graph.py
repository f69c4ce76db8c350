"""Identity-graph jobs over a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revtrail.operators import identity_graph as graph
from revtrail.plans.common import attribution_models
from revtrail.sources.tables import read_sources


def identity_graph_components(spark: SparkSession, root: str) -> DataFrame:
    """Connected identity groups over touches, web sessions and identity links."""
    raw = read_sources(spark, root, ["touches", "web_sessions", "identity_links"])
    return graph.identity_components(raw["touches"], raw["web_sessions"], raw["identity_links"])


def graph_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Orders credited directly, else through their identity component."""
    raw = read_sources(
        spark, root, ["checkouts", "touches", "web_sessions", "firms", "identity_links"]
    )
    models = attribution_models(raw)
    return graph.graph_attribution(
        models["conversion_facts"],
        models["conversions"],
        raw["touches"],
        raw["web_sessions"],
        raw["identity_links"],
    )
