"""Profiling jobs over the raw order and session tables.

Every function takes a ``SparkSession`` and the folder holding the raw Parquet
tables and returns a lazy DataFrame.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revtrail.functions.columns import utc_date
from revtrail.operators import profiling as prof
from revtrail.sources.tables import read_source

#: The seven tracking identifiers profiled for completeness, by table.
TRACKING_IDENTIFIERS = {
    "checkouts": ["click_id", "affiliate_session_id", "user_id"],
    "web_sessions": ["distinct_id", "click_id_from_url", "gclid", "fbclid"],
}


def _orders(spark: SparkSession, root: str) -> DataFrame:
    return read_source(spark, root, "checkouts")


def _sessions(spark: SparkSession, root: str) -> DataFrame:
    return read_source(spark, root, "web_sessions")


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts and percentages of the order and session columns."""
    return reduce(
        DataFrame.unionByName,
        [
            prof.null_profile(_orders(spark, root), "checkouts"),
            prof.null_profile(_sessions(spark, root), "web_sessions"),
        ],
    ).orderBy("source", F.desc("null_count"), "column_name")


def identifier_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Share of rows carrying each of the seven tracking identifiers."""
    frames = {"checkouts": _orders(spark, root), "web_sessions": _sessions(spark, root)}
    return prof.identifier_completeness(
        {name: (frames[name], cols) for name, cols in TRACKING_IDENTIFIERS.items()}
    )


def gap_summary(spark: SparkSession, root: str) -> DataFrame:
    """Orders missing an affiliate session and the commission affected."""
    return prof.gap_summary(_orders(spark, root))


def key_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Affiliate click IDs against landing-page ad click IDs."""
    return prof.key_overlap(_orders(spark, root), "click_id", _sessions(spark, root), "click_id_from_url")


def date_coverage(spark: SparkSession, root: str) -> DataFrame:
    """First and last business date of orders and sessions."""
    return prof.date_coverage(
        {
            "checkouts": (_orders(spark, root), utc_date("created_at")),
            "web_sessions": (_sessions(spark, root), "session_date"),
        }
    )


def pre_coverage_gap(spark: SparkSession, root: str) -> DataFrame:
    """Orders placed before session coverage begins."""
    return prof.pre_coverage_gap(_orders(spark, root), _sessions(spark, root))


def missingness_patterns(spark: SparkSession, root: str) -> DataFrame:
    """Orders per combination of missing click, affiliate session and user."""
    return prof.missingness_patterns(_orders(spark, root))


def distribution_by_flag(spark: SparkSession, root: str) -> DataFrame:
    """Status, first-order and account-size mix with and without an affiliate session."""
    return prof.distribution_by_flag(_orders(spark, root))


def daily_gap(spark: SparkSession, root: str) -> DataFrame:
    """Orders and commission per day among orders missing an affiliate session."""
    return prof.daily_gap(_orders(spark, root))


def affected_rows(spark: SparkSession, root: str) -> DataFrame:
    """Orders missing an affiliate session, oldest first."""
    return prof.affected_rows(_orders(spark, root))


def integrity_summary(spark: SparkSession, root: str) -> DataFrame:
    """One-row integrity summary of orders and sessions."""
    return prof.integrity_summary(_orders(spark, root), _sessions(spark, root))


def sample_assertions(
    spark: SparkSession, root: str, expected_checkouts: int = 100, expected_sessions: int = 200
) -> DataFrame:
    """Row counts, key uniqueness and click overlap against expected values."""
    return prof.sample_assertions(
        _orders(spark, root), _sessions(spark, root), expected_checkouts, expected_sessions
    )
