"""Data-quality rules: column contracts evaluated as DataFrames.

Each rule returns its violating rows or groups (empty means pass), and
``contract_results`` turns a list of rules into one result row per rule.  Rules
on one model are fused: all not-null and accepted-value counts of a model come
from a single aggregate over one scan, and each uniqueness rule is one grouped
count with map-side combine, so a key holding a third of all rows is collapsed
before the shuffle.  A failing rule never raises; callers decide what to do
with the results.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RESULT_COLUMNS = ["model", "column_name", "rule", "failures", "result"]


@dataclass(frozen=True)
class Rule:
    """One declared column test: ``not_null``, ``unique`` or ``accepted_values``."""

    model: str
    column: str
    rule: str
    values: tuple = field(default_factory=tuple)


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL."""
    return df.filter(F.col(column).isNull())


def check_unique(df: DataFrame, columns: str | Sequence[str]) -> DataFrame:
    """Non-NULL key values seen more than once, with their ``occurrences``.

    Keys with a NULL part never violate, as in SQL uniqueness tests.
    """
    cols = [columns] if isinstance(columns, str) else list(columns)
    present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
    return (
        df.filter(present)
        .groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") > 1)
    )


def check_accepted_values(df: DataFrame, column: str, values: Iterable) -> DataFrame:
    """Values outside ``values`` with their row counts; NULL passes."""
    allowed = list(values)
    return (
        df.filter(F.col(column).isNotNull() & ~F.col(column).isin(allowed))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def check_count(df: DataFrame, expected: int) -> DataFrame:
    """One row with the observed count when it differs from ``expected``."""
    return (
        df.agg(F.count(F.lit(1)).alias("observed"))
        .withColumn("expected", F.lit(expected).cast("long"))
        .filter(F.col("observed") != F.col("expected"))
    )


def _label(i: int, r: Rule):
    return [
        F.lit(i).alias("seq"),
        F.lit(r.model).alias("model"),
        F.lit(r.column).alias("column_name"),
        F.lit(r.rule).alias("rule"),
    ]


def _grouped_pass(df: DataFrame, key: str, indexed: list[tuple[int, Rule]]) -> DataFrame:
    """Unique and not-null rules of one frame from a single grouped count.

    Grouping by the unique key gives each key's row count (duplicates) and,
    per group, the NULL counts of the other tested columns; one global
    aggregate then sums them.  The grouped count combines map-side, so a key
    holding a third of all rows adds no skew.
    """
    null_cols = sorted({r.column for _, r in indexed if r.rule == "not_null" and r.column != key})
    groups = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(F.col(c).isNull()).alias(f"_null_{c}") for c in null_cols],
    )
    sums = {
        "unique": F.count_if(F.col(key).isNotNull() & (F.col("_n") > 1)),
        f"not_null:{key}": F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_n"))), F.lit(0)),
    }
    for c in null_cols:
        sums[f"not_null:{c}"] = F.coalesce(F.sum(f"_null_{c}"), F.lit(0))
    cells = []
    for i, r in indexed:
        name = "unique" if r.rule == "unique" else f"not_null:{r.column}"
        cells.append(F.struct(*_label(i, r), sums[name].cast("long").alias("failures")))
    return groups.agg(F.array(*cells).alias("_r")).select(F.explode("_r").alias("_r")).select("_r.*")


def _flat_pass(df: DataFrame, indexed: list[tuple[int, Rule]]) -> DataFrame:
    """Not-null and accepted-value rules of one frame from a single aggregate."""
    cells = []
    for i, r in indexed:
        c = F.col(r.column)
        if r.rule == "not_null":
            n = F.count_if(c.isNull())
        else:
            n = F.count_distinct(F.when(c.isNotNull() & ~c.isin(list(r.values)), c))
        cells.append(F.struct(*_label(i, r), n.cast("long").alias("failures")))
    return df.agg(F.array(*cells).alias("_r")).select(F.explode("_r").alias("_r")).select("_r.*")


def contract_results(models: Mapping[str, DataFrame], rules: Sequence[Rule]) -> DataFrame:
    """Evaluate ``rules`` on ``models``: one row per rule, in rule order.

    ``failures`` counts NULL rows (not_null), non-NULL values seen twice or more
    (unique) or distinct non-NULL values outside the list (accepted_values);
    ``result`` is FAIL when failures > 0, else PASS.

    Rules are fused per frame: models that are the same DataFrame object share
    their passes.  A frame with a uniqueness rule answers it and its not-null
    rules from one grouped count; its remaining rules take one more aggregate.
    """
    frames: dict[int, tuple[DataFrame, list[tuple[int, Rule]]]] = {}
    for i, r in enumerate(rules):
        if r.rule not in ("not_null", "unique", "accepted_values"):
            raise ValueError(f"unknown rule {r.rule}")
        df = models[r.model]
        frames.setdefault(id(df), (df, []))[1].append((i, r))
    parts: list[DataFrame] = []
    for df, indexed in frames.values():
        unique_keys = sorted({r.column for _, r in indexed if r.rule == "unique"})
        grouped: list[tuple[int, Rule]] = []
        if unique_keys:
            key = unique_keys[0]
            grouped = [
                (i, r)
                for i, r in indexed
                if (r.rule == "unique" and r.column == key) or r.rule == "not_null"
            ]
            parts.append(_grouped_pass(df, key, grouped))
        rest = [(i, r) for i, r in indexed if (i, r) not in grouped]
        for other in unique_keys[1:]:
            own = [(i, r) for i, r in rest if r.rule == "unique" and r.column == other]
            parts.append(_grouped_pass(df, other, own))
            rest = [(i, r) for i, r in rest if (i, r) not in own]
        if rest:
            parts.append(_flat_pass(df, rest))
    stacked = reduce(DataFrame.unionByName, parts)
    return (
        stacked.withColumn(
            "result", F.when(F.col("failures") > 0, F.lit("FAIL")).otherwise(F.lit("PASS"))
        )
        .orderBy("seq")
        .select(*RESULT_COLUMNS)
    )


#: Allowed order statuses.
ORDER_STATUSES = ("active", "refunded", "denied")
#: Allowed bridge labels and priorities (99 is declared but unreachable).
BRIDGE_METHODS = ("exact_click_id", "exact_affiliate_session", "user_fallback")
BRIDGE_PRIORITIES = (1, 2, 3, 99)
#: Allowed check severities and statuses.
CHECK_SEVERITIES = ("P1", "P2", "P3")
CHECK_STATUSES = ("PASS", "FAIL")

#: The project's 34 declared column tests, by model.
PROJECT_RULES: list[Rule] = [
    Rule("stg_checkouts", "tracknow_order_id", "not_null"),
    Rule("stg_checkouts", "tracknow_order_id", "unique"),
    Rule("stg_checkouts", "firm_id", "not_null"),
    Rule("stg_checkouts", "status", "accepted_values", ORDER_STATUSES),
    Rule("stg_sessions", "session_id", "not_null"),
    Rule("stg_sessions", "session_id", "unique"),
    Rule("stg_sessions", "posthog_distinct_id", "not_null"),
    Rule("stg_sessions", "session_date", "not_null"),
    Rule("stg_ledger", "commission_date", "not_null"),
    Rule("stg_ledger", "firm_id", "not_null"),
    Rule("stg_ledger", "commission_amount", "not_null"),
    Rule("stg_touches", "event_id", "not_null"),
    Rule("stg_touches", "event_id", "unique"),
    Rule("stg_touches", "event_at", "not_null"),
    Rule("conversions", "tracknow_order_id", "not_null"),
    Rule("conversions", "tracknow_order_id", "unique"),
    Rule("conversions", "firm_id", "not_null"),
    Rule("session_attributes", "posthog_session_id", "not_null"),
    Rule("session_attributes", "posthog_session_id", "unique"),
    Rule("session_attributes", "posthog_distinct_id", "not_null"),
    Rule("bridge", "event_id", "not_null"),
    Rule("bridge", "match_method", "accepted_values", BRIDGE_METHODS),
    Rule("bridge", "match_priority", "accepted_values", BRIDGE_PRIORITIES),
    Rule("attribution", "tracknow_order_id", "not_null"),
    Rule("attribution", "tracknow_order_id", "unique"),
    Rule("conversion_facts", "tracknow_order_id", "not_null"),
    Rule("conversion_facts", "tracknow_order_id", "unique"),
    Rule("conversion_facts", "firm_id", "not_null"),
    Rule("commission_daily", "commission_date", "not_null"),
    Rule("commission_daily", "firm_id", "not_null"),
    Rule("dq_checks", "check_name", "not_null"),
    Rule("dq_checks", "check_run_at", "not_null"),
    Rule("dq_checks", "severity", "accepted_values", CHECK_SEVERITIES),
    Rule("dq_checks", "status", "accepted_values", CHECK_STATUSES),
]


def rules_for(models: Iterable[str]) -> list[Rule]:
    """The project rules that apply to the named models, in declared order."""
    wanted = set(models)
    return [r for r in PROJECT_RULES if r.model in wanted]
