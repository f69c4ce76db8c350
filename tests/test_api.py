"""Public column layouts and the single-rule checks.  Rows are made up."""

from __future__ import annotations

from revtrail.operators import attribution as attr
from revtrail.operators import quality, staging
from revtrail.plans.common import attribution_models
from tests.builders import order, table, touch, web_session


def test_model_column_layouts(spark):
    raw = {
        "checkouts": table(spark, "checkouts", [order("o1", "2026-05-01 10:00", click="c1")]),
        "touches": table(spark, "touches", [touch("e1", "2026-05-01 09:00", click="c1", session="s1")]),
        "web_sessions": table(spark, "web_sessions", [web_session("s1")]),
        "firms": table(spark, "firms", []),
    }
    m = attribution_models(raw)
    assert m["stg_checkouts"].columns == staging.STAGED_CHECKOUT_COLUMNS
    assert m["bridge"].columns == attr.BRIDGE_COLUMNS
    assert m["attribution"].columns == attr.ATTRIBUTION_COLUMNS
    assert m["conversion_facts"].columns == attr.FACT_COLUMNS
    labels = {(r.match_method, r.match_priority) for r in m["bridge"].collect()}
    assert labels <= set(attr.MATCH_LABELS.items())


def test_single_rule_checks(spark):
    df = table(spark, "checkouts", [
        {"id": "a", "status": "active"},
        {"id": "a", "status": "Active"},
        {"id": None, "status": "pending"},
        {"id": None, "status": None},
    ])
    assert quality.check_not_null(df, "id").count() == 2
    dupes = quality.check_unique(df, "id").collect()
    assert [(r.id, r.occurrences) for r in dupes] == [("a", 2)]
    outside = {r.status: r.rows for r in quality.check_accepted_values(df, "status", quality.ORDER_STATUSES).collect()}
    assert outside == {"Active": 1, "pending": 1}
    assert quality.check_count(df, 4).count() == 0
    assert quality.check_count(df, 100).first().observed == 4
