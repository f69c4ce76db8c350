"""Contract tests catch planted faults; a hot key holding a third of the rows
changes no result; small helpers behave.

All rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from revtrail.functions.columns import matches
from revtrail.operators import profiling as prof
from revtrail.operators.quality import PROJECT_RULES, contract_results
from revtrail.plans import attribution, quality, reference_sql
from revtrail.sources.sinks import publish_view
from tests.builders import order, table, touch, web_session
from tests.support import assert_same_rows, duck_rows, spark_rows


def _models(spark, checkouts, touches, sessions, ledger):
    from revtrail.operators import reconciliation as recon
    from revtrail.operators import staging
    from revtrail.plans.common import attribution_models

    raw = {
        "checkouts": table(spark, "checkouts", checkouts),
        "touches": table(spark, "touches", touches),
        "web_sessions": table(spark, "web_sessions", sessions),
        "firms": table(spark, "firms", [{"id": "f1", "name": "Firm One"}]),
    }
    m = attribution_models(raw)
    m["stg_ledger"] = staging.stage_ledger(table(spark, "ledger", ledger))
    m["commission_daily"] = recon.commission_daily(m["stg_ledger"])
    invoices = staging.stage_invoices(table(spark, "invoices", []))
    facts = recon.reconciliation_facts(recon.reconcile_commission(m["commission_daily"], invoices))
    m["dq_checks"] = recon.reconciliation_checks(facts, "2026-06-01 00:00:00")
    return m


CLEAN = dict(
    checkouts=[order("o1", "2026-05-01 10:00", click="c1"), order("o2", "2026-05-01 11:00")],
    touches=[touch("e1", "2026-05-01 09:00", click="c1", session="s1")],
    sessions=[web_session("s1")],
    ledger=[{"commission_date": dt.date(2026, 5, 1), "firm_id": "f1",
             "commission_amount": Decimal("1.000")}],
)


def test_clean_data_passes_all_34(spark):
    results = contract_results(_models(spark, **CLEAN), PROJECT_RULES).collect()
    assert len(results) == 34
    assert [r for r in results if r.result == "FAIL"] == []


def test_planted_faults_are_caught(spark):
    faulty = dict(CLEAN)
    faulty["checkouts"] = CLEAN["checkouts"] + [
        order("o1", "2026-05-01 10:00", click="c1"),           # repeated order
        order("o3", "2026-05-01 12:00", firm=None, status="Active"),
    ]
    faulty["touches"] = CLEAN["touches"] + [touch("e1", "2026-05-01 09:00", click="c1", session="s1")]
    faulty["sessions"] = CLEAN["sessions"] + [web_session("s1"), web_session("s2", visitor=None)]
    results = {
        (r.model, r.column_name, r.rule): r.failures
        for r in contract_results(_models(spark, **faulty), PROJECT_RULES).collect()
    }
    assert results[("stg_checkouts", "tracknow_order_id", "unique")] == 1
    assert results[("stg_checkouts", "firm_id", "not_null")] == 1
    assert results[("stg_checkouts", "status", "accepted_values")] == 1
    assert results[("stg_touches", "event_id", "unique")] == 1
    assert results[("stg_sessions", "session_id", "unique")] == 1
    assert results[("stg_sessions", "posthog_distinct_id", "not_null")] == 1
    assert results[("conversion_facts", "firm_id", "not_null")] == 1
    assert results[("conversions", "tracknow_order_id", "unique")] == 0


def test_hot_keys_change_no_result(spark):
    """One firm, one web session and one click hold a third of all rows."""
    folder = tempfile.mkdtemp(prefix="skew-")
    n = 30_000
    ids = spark.range(n).withColumn("hot", F.col("id") % 3 == 0)
    ts = F.timestamp_seconds(F.lit(1_777_000_000) + F.col("id") * 7)
    touches = ids.select(
        F.concat(F.lit("e"), F.col("id").cast("string")).alias("event_id"),
        ts.alias("event_at"),
        F.lit("pageview").alias("event_type"),
        F.when(F.col("hot"), F.lit("v_hot")).otherwise(F.concat(F.lit("v"), (F.col("id") % 997).cast("string"))).alias("posthog_distinct_id"),
        F.when(F.col("hot"), F.lit("s_hot")).otherwise(F.concat(F.lit("s"), (F.col("id") % 1999).cast("string"))).alias("posthog_session_id"),
        F.when(F.col("id") % 5 == 0, F.when(F.col("hot"), F.lit("c_hot")).otherwise(F.concat(F.lit("c"), (F.col("id") % 701).cast("string")))).alias("affiliate_click_id"),
        F.when(F.col("id") % 7 == 0, F.concat(F.lit("a"), (F.col("id") % 503).cast("string"))).alias("affiliate_session_id"),
        *[F.lit(None).cast("string").alias(c) for c in ["gclid", "fbclid", "utm_source", "utm_medium", "utm_campaign", "utm_content"]],
    )
    checkouts = spark.range(n // 3).select(
        F.concat(F.lit("o"), F.col("id").cast("string")).alias("id"),
        F.timestamp_seconds(F.lit(1_777_100_000) + F.col("id") * 11).alias("created_at"),
        F.when(F.col("id") % 3 == 0, F.lit("c_hot")).when(F.col("id") % 4 == 0, F.lit(None)).otherwise(F.concat(F.lit("c"), (F.col("id") % 701).cast("string"))).alias("click_id"),
        F.when(F.col("id") % 2 == 0, F.concat(F.lit("a"), (F.col("id") % 503).cast("string"))).alias("affiliate_session_id"),
        F.when(F.col("id") % 3 == 0, F.lit("f_hot")).otherwise(F.lit("f1")).alias("firm_id"),
        F.lit("active").alias("status"),
        F.lit(100).cast("decimal(18,3)").alias("order_price"),
        F.lit(10).cast("decimal(18,3)").alias("referral_bonus"),
        *[F.lit(None).cast(t).alias(c) for c, t in [("coupon_used", "string"), ("trading_platform", "string"), ("first_order", "boolean"), ("user_id", "string"), ("account_size", "string")]],
    )
    sessions = spark.range(2000).select(
        F.concat(F.lit("s"), F.col("id").cast("string")).alias("session_id"),
        F.concat(F.lit("v"), F.col("id").cast("string")).alias("distinct_id"),
        F.lit("2026-05-01").cast("date").alias("session_date"),
    )
    for name, df in [("touches", touches), ("checkouts", checkouts)]:
        df.write.parquet(os.path.join(folder, f"{name}.parquet"))
    table(spark, "web_sessions", []).unionByName(sessions, allowMissingColumns=True).write.parquet(
        os.path.join(folder, "web_sessions.parquet"))
    table(spark, "firms", [{"id": "f1", "name": "Firm One"}]).write.parquet(os.path.join(folder, "firms.parquet"))
    for name in ("ledger", "invoices", "identity_links"):
        table(spark, name, []).write.parquet(os.path.join(folder, f"{name}.parquet"))
    got = spark_rows(attribution.build_conversion_attribution(spark, folder))
    assert_same_rows(got, duck_rows(folder, reference_sql("conversion_attribution")))
    got = spark_rows(quality.unique_violations(spark, folder))
    assert_same_rows(got, duck_rows(folder, reference_sql("unique_violations")))


def test_helpers(spark):
    df = spark.createDataFrame([("Risk Rules",), (None,), ("other",)], "t string")
    assert [r.m for r in df.select(matches("t", "RISK").alias("m")).collect()] == [True, False, False]
    publish_view(df, "helper_view")
    assert spark.sql("SELECT count(*) AS n FROM helper_view").first().n == 3
    rows = [{"id": str(i), "status": s, "affiliate_session_id": a}
            for i, (s, a) in enumerate([("active", None), ("refunded", "x"), ("active", "y")])]
    wide = prof.distribution_table(prof.distribution_by_flag(table(spark, "checkouts", rows), ["status"]))
    cells = {r.category: (r.missing_affiliate_session_pct, r.not_missing_affiliate_session_pct)
             for r in wide.collect()}
    assert cells == {"active": (100.0, 50.0), "refunded": (0.0, 50.0)}
