"""Whole jobs: publishing, reruns, ingestion, quarantine, refresh and tier laws."""

from __future__ import annotations

import json
import os
import tempfile

from pyspark.sql import functions as F

from revtrail.operators import checks
from revtrail.plans import attribution, finance, marts, quality
from revtrail.sources.exports import EXPORT_TIMESTAMP_FORMAT, ingest_exports
from revtrail.sources.schemas import EXPORT_RENAMES
from revtrail.sources.sinks import current_version, publish_table, read_published
from revtrail.sources.tables import read_source
from tests.support import assert_same_rows, spark_rows


def test_readers_see_only_committed_versions(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="sink-"), "t")
    first = publish_table(spark.range(3).toDF("x"), path)
    # a version whose writer stopped before committing
    spark.range(100).toDF("x").write.parquet(os.path.join(path, "_versions", "99999999999999999999-dead"))
    assert current_version(spark, path) == first
    assert read_published(spark, path).count() == 3
    second = publish_table(spark.range(5).toDF("x"), path)
    assert second > first
    assert read_published(spark, path).count() == 5


def test_build_all_marts_counts_and_rerun(spark, small_root):
    out = tempfile.mkdtemp(prefix="marts-")
    counts = {r.table_name: r.row_count for r in marts.build_all_marts(spark, small_root, out=out).collect()}
    assert counts["f_commission_daily"] == read_source(spark, small_root, "ledger").count()
    assert counts["f_conversion_attribution"] == (
        read_source(spark, small_root, "checkouts").select("id").distinct().count()
    )
    assert counts["f_dq_commission_checks"] == counts["f_commission_reconciliation"]
    tests = read_published(spark, os.path.join(out, "contract_tests"))
    assert tests.count() == 34
    first = spark_rows(read_published(spark, os.path.join(out, "f_commission_reconciliation")))
    again = {r.table_name: r.row_count for r in marts.build_all_marts(spark, small_root, out=out).collect()}
    assert again == counts
    assert_same_rows(
        spark_rows(read_published(spark, os.path.join(out, "f_commission_reconciliation"))), first
    )


def test_contract_tests_report_all_34(spark, odd_root):
    rows = quality.run_contract_tests(spark, odd_root).collect()
    assert len(rows) == 34
    assert {r.result for r in rows} <= {"PASS", "FAIL"}
    assert any(r.result == "FAIL" for r in rows)


def test_quarantine_law(spark, odd_root):
    raw = read_source(spark, odd_root, "checkouts")
    bad = checks.quarantined(raw).count()
    clean = checks.clean_orders(raw).count()
    assert bad + clean == raw.count()
    reasons = checks.quarantined(raw).select("reasons").collect()
    assert all(r.reasons == sorted(r.reasons) and r.reasons for r in reasons)


def test_ingest_keeps_bad_records_aside(spark):
    folder = tempfile.mkdtemp(prefix="export-")
    good = {"tracknow_order_id": "o1", "created_date": "2026-05-01T10:00:00.123456Z",
            "firm_id": "f1", "order_price_gbp": 12.345, "referral_bonus_gbp": 1.5,
            "coupon_used": "", "first_order": True}
    # a made-up record whose price is not a number
    bad = dict(good, tracknow_order_id="o2", order_price_gbp="twelve")
    with open(os.path.join(folder, "part-0.json"), "w", encoding="utf-8") as f:
        f.write(json.dumps(good) + "\n" + json.dumps(bad) + "\n")
    out = tempfile.mkdtemp(prefix="raw-")
    written = ingest_exports(spark, {"checkouts": folder}, out)
    rows = written["checkouts"].collect()
    assert [r.id for r in rows] == ["o1"]
    assert str(rows[0].order_price) == "12.345" and rows[0].coupon_used == ""
    assert rows[0].created_at.microsecond == 123456
    assert read_published(spark, os.path.join(out, "checkouts_rejected")).count() == 1


def test_refresh_twice_equals_once_and_leaves_other_dates(spark, small_root):
    path = os.path.join(tempfile.mkdtemp(prefix="refresh-"), "recon")
    # a stored table built earlier, with a made-up stale row on a refreshed date
    # and one on a date outside the range
    stored = finance.reconciliation_from(spark, small_root)
    stale = stored.limit(1).withColumn("firm_id", F.lit("stale"))
    outside = stored.filter(F.col("commission_date") < F.lit("2026-05-01")).limit(1).withColumn(
        "firm_id", F.lit("kept")
    )
    inside = stale.withColumn("commission_date", F.lit("2026-05-15").cast("date"))
    # a date of the range for which nothing can be computed any more
    gone = stale.withColumn("commission_date", F.lit("2026-06-10").cast("date"))
    finance.store_reconciliation(
        stored.unionByName(inside).unionByName(outside).unionByName(gone), path
    )
    once = spark_rows(finance.refresh_stored_reconciliation(spark, small_root, path, "2026-05-01", "2026-06-30"))
    twice = spark_rows(finance.refresh_stored_reconciliation(spark, small_root, path, "2026-05-01", "2026-06-30"))
    assert_same_rows(once, twice)
    table = read_published(spark, path)
    assert table.filter("firm_id = 'stale'").count() == 0
    assert table.filter("firm_id = 'kept'").count() == 1


def test_sessions_export_round_trip(spark, odd_root):
    folder = tempfile.mkdtemp(prefix="export-")
    raw = read_source(spark, odd_root, "web_sessions")
    back = {r: h for h, r in EXPORT_RENAMES["web_sessions"].items()}
    raw.withColumnsRenamed(back).write.option("timestampFormat", EXPORT_TIMESTAMP_FORMAT).option(
        "ignoreNullFields", "false"
    ).json(os.path.join(folder, "sessions"))
    out = tempfile.mkdtemp(prefix="raw-")
    written = ingest_exports(spark, {"web_sessions": os.path.join(folder, "sessions")}, out)
    assert_same_rows(spark_rows(written["web_sessions"]), spark_rows(raw))


def test_user_fallback_only_adds_a_tier(spark, odd_root):
    base = {r.tracknow_order_id: r for r in attribution.build_conversion_attribution(spark, odd_root).collect()}
    with_users = {r.tracknow_order_id: r for r in attribution.attribute_with_user_fallback(spark, odd_root).collect()}
    assert base.keys() == with_users.keys()
    web = ["posthog_session_id", "posthog_distinct_id", "channel", "gclid", "fbclid",
           "utm_source", "utm_medium", "utm_campaign", "ad_id"]
    promoted = 0
    for order_id, row in with_users.items():
        if row.attribution_method == "user_fallback":
            promoted += 1
            undone = row.asDict() | {c: None for c in web} | {
                "attribution_method": None, "attribution_status": "unattributed"}
            assert undone == base[order_id].asDict()
        else:
            assert row == base[order_id]
    assert promoted > 0
