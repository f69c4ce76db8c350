"""Streaming jobs converge to the batch results whatever the arrival order.

The small table set with repeated rows and keys is split into several landing
files in hash order - so late events, resent copies and order versions arrive
in separate micro-batches - and streamed one file per batch.  Restart tests
stream part of the files, stop, add the rest and resume from the checkpoint.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from revtrail.plans import reference_sql
from revtrail.sources.tables import read_source
from revtrail.streaming import identity, jobs
from revtrail.streaming.common import SLICES_SETTING, KeyedTable
from tests.conftest import data_dir
from tests.support import assert_same_rows, duck_rows, spark_rows

PARTS = 4


def land(spark, root: str, name: str, key: str, folder: str, parts: range = range(PARTS)) -> str:
    """Append rows of table ``name`` to ``folder`` as one file per hash part."""
    df = read_source(spark, root, name)
    for part in parts:
        chunk = df.filter(F.pmod(F.xxhash64(F.col(key)), F.lit(PARTS)) == part)
        chunk.coalesce(1).write.mode("append").parquet(folder)
    return folder


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="stream-test-")


@pytest.fixture(scope="module")
def odd():
    return data_dir("odd")


def expected(odd, name):
    return duck_rows(odd, reference_sql(name))


def test_bridge_in_batches_and_after_restart(spark, odd, scratch):
    landing = os.path.join(scratch, "touches")
    base = os.path.join(scratch, "job")
    land(spark, odd, "touches", "event_id", landing, range(0, 2))
    jobs.identity_bridge_stream(spark, landing, base, files_per_batch=1)
    land(spark, odd, "touches", "event_id", landing, range(2, PARTS))
    got = jobs.identity_bridge_stream(spark, landing, base, files_per_batch=1)
    assert_same_rows(spark_rows(got), expected(odd, "identity_bridge"))


def test_bridge_ignores_a_resent_file(spark, odd, scratch):
    landing = os.path.join(scratch, "touches")
    base = os.path.join(scratch, "job")
    land(spark, odd, "touches", "event_id", landing)
    land(spark, odd, "touches", "event_id", landing, range(0, 1))
    # several writers per rewritten partition must not change the table
    spark.conf.set(SLICES_SETTING, "3")
    try:
        got = jobs.identity_bridge_stream(spark, landing, base, files_per_batch=2)
        assert_same_rows(spark_rows(got), expected(odd, "identity_bridge"))
    finally:
        spark.conf.unset(SLICES_SETTING)


def test_conversion_updates_in_batches(spark, odd, scratch):
    landing = land(spark, odd, "checkouts", "created_at", os.path.join(scratch, "checkouts"))
    got = jobs.conversion_updates_stream(spark, landing, os.path.join(scratch, "job"), 1)
    assert_same_rows(spark_rows(got), expected(odd, "canonical_conversions"))


def test_reapplying_a_batch_changes_nothing(spark, odd, scratch):
    table = jobs.conversions_table(os.path.join(scratch, "job"))
    raw = read_source(spark, odd, "checkouts")
    jobs.apply_conversion_updates(table, raw)
    first = spark_rows(table.read(spark))
    jobs.apply_conversion_updates(table, raw)
    assert_same_rows(spark_rows(table.read(spark)), first)


def test_invoice_upsert_in_batches(spark, odd, scratch):
    landing = land(spark, odd, "invoices", "updated_at", os.path.join(scratch, "invoices"))
    got = jobs.invoice_upsert_stream(spark, landing, os.path.join(scratch, "job"), 1)
    assert_same_rows(spark_rows(got), expected(odd, "current_invoices"))


def test_touch_counts_with_late_and_resent_events(spark, odd, scratch):
    landing = land(spark, odd, "touches", "event_id", os.path.join(scratch, "touches"))
    land(spark, odd, "touches", "event_id", landing, range(1, 2))
    got = jobs.touch_counts_stream(spark, landing, os.path.join(scratch, "job"), 1)
    assert_same_rows(spark_rows(got), expected(odd, "touch_counts_hourly"))


def test_reconciliation_in_batches_and_after_restart(spark, odd, scratch):
    ledger = os.path.join(scratch, "ledger")
    invoices = os.path.join(scratch, "invoices")
    base = os.path.join(scratch, "job")
    land(spark, odd, "ledger", "firm_id", ledger, range(0, 2))
    land(spark, odd, "invoices", "invoice_id", invoices, range(0, 1))
    jobs.reconciliation_stream(spark, ledger, invoices, base, 1)
    land(spark, odd, "ledger", "firm_id", ledger, range(2, PARTS))
    land(spark, odd, "invoices", "invoice_id", invoices, range(1, PARTS))
    got = jobs.reconciliation_stream(spark, ledger, invoices, base, 1)
    assert_same_rows(spark_rows(got), expected(odd, "commission_reconciliation"))


def test_anomaly_alerts_revised_by_late_rows(spark, odd, scratch):
    landing = land(spark, odd, "ledger", "commission_amount", os.path.join(scratch, "ledger"))
    got = jobs.anomaly_alert_stream(spark, landing, os.path.join(scratch, "job"), files_per_batch=1)
    assert_same_rows(spark_rows(got), expected(odd, "all_commission_anomalies"))


def test_conversion_attribution_recredits_orders(spark, odd, scratch):
    checkouts = land(spark, odd, "checkouts", "id", os.path.join(scratch, "checkouts"))
    touches = land(spark, odd, "touches", "event_id", os.path.join(scratch, "touches"))
    got = jobs.conversion_attribution_stream(
        spark,
        checkouts,
        touches,
        read_source(spark, odd, "web_sessions"),
        read_source(spark, odd, "firms"),
        os.path.join(scratch, "job"),
        files_per_batch=1,
    )
    assert_same_rows(spark_rows(got), expected(odd, "conversion_attribution"))


def test_displaced_bridge_row_uncredits_an_order(spark, scratch, monkeypatch):
    """A newer click-less touch of the same web session displaces the bridge row
    an order matched on, so the order loses its credit.  Rows are made up."""
    from tests.builders import order, table, touch, web_session

    orders = os.path.join(scratch, "checkouts")
    touches = os.path.join(scratch, "touches")
    table(spark, "checkouts", [order("o1", "2026-05-02 12:00", aff="a_old")]).write.parquet(orders)
    table(spark, "touches", [touch("e1", "2026-05-01 09:00", aff="a_old", session="s1")]).write.parquet(touches)
    sessions = table(spark, "web_sessions", [web_session("s1", utm_source="Bing")])
    firms = table(spark, "firms", [{"id": "f1", "name": "Firm One"}])
    base = os.path.join(scratch, "job")
    first = jobs.conversion_attribution_stream(spark, orders, touches, sessions, firms, base).first()
    assert first.attribution_method == "exact_affiliate_session"
    table(spark, "touches", [touch("e2", "2026-05-01 10:00", aff="a_new", session="s1")]).write.mode(
        "append"
    ).parquet(touches)
    # Stop the run after each of its writes in turn, then let it finish.
    append = KeyedTable.append
    for writes in range(6):
        left = [writes]

        def stopping(self, batch, batch_id):
            if not left[0]:
                raise RuntimeError("stopped")
            left[0] -= 1
            append(self, batch, batch_id)

        monkeypatch.setattr(KeyedTable, "append", stopping)
        if writes < 5:
            with pytest.raises(Exception, match="stopped"):
                jobs.conversion_attribution_stream(spark, orders, touches, sessions, firms, base)
            for stored in jobs.attribution_tables(spark, base):
                stored.compact(spark)
    monkeypatch.setattr(KeyedTable, "append", append)
    after = jobs.conversion_attribution_stream(spark, orders, touches, sessions, firms, base).first()
    assert after.attribution_status == "unattributed"
    assert after.posthog_session_id is None


def test_sessions_exported_later_fill_web_fields(spark, scratch):
    """The order is credited before its web session is exported.  Rows are made up."""
    from tests.builders import order, table, touch, web_session

    orders, touches = os.path.join(scratch, "checkouts"), os.path.join(scratch, "touches")
    table(spark, "checkouts", [order("o1", "2026-05-02 12:00", aff="a1")]).write.parquet(orders)
    table(spark, "touches", [touch("e1", "2026-05-01 09:00", aff="a1", session="s1")]).write.parquet(touches)
    firms = table(spark, "firms", [{"id": "f1", "name": "Firm One"}])
    found = []
    for sessions in ([], [web_session("s1", utm_source="Bing")]):
        found.append(
            jobs.conversion_attribution_stream(
                spark, orders, touches, table(spark, "web_sessions", sessions), firms,
                os.path.join(scratch, "job"),
            ).first()
        )
    assert [r.posthog_session_id for r in found] == [None, "s1"]
    assert {r.attribution_status for r in found} == {"attributed"}


def test_compaction_changes_nothing(spark, odd, scratch):
    landing, base = os.path.join(scratch, "touches"), os.path.join(scratch, "job")
    land(spark, odd, "touches", "event_id", landing, range(0, 3))
    jobs.identity_bridge_stream(spark, landing, base, files_per_batch=1)
    jobs.bridge_table(base).compact(spark)
    land(spark, odd, "touches", "event_id", landing, range(3, PARTS))
    got = jobs.identity_bridge_stream(spark, landing, base, files_per_batch=1)
    assert_same_rows(spark_rows(got), expected(odd, "identity_bridge"))


KEYED_STREAMS = [
    ("identity_bridge", ["touches"], jobs.identity_bridge_stream, jobs.bridge_table, 1),
    ("canonical_conversions", ["checkouts"], jobs.conversion_updates_stream, jobs.conversions_table, 1),
    ("current_invoices", ["invoices"], jobs.invoice_upsert_stream, jobs.current_invoices_table, 1),
    ("touch_counts_hourly", ["touches"], jobs.touch_counts_stream, jobs.event_log_table, 1),
    (
        "identity_components",
        ["touches", "web_sessions", "identity_links"],
        identity.identity_groups_stream,
        identity.IdentityGroups,
        3,
    ),
]


@pytest.mark.parametrize("name,sources,stream,stored,appends", KEYED_STREAMS, ids=[k[0] for k in KEYED_STREAMS])
def test_compacting_after_a_stop_loses_nothing(
    spark, odd, scratch, monkeypatch, name, sources, stream, stored, appends
):
    """The second run stops in the middle of each of its writes in turn, and the tables
    are compacted every time before it goes on."""
    landing = [os.path.join(scratch, source) for source in sources]
    base = os.path.join(scratch, "job")
    keys = [read_source(spark, odd, source).columns[0] for source in sources]
    for source, key, folder in zip(sources, keys, landing):
        land(spark, odd, source, key, folder, range(0, 2))
    stream(spark, *landing, base)
    for source, key, folder in zip(sources, keys, landing):
        land(spark, odd, source, key, folder, range(2, PARTS))
    append = KeyedTable.append
    for writes in range(appends):
        left = [writes]

        def stopping(self, batch, batch_id):
            if not left[0]:
                half = F.pmod(F.xxhash64(*batch.columns), F.lit(2)) == 0
                append(self, batch.filter(half), batch_id)
                raise RuntimeError("stopped")
            left[0] -= 1
            append(self, batch, batch_id)

        monkeypatch.setattr(KeyedTable, "append", stopping)
        with pytest.raises(Exception, match="stopped"):
            stream(spark, *landing, base)
        stored(base).compact(spark)
    monkeypatch.setattr(KeyedTable, "append", append)
    assert_same_rows(spark_rows(stream(spark, *landing, base)), expected(odd, name))


def test_identity_groups_in_small_batches(spark, odd, scratch):
    """One file of each source a batch; links between groups arrive last."""
    sources = {"touches": "event_id", "web_sessions": "session_id", "identity_links": "linked_at"}
    landing = [land(spark, odd, s, key, os.path.join(scratch, s)) for s, key in sources.items()]
    got = identity.identity_groups_stream(spark, *landing, os.path.join(scratch, "job"), 1)
    assert_same_rows(spark_rows(got), expected(odd, "identity_components"))
