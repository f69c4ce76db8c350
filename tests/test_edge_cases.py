"""Hand-worked edge cases of attribution, reconciliation, anomalies and profiling.

Every row here is made up for the test.
"""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from revtrail.operators import profiling as prof
from revtrail.operators import quality
from revtrail.operators import reconciliation as recon
from revtrail.operators import staging
from revtrail.plans.common import attribution_models
from tests.builders import d, money, order, table, touch, web_session


# --------------------------------------------------------------------------
# Attribution
# --------------------------------------------------------------------------


@pytest.fixture(scope="module")
def attribution(spark):
    checkouts = [
        # newer session match loses to an older click match
        order("o_tier", "2026-05-02 12:00", click="c1", aff="a1"),
        # click seen in two web sessions: the newer touch wins
        order("o_two_sessions", "2026-05-02 12:00", click="c2"),
        # nothing to match on
        order("o_none", "2026-05-02 12:00"),
        # only the affiliate user matches a visitor
        order("o_user_only", "2026-05-02 12:00", user="u9"),
        # the only candidate touch is after the order
        order("o_after", "2026-05-02 12:00", click="c3"),
        # matched touch whose web session was never exported
        order("o_missing_session", "2026-05-02 12:00", aff="a4"),
        # click match without a web session beats a session match with one
        order("o_click_no_web", "2026-05-02 12:00", click="c5", aff="a5"),
        # duplicate session rows must not multiply the order
        order("o_dup_session", "2026-05-02 12:00", click="c6"),
        # firm missing from the firm table
        order("o_unknown_firm", "2026-05-02 12:00", firm="f_unknown"),
        # one order twice, the later row refunded
        order("o_versions", "2026-05-02 12:00", status="active", bonus=7),
        order("o_versions", "2026-05-02 13:00", status="refunded", bonus=7),
        # status spellings
        order("o_status_null", "2026-05-02 12:00", status=None),
        order("o_status_cap", "2026-05-02 12:00", status="Active"),
    ]
    touches = [
        touch("e01", "2026-05-01 09:00", click="c1", session="s_click"),
        touch("e02", "2026-05-02 09:00", aff="a1", session="s_aff"),
        touch("e03", "2026-05-01 09:00", click="c2", session="s_old"),
        touch("e04", "2026-05-01 10:00", click="c2", session="s_new"),
        touch("e05", "2026-05-01 09:00", visitor="v9", session="s_user"),
        touch("e06", "2026-05-03 09:00", click="c3", session="s_after"),
        touch("e07", "2026-05-01 09:00", aff="a4", session="s_never_exported"),
        touch("e08", "2026-05-01 09:00", click="c5"),
        touch("e09", "2026-05-01 11:00", aff="a5", session="s_aff5"),
        touch("e10", "2026-05-01 09:00", click="c6", session="s_dup"),
        # two click-less touches of one web session, different affiliate sessions
        touch("e11", "2026-05-01 09:00", aff="a_old", session="s_collapse"),
        touch("e12", "2026-05-01 10:00", aff="a_new", session="s_collapse"),
        # a touch with no usable identifier
        touch("e13", "2026-05-01 09:00", session="s_orphan"),
    ]
    sessions = [
        web_session("s_click", gclid="g1", fbclid="fb1", utm_source="Google"),
        web_session("s_aff", utm_source="Bing"),
        web_session("s_old"),
        web_session("s_new", utm_source="Bing"),
        web_session("s_user", visitor="v9"),
        web_session("s_after", utm_source=None),
        web_session("s_aff5", utm_source="Newsletter"),
        web_session("s_dup", utm_source="Bing", events_in_session=3),
        web_session("s_dup", utm_source="Bing", events_in_session=9),
    ]
    raw = {
        "checkouts": table(spark, "checkouts", checkouts),
        "touches": table(spark, "touches", touches),
        "web_sessions": table(spark, "web_sessions", sessions),
        "firms": table(spark, "firms", [{"id": "f1", "name": "Firm One"}]),
    }
    models = attribution_models(raw)
    facts = {r.tracknow_order_id: r for r in models["conversion_facts"].collect()}
    bridge = models["bridge"].collect()
    sessions_staged = {r.session_id: r for r in models["stg_sessions"].collect()}
    conversions = {r.tracknow_order_id: r for r in models["stg_checkouts"].collect()}
    return facts, bridge, sessions_staged, conversions


def test_channel_prefers_google_then_meta_then_source(attribution):
    _, _, sessions, _ = attribution
    assert sessions["s_click"].channel == "google"
    assert sessions["s_aff"].channel == "bing"
    assert sessions["s_after"].channel is None


def test_active_flag_only_for_exact_active(attribution):
    _, _, _, conversions = attribution
    assert conversions["o_status_null"].is_active_conversion is False
    assert conversions["o_status_cap"].is_active_conversion is False


def test_later_version_wins_and_keeps_commission(attribution):
    facts, *_ = attribution
    row = facts["o_versions"]
    assert row.conversion_status == "refunded"
    assert row.commission_gbp == money(7)


def test_click_match_beats_newer_session_match(attribution):
    facts, *_ = attribution
    assert facts["o_tier"].attribution_method == "exact_click_id"
    assert facts["o_tier"].posthog_session_id == "s_click"
    assert facts["o_tier"].channel == "google"


def test_newer_touch_wins_within_a_tier(attribution):
    facts, *_ = attribution
    assert facts["o_two_sessions"].posthog_session_id == "s_new"


def test_unmatched_orders_are_unattributed(attribution):
    facts, *_ = attribution
    for order_id in ("o_none", "o_user_only"):
        assert facts[order_id].attribution_status == "unattributed"
        assert facts[order_id].attribution_method is None


def test_touch_after_order_still_wins(attribution):
    facts, *_ = attribution
    assert facts["o_after"].attribution_status == "attributed"


def test_missing_session_leaves_web_fields_empty(attribution):
    facts, *_ = attribution
    row = facts["o_missing_session"]
    assert row.attribution_status == "attributed"
    assert row.attribution_method == "exact_affiliate_session"
    assert row.posthog_session_id is None and row.channel is None and row.utm_source is None


def test_click_match_without_web_session(attribution):
    facts, *_ = attribution
    row = facts["o_click_no_web"]
    assert row.attribution_method == "exact_click_id"
    assert row.posthog_session_id is None


def test_duplicate_sessions_keep_one_row_per_order(attribution):
    facts, *_ = attribution
    assert facts["o_dup_session"].posthog_session_id == "s_dup"
    assert len(facts) == 12


def test_unknown_firm_keeps_row_with_null_name(attribution):
    facts, *_ = attribution
    assert facts["o_unknown_firm"].firm_name is None
    assert facts["o_none"].firm_name == "Firm One"


def test_bridge_collapses_clickless_touches_and_drops_unusable(attribution):
    _, bridge, _, _ = attribution
    kept = {r.event_id for r in bridge}
    assert "e12" in kept and "e11" not in kept
    assert "e13" not in kept
    labels = {r.event_id: (r.match_method, r.match_priority) for r in bridge}
    assert labels["e01"] == ("exact_click_id", 1)
    assert labels["e02"] == ("exact_affiliate_session", 2)
    assert labels["e05"] == ("user_fallback", 3)


# --------------------------------------------------------------------------
# Reconciliation
# --------------------------------------------------------------------------

RECON_CASES = [
    # firm, ledger, invoices [(amount, status)], variance, ratio, status
    ("r1", 100, [(100.01, "Paid")], "0.010", 0.0001, "matched"),
    ("r2", 100, [(102, "Paid")], "2.000", 0.02, "within_tolerance"),
    ("r3", 100, [(102.01, "Paid")], "2.010", 0.0201, "mismatch"),
    ("r4", 100, [], "-100.000", -1.0, "mismatch"),
    ("r5", None, [(25, "Paid")], "25.000", None, "mismatch"),
    ("r6", 0, [], "0.000", None, "matched"),
    ("r7", 0.10, [(0.11, "Paid")], "0.010", 0.1, "matched"),
    ("r8", -100, [(-101, "Paid")], "-1.000", 0.01, "within_tolerance"),
    ("r9", 100, [(60, "paid"), (40, "PAID"), (50, "VOID"), (50, None)], "0.000", 0.0, "matched"),
    ("r10", 100, [(100, "canceled"), (100, "Cancelled")], "0.000", 0.0, "matched"),
]


@pytest.fixture(scope="module")
def reconciled(spark):
    ledger, invoices = [], []
    for firm, amount, lines, *_ in RECON_CASES:
        if amount is not None:
            ledger.append(
                {"commission_date": d("2026-05-01"), "firm_id": firm, "firm_name": firm.upper(),
                 "commission_amount": money(amount)}
            )
        for i, (value, status) in enumerate(lines):
            invoices.append(
                {"invoice_id": f"{firm}-{i}", "invoice_date": "2026-05-01", "firm_id": firm,
                 "invoice_amount_gbp": str(value), "status": status}
            )
    daily = recon.commission_daily(staging.stage_ledger(table(spark, "ledger", ledger)))
    staged = staging.stage_invoices(table(spark, "invoices", invoices))
    facts = recon.reconciliation_facts(recon.reconcile_commission(daily, staged))
    checks = recon.reconciliation_checks(facts, "2026-06-01 00:00:00")
    return (
        {r.firm_id: r for r in facts.collect()},
        {r.details.split(",")[0].removeprefix("Firm: "): r for r in checks.collect()},
    )


@pytest.mark.parametrize("case", RECON_CASES, ids=[c[0] for c in RECON_CASES])
def test_reconciliation_grades(reconciled, case):
    facts, checks = reconciled
    firm, _, _, variance, ratio, status = case
    row = facts[firm]
    assert row.variance == Decimal(variance)
    if ratio is None:
        assert row.variance_pct is None
    else:
        assert row.variance_pct == pytest.approx(ratio)
    assert row.reconciliation_status == status
    check = checks[firm]
    expected = ("P1", "FAIL") if status == "mismatch" else ("P3", "PASS")
    assert (check.severity, check.status) == expected
    assert check.details == f"Firm: {firm}, date: 2026-05-01, variance: {variance}"


def test_invoice_only_row_has_no_firm_name(reconciled):
    facts, _ = reconciled
    assert facts["r5"].firm_name is None and facts["r5"].tracknow_commission == 0


def test_null_parts_print_as_empty_text(spark):
    invoices = table(spark, "invoices", [
        {"invoice_id": "i1", "invoice_date": None, "firm_id": None, "invoice_amount_gbp": "5",
         "status": "Paid"},
    ])
    ledger = table(spark, "ledger", [])
    facts = recon.reconcile_commission(
        recon.commission_daily(staging.stage_ledger(ledger)), staging.stage_invoices(invoices)
    )
    check = recon.reconciliation_checks(facts, "2026-06-01 00:00:00").first()
    assert check.details == "Firm: , date: , variance: 5.000"


# --------------------------------------------------------------------------
# Anomalies
# --------------------------------------------------------------------------

ANOMALY_CASES = [
    ("a1", [100], None),
    ("a2", [100, 140], None),
    ("a3", [100, 150], (0.5, 50.0)),
    ("a4", [100, 59], (-0.41, 41.0)),
    ("a5", [0, 0, 500], None),
    ("a6", [100, None, 150], (0.5, 50.0)),
    ("a7", [1000] + [100] * 8, None),
]


@pytest.fixture(scope="module")
def ledger_cases(spark):
    import datetime as dt

    end = dt.date(2026, 5, 31)
    rows = []
    for firm, amounts, _ in ANOMALY_CASES:
        for i, amount in enumerate(amounts):
            rows.append(
                {"commission_date": end - dt.timedelta(days=len(amounts) - 1 - i), "firm_id": firm,
                 "firm_name": firm, "commission_amount": money(amount)}
            )
    # one row sixty days earlier, then a jump on the report date
    rows.append({"commission_date": end - dt.timedelta(days=60), "firm_id": "a8",
                 "firm_name": "a8", "commission_amount": money(100)})
    rows.append({"commission_date": end, "firm_id": "a8", "firm_name": "a8",
                 "commission_amount": money(200)})
    return recon.commission_daily(staging.stage_ledger(table(spark, "ledger", rows)))


def _last_day_flags(df):
    return {
        r.firm_id: r for r in df.filter(F.col("commission_date") == F.lit("2026-05-31")).collect()
    }


# --------------------------------------------------------------------------
# Profiling and rules
# --------------------------------------------------------------------------


def test_half_even_percentage_and_all_null_column(spark):
    rows = [{"id": f"o{i}", "click_id": None if i == 0 else f"c{i}"} for i in range(16)]
    profile = {r.column_name: r for r in prof.null_profile(table(spark, "checkouts", rows), "t").collect()}
    assert profile["click_id"].null_pct == 6.2
    assert profile["coupon_used"].null_pct == 100.0
    assert "id" not in profile


def test_profiles_of_an_empty_table(spark):
    empty = table(spark, "checkouts", [])
    assert prof.null_profile(empty, "t").count() == 0
    gap = prof.gap_summary(empty).first()
    assert gap.total_rows == 0 and gap.gap_rate is None and gap.affected_share is None


def test_null_keys_are_never_shared(spark):
    left = table(spark, "checkouts", [{"id": "1", "click_id": None}, {"id": "2", "click_id": "k"}])
    right = table(spark, "web_sessions", [{"session_id": "s", "click_id_from_url": None},
                                          {"session_id": "t", "click_id_from_url": "k"}])
    row = prof.key_overlap(left, "click_id", right, "click_id_from_url").first()
    assert (row.left_keys, row.right_keys, row.shared_keys) == (1, 1, 1)


def test_null_category_is_dropped(spark):
    rows = [
        {"id": "1", "status": None, "affiliate_session_id": None},
        {"id": "2", "status": "active", "affiliate_session_id": None},
        {"id": "3", "status": "refunded", "affiliate_session_id": "a"},
    ]
    dist = prof.distribution_by_flag(table(spark, "checkouts", rows), ["status"]).collect()
    cells = {(r.missing_affiliate_session, r.category): r.pct for r in dist}
    assert cells == {(True, "active"): 100.0, (True, "refunded"): 0.0,
                     (False, "active"): 0.0, (False, "refunded"): 100.0}


def test_null_keys_and_values_pass_rules(spark):
    rows = [{"id": None, "status": None}, {"id": None, "status": "active"}]
    df = staging.stage_checkouts(table(spark, "checkouts", rows))
    results = {
        (r.column_name, r.rule): r
        for r in quality.contract_results({"stg_checkouts": df}, quality.rules_for(["stg_checkouts"])).collect()
    }
    assert results[("tracknow_order_id", "unique")].result == "PASS"
    assert results[("status", "accepted_values")].result == "PASS"
    assert results[("tracknow_order_id", "not_null")].failures == 2
