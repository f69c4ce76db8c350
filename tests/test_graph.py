"""Identity graph: components against a brute-force union-find, and graph credit.

All identifiers are made up for the test.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from revtrail.operators import identity_graph as graph
from revtrail.plans.common import attribution_models
from tests.builders import order, table, touch, ts, web_session


def union_find(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for nodes in rows:
        nodes = [n for n in nodes if n is not None]
        for n in nodes:
            parent.setdefault(n, n)
        for n in nodes[1:]:
            a, b = find(nodes[0]), find(n)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for n in parent:
        groups.setdefault(find(n), []).append(n)
    return {n: (min(ms, key=lambda s: s.encode()), len(ms)) for ms in groups.values() for n in ms}


def test_components_match_union_find_on_a_long_chain(spark):
    # a chain of 30 web sessions linked visitor-to-visitor through identity links
    sessions = [web_session(f"s{i:02d}", visitor=f"v{i:02d}") for i in range(30)]
    links = [
        {"tracknow_user_id": f"u{i:02d}", "posthog_distinct_id": f"v{j:02d}", "link_source": "login"}
        for i in range(30)
        for j in (i, i + 1)
        if j < 30
    ]
    touches = [
        touch("e1", "2026-05-01 09:00", click="Click", session="s00"),
        touch("e2", "2026-05-01 09:00", click="click", session="s_other"),  # case matters
        touch("e3", "2026-05-01 09:00", aff="ß-session"),                  # lone node
        touch("e4", "2026-05-01 09:00"),                                    # no node at all
    ]
    t = table(spark, "touches", touches)
    w = table(spark, "web_sessions", sessions)
    li = table(spark, "identity_links", links)
    got = {r.node: (r.component, r.component_size) for r in graph.identity_components(t, w, li).collect()}
    rows = (
        [(f"click:{x['affiliate_click_id']}" if x.get("affiliate_click_id") else None,
          f"affsession:{x['affiliate_session_id']}" if x.get("affiliate_session_id") else None,
          f"session:{x['posthog_session_id']}" if x.get("posthog_session_id") else None)
         for x in touches]
        + [(f"session:{x['session_id']}", f"visitor:{x['distinct_id']}") for x in sessions]
        + [(f"user:{x['tracknow_user_id']}", f"visitor:{x['posthog_distinct_id']}") for x in links]
    )
    assert got == union_find(rows)
    assert got["click:Click"] != got["click:click"]
    assert got["affsession:ß-session"] == ("affsession:ß-session", 1)


def chain(spark, n):
    """Edges and nodes of a chain of ``n`` text nodes."""
    nodes = spark.range(n).select(F.format_string("n%05d", "id").alias("node"))
    edges = spark.range(n - 1).select(
        F.format_string("n%05d", "id").alias("u"), F.format_string("n%05d", F.col("id") + 1).alias("v")
    )
    return edges, nodes


def test_later_rounds_together_have_fewer_edges_than_the_first(spark, monkeypatch):
    sizes = []
    stored = graph._stored

    def counted(df, folder, name):
        table = stored(df, folder, name)
        if name.startswith("edges"):
            sizes.append(table.count())
            assert dict(table.dtypes) == {"u": "bigint", "v": "bigint"}
        return table

    monkeypatch.setattr(graph, "_stored", counted)
    labels = graph.connected_components(*chain(spark, 2000))
    assert labels.select("component").distinct().collect() == [("n00000",)]
    assert labels.count() == 2000
    assert sizes[0] == 1999 and sizes[-1] == 0
    assert sum(sizes[1:]) < sizes[0]


def test_nodes_that_share_a_hash_stay_apart(spark, monkeypatch):
    number = graph._number
    monkeypatch.setattr(
        graph, "_number", lambda salt, c: number(salt, c) if salt else F.length(c).cast("long")
    )
    edges = spark.createDataFrame([("a1", "a2")], "u string, v string")
    nodes = spark.createDataFrame([("a1",), ("a2",), ("b1",), ("b2",)], "node string")
    got = {tuple(r) for r in graph.sized_components(edges, nodes).collect()}
    assert got == {("a1", "a1", 2), ("a2", "a1", 2), ("b1", "b1", 1), ("b2", "b2", 1)}


def credited(spark, checkouts, touches, sessions, links):
    """Method and session of each order."""
    raw = {
        "checkouts": table(spark, "checkouts", checkouts),
        "touches": table(spark, "touches", touches),
        "web_sessions": table(spark, "web_sessions", sessions),
        "firms": table(spark, "firms", [{"id": "f1", "name": "Firm One"}]),
    }
    m = attribution_models(raw)
    rows = graph.graph_attribution(
        m["conversion_facts"], m["conversions"], raw["touches"], raw["web_sessions"],
        table(spark, "identity_links", links),
    ).collect()
    assert len(rows) == len(checkouts)
    return {r.tracknow_order_id: (r.attribution_method, r.posthog_session_id) for r in rows}


def link(user, visitor, at="2026-05-01 00:00"):
    return {
        "tracknow_user_id": user, "posthog_distinct_id": visitor, "link_source": "login",
        "linked_at": ts(at),
    }


def test_graph_attribution_keeps_direct_matches_and_credits_the_latest_earlier_session(spark):
    got = credited(
        spark,
        [
            order("o_graph", "2026-05-03 12:00", user="u1"),
            order("o_before", "2026-04-03 12:00", user="u1"),
            order("o_direct", "2026-05-03 12:00", click="c1", user="u1"),
            order("o_alone", "2026-05-03 12:00", user="u_nobody"),
            order("o_nothing", "2026-05-03 12:00"),
        ],
        [touch("e1", "2026-05-01 09:00", click="c1", session="s_direct", visitor="v2")],
        [
            web_session("s_early", visitor="v1", day="2026-05-01"),
            web_session("s_tie_a", visitor="v1", day="2026-05-03"),
            web_session("s_tie_b", visitor="v1", day="2026-05-03"),
            web_session("s_after", visitor="v1", day="2026-05-04"),
            web_session("s_direct", visitor="v2", day="2026-05-01"),
        ],
        [link("u1", "v1")],
    )
    assert got == {
        "o_graph": ("linked_visitor", "s_tie_b"),
        "o_before": (None, None),
        "o_direct": ("exact_click_id", "s_direct"),
        "o_alone": (None, None),
        "o_nothing": (None, None),
    }


def test_own_sessions_come_before_those_of_strangers_behind_a_shared_visitor(spark):
    # a monitor's visitor is linked to everyone; its last link is to u3
    got = credited(
        spark,
        [order(f"o{k}", "2026-05-05 12:00", user=f"u{k}") for k in (1, 2, 3)],
        [],
        [
            web_session("s1", visitor="v1", day="2026-05-01"),
            web_session("s2", visitor="v2", day="2026-05-03"),
            web_session("s_monitor", visitor="monitor", day="2026-05-04"),
        ],
        [link("u1", "v1"), link("u2", "v2")]
        + [link(f"u{k}", "monitor", f"2026-05-02 0{k}:00") for k in (1, 2, 3)],
    )
    assert got == {
        "o1": ("linked_visitor", "s1"),
        "o2": ("linked_visitor", "s2"),
        "o3": ("linked_visitor", "s_monitor"),
    }


def test_other_orders_take_the_latest_session_of_their_identity_group(spark):
    # u1 has no session of its own, but shares a visitor with u2
    got = credited(
        spark,
        [order("o1", "2026-05-05 12:00", user="u1")],
        [],
        [web_session("s2", visitor="v2", day="2026-05-03")],
        [link("u1", "shared"), link("u2", "shared", "2026-05-02 00:00"), link("u2", "v2")],
    )
    assert got == {"o1": ("identity_group", "s2")}
