"""The identity graph: clicks, affiliate sessions, web sessions, visitors and users.

Every identifier is a typed node (``click:``, ``affsession:``, ``session:``,
``visitor:``, ``user:`` followed by the exact ID text); every row of a source
links the identifiers it carries.  Connected components are found by contraction:
in each round every node merges with the smallest node next to it, then with the one
that this merges with, and only edges between merged nodes go on to the next round.
Nodes are compared by hashed numbers, so their order is random whatever the IDs are
and each round leaves a fraction of the nodes: all rounds together move little more
than the first.  ID texts are moved only to number the nodes and to name the groups.
Each round is stored in the shared workspace, so lineage stays short and a lost
executor only recomputes one round.

A row's identifiers are linked as a star to the row's smallest node rather than
as all pairs, which gives the same components with one edge per identifier.
"""

from __future__ import annotations

import posixpath
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revtrail.functions.columns import acquisition_channel
from revtrail.functions.skew import splittable_join
from revtrail.sources.sinks import run_folder

#: Node prefixes by identifier kind.
PREFIXES = {
    "click": "click:",
    "affsession": "affsession:",
    "session": "session:",
    "visitor": "visitor:",
    "user": "user:",
}


def node(kind: str, c: str | Column) -> Column:
    """Typed node text of an identifier column; NULL when the ID is NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.concat(F.lit(PREFIXES[kind]), col)


def row_nodes(df: DataFrame, nodes: Sequence[Column]) -> DataFrame:
    """One ``nodes`` array per row of ``df``, NULL identifiers removed."""
    return df.select(F.array_compact(F.array(*nodes)).alias("nodes")).filter(F.size("nodes") > 0)


def identity_rows(
    touches: DataFrame, web_sessions: DataFrame, identity_links: DataFrame
) -> DataFrame:
    """Node arrays of every touch, web session and identity link row."""
    return reduce(
        DataFrame.unionByName,
        [
            row_nodes(
                touches,
                [
                    node("click", "affiliate_click_id"),
                    node("affsession", "affiliate_session_id"),
                    node("session", "posthog_session_id"),
                    node("visitor", "posthog_distinct_id"),
                ],
            ),
            row_nodes(web_sessions, [node("session", "session_id"), node("visitor", "distinct_id")]),
            row_nodes(
                identity_links,
                [node("user", "tracknow_user_id"), node("visitor", "posthog_distinct_id")],
            ),
        ],
    )


def edges_and_nodes(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Star edges (``u`` > ``v``, with repeats) and the distinct nodes of a frame of node arrays."""
    anchored = rows.select(F.array_min("nodes").alias("anchor"), F.explode("nodes").alias("n"))
    edges = anchored.filter(F.col("n") != F.col("anchor")).select(
        F.col("n").alias("u"), F.col("anchor").alias("v")
    )
    nodes = anchored.select(F.col("n").alias("node")).distinct()
    return edges, nodes


def _stored(df: DataFrame, folder: str, name: str) -> DataFrame:
    """``df`` written to ``folder`` and read again, so that it is computed once."""
    path = posixpath.join(folder, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _number(salt: int, c: str | Column) -> Column:
    """64-bit number of a node."""
    return F.xxhash64(F.lit(salt), c)


def _numbers_clash(numbered: DataFrame) -> bool:
    """Whether two different nodes have one number."""
    shared = numbered.groupBy("id").count().filter("count > 1").select("id")
    if shared.isEmpty():
        return False
    nodes = numbered.join(shared, "id", "left_semi").distinct()
    return not nodes.groupBy("id").count().filter("count > 1").isEmpty()


def _merged_into(edges: DataFrame) -> DataFrame:
    """For each node with an edge, the node to merge it with: two steps towards the smallest."""
    adjacent = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    lowest = adjacent.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
    following = lowest.select(F.col("u").alias("m"), F.col("m").alias("root"))
    return splittable_join(lowest, following, ["m"]).select(F.col("u").alias("id"), "root")


def _renamed(edges: DataFrame, roots: DataFrame) -> DataFrame:
    """``edges`` between the roots of their ends, without those inside one root."""
    for _ in range(2):  # one end, then the other
        edges = splittable_join(edges, roots.withColumnRenamed("id", "u"), ["u"]).select(
            F.col("v").alias("u"), F.col("root").alias("v")
        )
    return _once(edges)


def _once(edges: DataFrame) -> DataFrame:
    """Each undirected edge once, without loops."""
    return (
        edges.filter(F.col("u") != F.col("v"))
        .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        .distinct()
    )


def group_numbers(edges: DataFrame, nodes: DataFrame, max_rounds: int = 64) -> DataFrame:
    """``node`` and ``group``, a number that the nodes of one component share.

    Takes what ``connected_components`` takes.  The numbers are arbitrary.
    """
    folder = run_folder(edges.sparkSession, "components")
    for salt in range(max_rounds):
        numbered = _stored(
            nodes.select("node", _number(salt, "node").alias("id")), folder, f"nodes-{salt}"
        )
        if not _numbers_clash(numbered):
            break
    else:
        raise RuntimeError(f"nodes share numbers under each of {max_rounds} salts")

    ends = edges.filter(F.col("u") != F.col("v")).select(
        _number(salt, "u").alias("u"), _number(salt, "v").alias("v")
    )
    current = _stored(_once(ends), folder, "edges")
    merged = []
    while not current.isEmpty():
        if len(merged) == max_rounds:
            raise RuntimeError(f"components did not converge in {max_rounds} rounds")
        merged.append(_stored(_merged_into(current), folder, f"roots-{len(merged)}"))
        current = _stored(_renamed(current, merged[-1]), folder, f"edges-{len(merged)}")

    roots = merged.pop() if merged else current.select(F.col("u").alias("id"), F.col("v").alias("root"))
    while merged:
        later = roots.select(F.col("id").alias("root"), F.col("root").alias("last"))
        roots = splittable_join(merged.pop(), later, ["root"], "left").select(
            "id", F.coalesce("last", "root").alias("root")
        )
    return _stored(
        numbered.join(roots, "id", "left").select("node", F.coalesce("root", "id").alias("group")),
        folder,
        "groups",
    )


def sized_components(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """``connected_components`` with ``component_size``, the number of nodes in each."""
    groups = group_numbers(edges, nodes)
    named = groups.groupBy("group").agg(
        F.min("node").alias("component"), F.count(F.lit(1)).alias("component_size")
    )
    return splittable_join(groups, named, ["group"]).select("node", "component", "component_size")


def connected_components(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Component label (smallest node) of every node.

    ``edges`` holds undirected edges as ``u``, ``v``, in any number of copies; ``nodes``
    the node list, isolated nodes included.  Nodes may be of any type that has an order.
    Returns ``node`` and ``component``.
    """
    return sized_components(edges, nodes).drop("component_size")


def with_component_size(labels: DataFrame) -> DataFrame:
    """Add ``component_size``: the number of nodes sharing the component."""
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    members = labels.select(F.col("component").alias("u"), F.col("node").alias("v"))
    return splittable_join(members, sizes.withColumnRenamed("component", "u"), ["u"]).select(
        F.col("v").alias("node"), F.col("u").alias("component"), "component_size"
    )


def identity_components(
    touches: DataFrame, web_sessions: DataFrame, identity_links: DataFrame
) -> DataFrame:
    """Connected identity groups: ``node``, ``component``, ``component_size``."""
    return sized_components(
        *edges_and_nodes(identity_rows(touches, web_sessions, identity_links))
    )


def latest_sessions(orders: DataFrame, sessions: DataFrame) -> DataFrame:
    """The latest session at or before each order, among those of the order's groups.

    ``orders`` has ``group``, ``ts`` and ``tracknow_order_id``; ``sessions`` has
    ``group``, ``ts`` and ``session``, a struct that begins with the start and the
    session ID, so the largest ID wins among sessions of one start.  Returns
    ``group``, ``tracknow_order_id`` and ``session`` where there is one.

    Rows are put in order within a minute of a group.  Earlier minutes count
    through one row each, so a group that holds most of all sessions is spread
    over as many tasks as it has minutes, and only those single rows meet.
    """
    minute = F.date_trunc("minute", "ts").alias("minute")
    no_session = F.lit(None).cast(sessions.schema["session"].dataType).alias("session")
    no_order = F.lit(None).cast("string").alias("tracknow_order_id")
    rows = sessions.select(
        "group", minute, "ts", F.lit(0).alias("kind"), "session", no_order
    ).unionByName(
        orders.select(
            "group", minute, "ts", F.lit(1).alias("kind"), no_session, "tracknow_order_id"
        )
    )
    within = Window.partitionBy("group", "minute").orderBy("ts", "kind")
    same_minute = rows.select(
        "group",
        "minute",
        "kind",
        "tracknow_order_id",
        F.max("session").over(within).alias("same_minute"),
    ).filter("kind = 1")
    before = Window.partitionBy("group").orderBy("minute").rowsBetween(
        Window.unboundedPreceding, -1
    )
    earlier = (
        rows.groupBy("group", "minute")
        .agg(F.max("session").alias("session"))
        .select("group", "minute", F.max("session").over(before).alias("earlier"))
    )
    return (
        same_minute.join(earlier, ["group", "minute"])
        .select(
            "group", "tracknow_order_id", F.coalesce("same_minute", "earlier").alias("session")
        )
        .filter(F.col("session").isNotNull())
    )


def graph_attribution(
    facts: DataFrame,
    conversions: DataFrame,
    touches: DataFrame,
    web_sessions: DataFrame,
    identity_links: DataFrame,
) -> DataFrame:
    """Credit orders through the multi-hop identity graph.

    Orders matched by click or affiliate session keep the session that earned
    them.  Any other order is credited to the latest web session at or before it,
    looked for near the order first:

    * ``linked_visitor`` - sessions of the affiliate user's own visitors.  A visitor
      shared by several users, such as a monitor, belongs to the one linked last.
    * ``identity_group`` - sessions anywhere in the order's identity component,
      where the order row itself links its click, affiliate session and user.
    """
    # Several steps need the orders and their direct matches, with few of the columns.
    folder = run_folder(facts.sparkSession, "graph_attribution")
    web = {
        "posthog_session_id": "session_id",
        "channel": "channel",
        "utm_source": "utm_source",
        "utm_medium": "utm_medium",
        "utm_campaign": "utm_campaign",
    }
    facts = _stored(
        facts.select(
            "tracknow_order_id",
            "conversion_at",
            "firm_id",
            "commission_gbp",
            "attribution_method",
            *web,
        ),
        folder,
        "facts",
    )
    conversions = _stored(
        conversions.select(
            "tracknow_order_id", "created_at", "click_id", "affiliate_session_id", "tracknow_user_id"
        ),
        folder,
        "orders",
    )
    order_nodes = [
        node("click", "click_id"),
        node("affsession", "affiliate_session_id"),
        node("user", "tracknow_user_id"),
    ]
    rows = identity_rows(touches, web_sessions, identity_links).unionByName(
        row_nodes(conversions, order_nodes)
    )
    labels = group_numbers(*edges_and_nodes(rows)).select(
        F.col("node").alias("u"),
        F.struct(F.lit(2).alias("tier"), F.col("group").cast("string").alias("component")).alias("group"),
    )

    open_orders = conversions.join(
        facts.filter(F.col("attribution_method").isNull()).select("tracknow_order_id"),
        "tracknow_order_id",
        "left_semi",
    ).select(
        F.col("tracknow_order_id").alias("v"),
        F.col("created_at").alias("ts"),
        node("user", "tracknow_user_id").alias("user"),
        F.array_min(F.array_compact(F.array(*order_nodes))).alias("u"),
    )
    of_session = F.col("u").startswith(PREFIXES["session"])
    own = F.struct(F.lit(1).alias("tier"), F.col("user").alias("component")).alias("group")
    orders = (
        splittable_join(open_orders, labels.filter(~of_session), ["u"])
        .select("group", "ts", F.col("v").alias("tracknow_order_id"))
        .unionByName(
            open_orders.filter(F.col("user").isNotNull()).select(
                own, "ts", F.col("v").alias("tracknow_order_id")
            )
        )
    )

    owners = (
        identity_links.filter(F.col("posthog_distinct_id").isNotNull())
        .filter(F.col("tracknow_user_id").isNotNull())
        .groupBy(F.col("posthog_distinct_id").alias("u"))
        .agg(F.max(F.struct("linked_at", "tracknow_user_id")).alias("last"))
        .select("u", node("user", F.col("last.tracknow_user_id")).alias("user"))
    )
    sessions = web_sessions.filter(
        F.col("session_start_at").isNotNull() & F.col("session_id").isNotNull()
    ).select(
        F.col("session_id").alias("v"),
        F.col("distinct_id").alias("u"),
        F.col("session_start_at").alias("ts"),
        F.struct(
            F.col("session_start_at").alias("start"),
            "session_id",
            acquisition_channel().alias("channel"),
            "utm_source",
            "utm_medium",
            "utm_campaign",
        ).alias("session"),
    )
    grouped = (
        sessions.withColumn("u", node("session", "v"))
        .join(labels.filter(of_session), "u")
        .select("group", "ts", "session")
        .unionByName(splittable_join(sessions, owners, ["u"]).select(own, "ts", "session"))
    )
    credited = (
        latest_sessions(orders, grouped)
        .groupBy("tracknow_order_id")
        .agg(F.min_by(F.struct("group.tier", "session"), "group.tier").alias("credit"))
        .select("tracknow_order_id", "credit.tier", "credit.session")
    )
    method = F.coalesce(
        "attribution_method",
        F.when(F.col("tier") == 1, F.lit("linked_visitor")).when(
            F.col("tier") == 2, F.lit("identity_group")
        ),
    )
    joined = facts.join(credited, "tracknow_order_id", "left")
    return joined.select(
        "tracknow_order_id",
        "conversion_at",
        "firm_id",
        "commission_gbp",
        # An order has either a direct match or a credited session.
        *[F.coalesce(F.col(own_name), F.col(f"session.{c}")).alias(own_name) for own_name, c in web.items()],
        F.when(method.isNotNull(), F.lit("attributed"))
        .otherwise(F.lit("unattributed"))
        .alias("attribution_status"),
        method.alias("attribution_method"),
    )
