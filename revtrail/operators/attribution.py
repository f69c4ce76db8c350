"""Attribution: which touch, web session and campaign earned each order.

The chain is

    staged orders   -> latest_conversions --+
    staged touches  -> identity_bridge -----+-> attribute_conversions -> conversion_facts
    staged sessions -> session_attributes --+

An order is matched to the identity bridge on its affiliate click ID (tier 1),
else on its affiliate session ID (tier 2); optionally, a third tier follows
identity links from the affiliate user to web visitors.  Within a tier the
newest touch wins, then the largest event ID, with no lookback limit: a touch
after the order may win.

Scale notes.  The obvious SQL form - one left join on ``click = click OR
session = session`` - plans as a nested-loop join costing orders x bridge rows.
Here each tier is reduced to one best row per key first (an aggregate with
map-side combine), so every join is a single-key equi-join that cannot add
rows.  Orders whose key is NULL are routed to a per-order dummy key instead of
one NULL hash bucket, so the orders without a click - a large share of all
orders - spread over all tasks instead of landing in one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revtrail.functions.ordering import pick_one
from revtrail.functions.skew import splittable_join

#: Bridge labels and priorities, strongest identifier first.
MATCH_LABELS = {
    "exact_click_id": 1,
    "exact_affiliate_session": 2,
    "user_fallback": 3,
}

#: Output columns of the identity bridge.
BRIDGE_COLUMNS = [
    "event_id",
    "event_at",
    "affiliate_click_id",
    "affiliate_session_id",
    "posthog_session_id",
    "posthog_distinct_id",
    "gclid",
    "fbclid",
    "utm_source",
    "utm_medium",
    "utm_campaign",
    "utm_content",
    "match_method",
    "match_priority",
]

#: Output columns of the per-order attribution.
ATTRIBUTION_COLUMNS = [
    "tracknow_order_id",
    "created_at",
    "firm_id",
    "status",
    "order_price",
    "referral_bonus",
    "click_id",
    "affiliate_session_id",
    "tracknow_user_id",
    "posthog_session_id",
    "posthog_distinct_id",
    "channel",
    "gclid",
    "fbclid",
    "utm_source",
    "utm_medium",
    "utm_campaign",
    "utm_content",
    "match_method",
    "attribution_status",
]

#: Output columns of the conversion attribution fact table.
FACT_COLUMNS = [
    "tracknow_order_id",
    "conversion_at",
    "firm_id",
    "firm_name",
    "click_id",
    "affiliate_session_id",
    "tracknow_user_id",
    "posthog_session_id",
    "posthog_distinct_id",
    "channel",
    "gclid",
    "fbclid",
    "utm_source",
    "utm_medium",
    "utm_campaign",
    "ad_id",
    "order_price",
    "commission_gbp",
    "conversion_status",
    "attribution_status",
    "attribution_method",
]

#: The nine web and campaign fields taken from the sessions table.
WEB_FIELDS = [
    "posthog_session_id",
    "posthog_distinct_id",
    "channel",
    "gclid",
    "fbclid",
    "utm_source",
    "utm_medium",
    "utm_campaign",
    "utm_content",
]

_NEWEST_FIRST = [("event_at", "desc"), ("event_id", "desc")]


def latest_conversions(staged_checkouts: DataFrame) -> DataFrame:
    """One row per order: its newest version.

    Newest ``created_at`` wins; ties go to the row first in ascending order of
    the remaining columns, NULLs last, so the choice never depends on file
    order.  Columns are those of the staged orders.
    """
    rest = [c for c in staged_checkouts.columns if c not in ("tracknow_order_id", "created_at")]
    order = [("created_at", "desc")] + [(c, "asc") for c in rest]
    picked = pick_one(staged_checkouts, ["tracknow_order_id"], order)
    return picked.select(*staged_checkouts.columns)


#: Touch columns from which orders are matched.
LINK_COLUMNS = [
    "event_id",
    "event_at",
    "affiliate_click_id",
    "affiliate_session_id",
    "posthog_session_id",
    "posthog_distinct_id",
]


def identity_bridge(
    staged_touches: DataFrame,
    keys: tuple[str, ...] = ("affiliate_click_id", "posthog_session_id"),
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Link affiliate clicks and sessions to web sessions and visitors.

    Drops events with no affiliate click, affiliate session or web visitor,
    then keeps the newest event (ties to the largest ``event_id``) per ``keys``,
    NULL equal to NULL.  With the default keys all click-less events of one web
    session collapse to one row even when their affiliate sessions differ, so
    some affiliate sessions never reach the bridge; ``bridge_lost_links`` lists
    them.  Each row is labelled with its strongest identifier.  ``columns``
    (default: all) limits what is read and sorted of the touches; matching orders
    needs ``LINK_COLUMNS`` only.
    """
    columns = list(columns or BRIDGE_COLUMNS[:-2])
    usable = staged_touches.select(*columns).filter(
        F.col("affiliate_click_id").isNotNull()
        | F.col("affiliate_session_id").isNotNull()
        | F.col("posthog_distinct_id").isNotNull()
    )
    kept = pick_one(usable, list(keys), _NEWEST_FIRST)
    method = (
        F.when(F.col("affiliate_click_id").isNotNull(), F.lit("exact_click_id"))
        .when(F.col("affiliate_session_id").isNotNull(), F.lit("exact_affiliate_session"))
        .otherwise(F.lit("user_fallback"))
    )
    priority = (
        F.when(F.col("affiliate_click_id").isNotNull(), F.lit(1))
        .when(F.col("affiliate_session_id").isNotNull(), F.lit(2))
        .otherwise(F.lit(3))
    )
    return kept.select(
        *columns,
        method.alias("match_method"),
        priority.cast("int").alias("match_priority"),
    )


#: Match tiers: (tier, label, order column, bridge column), strongest first.
_TIERS = [
    (1, "exact_click_id", "click_id", "affiliate_click_id"),
    (2, "exact_affiliate_session", "affiliate_session_id", "affiliate_session_id"),
]
_USER_TIER = (3, "user_fallback", "tracknow_user_id")
#: Key kind of the per-visitor reduction used by the user tier.
_VISITOR_KIND = 9


def stack_links(
    bridge: DataFrame, with_visitors: bool = False, keep_bridge_key: bool = False
) -> DataFrame:
    """Bridge rows stacked once per match key they carry, as ``(tier, key)`` rows.

    Columns: ``tier``, ``key``, ``event_id``, ``event_at``, ``posthog_session_id``
    and, with ``keep_bridge_key``, the row's ``affiliate_click_id`` (with
    ``posthog_session_id`` the bridge key).  With ``with_visitors`` the web
    visitor is stacked too (as kind 9), for the user-fallback tier.
    """
    kinds = [F.struct(F.lit(t).alias("tier"), F.col(b).alias("key")) for t, _, _, b in _TIERS]
    if with_visitors:
        kinds.append(
            F.struct(F.lit(_VISITOR_KIND).alias("tier"), F.col("posthog_distinct_id").alias("key"))
        )
    extra = ["affiliate_click_id"] if keep_bridge_key else []
    stacked = bridge.select(
        F.explode(F.array(*kinds)).alias("_k"), "event_id", "event_at", "posthog_session_id", *extra
    ).select("_k.tier", "_k.key", "event_id", "event_at", "posthog_session_id", *extra)
    return stacked.filter(F.col("key").isNotNull())


def best_links(bridge: DataFrame, with_visitors: bool = False) -> DataFrame:
    """Newest bridge row per match key, for every tier at once.

    Each bridge row is stacked once per identifier it carries (``stack_links``)
    and a single ``pick_one`` keeps the newest row (ties to the largest event
    ID) per ``(tier, key)``.  The bridge is therefore read and shuffled once
    however many tiers probe it.  Columns: ``tier``, ``key``, ``event_id``,
    ``event_at``, ``posthog_session_id``.
    """
    return pick_one(stack_links(bridge, with_visitors), ["tier", "key"], _NEWEST_FIRST)


def user_fallback_links(best: DataFrame, identity_links: DataFrame) -> DataFrame:
    """Best link per affiliate user through identity links, as tier-3 rows.

    ``best`` comes from ``best_links(..., with_visitors=True)``.  Links are
    deduplicated first and the bridge is already one row per visitor, so a
    visitor linked to many users, or a user to many visitors, adds at most one
    row per distinct link before the per-user reduction.
    """
    visitors = best.filter(F.col("tier") == _VISITOR_KIND).select(
        F.col("key").alias("posthog_distinct_id"), "event_id", "event_at", "posthog_session_id"
    )
    links = (
        identity_links.select("tracknow_user_id", "posthog_distinct_id")
        .filter(F.col("tracknow_user_id").isNotNull() & F.col("posthog_distinct_id").isNotNull())
        .distinct()
    )
    per_user = pick_one(
        splittable_join(links, visitors, ["posthog_distinct_id"]).drop("posthog_distinct_id"),
        ["tracknow_user_id"],
        _NEWEST_FIRST,
    )
    return per_user.select(
        F.lit(_USER_TIER[0]).alias("tier"),
        F.col("tracknow_user_id").alias("key"),
        "event_id",
        "event_at",
        "posthog_session_id",
    )


def _tiers(with_users: bool) -> list[tuple[int, str, str]]:
    tiers = [(t, label, col) for t, label, col, _ in _TIERS]
    return tiers + [_USER_TIER] if with_users else tiers


def order_probes(conversions: DataFrame, with_users: bool = False) -> DataFrame:
    """One ``(tier, key)`` probe row per order and tier, with the order's columns.

    A probe whose key is NULL carries a negative tier and the order ID as key:
    it matches nothing and hashes with its order instead of piling into one
    NULL bucket.
    """
    order_cols = conversions.columns
    return conversions.select(
        "*",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.when(F.col(c).isNotNull(), F.lit(t)).otherwise(F.lit(-t)).alias("tier"),
                        F.coalesce(F.col(c), F.col("tracknow_order_id")).alias("key"),
                    )
                    for t, _, c in _tiers(with_users)
                ]
            )
        ).alias("_probe"),
    ).select(*order_cols, F.col("_probe.tier").alias("tier"), F.col("_probe.key").alias("key"))


def winners_from_best(
    conversions: DataFrame, best: DataFrame, with_users: bool = False
) -> DataFrame:
    """Conversions with ``winner``: the best link of their lowest matching tier.

    ``best`` holds one row per ``(tier, key)`` (``best_links``).  All probes of
    all orders meet it in a single equi-join, which lets Spark split the orders of a
    click, session or user that holds many of them.
    """
    order_cols = conversions.columns
    method = F.lit(None).cast("string")
    for t, label, _ in reversed(_tiers(with_users)):
        method = F.when(F.col("tier") == t, F.lit(label)).otherwise(method)
    probes = order_probes(conversions, with_users)
    hits = splittable_join(probes, best, ["tier", "key"], "left").select(
        *order_cols,
        F.when(
            F.col("event_id").isNotNull(),
            F.struct(
                F.col("tier").alias("tier"),
                method.alias("method"),
                "event_id",
                "event_at",
                "posthog_session_id",
            ),
        ).alias("winner"),
    )
    keys = ["tracknow_order_id"]
    picked = pick_one(
        hits.withColumn("_winner_tier", F.col("winner.tier")),
        keys,
        [("_winner_tier", "asc")],
        columns=[c for c in order_cols if c not in keys] + ["winner"],
    )
    return picked.select(*order_cols, "winner")


def attach_winners(
    conversions: DataFrame, bridge: DataFrame, identity_links: DataFrame | None = None
) -> DataFrame:
    """Conversions with their winning bridge row as a struct column ``winner``.

    Every order probes each tier with one ``(tier, key)`` row; all probes meet
    the stacked best links in a single equi-join, and the lowest matching tier
    wins per order.  Within a tier the best link is already the newest touch, so
    this picks the same touch as ranking all candidates together, and the whole
    struct is taken so fields of two touches never mix.  ``winner`` holds
    ``tier``, ``method``, ``event_id``, ``event_at`` and ``posthog_session_id``;
    it is NULL for an order with no candidate.
    """
    with_users = identity_links is not None
    best = best_links(bridge, with_visitors=with_users)
    if with_users:
        best = best.filter(F.col("tier") != _VISITOR_KIND).unionByName(
            user_fallback_links(best, identity_links)
        )
    return winners_from_best(conversions, best, with_users)


def winning_touches(
    conversions: DataFrame, bridge: DataFrame, identity_links: DataFrame | None = None
) -> DataFrame:
    """Per order, ``tracknow_order_id`` and the winning bridge row ``winner``."""
    orders = conversions.select(
        "tracknow_order_id", "click_id", "affiliate_session_id", "tracknow_user_id"
    )
    return attach_winners(orders, bridge, identity_links).select("tracknow_order_id", "winner")


def lookup_by_key(
    left: DataFrame, left_key: str, right: DataFrame, right_key: str, spread: str
) -> DataFrame:
    """Left join ``right`` (unique on ``right_key``) onto ``left`` by one key.

    A NULL ``left_key`` never matches.  Such rows join on ``spread`` (a unique
    column of ``left``) under a flag no right row carries, so they hash across
    all tasks instead of piling into the NULL bucket; Spark can split those of a
    key that holds many.  Returns ``left``'s
    columns plus ``right``'s non-key columns.
    """
    flag, key = "_lookup_null", "_lookup_key"
    lhs = left.withColumn(flag, F.col(left_key).isNull()).withColumn(
        key, F.coalesce(F.col(left_key), F.col(spread))
    )
    rhs = (
        right.filter(F.col(right_key).isNotNull())
        .withColumnRenamed(right_key, key)
        .withColumn(flag, F.lit(False))
    )
    return splittable_join(lhs, rhs, [flag, key], "left").drop(flag, key)


def session_lookup(session_attrs: DataFrame) -> DataFrame:
    """One row per web session with the nine web fields.

    When a session was exported more than once, the copy with the most events
    is used (then the latest start and the largest field values), so the
    choice never depends on file order.
    """
    cols = ["posthog_session_id", "events_in_session", "session_start_at"] + WEB_FIELDS[1:]
    rows = session_attrs.select(*cols).filter(F.col("posthog_session_id").isNotNull())
    order = [(c, "desc") for c in cols[1:]]
    picked = pick_one(rows, ["posthog_session_id"], order, columns=WEB_FIELDS[1:])
    return picked.withColumnRenamed("posthog_session_id", "_web_session").withColumn(
        "_session_found", F.lit(True)
    )


def attribute_conversions(
    conversions: DataFrame,
    bridge: DataFrame,
    session_attrs: DataFrame,
    identity_links: DataFrame | None = None,
) -> DataFrame:
    """One row per order with its winning touch's session and campaign.

    The nine web fields come from the sessions table row of the winner's web
    session; a winner whose session is missing there stays ``attributed`` with
    all nine NULL.  Orders with no candidate are ``unattributed`` with a NULL
    method.  Pass ``identity_links`` to add the user-fallback tier.
    """
    winners = attach_winners(conversions, bridge, identity_links)
    return credit_sessions(winners, session_lookup(session_attrs))


def credit_sessions(winners: DataFrame, sessions: DataFrame) -> DataFrame:
    """Attribution rows from conversions with ``winner`` and a ``session_lookup``."""
    step = winners.withColumn("_winner_session", F.col("winner.posthog_session_id"))
    step = lookup_by_key(step, "_winner_session", sessions, "_web_session", "tracknow_order_id")
    return step.select(
        "tracknow_order_id",
        "created_at",
        "firm_id",
        "status",
        "order_price",
        "referral_bonus",
        "click_id",
        "affiliate_session_id",
        "tracknow_user_id",
        F.when(F.col("_session_found"), F.col("_winner_session")).alias("posthog_session_id"),
        *WEB_FIELDS[1:],
        F.col("winner.method").alias("match_method"),
        F.when(F.col("winner").isNotNull(), F.lit("attributed"))
        .otherwise(F.lit("unattributed"))
        .alias("attribution_status"),
    )


def conversion_facts(attributed: DataFrame, firms: DataFrame) -> DataFrame:
    """The conversion attribution fact table: attribution plus firm names.

    An order whose firm is missing from the firm table keeps a NULL name.  The
    firm table is small; Spark's adaptive planner broadcasts it after checking
    its size at run time and falls back to a shuffle join beyond the limit.
    """
    names = firms.select(F.col("id").alias("firm_id"), F.col("name").alias("firm_name"))
    joined = attributed.join(names, "firm_id", "left")
    return joined.select(
        "tracknow_order_id",
        F.col("created_at").alias("conversion_at"),
        "firm_id",
        "firm_name",
        "click_id",
        "affiliate_session_id",
        "tracknow_user_id",
        "posthog_session_id",
        "posthog_distinct_id",
        "channel",
        "gclid",
        "fbclid",
        "utm_source",
        "utm_medium",
        "utm_campaign",
        F.col("utm_content").alias("ad_id"),
        "order_price",
        F.col("referral_bonus").alias("commission_gbp"),
        F.col("status").alias("conversion_status"),
        "attribution_status",
        F.col("match_method").alias("attribution_method"),
    )
