"""Incremental versions of the attribution and finance jobs.

Each job reads its sources as Structured Streaming file streams and applies
every micro-batch with ``foreachBatch`` to partitioned Parquet tables.  A batch
recomputes only what its rows can change - the key buckets of an upsert, the
days of a late event, the dates of a firm-day, the firms of a ledger row - from
the stored rows, so the final tables equal the batch jobs over all rows
whatever the arrival order, batch sizes or restarts.  Offsets live in the
stream checkpoint; replaying a batch rewrites the same partitions.

No watermark is used: the reference semantics have no lookback limit, so a row
arriving arbitrarily late must still count.  State therefore lives in the
tables, where it is partitioned and bounded per batch, rather than in an
ever-growing state store.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revtrail.functions.columns import money
from revtrail.operators import anomalies as anom
from revtrail.operators import attribution as attr
from revtrail.operators import reconciliation as recon
from revtrail.operators import staging
from revtrail.sources.schemas import CHECKOUTS, INVOICES, LEDGER, TOUCHES
from revtrail.functions.ordering import pick_one
from revtrail.streaming.common import (
    BUCKET,
    DEFAULT_BUCKETS,
    KeyedTable,
    bucket_of,
    read_table,
    replace_partitions,
    run_available,
    stream_source,
)

_NEWEST_EVENT = [("event_at", "desc"), ("event_id", "desc")]


# --------------------------------------------------------------------------
# Identity bridge
# --------------------------------------------------------------------------

BRIDGE_SCHEMA = T.StructType(
    [TOUCHES[c] for c in attr.BRIDGE_COLUMNS[:-2]]
    + [
        T.StructField("match_method", T.StringType(), True),
        T.StructField("match_priority", T.IntegerType(), True),
    ]
)


def bridge_table(base: str) -> KeyedTable:
    """The bridge as a keyed table: one row per (affiliate click, web session)."""
    return KeyedTable(
        posixpath.join(base, "bridge"),
        BRIDGE_SCHEMA,
        ["affiliate_click_id", "posthog_session_id"],
        _NEWEST_EVENT,
    )


def _bridge_rows(touches: DataFrame) -> DataFrame:
    """Bridge candidates of a batch: usable touches, reduced and labelled."""
    return attr.identity_bridge(staging.stage_touches(touches))


def identity_bridge_stream(
    spark: SparkSession, touches_path: str, base: str, files_per_batch: int | None = None
) -> DataFrame:
    """Maintain the identity bridge from a stream of touches; return the table.

    A late touch newer than the kept row of its key replaces it; an older one
    or a resent copy changes nothing.
    """
    table = bridge_table(base)

    def apply(batch: DataFrame, batch_id: int) -> None:
        table.append(_bridge_rows(batch), batch_id)

    writer = stream_source(spark, touches_path, TOUCHES, files_per_batch).writeStream.foreachBatch(apply)
    run_available(writer, posixpath.join(base, "_checkpoint_bridge"))
    return table.read(spark)


# --------------------------------------------------------------------------
# Canonical conversions
# --------------------------------------------------------------------------

CONVERSION_SCHEMA = T.StructType(
    [
        T.StructField("tracknow_order_id", T.StringType(), True),
        *[CHECKOUTS[c] for c in ["created_at", "click_id", "affiliate_session_id", "firm_id",
                                 "status", "order_price", "referral_bonus", "coupon_used",
                                 "trading_platform", "first_order"]],
        T.StructField("tracknow_user_id", T.StringType(), True),
        T.StructField("is_active_conversion", T.BooleanType(), True),
    ]
)

_CONVERSION_ORDER = [("created_at", "desc")] + [
    (c, "asc") for c in CONVERSION_SCHEMA.fieldNames() if c not in ("tracknow_order_id", "created_at")
]


def conversions_table(base: str) -> KeyedTable:
    """Canonical conversions: the newest version of each order."""
    return KeyedTable(
        posixpath.join(base, "conversions"),
        CONVERSION_SCHEMA,
        ["tracknow_order_id"],
        _CONVERSION_ORDER,
    )


def apply_conversion_updates(
    table: KeyedTable, raw_rows: DataFrame, batch_id: int | None = None
) -> None:
    """Merge new and changed raw order rows into the canonical conversions table.

    Re-applying a batch changes nothing: the kept version of an order depends
    only on the set of versions seen.
    """
    if batch_id is None:
        batch_id = table.next_batch(raw_rows.sparkSession)
    table.append(staging.stage_checkouts(raw_rows), batch_id)


def conversion_updates_stream(
    spark: SparkSession, checkouts_path: str, base: str, files_per_batch: int | None = None
) -> DataFrame:
    """Apply a stream of order versions to the canonical conversions table."""
    table = conversions_table(base)

    def apply(batch: DataFrame, batch_id: int) -> None:
        apply_conversion_updates(table, batch, batch_id)

    writer = stream_source(spark, checkouts_path, CHECKOUTS, files_per_batch).writeStream.foreachBatch(apply)
    run_available(writer, posixpath.join(base, "_checkpoint_conversions"))
    return table.read(spark)


# --------------------------------------------------------------------------
# Current invoices
# --------------------------------------------------------------------------

CURRENT_INVOICE_SCHEMA = T.StructType(
    [
        T.StructField("invoice_id", T.StringType(), True),
        T.StructField("invoice_date", T.DateType(), True),
        T.StructField("firm_id", T.StringType(), True),
        T.StructField("invoice_amount_gbp", T.DecimalType(18, 3), True),
        T.StructField("currency", T.StringType(), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("updated_at", T.TimestampType(), True),
        T.StructField("_status_text", T.StringType(), True),
        T.StructField("_amount_text", T.StringType(), True),
        T.StructField("_date_text", T.StringType(), True),
        T.StructField("_currency_text", T.StringType(), True),
    ]
)


def current_invoices_table(base: str) -> KeyedTable:
    """One row per invoice: its newest version, typed and normalised.

    Ties on ``updated_at`` go to the version first in ascending order of the
    landed status text, amount text, date text, firm and currency.
    """
    return KeyedTable(
        posixpath.join(base, "current_invoices"),
        CURRENT_INVOICE_SCHEMA,
        ["invoice_id"],
        [
            ("updated_at", "desc"),
            ("_status_text", "asc"),
            ("_amount_text", "asc"),
            ("_date_text", "asc"),
            ("firm_id", "asc"),
            ("_currency_text", "asc"),
        ],
    )


def _typed_invoices(raw: DataFrame) -> DataFrame:
    """Typed, normalised invoice versions, with the landed texts kept for tie-breaks."""
    return raw.select(
        "invoice_id",
        F.to_date("invoice_date", "yyyy-MM-dd").alias("invoice_date"),
        "firm_id",
        money("invoice_amount_gbp").alias("invoice_amount_gbp"),
        F.upper("currency").alias("currency"),
        F.lower("status").alias("status"),
        "updated_at",
        F.col("status").alias("_status_text"),
        F.col("invoice_amount_gbp").alias("_amount_text"),
        F.col("invoice_date").alias("_date_text"),
        F.col("currency").alias("_currency_text"),
    )


def invoice_upsert_stream(
    spark: SparkSession, invoices_path: str, base: str, files_per_batch: int | None = None
) -> DataFrame:
    """Merge a stream of landed invoice versions into the current-invoice table."""
    table = current_invoices_table(base)

    def apply(batch: DataFrame, batch_id: int) -> None:
        table.append(_typed_invoices(batch), batch_id)

    writer = stream_source(spark, invoices_path, INVOICES, files_per_batch).writeStream.foreachBatch(apply)
    run_available(writer, posixpath.join(base, "_checkpoint_invoices"))
    return table.read(spark).select(*[f.name for f in CURRENT_INVOICE_SCHEMA.fields[:7]])


# --------------------------------------------------------------------------
# Hourly touch counts
# --------------------------------------------------------------------------

_EVENT_LOG_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType(), True),
        T.StructField("event_at", T.TimestampType(), True),
        T.StructField("window_start", T.TimestampType(), True),
        T.StructField("event_type", T.StringType(), True),
        T.StructField("posthog_distinct_id", T.StringType(), True),
    ]
)

_HOURLY_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType(), True),
        T.StructField("event_type", T.StringType(), True),
        T.StructField("events", T.LongType(), True),
        T.StructField("visitors", T.LongType(), True),
        T.StructField(BUCKET, T.DateType(), True),
    ]
)


def _hour_of(ts: str) -> F.Column:
    micros = F.unix_micros(F.col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000)))


def event_log_table(base: str) -> KeyedTable:
    """Tracking events, one row per event ID, partitioned by day."""
    return KeyedTable(
        posixpath.join(base, "event_log"),
        _EVENT_LOG_SCHEMA,
        ["event_id"],
        [("event_at", "desc"), ("event_type", "asc"), ("posthog_distinct_id", "asc")],
        partition=F.date_from_unix_date(
            (F.unix_micros("window_start") / F.lit(86_400_000_000)).cast("int")
        ),
        partition_type=T.DateType(),
    )


def touch_counts_stream(
    spark: SparkSession, touches_path: str, base: str, files_per_batch: int | None = None
) -> DataFrame:
    """Hourly events and visitors per event type from a stream of touches.

    Events are first deduplicated by ``event_id`` in an event log partitioned
    by day (copies share their time, so a copy always lands in the same day).
    The counts of every day a batch touches are then recomputed from that day's
    log, so late events count in their own hour and resent copies count once.
    """
    log = event_log_table(base)
    counts_path = posixpath.join(base, "hourly_counts")

    def apply(batch: DataFrame, batch_id: int) -> None:
        events = batch.select(
            "event_id", "event_at", _hour_of("event_at").alias("window_start"),
            "event_type", "posthog_distinct_id",
        )
        log.append(events, batch_id)
        days = log.touched(spark, batch_id)
        if not days:
            return
        counts = (
            log.read_partitions(spark, days)
            .withColumn(BUCKET, log.partition)
            .groupBy(BUCKET, "window_start", "event_type")
            .agg(
                F.count_distinct("event_id").alias("events"),
                F.count_distinct("posthog_distinct_id").alias("visitors"),
            )
        )
        replace_partitions(counts, counts_path, [BUCKET])

    writer = stream_source(spark, touches_path, TOUCHES, files_per_batch).writeStream.foreachBatch(apply)
    run_available(writer, posixpath.join(base, "_checkpoint_counts"))
    return read_table(spark, counts_path, _HOURLY_SCHEMA).drop(BUCKET)


# --------------------------------------------------------------------------
# Reconciliation
# --------------------------------------------------------------------------

def _landed_schema(schema: T.StructType, date_type: T.DataType) -> T.StructType:
    return T.StructType(
        list(schema.fields)
        + [
            T.StructField("_batch", T.LongType(), True),
            T.StructField("_date", date_type, True),
        ]
    )


def reconciliation_stream(
    spark: SparkSession,
    ledger_path: str,
    invoices_path: str,
    base: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Keep the reconciliation current as ledger rows and invoice versions arrive.

    Both streams are unioned into one, so a single ``foreachBatch`` sees every
    arrival in order.  Each batch lands its rows (partitioned by batch and date,
    so a replay overwrites its own rows), then recomputes every date it touched
    from all landed rows of that date and replaces those date partitions of the
    reconciliation table.
    """
    ledger_landed = posixpath.join(base, "landed_ledger")
    invoices_landed = posixpath.join(base, "landed_invoices")
    recon_path = posixpath.join(base, "reconciliation")
    ledger_schema = _landed_schema(LEDGER, T.DateType())
    invoice_schema = _landed_schema(INVOICES, T.DateType())

    ledger_stream = stream_source(spark, ledger_path, LEDGER, files_per_batch).select(
        F.struct(*LEDGER.fieldNames()).alias("ledger"),
        F.lit(None).cast(INVOICES).alias("invoice"),
    )
    invoice_stream = stream_source(spark, invoices_path, INVOICES, files_per_batch).select(
        F.lit(None).cast(LEDGER).alias("ledger"),
        F.struct(*INVOICES.fieldNames()).alias("invoice"),
    )
    arrivals = ledger_stream.unionByName(invoice_stream)

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        ledger_rows = batch.filter(F.col("ledger").isNotNull()).select("ledger.*")
        invoice_rows = batch.filter(F.col("invoice").isNotNull()).select("invoice.*")
        ledger_rows = ledger_rows.withColumn("_batch", F.lit(batch_id)).withColumn(
            "_date", F.col("commission_date")
        )
        invoice_rows = invoice_rows.withColumn("_batch", F.lit(batch_id)).withColumn(
            "_date", F.to_date("invoice_date", "yyyy-MM-dd")
        )
        replace_partitions(ledger_rows, ledger_landed, ["_batch", "_date"])
        replace_partitions(invoice_rows, invoices_landed, ["_batch", "_date"])
        dates = sorted(
            {r[0] for r in ledger_rows.select("_date").distinct().collect()}
            | {r[0] for r in invoice_rows.select("_date").distinct().collect()},
            key=lambda v: (v is None, v),
        )
        batch.unpersist()
        if not dates:
            return
        present = [d for d in dates if d is not None]

        def on_dates(col: str) -> F.Column:
            cond = F.col(col).isin(present) if present else F.lit(False)
            return cond | F.col(col).isNull() if None in dates else cond

        ledger_all = read_table(spark, ledger_landed, ledger_schema).filter(on_dates("_date"))
        invoices_all = read_table(spark, invoices_landed, invoice_schema).filter(on_dates("_date"))
        facts = recon.reconciliation_facts(
            recon.reconcile_commission(
                recon.commission_daily(staging.stage_ledger(ledger_all.drop("_batch", "_date"))),
                staging.stage_invoices(invoices_all.drop("_batch", "_date")),
            )
        ).withColumn("_date", F.col("commission_date"))
        replace_partitions(facts, recon_path, ["_date"])

    writer = arrivals.writeStream.foreachBatch(apply)
    run_available(writer, posixpath.join(base, "_checkpoint_reconciliation"))
    out_schema = T.StructType(
        recon_output_fields() + [T.StructField("_date", T.DateType(), True)]
    )
    return read_table(spark, recon_path, out_schema).drop("_date")


def recon_output_fields() -> list[T.StructField]:
    """Fields of the reconciliation fact table."""
    return [
        T.StructField("commission_date", T.DateType(), True),
        T.StructField("firm_id", T.StringType(), True),
        T.StructField("firm_name", T.StringType(), True),
        T.StructField("tracknow_commission", T.DecimalType(18, 3), True),
        T.StructField("quickbooks_commission", T.DecimalType(18, 3), True),
        T.StructField("variance", T.DecimalType(18, 3), True),
        T.StructField("variance_pct", T.DoubleType(), True),
        T.StructField("reconciliation_status", T.StringType(), True),
    ]


# --------------------------------------------------------------------------
# Anomaly alerts
# --------------------------------------------------------------------------

ANOMALY_SCHEMA = T.StructType(
    [
        T.StructField("commission_date", T.DateType(), True),
        T.StructField("firm_id", T.StringType(), True),
        T.StructField("firm_name", T.StringType(), True),
        T.StructField("commission_today", T.DecimalType(18, 3), True),
        T.StructField("commission_7d_avg", T.DoubleType(), True),
        T.StructField("pct_change_vs_7d_avg", T.DoubleType(), True),
        T.StructField("anomaly_flag", T.StringType(), True),
        T.StructField("revenue_impact", T.DoubleType(), True),
    ]
)


def anomaly_alert_stream(
    spark: SparkSession,
    ledger_path: str,
    base: str,
    buckets: int = 64,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Flag anomalies as ledger rows arrive, revising a firm's flags on late rows.

    Rows are landed partitioned by batch and firm bucket.  A batch rescores the
    whole history of every firm bucket it touched - a late row shifts the
    baselines of the next seven rows of its firm, which may raise or clear
    flags - and replaces those buckets of the scored table.  Every ledger row is
    kept in the scored table with its flag, so a touched bucket is always
    rewritten, even when it no longer holds an anomaly.
    """
    landed = posixpath.join(base, "landed_ledger")
    scored_path = posixpath.join(base, "scored_ledger")
    landed_schema = T.StructType(
        list(LEDGER.fields)
        + [T.StructField("_batch", T.LongType(), True), T.StructField(BUCKET, T.IntegerType(), True)]
    )
    scored_schema = T.StructType(
        ANOMALY_SCHEMA.fields
        + [
            T.StructField("is_anomaly", T.BooleanType(), True),
            T.StructField(BUCKET, T.IntegerType(), True),
        ]
    )

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("_batch", F.lit(batch_id)).withColumn(
            BUCKET, bucket_of(["firm_id"], buckets)
        )
        replace_partitions(rows, landed, ["_batch", BUCKET])
        touched = [r[0] for r in rows.select(BUCKET).distinct().collect()]
        if not touched:
            return
        history = read_table(spark, landed, landed_schema).filter(F.col(BUCKET).isin(touched))
        scored = anom.score_commission(recon.commission_daily(staging.stage_ledger(history)))
        replace_partitions(
            scored.select(
                *ANOMALY_SCHEMA.fieldNames(), "is_anomaly", bucket_of(["firm_id"], buckets).alias(BUCKET)
            ).withColumn("commission_today", money("commission_today")),
            scored_path,
            [BUCKET],
        )

    writer = stream_source(spark, ledger_path, LEDGER, files_per_batch).writeStream.foreachBatch(apply)
    run_available(writer, posixpath.join(base, "_checkpoint_anomalies"))
    return (
        read_table(spark, scored_path, scored_schema)
        .filter(F.col("is_anomaly"))
        .select(*ANOMALY_SCHEMA.fieldNames())
    )


# --------------------------------------------------------------------------
# Conversion attribution
# --------------------------------------------------------------------------

LINK_INDEX_SCHEMA = T.StructType(
    [
        T.StructField("tier", T.IntegerType(), True),
        T.StructField("key", T.StringType(), True),
        T.StructField("event_id", T.StringType(), True),
        T.StructField("event_at", T.TimestampType(), True),
        T.StructField("posthog_session_id", T.StringType(), True),
        T.StructField("affiliate_click_id", T.StringType(), True),
    ]
)

ORDER_INDEX_SCHEMA = T.StructType(
    [
        T.StructField("tier", T.IntegerType(), True),
        T.StructField("key", T.StringType(), True),
        T.StructField("tracknow_order_id", T.StringType(), True),
    ]
)

def _buckets(df: DataFrame, cols: list[str]) -> list:
    """Distinct key buckets of ``df`` (at most ``DEFAULT_BUCKETS`` values)."""
    return [r[0] for r in df.select(bucket_of(cols, DEFAULT_BUCKETS).alias("b")).distinct().collect()]


def attribution_tables(spark: SparkSession, base: str) -> tuple[KeyedTable, ...]:
    """Tables of the attribution stream, each of which may be compacted.

    Conversions, the bridge, credits (the winning touch of each order), and the indexes
    from match keys to bridge rows and to orders.
    """
    unmatched = attr.winners_from_best(
        spark.createDataFrame([], CONVERSION_SCHEMA), spark.createDataFrame([], LINK_INDEX_SCHEMA)
    )
    key_bucket = bucket_of(["tier", "key"], DEFAULT_BUCKETS)
    return (
        conversions_table(base),
        bridge_table(base),
        KeyedTable(posixpath.join(base, "credits"), unmatched.schema, ["tracknow_order_id"]),
        KeyedTable(
            posixpath.join(base, "link_index"),
            LINK_INDEX_SCHEMA,
            ["tier", "key", "affiliate_click_id", "posthog_session_id", "event_id"],
            [("event_at", "desc")],
            partition=key_bucket,
        ),
        KeyedTable(
            posixpath.join(base, "order_index"),
            ORDER_INDEX_SCHEMA,
            ["tier", "key", "tracknow_order_id"],
            [("tracknow_order_id", "asc")],
            partition=key_bucket,
        ),
    )


def conversion_attribution_stream(
    spark: SparkSession,
    checkouts_path: str,
    touches_path: str,
    sessions: DataFrame,
    firms: DataFrame,
    base: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Keep the conversion attribution facts current as orders and touches arrive.

    Orders and touches are unioned into one stream.  Each batch upserts the
    canonical conversions and the bridge, then re-credits exactly the orders the
    batch can affect: its own orders, and every order whose click or affiliate
    session appears on a bridge row the batch added or displaced.  Those orders
    are attributed with no lookback limit and their winning links replaced.  What the
    table says of a web session or a firm is looked up when it is returned, so a
    session exported after its order was credited counts too.

    Every lookup reads only the partitions its keys hash to: an order index
    (match key -> orders) finds the affected orders and a link index (match key ->
    bridge rows) their candidate touches.  Index entries are only ever added;
    a link entry counts only while the bridge still holds its row, so entries
    of displaced rows are ignored rather than deleted.  The work per batch is
    therefore bounded by the keys the batch touches, not by the tables' size.
    """
    conversions, bridge, credits, links, order_keys = attribution_tables(spark, base)

    order_stream = stream_source(spark, checkouts_path, CHECKOUTS, files_per_batch).select(
        F.struct(*CHECKOUTS.fieldNames()).alias("order"),
        F.lit(None).cast(TOUCHES).alias("touch"),
    )
    touch_stream = stream_source(spark, touches_path, TOUCHES, files_per_batch).select(
        F.lit(None).cast(CHECKOUTS).alias("order"),
        F.struct(*TOUCHES.fieldNames()).alias("touch"),
    )

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        cached = [batch]

        def keep(df: DataFrame) -> DataFrame:
            # Batch-local results reused below.  Their inputs are not rewritten
            # later in the batch, so a lost cache block is recomputed exactly.
            cached.append(df.persist())
            return df

        orders = staging.stage_checkouts(
            batch.filter(F.col("order").isNotNull()).select("order.*")
        )
        new_links = _bridge_rows(batch.filter(F.col("touch").isNotNull()).select("touch.*"))

        # Orders and their match keys.
        conversions.append(orders, batch_id)
        order_keys.append(
            attr.order_probes(orders).filter(F.col("tier") > 0).select(
                "tier", "key", "tracknow_order_id"
            ),
            batch_id,
        )

        # Bridge rows, and those of earlier batches that they may displace.
        before = bridge.stored_matching(new_links, batch_id)
        bridge.append(new_links, batch_id)
        links.append(attr.stack_links(new_links, keep_bridge_key=True), batch_id)
        touched = keep(
            attr.stack_links(before.unionByName(new_links)).select("tier", "key").distinct()
        )

        # Orders the batch can affect.
        linked = order_keys.read_partitions(spark, _buckets(touched, ["tier", "key"])).join(
            touched, ["tier", "key"], "left_semi"
        )
        affected_ids = keep(
            orders.select("tracknow_order_id")
            .unionByName(linked.select("tracknow_order_id"))
            .distinct()
        )
        affected = keep(
            conversions.read_partitions(spark, _buckets(affected_ids, ["tracknow_order_id"]))
            .join(affected_ids, "tracknow_order_id", "left_semi")
        )

        # Their candidate links, kept only while the bridge still holds the row.
        probes = (
            attr.order_probes(affected).filter(F.col("tier") > 0).select("tier", "key").distinct()
        )
        candidates = keep(
            links.read_partitions(spark, _buckets(probes, ["tier", "key"]))
            .join(probes, ["tier", "key"], "left_semi")
        )
        held = bridge.read_partitions(
            spark, _buckets(candidates, ["affiliate_click_id", "posthog_session_id"])
        ).select(
            F.col("affiliate_click_id").alias("_c"),
            F.col("posthog_session_id").alias("_s"),
            F.col("event_id").alias("_e"),
        )
        live = candidates.join(
            held,
            candidates["affiliate_click_id"].eqNullSafe(held["_c"])
            & candidates["posthog_session_id"].eqNullSafe(held["_s"])
            & (candidates["event_id"] == held["_e"]),
            "left_semi",
        )
        best = pick_one(
            live.select("tier", "key", "event_id", "event_at", "posthog_session_id"),
            ["tier", "key"],
            _NEWEST_EVENT,
        )
        credits.append(attr.winners_from_best(affected, best), batch_id)
        for df in cached:
            df.unpersist()

    writer = order_stream.unionByName(touch_stream).writeStream.foreachBatch(apply)
    run_available(writer, posixpath.join(base, "_checkpoint_attribution"))
    lookup = attr.session_lookup(staging.session_attributes(staging.stage_sessions(sessions)))
    return attr.conversion_facts(attr.credit_sessions(credits.read(spark), lookup), firms)
