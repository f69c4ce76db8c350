"""Visitors' journeys over acquisition channels, as a Markov chain.

A visitor's web sessions in order form journeys: a converting session ends one, and
one left open at the end is lost.  Counted over all visitors, the steps from channel
to channel give a chain whose conversion rate can be worked out with and without any
channel.  What a channel's removal would cost is its share of the credit, wherever in
the journeys it stands.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revtrail.functions.columns import DAY_MICROS, acquisition_channel
from revtrail.functions.ordering import pick_one

#: Most channels whose steps fit into matrices on the driver (200 MB each).
MOST_CHANNELS = 5_000


def one_row_per_session(web_sessions: DataFrame, columns: list[str]) -> DataFrame:
    """The export of each session with the most events; ties by all columns in order."""
    order = [("events_in_session", "desc")]
    order += [(c, "asc") for c in web_sessions.columns if c != "session_id"]
    return pick_one(web_sessions, ["session_id"], order, columns)


def successive_sessions(sessions: DataFrame) -> DataFrame:
    """Pairs of sessions that follow each other, counted.

    ``sessions`` has ``distinct_id``, ``session_date``, ``session_start_at``,
    ``session_id`` and a struct ``state``.  Returns ``before``, ``after`` and ``pairs``;
    before a visitor's first session and after the last one, the state is NULL.

    Rows are put in order within an hour of a visitor.  Whole hours follow each other
    through their first and last session, so a visitor with a large share of all
    sessions is spread over as many tasks as there are hours.
    """
    hour = F.floor(F.unix_micros("session_start_at") / (DAY_MICROS // 24))
    keys = ["distinct_id", "session_date", "hour"]
    rows = sessions.select(
        "distinct_id",
        "session_date",
        # Sessions without a start come last in their day.
        F.coalesce(hour, F.lit(2**62)).alias("hour"),
        F.struct(
            F.col("session_start_at").isNull().alias("unknown"), "session_start_at", "session_id"
        ).alias("place"),
        "state",
    )
    within = Window.partitionBy(*keys).orderBy("place")
    inside = (
        rows.select(F.col("state").alias("before"), F.lead("state").over(within).alias("after"))
        .filter(F.col("after").isNotNull())
        .groupBy("before", "after")
        .agg(F.count("*").alias("pairs"))
    )
    hours = rows.groupBy(*keys).agg(
        F.min_by("state", "place").alias("first"), F.max_by("state", "place").alias("last")
    )
    across = Window.partitionBy("distinct_id").orderBy("session_date", "hour")
    edges = hours.select(
        "last",
        F.lead("first").over(across).alias("next"),
        F.when(F.row_number().over(across) == 1, F.col("first")).alias("opening"),
    )
    between = edges.select(F.col("last").alias("before"), F.col("next").alias("after")).unionByName(
        edges.filter(F.col("opening").isNotNull()).select(
            F.lit(None).cast(rows.schema["state"].dataType).alias("before"),
            F.col("opening").alias("after"),
        )
    )
    return (
        between.groupBy("before", "after")
        .agg(F.count("*").alias("pairs"))
        .unionByName(inside)
        .groupBy("before", "after")
        .agg(F.sum("pairs").alias("pairs"))
    )


def removal_effects(
    begins: np.ndarray, steps: np.ndarray, converts: np.ndarray, lost: np.ndarray
) -> np.ndarray | None:
    """Share of conversions lost without each channel; None if nothing converts.

    ``begins`` counts journeys by first channel, ``steps`` moves from channel (row) to
    channel, ``converts`` and ``lost`` the ways that journeys end.
    """
    if not converts.sum():
        return None
    leaving = steps.sum(axis=1) + converts + lost
    # Expected visits to each channel from each; every channel leads to some end.
    visits = np.linalg.inv(np.eye(len(begins)) - steps / leaving[:, None])
    conversion = visits @ (converts / leaving)
    start = begins / begins.sum()
    # Whoever reaches the channel at all would be lost there.
    reached = (start @ visits) / np.diag(visits)
    return reached * conversion / (start @ conversion)


def channel_removal_effects(web_sessions: DataFrame) -> DataFrame:
    """Conversions shared among all channels of visitors' journeys.

    Returns one row per acquisition channel, NULL included: ``channel``, ``sessions``,
    ``removal_effect`` (the share of conversions that would be lost if every journey
    ended where it meets the channel) and ``credited_conversions`` (all converting
    sessions, shared in proportion to the effects).  Without any conversion these two
    are NULL and 0.  Sessions exported several times count once.

    Only the counts of steps between channels reach the driver, which solves the chain.
    """
    spark = web_sessions.sparkSession
    sessions = one_row_per_session(
        web_sessions.withColumn("channel", acquisition_channel()),
        ["distinct_id", "session_date", "session_start_at", "channel", "has_tracknow_conversion"],
    ).withColumn(
        "state",
        F.struct("channel", F.coalesce("has_tracknow_conversion", F.lit(False)).alias("converted")),
    )
    steps = successive_sessions(sessions).checkpoint()
    channels = (
        steps.filter(F.col("after").isNotNull())
        .groupBy("after.channel")
        .agg(F.sum("pairs").alias("sessions"))
    )
    rows = channels.limit(MOST_CHANNELS + 1).collect()
    if len(rows) > MOST_CHANNELS:
        raise ValueError(
            f"more than {MOST_CHANNELS} channels; map utm_source to fewer names before sharing credit"
        )
    number = {row["channel"]: k for k, row in enumerate(rows)}
    n = len(rows)
    begins, converts, lost, moves = np.zeros(n), np.zeros(n), np.zeros(n), np.zeros((n, n))
    for before, after, pairs in steps.toLocalIterator():
        if before is not None and before["converted"]:
            converts[number[before["channel"]]] += pairs
        elif before is not None and after is None:
            lost[number[before["channel"]]] += pairs
        elif before is not None:
            moves[number[before["channel"]], number[after["channel"]]] += pairs
        if after is not None and (before is None or before["converted"]):
            begins[number[after["channel"]]] += pairs
    effects = removal_effects(begins, moves, converts, lost)
    shares = np.zeros(n) if effects is None else converts.sum() * effects / effects.sum()
    return spark.createDataFrame(
        [
            (row["channel"], row["sessions"], None if effects is None else float(effects[k]), float(shares[k]))
            for k, row in enumerate(rows)
        ],
        "channel string, sessions long, removal_effect double, credited_conversions double",
    )
