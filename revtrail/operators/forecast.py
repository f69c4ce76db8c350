"""Daily commission forecasts per firm, as a baseline for review and planning.

The forecast is a seasonal level model: the firm's mean daily commission over
the last ``level_days`` ledger days, scaled by a day-of-week factor learnt over
the last ``history_days`` (the weekday's mean over the overall mean), with a
band of ``z`` standard deviations of the firm's daily amounts.  Everything is
per-firm aggregates and one ``sequence``/``explode`` for the forecast dates; a
firm's history is a few hundred rows at most, so nothing here grows with the
order volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revtrail.functions.columns import date_literal


def firm_commission_forecast(
    daily: DataFrame,
    horizon: int = 14,
    level_days: int = 28,
    history_days: int = 56,
    z: float = 1.96,
    after: Column | None = None,
) -> DataFrame:
    """Expected commission per firm for the ``horizon`` days after the ledger ends.

    The forecast begins the day after ``after``, by default the newest date of the
    whole ledger; a firm without recent rows is forecast from its own last ones.

    Returns ``firm_id``, ``forecast_date``, ``expected_commission``,
    ``lower_bound``, ``upper_bound``, ``weekday_factor`` and ``history_days``
    (ledger days the level was learnt from).  Firm-days are summed first, so a
    duplicated sheet row counts once per day's total; NULL amounts add nothing.
    """
    per_day = (
        daily.filter(F.col("firm_id").isNotNull() & F.col("commission_date").isNotNull())
        .groupBy("firm_id", "commission_date")
        .agg(F.sum("commission_amount").cast("double").alias("amount"))
        .filter(F.col("amount").isNotNull())
    )
    if after is None:
        after = per_day.agg(F.max("commission_date")).scalar()
    last = per_day.groupBy("firm_id").agg(F.max("commission_date").alias("last_date"))
    recent = per_day.join(last, "firm_id").filter(
        F.col("commission_date") > F.date_sub("last_date", history_days)
    )
    firm_stats = recent.groupBy("firm_id", "last_date").agg(
        F.avg(
            F.when(F.col("commission_date") > F.date_sub("last_date", level_days), F.col("amount"))
        ).alias("level"),
        F.avg("amount").alias("overall"),
        F.coalesce(F.stddev_samp("amount"), F.lit(0.0)).alias("spread"),
        F.count(
            F.when(F.col("commission_date") > F.date_sub("last_date", level_days), F.lit(1))
        ).alias("history_days"),
    )
    weekday = recent.groupBy("firm_id", F.dayofweek("commission_date").alias("dow")).agg(
        F.avg("amount").alias("dow_mean")
    )
    future = firm_stats.select(
        "*",
        F.explode(
            F.sequence(F.date_add(after, 1), F.date_add(after, horizon))
        ).alias("forecast_date"),
    ).withColumn("dow", F.dayofweek("forecast_date"))
    joined = future.join(weekday, ["firm_id", "dow"], "left")
    factor = F.coalesce(
        F.when(F.col("overall") != 0, F.col("dow_mean") / F.col("overall")), F.lit(1.0)
    )
    expected = F.col("level") * F.col("weekday_factor")
    return (
        joined.withColumn("weekday_factor", factor)
        .select(
            "firm_id",
            "forecast_date",
            expected.alias("expected_commission"),
            (expected - F.lit(z) * F.col("spread")).alias("lower_bound"),
            (expected + F.lit(z) * F.col("spread")).alias("upper_bound"),
            "weekday_factor",
            F.col("history_days").cast("int").alias("history_days"),
        )
    )


def forecast_backtest(
    daily: DataFrame, cutoff: str | None = None, horizon: int = 14, **model: int | float
) -> DataFrame:
    """Score the forecast on held-out ledger days against a last-value forecast.

    The model is fitted on ledger rows dated before ``cutoff`` and compared with
    the firm-day totals of the ``horizon`` days from ``cutoff``; by default the
    cutoff holds out the last ``horizon`` days of the ledger.  Returns per firm
    the number of scored days, the mean absolute error of the forecast and of a
    naive forecast repeating the firm's last known day.
    """
    if cutoff is None:
        newest = daily.agg(F.max("commission_date")).scalar()
        day = F.date_sub(newest, horizon - 1)
    else:
        day = date_literal(cutoff)
    train = daily.filter(F.col("commission_date") < day)
    predicted = firm_commission_forecast(
        train, horizon=horizon, after=F.date_sub(day, 1), **model
    )
    actual = (
        daily.filter(F.col("commission_date") >= day)
        .groupBy("firm_id", "commission_date")
        .agg(F.sum("commission_amount").cast("double").alias("actual"))
        .filter(F.col("actual").isNotNull())
    )
    last_known = (
        train.groupBy("firm_id", "commission_date")
        .agg(F.sum("commission_amount").cast("double").alias("amount"))
        .filter(F.col("amount").isNotNull())
        .groupBy("firm_id")
        .agg(F.max_by("amount", "commission_date").alias("naive"))
    )
    scored = (
        predicted.join(
            actual.withColumnRenamed("commission_date", "forecast_date"),
            ["firm_id", "forecast_date"],
        )
        .join(last_known, "firm_id")
    )
    return scored.groupBy("firm_id").agg(
        F.count(F.lit(1)).alias("days"),
        F.avg(F.abs(F.col("expected_commission") - F.col("actual"))).alias("forecast_mae"),
        F.avg(F.abs(F.col("naive") - F.col("actual"))).alias("naive_mae"),
    )
