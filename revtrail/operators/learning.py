"""Learning which web sessions lead to an affiliate order.

A Spark ML pipeline - string indexing, one-hot encoding, vector assembly and a
logistic regression - trains on sessions before a cutoff date and scores the
sessions on or after it.  Training and scoring are distributed Spark jobs;
nothing is collected to the driver but the fitted coefficients.  Features use
only what is known about a session itself: its acquisition channel, which ad
click IDs it carried, and how many events it had (capped, on a log scale).
Landing path, country, medium and hour were tried and left out: on held-out
sessions they added noise rather than lift.  The checkout-start flag is left
out because it follows the label.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revtrail.functions.columns import acquisition_channel, date_literal
from revtrail.functions.ordering import pick_one

CATEGORICAL = ["channel"]
#: Slots that category values are hashed to.
HASH_WIDTH = 1024
NUMERIC = [
    "log_events",
    "events_missing",
    "has_gclid",
    "has_fbclid",
    "has_url_click",
]


def _category(c) -> F.Column:
    """A category label: NULL and empty text get names of their own."""
    return F.when(c.isNull(), F.lit("(none)")).when(c == "", F.lit("(empty)")).otherwise(c)


def session_examples(web_sessions: DataFrame) -> DataFrame:
    """One example per distinct session: features and a 0/1 ``label``.

    The label is 1 when any copy of the session led to an order.  Features come
    from the copy with the most events, so repeated exports do not count twice.
    """
    labels = web_sessions.groupBy("session_id").agg(
        F.max(F.col("has_tracknow_conversion").cast("int")).alias("label")
    )
    rows = web_sessions.filter(F.col("session_id").isNotNull()).select(
        "session_id", "events_in_session", "session_date", "session_start_at",
        "gclid", "fbclid", "click_id_from_url", "utm_source",
    )
    order = [(c, "desc") for c in rows.columns if c != "session_id"]
    one = pick_one(rows, ["session_id"], order)
    features = one.select(
        "session_id",
        "session_date",
        _category(acquisition_channel()).alias("channel"),
        F.log1p(F.greatest(F.coalesce(F.col("events_in_session"), F.lit(0)), F.lit(0))).alias(
            "log_events"
        ),
        F.col("events_in_session").isNull().cast("double").alias("events_missing"),
        F.col("gclid").isNotNull().cast("double").alias("has_gclid"),
        F.col("fbclid").isNotNull().cast("double").alias("has_fbclid"),
        F.col("click_id_from_url").isNotNull().cast("double").alias("has_url_click"),
    )
    return features.join(labels, "session_id")


def conversion_pipeline(reg_param: float = 0.05, max_iter: int = 100) -> Pipeline:
    """The feature and model stages, unfitted."""
    # Campaign tags are free text: hashing keeps the model's width fixed.
    hasher = FeatureHasher(inputCols=CATEGORICAL, outputCol="categories", numFeatures=HASH_WIDTH)
    assembler = VectorAssembler(inputCols=["categories", *NUMERIC], outputCol="features")
    model = LogisticRegression(
        featuresCol="features", labelCol="label", regParam=reg_param, maxIter=max_iter,
        standardization=True,
    )
    return Pipeline(stages=[hasher, assembler, model])


def train_conversion_model(examples: DataFrame) -> PipelineModel:
    """Fit the pipeline on labelled examples."""
    return conversion_pipeline().fit(examples.withColumn("label", F.col("label").cast("double")))


def score_sessions(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """``session_id`` and ``conversion_probability`` for each example."""
    return model.transform(examples).select(
        "session_id", vector_to_array("probability")[1].alias("conversion_probability")
    )


def session_conversion_classifier(
    web_sessions: DataFrame, cutoff: str | _dt.date = "2026-05-01"
) -> DataFrame:
    """Train on sessions before ``cutoff`` and score the sessions on or after it.

    With no labelled example of one class before the cutoff, every scored
    session gets the training base rate.
    """
    examples = session_examples(web_sessions)
    day = date_literal(cutoff)
    train = examples.filter(F.col("session_date") < day)
    test = examples.filter(F.col("session_date") >= day)
    classes = train.agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("label"), F.lit(0)).alias("pos")
    ).first()
    if classes["n"] == 0 or classes["pos"] in (0, classes["n"]):
        rate = float(classes["pos"]) / classes["n"] if classes["n"] else 0.0
        return test.select("session_id", F.lit(rate).alias("conversion_probability"))
    return score_sessions(train_conversion_model(train), test)
