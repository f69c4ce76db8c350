"""Toxicity scores from two language models.

One model is learned from toxic texts and one from ordinary texts, smoothed as
Kneser and Ney do: a word counts by the number of texts that use it, not by its
repetitions, counts are discounted, and what a discount frees falls back on the
counts that both classes share.  A rare word is then as likely under either
model, and only words that the classes really use differently move the score.  A text's score is the difference of its log-likelihoods per word,
turned into a probability by a logistic curve fitted on labelled texts that the
models have not seen.

Words are counted in hashed tables of a fixed size, so the models take the same
memory whatever the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revtrail.llm.words import hashed_words

TABLE_BITS = 20
#: Standard errors taken from what sets a class apart.
DISCOUNT = 3.0
#: Bins of the score differences from which the curve is fitted.
BINS = 4000
WIDEST = 2.0


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - TABLE_BITS)).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of each class that use the words of a slot."""
    size = 1 << TABLE_BITS
    for batch in batches:
        toxic = batch.column(1).to_numpy(zero_copy_only=False).astype(np.int64)
        for row, hashes, bounds in hashed_words(batch.column(0)):
            text = np.repeat(np.arange(row, row + len(bounds) - 1), np.diff(bounds))
            used = np.unique(text * size + _slots(hashes))
            slot, n = np.unique(toxic[used // size] * size + used % size, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(slot), pa.array(n)], ["slot", "n"])


def class_difference(counts: np.ndarray, discount: float = DISCOUNT) -> np.ndarray:
    """Log-probability of each slot's words as toxic less that as ordinary.

    ``counts`` has a row for ordinary and one for toxic texts.  The counts of
    both together say what to expect of either; how far a class departs from
    that is discounted by ``discount`` standard errors, down to nothing.
    """
    shared = counts.sum(axis=0) / max(counts.sum(), 1)
    models = []
    for mine in counts:
        expected = shared * mine.sum()
        departure = mine - expected
        kept = np.maximum(np.abs(departure) - discount * np.sqrt(expected + 1), 0)
        models.append(1 + np.sign(departure) * kept / (expected + 1))
    return np.log(models[1] / models[0]).astype(np.float32)


def mean_differences(texts: pa.Array, difference: np.ndarray) -> np.ndarray:
    """Mean ``difference`` of each text's words; 0 for a text without words."""
    out = np.zeros(len(texts))
    for row, hashes, bounds in hashed_words(texts):
        sums = np.append(0.0, np.cumsum(difference[_slots(hashes)], dtype=np.float64))
        n = np.diff(bounds)
        out[row : row + len(n)] = (sums[bounds[1:]] - sums[bounds[:-1]]) / np.maximum(n, 1)
    return out


def _fit_curve(bins: np.ndarray, toxic: np.ndarray, every: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve through shares of toxic texts by bin.

    Without texts of both classes nothing tells them apart, and all count as ordinary.
    """
    if not 0 < toxic.sum() < every.sum():
        return 0.0, -1.0
    x = np.stack([bins, np.ones_like(bins)], 1)
    slope = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ slope, -30, 30)))
        gradient = x.T @ (toxic - every * p) - 1e-3 * slope
        bend = (x * (every * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        slope = slope + np.clip(np.linalg.solve(bend, gradient), -20, 20)
    return float(slope[0]), float(slope[1])


def toxicity_scores(
    documents: DataFrame,
    labels: DataFrame,
    learn: Column | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    sample: int = 40_000,
) -> DataFrame:
    """Probability that each whole text is toxic.

    ``labels`` has the id column and ``toxic`` (0 or 1).  Only labelled rows for
    which ``learn``, a condition on the id, holds are learned from, at most
    ``sample`` of them, chosen by a hash of the id: four fifths for the models
    and a fifth for the curve.  Returns one row per input row: the id column,
    ``score`` (0 to 1) and ``predicted`` (1 from a score of 0.5).  Only the text
    enters a score.

    NULL and empty texts score as a text whose words tell nothing.  Labels that
    are NULL are not learned from; without any labels every score is 0.5 or less.
    Ids may be NULL or repeat, and other columns are ignored.
    """
    usable = (
        labels.filter(F.lit(True) if learn is None else learn)
        .select(F.col(id_column).alias("id"), F.col("toxic").cast("int").alias("toxic"))
        .filter(F.col("toxic").isin(0, 1) & F.col("id").isNotNull())
    )
    order = F.xxhash64("id")
    chosen = (
        usable.groupBy("id").agg(F.max("toxic").alias("toxic")).orderBy(order, "id").limit(sample)
    )
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    # `sample` ids and labels: small enough for every executor.
    labelled = texts.join(F.broadcast(chosen), "id").withColumn("part", F.pmod(order, F.lit(5)))
    counted = (
        labelled.filter("part > 0")
        .select("text", "toxic")
        .mapInArrow(_count, "slot long, n long")
        .groupBy("slot")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros(2 << TABLE_BITS)
    counts[counted["slot"].to_numpy()] = counted["n"].to_numpy()
    difference = documents.sparkSession.sparkContext.broadcast(
        class_difference(counts.reshape(2, -1))
    )

    def differ(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array(mean_differences(batch.column(1), difference.value))
            yield pa.RecordBatch.from_arrays([batch.column(0), found], ["id", "difference"])

    width = 2 * WIDEST / BINS
    curve = (
        labelled.filter("part = 0")
        .select("toxic", "text")
        .mapInArrow(differ, "id int, difference double")
        .groupBy(
            F.round(F.greatest(F.lit(-WIDEST), F.least(F.lit(WIDEST), "difference")) / width)
            .cast("int")
            .alias("bin")
        )
        .agg(F.sum("id").alias("toxic"), F.count("*").alias("every"))
        .toPandas()
    )
    slope, offset = _fit_curve(
        curve["bin"].to_numpy(float) * width,
        curve["toxic"].to_numpy(float),
        curve["every"].to_numpy(float),
    )
    kind = documents.schema[id_column].dataType.simpleString()
    score = 1 / (1 + F.exp(-(F.lit(slope) * F.col("difference") + F.lit(offset))))
    return (
        texts.mapInArrow(differ, f"id {kind}, difference double")
        .select(F.col("id").alias(id_column), score.alias("score"))
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
    )
