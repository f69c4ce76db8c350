"""Exact duplicates by sorting texts.

Spark's range partitioning samples splitters and deals the normalised texts
into key ranges; each task then sorts its range (spilling as needed), which
places equal texts next to each other, and compares every text with its
neighbour in full.  The document id is the last part of the range key, so
copies of one text that outgrow a task spread over several.  Such a text's
counts are put together again from one row per task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revtrail.sources.sinks import ensure_checkpoint_dir

#: Characters of the text that the range splitters hold.
PREFIX = 64

_NO_ID = np.iinfo(np.int64).max


class _Run:
    """Rows of one text, as far as this task has met them."""

    def __init__(self, text: str, digest: str, first: bool):
        self.text, self.digest, self.first = text, digest, first
        self.ids: list[np.ndarray] = []
        self.best = (1, _NO_ID)

    def add(self, ids: np.ndarray, chars: np.ndarray) -> None:
        self.ids.append(ids)
        longest = int(chars.max())
        self.best = min(self.best, (-longest, int(ids[chars == longest].min())))


def _batch(runs: list[tuple[_Run, bool]]) -> pa.RecordBatch:
    """Rows of finished runs; ``cut`` runs may go on in a neighbouring task."""
    ids = [np.concatenate(run.ids) for run, _ in runs]
    sizes = np.array([len(x) for x in ids])
    each = np.repeat(np.arange(len(runs)), sizes)
    head = np.zeros(len(each), dtype=bool)
    head[np.cumsum(sizes) - sizes] = True
    every = np.concatenate(ids)
    keep = np.array([run.best[1] for run, _ in runs])[each]
    return pa.RecordBatch.from_arrays(
        [
            pa.array(every, mask=every == _NO_ID),
            pa.array([run.digest for run, _ in runs]).take(pa.array(each)),
            pa.array(keep, mask=keep == _NO_ID),
            pa.array(np.array([-run.best[0] for run, _ in runs])[each]),
            pa.array(sizes[each]),
            pa.array(np.array([cut for _, cut in runs])[each]),
            pa.array(head),
        ],
        ["id", "digest", "keep", "chars", "size", "cut", "head"],
    )


def _compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    run: _Run | None = None
    for batch in batches:
        if not batch.num_rows:
            continue
        ids = batch.column(0).fill_null(_NO_ID).to_numpy(zero_copy_only=False)
        chars = batch.column(1).to_numpy(zero_copy_only=False)
        texts, digests = batch.column(2), batch.column(3)
        changes = np.flatnonzero(
            pc.not_equal(texts[1:], texts[:-1]).to_numpy(zero_copy_only=False)
        )
        bounds = [0, *(changes + 1).tolist(), batch.num_rows]
        done = []
        for a, b in zip(bounds[:-1], bounds[1:]):
            if run is None or a or texts[0].as_py() != run.text:
                if run is not None:
                    done.append((run, run.first))
                run = _Run("", digests[a].as_py(), run is None)
            run.add(ids[a:b], chars[a:b])
        run.text = texts[batch.num_rows - 1].as_py()
        if done:
            yield _batch(done)
    if run is not None:
        yield _batch([(run, True)])


def exact_duplicates(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Group documents whose texts are equal but for white space.

    Texts are compared after deleting every space, tab, line feed, vertical
    tab, form feed and carriage return.  Of equal texts the one with the most
    characters as written stays, then the smallest id.

    Returns one row per input row: the id column, ``keep_id`` (id of the row
    that stays), ``group_size``, ``kept`` and ``text_sha256`` (hexadecimal
    digest of the compared text).  NULL, empty and blank texts are equal to each
    other.  Rows repeating an id count one by one and stay or go together.  A row
    without an id stays only where its whole group has none; ``keep_id`` is then
    NULL.  Other columns are ignored; an empty table gives an empty result.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    text = F.coalesce(F.col(text_column), F.lit(""))
    compared = documents.select(
        F.col(id_column).cast("long").alias("id"),
        F.char_length(text).cast("long").alias("chars"),
        F.translate(text, " \t\n\x0b\x0c\r", "").alias("text"),
    ).withColumn("digest", F.sha2("text", 256))
    in_order = compared.repartitionByRange(
        F.substring("text", 1, PREFIX), "digest", "id"
    ).sortWithinPartitions(F.substring("text", 1, PREFIX), "digest", "id")
    rows = in_order.mapInArrow(
        _compare_neighbours,
        "id long, digest string, keep long, chars long, size long, cut boolean, head boolean",
    ).checkpoint()
    # Two rows for each task at most: its first and its last text.
    whole = (
        rows.filter("cut and head")
        .groupBy("digest")
        .agg(
            F.sum("size").alias("whole_size"),
            F.min(F.struct(-F.col("chars"), F.col("keep").isNull(), "keep")).alias("best"),
        )
        .select("digest", "whole_size", F.col("best.keep").alias("whole_keep"))
    )
    joined = rows.join(F.broadcast(whole), "digest", "left")
    cut = F.col("whole_size").isNotNull()
    keep = F.when(cut, F.col("whole_keep")).otherwise(F.col("keep"))
    return joined.select(
        F.col("id").alias(id_column),
        keep.alias("keep_id"),
        F.coalesce("whole_size", "size").alias("group_size"),
        F.col("id").eqNullSafe(keep).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )
