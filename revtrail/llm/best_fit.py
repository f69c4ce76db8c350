"""Packing whole documents into as few fixed-length sequences as possible.

Best fit decreasing: the pieces of a batch are taken longest first, and each goes
into the open sequence with the least room that still holds it.  A segment tree
over the possible amounts of room finds that sequence in logarithmic time.

A task packs its batches one after the other and keeps the sequences that still
have room, so later documents fill them.  A piece's place is final once chosen and
leaves with its batch: tokens are neither shuffled nor held, whatever the table's
size, and only the last sequences of each task stay partly empty.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revtrail.llm.packing import SEPARATOR, byte_tokenizer

#: Characters encoded and packed at once, unless one document alone has more.
BATCH_CHARACTERS = 1 << 24


class OpenSequences:
    """Sequences with room left, found by the least room that is enough."""

    def __init__(self, length: int):
        self.length = length
        self.leaves = 1 << length.bit_length()
        #: Whether a subtree holds any sequence; node 1 is the root.
        self.any = [False] * (2 * self.leaves)
        self.waiting: list[list[int]] = [[] for _ in range(length + 1)]
        self.opened = 0

    def _tightest(self, size: int) -> int | None:
        """Least room of at least ``size`` that a sequence has."""
        node = self.leaves + size
        while not self.any[node]:
            while node & 1:  # the last of its parent: go on after the parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.any[2 * node])
        return node - self.leaves

    def _keep(self, sequence: int, room: int) -> None:
        if room:
            self.waiting[room].append(sequence)
            node = self.leaves + room
            while node and not self.any[node]:
                self.any[node] = True
                node >>= 1

    def place(self, size: int) -> tuple[int, int]:
        """Sequence and offset for a piece of ``size`` tokens."""
        room = self._tightest(size)
        if room is None:
            sequence, room = self.opened, self.length
            self.opened += 1
        else:
            sequence = self.waiting[room].pop()
            node = self.leaves + room
            self.any[node] = bool(self.waiting[room])
            while node > 1 and not self.any[node]:
                node >>= 1
                self.any[node] = self.any[2 * node] or self.any[2 * node + 1]
        self._keep(sequence, room - size)
        return sequence, self.length - room


def cut_pieces(sizes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, start and length of each piece; only the first may be short.

    Documents of up to ``length`` tokens stay whole.
    """
    counts = -(-sizes // length)
    document = np.repeat(np.arange(len(sizes)), counts)
    piece = np.arange(len(document)) - np.repeat(np.cumsum(counts) - counts, counts)
    first = sizes - (counts - 1) * length
    start = np.where(piece > 0, first[document] + (piece - 1) * length, 0)
    return document, start, np.where(piece > 0, length, first[document])


def slices(texts: list[str]) -> Iterator[tuple[int, int]]:
    """Ranges of rows with about ``BATCH_CHARACTERS`` characters each."""
    size = 0
    first = 0
    for row, text in enumerate(texts):
        if size and size + len(text) > BATCH_CHARACTERS:
            yield first, row
            first, size = row, 0
        size += len(text)
    if first < len(texts):
        yield first, len(texts)


def best_fit_packing(
    documents: DataFrame,
    ranks_file: str | None = None,
    length: int = 2048,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Pack documents into few sequences of at most ``length`` tokens.

    A document's tokens are those of its text, then id 0.  ``ranks_file`` must exist
    at the same path on every executor; it defaults to ``byte_bpe_50k.tiktoken`` in
    the folder that ``TOKENIZER_DIR`` names.

    Only documents longer than a sequence are cut: into full sequences, after a first
    piece with what is left over.  Returns one row per piece: the id column, ``piece``
    (its number in the document, from 0), ``start`` (the document's tokens before it),
    ``length``, ``ids`` (the tokens), ``ids_crc32`` (checksum of the ids as little-endian
    32-bit numbers), ``sequence_id`` and ``offset`` (its place there, without gaps).
    Sequences are numbered apart for each task, not consecutively.

    NULL and empty texts give id 0 alone, very long ones many pieces; an empty table
    gives no rows.  Ids may be NULL or repeat: every row is packed as a document of
    its own.  Other columns are ignored.
    """
    path = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")

    kind = documents.schema[id_column].dataType.simpleString()
    schema = (
        f"id {kind}, piece int, start long, length long, ids array<int>, ids_crc32 long, "
        "sequence_id long, offset long"
    )
    names = ["id", "piece", "start", "length", "ids", "ids_crc32", "sequence_id", "offset"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = byte_tokenizer(path)
        first_sequence = TaskContext.get().partitionId() << 33
        sequences = OpenSequences(length)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for a, b in slices(texts):
                parts = [
                    np.array([*tokenizer.encode(t), SEPARATOR], dtype="<i4") for t in texts[a:b]
                ]
                sizes = np.array([len(p) for p in parts])
                stream = np.concatenate(parts)
                document, start, lengths = cut_pieces(sizes, length)
                placed = np.empty((len(lengths), 2), dtype=np.int64)
                for k in np.argsort(-lengths, kind="stable").tolist():
                    placed[k] = sequences.place(int(lengths[k]))
                piece = np.arange(len(document)) - np.searchsorted(document, document)
                bounds = np.append(0, np.cumsum(lengths))
                data = memoryview(stream).cast("B")
                sums = [zlib.crc32(data[4 * i : 4 * j]) for i, j in pairwise(bounds.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(document + a)),
                        pa.array(piece, pa.int32()),
                        pa.array(start, pa.int64()),
                        pa.array(lengths, pa.int64()),
                        # The pieces lie in the stream in this order, end to end.
                        pa.ListArray.from_arrays(
                            pa.array(bounds, pa.int32()), pa.array(stream)
                        ),
                        pa.array(sums, pa.int64()),
                        pa.array(placed[:, 0] + first_sequence),
                        pa.array(placed[:, 1]),
                    ],
                    names,
                )

    return (
        documents.select(F.col(id_column), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
        .mapInArrow(pack, schema)
        .withColumnRenamed("id", id_column)
    )
