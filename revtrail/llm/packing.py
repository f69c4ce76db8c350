"""Packing documents into fixed-length training sequences, in order.

Documents are packed a few megabytes of text at a time, which form one stream of tokens.  Dynamic programming
chooses where to cut it: every sequence holds at most ``length`` tokens, padding
costs one for each token, and a cut that parts a document costs a little at the
end of a sentence and more inside one.  The cheapest cut before a place is the
smallest value in a sliding window, which a monotone queue holds ready, so the
work grows with the number of places and not with the window.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections import deque
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How the vocabulary's tokenizer splits texts before merging.
SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
END_OF_TEXT = "<|endoftext|>"
#: Id after each document.
SEPARATOR = 0

SENTENCE_CUT = 4
INNER_CUT = 12
#: Longest stretch without a place to cut.
STRIDE = 32
#: Bytes of text packed at once, unless one document alone has more.
STREAM_BYTES = 1 << 22


class ByteTokenizer:
    """A byte-level BPE vocabulary given as ranks, with its one special token."""

    def __init__(self, ranks_file: str):
        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding(
            "ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)}
        )
        self.ends_sentence = np.zeros(len(ranks) + 1, dtype=bool)
        ending = re.compile(rb"[.!?][\"')]*\s*$|\n")
        self.ends_sentence[[r for t, r in ranks.items() if ending.search(t)]] = True

    def encode(self, text: str) -> list[int]:
        """Token ids; the special token's string in a text is that token."""
        if END_OF_TEXT in text:
            return self.encoding.encode(text, allowed_special="all")
        return self.encoding.encode_ordinary(text)


@lru_cache(maxsize=1)
def byte_tokenizer(ranks_file: str) -> ByteTokenizer:
    """The worker process's tokenizer for a ranks file."""
    return ByteTokenizer(ranks_file)


def choose_cuts(places: np.ndarray, penalties: np.ndarray, length: int) -> np.ndarray:
    """Cheapest cuts of a stream into sequences of at most ``length``.

    ``places`` are the positions where the stream may be cut, ascending from 0
    to its end and never more than ``length`` apart; ``penalties`` what a cut
    there costs.  Returns the chosen positions, both ends included.
    """
    at = places.tolist()
    # Costs so far plus position: what a later sequence beginning here compares.
    value = [0.0] * len(at)
    before = [0] * len(at)
    window = deque([0])
    for j, penalty in enumerate(penalties.tolist()[1:], 1):
        while at[window[0]] < at[j] - length:
            window.popleft()
        best = window[0]
        before[j] = best
        # Padding is length - (at[j] - at[best]); the position cancels out.
        value[j] = mine = value[best] + penalty + length
        while window and value[window[-1]] >= mine:
            window.pop()
        window.append(j)
    chosen = [len(at) - 1]
    while chosen[-1]:
        chosen.append(before[chosen[-1]])
    return places[chosen[::-1]]


def cut_places(ends: np.ndarray, sentences: np.ndarray, length: int) -> tuple:
    """Where a stream may be cut, and the penalties: documents, sentences, strides."""
    places = np.unique(np.concatenate([[0], ends, sentences]))
    stride = min(STRIDE, length)
    inner = (np.diff(places) - 1) // stride
    firsts = np.repeat(places[:-1], inner)
    steps = np.arange(inner.sum()) - np.repeat(np.cumsum(inner) - inner, inner) + 1
    every = np.concatenate([places, firsts + steps * stride])
    penalties = np.full(len(every), float(INNER_CUT))
    penalties[: len(places)] = SENTENCE_CUT
    order = np.argsort(every)
    every, penalties = every[order], penalties[order]
    penalties[np.searchsorted(every, ends)] = 0
    return every, penalties


def split_batch(batch: pa.RecordBatch, size: int = STREAM_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of a batch whose texts (column 1) have at most ``size`` bytes.

    A longer text is a part of its own.
    """
    lengths = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_pylist()
    first = held = 0
    for row, length in enumerate(lengths):
        if row > first and held + length > size:
            yield batch.slice(first, row - first)
            first, held = row, 0
        held += length
    if first < len(lengths):
        yield batch.slice(first)


def pack_documents(
    documents: DataFrame,
    ranks_file: str | None = None,
    length: int = 1024,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Pack documents into sequences of at most ``length`` tokens.

    A document's tokens are those of its text, then id 0.  ``ranks_file`` must
    exist at the same path on every executor; it defaults to
    ``byte_bpe_50k.tiktoken`` in the folder that ``TOKENIZER_DIR`` names.

    Returns one row per piece of a document: the id column, ``start`` (the
    document's tokens before the piece), ``length``, ``ids`` (the tokens),
    ``ids_crc32`` (checksum of the ids as little-endian 32-bit numbers),
    ``doc_tokens``, ``sequence_id`` and ``offset`` (the piece's place in its
    sequence, without gaps).  Every token lies in exactly one piece.

    Documents are packed in the order in which the input's partitions hold them;
    give a table or a sorted frame where a run must be repeatable.  NULL and empty
    texts give id 0 alone.  Ids may be NULL or repeat; other columns are ignored.
    """
    path = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = byte_tokenizer(path)
        sequence = TaskContext.get().partitionId() << 33
        for batch in chain.from_iterable(map(split_batch, batches)):
            parts = [
                np.array([*tokenizer.encode(t.as_py() or ""), SEPARATOR], dtype="<u4")
                for t in batch.column(1)
            ]
            sizes = np.array([len(p) for p in parts])
            stream = np.concatenate(parts)
            del parts
            ends = np.cumsum(sizes)
            sentences = np.flatnonzero(tokenizer.ends_sentence[stream]) + 1
            cuts = choose_cuts(*cut_places(ends, sentences, length), length)
            begins = np.union1d(ends - sizes, cuts[:-1])
            stops = np.append(begins[1:], len(stream))
            row = np.searchsorted(ends, begins, side="right")
            which = np.searchsorted(cuts, begins, side="right") - 1
            data = memoryview(stream).cast("B")
            sums = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(begins.tolist(), stops.tolist())]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(row)),
                    pa.array(begins - (ends - sizes)[row]),
                    pa.array(stops - begins),
                    pa.ListArray.from_arrays(
                        pa.array(np.append(begins, len(stream)), pa.int32()),
                        pa.array(stream.view("<i4")),
                    ),
                    pa.array(sums, pa.int64()),
                    pa.array(sizes[row]),
                    pa.array(sequence + which),
                    pa.array(begins - cuts[which]),
                ],
                ["id", "start", "length", "ids", "ids_crc32", "doc_tokens", "sequence_id", "offset"],
            )
            sequence += len(cuts) - 1

    kind = documents.schema[id_column].dataType.simpleString()
    return (
        documents.select(F.col(id_column), F.col(text_column))
        .mapInArrow(
            pack,
            f"id {kind}, start long, length long, ids array<int>, ids_crc32 long, "
            "doc_tokens long, sequence_id long, offset long",
        )
        .withColumnRenamed("id", id_column)
    )
