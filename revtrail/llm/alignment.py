"""Aligning the tokens of two tokenizers over the same texts.

Both tokenizers spell out the same bytes, so each gives a sparse matrix of tokens by
bytes.  The matrices are held as compressed sparse rows built by hand, and multiplied
row by row (Gustavson's algorithm): every entry of a row on the left calls up one row
on the right, and equal columns add up.

* Tokens by bytes times bytes by tokens links the tokens that overlap.
* Where the next link has a new token on both sides, both tokenizers end a token at
  the same byte.  Those places cut a text into groups, the smallest parts that both
  spell in whole tokens.
* Tokens by groups times groups by tokens links all tokens that share a group.

The links of a whole corpus then tell which token of one vocabulary mostly stands for
which of the other.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revtrail.llm.packing import byte_tokenizer
from revtrail.llm.words import SLICE_BYTES, ragged_positions
from revtrail.sources.sinks import run_folder

#: Units remembered by each worker process; beyond them it starts anew.
REMEMBERED = 100_000
#: Entries of a product made at once, unless one row alone has more.
PRODUCT_BLOCK = 1 << 21
#: Most id pairs broadcast.  Every other pair is in less than this part of all links.
COMMON_PAIRS = 1_000_000

_UNITS = re.compile(r"(?<=\S)(?= \s*\S)").split
#: Where splitting at every space would not do.
_SPACES = re.compile(r"\s |^ | \Z").search


class Rows(NamedTuple):
    """A sparse matrix: row ``i`` has ``columns`` and ``values`` from ``bounds[i]`` on."""

    bounds: np.ndarray
    columns: np.ndarray
    values: np.ndarray


def row_products(left: Rows, right: Rows) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Entries ``(row, column, value)`` of ``left`` times ``right``, rows ascending.

    Comes in blocks of whole rows.  Entries at the same place are not added up yet.
    """
    calls = np.diff(right.bounds)[left.columns]
    sizes = np.append(0, np.cumsum(calls))
    done = 0
    while done < len(left.bounds) - 1:
        a = left.bounds[done]
        last = np.searchsorted(sizes[left.bounds], sizes[a] + PRODUCT_BLOCK, side="right") - 1
        last = max(int(last), done + 1)
        b = left.bounds[last]
        at = ragged_positions(right.bounds[left.columns[a:b]], calls[a:b])
        row = np.repeat(np.arange(done, last), np.diff(left.bounds[done : last + 1]))
        yield (
            np.repeat(row, calls[a:b]),
            right.columns[at],
            np.repeat(left.values[a:b], calls[a:b]) * right.values[at],
        )
        done = last


def overlap_groups(left_bytes: np.ndarray, right_bytes: np.ndarray) -> tuple:
    """Group of every token on each side, from the tokens' numbers of bytes.

    Both sides must have the same number of bytes in all.
    """
    length = int(left_bytes.sum())
    ones = np.ones(length, dtype=np.int8)
    tokens = Rows(np.append(0, np.cumsum(left_bytes)), np.arange(length), ones)
    spelled = Rows(
        np.arange(length + 1), np.repeat(np.arange(len(right_bytes)), right_bytes), ones
    )
    rows, columns = [], []
    for row, column, _ in row_products(tokens, spelled):
        new = np.append(True, (row[1:] != row[:-1]) | (column[1:] != column[:-1]))
        rows.append(row[new])
        columns.append(column[new])
    row, column = np.concatenate(rows), np.concatenate(columns)
    fresh_row = np.append(True, row[1:] != row[:-1])
    fresh_column = np.append(True, column[1:] != column[:-1])
    group = np.cumsum(fresh_row & fresh_column) - 1
    return group[fresh_row], group[fresh_column]


def _added_up(keys: np.ndarray, values: np.ndarray | None = None) -> tuple:
    """Distinct keys, ascending, and the sum of each one's values (1 by default)."""
    if values is None:
        return np.unique(keys, return_counts=True)
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return keys[first], np.add.reduceat(values[order], first) if len(first) else values


def shared_group_links(
    left_ids: np.ndarray, left_groups: np.ndarray, right_ids: np.ndarray, right_groups: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Links between ids within groups: group, left id, right id, occurrences."""
    # Equal ids of a group are one row, so long runs of a token cost no more than one.
    left, many = _added_up(left_groups << 32 | left_ids)
    right, times = _added_up(right_groups << 32 | right_ids)
    groups = int(left_groups[-1]) + 1
    members = Rows(np.arange(len(left) + 1), left >> 32, many)
    spelled = Rows(
        np.searchsorted(right, np.arange(groups + 1) << 32), right & 0xFFFFFFFF, times
    )
    for row, column, value in row_products(members, spelled):
        yield left[row] >> 32, left[row] & 0xFFFFFFFF, column, value


class Spelling:
    """The bytes of every token of a vocabulary."""

    def __init__(self, tokens: list[bytes]):
        self.lengths = np.array([len(t) for t in tokens])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.data = np.frombuffer(b"".join(tokens), dtype=np.uint8)

    def spell(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of these tokens, end to end."""
        return self.data[ragged_positions(self.starts[ids], self.lengths[ids])]


def _last(owner: np.ndarray) -> np.ndarray:
    """Whether a place is the last of its owner, owners lying together."""
    return np.append(owner[1:] != owner[:-1], True)[: len(owner)]


def _flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all lists end to end, and how many each has."""
    sizes = np.array([len(x) for x in lists])
    return np.fromiter(chain.from_iterable(lists), np.int64, sizes.sum()), sizes


def cut_units(text: str | None) -> list[str]:
    """Words with the white space before each, but for one space.

    Joined by spaces they are the text again.
    """
    if not text:
        return []
    if not _SPACES(text):
        return text.split(" ")
    return [unit[1:] for unit in _UNITS(" " + text)]


class Aligner:
    """Aligns texts unit by unit, and remembers the units that it has met.

    A unit is a word with the white space before it, of which one space is left out.  Both tokenizers end a token before
    a space that follows a word, so units can be aligned on their own.
    """

    def __init__(self, ranks_file: str, model_file: str):
        self.encoding = byte_tokenizer(ranks_file).encoding
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        plain = self.encoding.n_vocab - len(self.encoding.special_tokens_set)
        self.left = Spelling([self.encoding.decode_single_token_bytes(i) for i in range(plain)])
        pieces = []
        for i in range(self.model.vocab_size()):
            piece = self.model.id_to_piece(i)
            whole = piece.replace("▁", " ").encode()
            pieces.append(bytes([int(piece[1:-1], 16)]) if self.model.is_byte(i) else whole)
        self.right = Spelling(pieces)
        numbers = [str(i) for i in range(max(plain, len(pieces)))]
        width = len(numbers[-1]) + 1
        self.digits = np.array([len(n) for n in numbers])
        self.decimal = np.array(numbers, dtype=f"S{width}").view(np.uint8).reshape(-1, width)
        self.forget()

    def forget(self) -> None:
        """Start anew without any unit."""
        self.known: dict[str, int] = {}
        self.groups: list[str] = []
        #: For each unit: tokens on both sides and groups; no tokens if misspelled.
        self.counts = np.zeros((0, 3), dtype=np.int64)
        #: For each unit, its pairs of ids as one number, and their occurrences.
        self.links = Rows(np.zeros(1, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64))

    def learn(self, units: list[str]) -> None:
        """Align units not met before."""
        none = np.zeros(0, dtype=np.int64)
        n = len(units)
        # The model adds the space itself.
        b, n_right = _flat(self.model.encode(units, num_threads=1))
        same = self.spelled_alike(units, b, n_right)
        b, n_right = b[np.repeat(same, n_right)], n_right * same
        # Bytes are the other side's alphabet, so it always spells the unit itself.
        encode = self.encoding.encode_ordinary
        a, n_left = _flat([encode(" " + u) if ok else [] for u, ok in zip(units, same.tolist())])
        written, links = [""] * n, Rows(np.zeros(n + 1, np.int64), none, none)
        n_groups = np.zeros(n, dtype=np.int64)
        if len(a):
            group_a, group_b = overlap_groups(self.left.lengths[a], self.right.lengths[b])
            owner = np.repeat(np.arange(n), n_left)[_last(group_a)]
            n_groups = np.bincount(owner, minlength=n)
            written = self.write(a, group_a, b, group_b, n_left + n_right)
            links = self.pair_ids(a, group_a, b, group_b, owner, n)
        self.known.update(zip(units, range(len(self.groups), len(self.groups) + n)))
        self.groups += written
        self.counts = np.concatenate([self.counts, np.stack([n_left, n_right, n_groups], axis=1)])
        self.links = Rows(
            np.append(self.links.bounds, self.links.bounds[-1] + links.bounds[1:]),
            np.append(self.links.columns, links.columns),
            np.append(self.links.values, links.values),
        )

    def spelled_alike(self, units: list[str], ids: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Whether the ids spell each unit's own bytes."""
        n = len(units)
        whole = [b" " + u.encode() for u in units]
        size = np.array([len(w) for w in whole])
        same = np.bincount(np.repeat(np.arange(n), tokens), self.right.lengths[ids], n) == size
        mine = self.right.spell(ids[np.repeat(same, tokens)])
        true = np.frombuffer(b"".join(w for w, ok in zip(whole, same) if ok), dtype=np.uint8)
        same[np.repeat(np.flatnonzero(same), size[same])[mine != true]] = False
        return same

    def write(self, a, group_a, b, group_b, tokens: np.ndarray) -> list[str]:
        """The groups of each unit, as in ``a1,a2|b1;a3|b2,b3``."""
        # Each group's ids of the first side, then those of the second.
        place_a = np.arange(len(a)) + np.searchsorted(group_b, group_a)
        place_b = np.arange(len(b)) + np.searchsorted(group_a, group_b, side="right")
        ids = np.empty(len(a) + len(b), dtype=np.int64)
        marks = np.empty(len(ids), dtype=np.uint8)
        ids[place_a], ids[place_b] = a, b
        marks[place_a] = np.where(_last(group_a), ord("|"), ord(","))
        marks[place_b] = np.where(_last(group_b), ord(";"), ord(","))
        digits = self.digits[ids]
        table = self.decimal[ids]
        table[np.arange(len(ids)), digits] = marks
        text = table[np.arange(table.shape[1]) <= digits[:, None]].tobytes().decode()
        stops = np.append(0, np.cumsum(digits + 1))[np.append(0, np.cumsum(tokens))].tolist()
        return [text[i : max(i, j - 1)] for i, j in pairwise(stops)]

    def pair_ids(self, a, group_a, b, group_b, owner: np.ndarray, n: int) -> Rows:
        """For each unit, its linked pairs of ids, ascending."""
        size = len(self.right.lengths)
        span = size * len(self.left.lengths)
        keys, times = [], []
        for group, one, other, count in shared_group_links(a, group_a, b, group_b):
            key, time = _added_up(owner[group] * span + one * size + other, count)
            keys.append(key)
            times.append(time)
        key, time = _added_up(np.concatenate(keys), np.concatenate(times))
        return Rows(np.searchsorted(key // span, np.arange(n + 1)), key % span, time)

    def align(self, texts: list[str]) -> list[pa.Array]:
        """Columns ``n_a, n_b, n_groups, n_links, groups, links`` of whole texts."""
        if len(self.known) > REMEMBERED:
            self.forget()
        cut = [cut_units(t) for t in texts]
        new = list({u for units in cut for u in units if u not in self.known})
        for k in range(0, len(new), 20_000):
            self.learn(new[k : k + 20_000])
        number = self.known.__getitem__
        numbers = [np.fromiter(map(number, units), np.int64, len(units)) for units in cut]
        for k, units in enumerate(numbers):
            if not self.counts[units, 0].all():
                numbers[k] = units[:0]
        n, known = len(texts), len(self.groups)
        texts_by_units = np.repeat(np.arange(n), [len(u) for u in numbers])
        key, times = _added_up(texts_by_units * known + np.concatenate(numbers))
        owner, unit = key // max(known, 1), key % max(known, 1)
        totals = [
            pa.array(np.bincount(owner, self.counts[unit, k] * times, n).astype(np.int64))
            for k in range(3)
        ]
        # Texts by units times units by pairs: the pairs of each text.
        size = len(self.right.lengths)
        span = size * len(self.left.lengths)
        used = Rows(np.searchsorted(owner, np.arange(n + 1)), unit, times)
        keys, times = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for row, pair, count in row_products(used, self.links):
            key, time = _added_up(row * span + pair, count)
            keys.append(key)
            times.append(time)
        # Blocks hold whole rows, so no text is in two of them.
        key, time = np.concatenate(keys), np.concatenate(times)
        owner, pair = key // span, key % span
        links = pa.StructArray.from_arrays(
            [pa.array(pair // size, pa.int32()), pa.array(pair % size, pa.int32()), pa.array(time)],
            ["a", "b", "times"],
        )
        bounds = np.searchsorted(owner, np.arange(n + 1)).astype(np.int32)
        return [
            *totals,
            pa.array(np.bincount(owner, time, n).astype(np.int64)),
            pa.array([";".join(map(self.groups.__getitem__, u.tolist())) for u in numbers]),
            pa.ListArray.from_arrays(pa.array(bounds), links),
        ]


@lru_cache(maxsize=1)
def aligner(ranks_file: str, model_file: str) -> Aligner:
    """The worker process's aligner for two vocabulary files."""
    return Aligner(ranks_file, model_file)


def align_tokens(
    documents: DataFrame,
    ranks_file: str | None = None,
    model_file: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Align the tokens of every whole text under two vocabularies.

    The first side (a) is the byte-level vocabulary ``ranks_file``, given each text with
    a space before it, as the second side (b), the piece model ``model_file``, adds one
    itself.  They default to ``byte_bpe_50k.tiktoken`` and ``piece_bpe_32k.model`` in the
    folder that ``TOKENIZER_DIR`` names, and must exist at the same path on every
    executor.  Strings of special tokens in a text are plain text.

    Returns one row per input row: the id column; ``n_a`` and ``n_b`` (tokens);
    ``n_groups``; ``n_links`` (pairs of tokens that share a group); ``groups``, the ids
    of each group, as in ``a1,a2|b1;a3|b2,b3``; and ``links``, the distinct pairs of ids
    linked in the text with the ``times`` that they are.

    NULL and empty texts, and those that the two sides spell differently (a piece model
    reads U+2581 as a space), have no tokens: zeros and an empty ``groups``.  Ids may be
    NULL or repeat; other columns are ignored; an empty table gives an empty result.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    ranks = ranks_file or os.path.join(folder, "byte_bpe_50k.tiktoken")
    model = model_file or os.path.join(folder, "piece_bpe_32k.model")
    names = ["id", "n_a", "n_b", "n_groups", "n_links", "groups", "links"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = aligner(ranks, model)
        for batch in batches:
            ends = np.cumsum(pc.binary_length(batch.column(1)).to_numpy())
            first = size = 0
            while first < batch.num_rows:
                stop = max(int(np.searchsorted(ends, size + SLICE_BYTES, side="right")), first + 1)
                ids, texts = (column.slice(first, stop - first) for column in batch.columns)
                yield pa.RecordBatch.from_arrays([ids, *both.align(texts.to_pylist())], names)
                first, size = stop, ends[stop - 1]

    kind = documents.schema[id_column].dataType.simpleString()
    return (
        documents.select(F.col(id_column), F.coalesce(F.col(text_column), F.lit("")))
        .mapInArrow(
            run,
            f"id {kind}, n_a long, n_b long, n_groups long, n_links long, groups string, "
            "links array<struct<a: int, b: int, times: long>>",
        )
        .withColumnRenamed("id", id_column)
    )


def score_links(aligned: DataFrame) -> DataFrame:
    """Weigh each text's links by how many texts have them.

    Takes rows with ``links`` as :func:`align_tokens` returns them, and any other
    columns.  Returns them with, instead of ``links``, ``n_best`` (links to the id that
    most texts link to the same first id, ties included) and ``count_sum`` (texts that
    have the link, over all links).  Rows without links get zeros.

    The rows are written to the shared scratch folder once, as they are read several
    times.  Pairs common enough to crowd a task are few, and broadcast; the others meet
    their counts in a shuffle.
    """
    spark = aligned.sparkSession
    folder = run_folder(spark, "token-alignment")
    aligned.withColumn("_row", F.monotonically_increasing_id()).write.parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")
    links = texts.select("_row", F.inline("links"))
    links.groupBy("a", "b").agg(F.count("*").alias("texts")).write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")
    highest = pairs.groupBy("a").agg(F.max("texts").alias("highest"))
    pairs = pairs.join(highest, "a").select(
        "a", "b", "texts", (F.col("texts") == F.col("highest")).alias("best")
    )
    total = spark.read.parquet(f"{folder}/pairs").agg(F.sum("texts")).first()[0] or 0
    common = F.col("texts") * COMMON_PAIRS >= total
    looked_up = links.join(F.broadcast(pairs.filter(common)), ["a", "b"], "left")
    rest = (
        looked_up.filter(F.col("texts").isNull())
        .drop("texts", "best")
        .join(pairs.filter(~common), ["a", "b"])
    )
    sums = (
        looked_up.filter(F.col("texts").isNotNull())
        .unionByName(rest)
        .groupBy("_row")
        .agg(
            F.sum(F.when(F.col("best"), F.col("times"))).alias("n_best"),
            F.sum(F.col("times") * F.col("texts")).alias("count_sum"),
        )
    )
    zero = F.lit(0).cast("long")
    return (
        texts.drop("links")
        .join(sums, "_row", "left")
        .drop("_row")
        .withColumns({name: F.coalesce(name, zero) for name in ("n_best", "count_sum")})
    )
