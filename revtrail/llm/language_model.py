"""Scoring texts with a language model held in a Bloom filter.

The filter holds word pairs with their rounded count: a pair is entered at every level
up to the one that stands for its count, and looking it up probes level after level
until one is missing.  Counts keep three significant bits and are rounded up or down at
random, so that those of a word's followers still add up to the word's own.  A pair that
was never seen is taken for seen so rarely that all such errors over the vocabulary stay
a hundredth of the weight of single words: the model's probabilities sum to 1.

The model is a table of segments, cut by hash.  Each holds its words with exact counts
and its part of the filter, and is built by a task of its own.  No task needs the whole
model: documents are dealt to chunks, each chunk sends its distinct words and pairs to
their segments once, and the answers come back to its texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revtrail.llm.words import hashed_words, mix
from revtrail.sources.sinks import run_folder

#: Hash that stands for the end of a text.
END = np.uint64(0x5851F42D4C957F2D)
#: Count that each level stands for: three significant bits.
LEVEL_COUNTS = np.array([0, 1, 2, 3, *(m << e for e in range(30) for m in (4, 5, 6, 7))], float)
#: Probes for each level above the first: one pair in 150 passes for one level more.
STEP_PROBES = 2
#: A probe asks for four bits of one 64-bit word; each row here is a choice of four.
_CHOICES = np.argsort(np.random.default_rng(20260601).random((4096, 64)), axis=1)[:, :4]
_MASKS = np.bitwise_or.reduce(np.uint64(1) << _CHOICES.astype(np.uint64), axis=1)
#: Bits of information that a probe gives when half of the filter is set.
_PROBE_BITS = 3.5
#: Weight of the single-word model, in occurrences of the word before.
PRIOR = 200.0
#: Share of that weight that pairs taken for seen by mistake may add.
FALSE_SHARE = 0.01

_PAIR = np.uint64(0x9E3779B97F4A7C15)
_HALF = np.uint64(32)
_ANSWERS = pa.schema(
    {"chunk": pa.int64(), "segment": pa.int32(), "counts": pa.binary(), "levels": pa.binary()}
)


def with_ends(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Add the end token to each text."""
    tokens = np.insert(hashes, bounds[1:], END)
    return tokens, bounds + np.arange(len(bounds))


def word_pairs(tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Hash of each token with the one before it; a text begins after an end."""
    before = np.append(END, tokens[:-1])
    before[bounds[:-1]] = END
    return mix(before * _PAIR + tokens)


def _starts(pairs: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
    """First place of each pair at a level and the step to its next ones, as fractions."""
    first = mix(pairs + np.full(1, level + 1, np.uint64) * _PAIR)
    return first, mix(first ^ _PAIR) | np.uint64(1)


def _place(fraction: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Word of the filter that a probe reads, and its choice of bits there."""
    place = ((fraction >> _HALF) * np.uint64(words)) >> _HALF
    return place.view(np.int64), (fraction & np.uint64(4095)).view(np.int64)


def first_probes(vocabulary: int) -> int:
    """Probes that keep false pairs over a whole vocabulary below their share."""
    needed = math.log2(max(vocabulary, 1) / (FALSE_SHARE * PRIOR))
    return max(STEP_PROBES, math.ceil(needed / _PROBE_BITS))


def rounded_levels(pairs: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Level of each pair, whose count is on average that of the pair."""
    level = np.searchsorted(LEVEL_COUNTS, counts, side="right") - 1
    level = np.minimum(level, len(LEVEL_COUNTS) - 2)
    below, above = LEVEL_COUNTS[level], LEVEL_COUNTS[level + 1]
    chance = (mix(pairs ^ _PAIR) >> np.uint64(11)) * 2.0**-53
    return level + (chance < (counts - below) / (above - below))


def build_filter(pairs: np.ndarray, counts: np.ndarray, probes: int) -> np.ndarray:
    """The filter's 64-bit words for distinct pairs; half of their bits are set."""
    top = rounded_levels(pairs, counts)
    entered = 4 * (len(pairs) * probes + int((top - 1).sum()) * STEP_PROBES)
    size = math.ceil(entered / math.log(2) / 64) + 1
    filled = np.zeros(64 * size, dtype=bool)
    for level in range(int(top.max(initial=0))):
        at, step = _starts(pairs[top > level], level)
        for _ in range(STEP_PROBES if level else probes):
            place, choice = _place(at, size)
            for bit in _CHOICES.T:
                filled[place * 64 + bit[choice]] = True
            at += step
    return np.packbits(filled, bitorder="little").view(np.uint64)


def pair_levels(pairs: np.ndarray, built: np.ndarray, probes: int) -> np.ndarray:
    """Highest level up to which each pair is present: 0 for unseen."""
    levels = np.zeros(len(pairs), dtype=np.uint8)
    live = np.arange(len(pairs))
    for level in range(len(LEVEL_COUNTS) - 1):
        at, step = _starts(pairs[live], level)
        found = np.ones(len(live), dtype=bool)
        for _ in range(STEP_PROBES if level else probes):
            place, choice = _place(at, len(built))
            asked = _MASKS[choice]
            found &= built[place] & asked == asked
            at += step
        live = live[found]
        if not len(live):
            break
        levels[live] = level + 1
    return levels


def distinct(hashes: np.ndarray) -> np.ndarray:
    """Sorted distinct hashes; ``np.unique`` takes a slower way for integers."""
    hashes = np.sort(hashes)
    return hashes[np.append(True, hashes[1:] != hashes[:-1])[: len(hashes)]]


def pack(hashes: np.ndarray) -> bytes:
    """Sorted hashes as the bytes of their gaps, high bytes apart, so that they compress."""
    gaps = np.diff(hashes, prepend=np.uint64(0))
    return gaps.view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(data: bytes) -> np.ndarray:
    """The hashes that ``pack`` wrote."""
    planes = np.frombuffer(data, np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.uint64).ravel(), dtype=np.uint64)


def _cuts(hashes: np.ndarray, segments: int) -> np.ndarray:
    """Where each segment begins and ends in sorted hashes."""
    shift = np.uint64(64 - (segments.bit_length() - 1))
    return np.searchsorted(hashes >> shift, np.arange(segments + 1, dtype=np.uint64))


def _binary(parts: list[bytes]) -> pa.Array:
    return pa.array(parts, pa.binary())


def _tokens_and_pairs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Every token of the texts, and the pair it ends."""
    tokens, pairs = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
    for _, hashes, bounds in hashed_words(texts):
        ended, bounds = with_ends(hashes, bounds)
        tokens.append(ended)
        pairs.append(word_pairs(ended, bounds))
    return np.concatenate(tokens), np.concatenate(pairs)


def _counted(segments: int):
    """Distinct words and pairs of a batch with their counts, one row for each segment."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = {"segment": pa.array(range(segments), pa.int32())}
            for name, found in zip(("words", "pairs"), _tokens_and_pairs(batch.column(0))):
                hashes, counts = np.unique(found, return_counts=True)
                cuts = _cuts(hashes, segments)
                parts = [slice(*ends) for ends in zip(cuts[:-1], cuts[1:])]
                columns[name] = _binary([pack(hashes[part]) for part in parts])
                columns[f"{name}_n"] = _binary([counts[part].tobytes() for part in parts])
            yield pa.RecordBatch.from_pydict(columns)

    return run


def _summed(hashes: pa.ChunkedArray, counts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    distinct, each = np.unique(
        np.concatenate([unpack(part.as_py()) for part in hashes]), return_inverse=True
    )
    every = np.frombuffer(b"".join(counts.to_pylist()), np.int64)
    return distinct, np.bincount(each, every, len(distinct)).astype(np.int64)


def _build(segments: int):
    def run(rows: pa.Table) -> pa.Table:
        words, counts = _summed(rows["words"], rows["words_n"])
        # Hashes fall evenly, so a segment's words tell the size of the vocabulary.
        probes = first_probes(len(words) * segments)
        return pa.table(
            {
                "segment": rows["segment"][:1],
                "tokens": [int(counts.sum())],
                "vocabulary": [len(words)],
                "words": _binary([pack(words)]),
                "counts": _binary([counts.tobytes()]),
                "probes": pa.array([probes], pa.int32()),
                "filter": _binary(
                    [build_filter(*_summed(rows["pairs"], rows["pairs_n"]), probes).tobytes()]
                ),
            }
        )

    return run


def language_model(texts: DataFrame, segments: int) -> DataFrame:
    """The model of a one-column frame of texts, one row for each segment.

    ``segments`` is a power of two.  Without texts the model has no rows.
    """
    return (
        texts.mapInArrow(
            _counted(segments),
            "segment int, words binary, words_n binary, pairs binary, pairs_n binary",
        )
        .groupBy("segment")
        .applyInArrow(
            _build(segments),
            "segment int, tokens long, vocabulary long, words binary, counts binary, "
            "probes int, filter binary",
        )
    )


def _one_array(column: pa.ChunkedArray) -> pa.Array:
    return pa.concat_arrays(column.cast(pa.large_string()).chunks)


def _asked(segments: int):
    """Distinct words and pairs of a chunk, one row for each segment."""

    def run(rows: pa.Table) -> pa.Table:
        columns = {
            "chunk": pa.array([rows["chunk"][0].as_py()] * segments, pa.int64()),
            "segment": pa.array(range(segments), pa.int32()),
        }
        for name, found in zip(("words", "pairs"), _tokens_and_pairs(_one_array(rows["text"]))):
            hashes = distinct(found)
            cuts = _cuts(hashes, segments)
            columns[name] = _binary([pack(hashes[a:b]) for a, b in zip(cuts[:-1], cuts[1:])])
        return pa.table(columns)

    return run


def word_counts(asked: np.ndarray, words: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Exact counts of the asked words among sorted ones, 0 for others."""
    if not len(words):
        return np.zeros(len(asked), np.int64)
    at = np.minimum(np.searchsorted(words, asked), len(words) - 1)
    return np.where(words[at] == asked, counts[at], 0)


def _answered(asked: pa.ChunkedArray, answer) -> pa.Array:
    """Answers for the hashes of all rows at once, given back row by row."""
    hashes = [unpack(part.as_py()) for part in asked]
    answers = answer(np.concatenate(hashes))
    ends = np.cumsum([len(part) for part in hashes])
    return _binary([part.tobytes() for part in np.split(answers, ends[:-1])])


def _look_up(asked: pa.Table, model: pa.Table) -> pa.Table:
    """Counts of the words and levels of the pairs that chunks ask for, in their order."""
    if not asked.num_rows:
        return _ANSWERS.empty_table()
    words, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    built, probes = np.zeros(1, np.uint64), 1
    if model.num_rows:
        words = unpack(model["words"][0].as_py())
        counts = np.frombuffer(model["counts"][0].as_py(), np.int64)
        built = np.frombuffer(model["filter"][0].as_py(), np.uint64)
        probes = model["probes"][0].as_py()
    columns = [
        asked["chunk"],
        asked["segment"],
        _answered(asked["words"], lambda w: word_counts(w, words, counts)),
        _answered(asked["pairs"], lambda p: pair_levels(p, built, probes)),
    ]
    return pa.table(columns, schema=_ANSWERS)


def pair_probability(
    together: np.ndarray, before: np.ndarray, count: np.ndarray, alone: np.ndarray
) -> np.ndarray:
    """Probability of a word after another.

    ``together`` counts the pair, ``before`` and ``count`` its words; ``alone`` is the
    second word's probability by itself.  No pair is more frequent than its words.
    """
    together = np.minimum(together, np.minimum(before, count))
    return (together + PRIOR * alone) / (before + PRIOR)


def _score(total: int, distinct: int):
    scale = np.log10(total + 0.5 * (distinct + 1))

    def run(rows: pa.Table, answers: pa.Table) -> pa.Table:
        tokens, pairs = _tokens_and_pairs(_one_array(rows["text"]))
        # Segments are ranges of sorted hashes, so their answers follow in that order.
        answers = answers.sort_by("segment")
        counts = np.frombuffer(b"".join(answers["counts"].to_pylist()), np.int64)
        levels = np.frombuffer(b"".join(answers["levels"].to_pylist()), np.uint8)
        count = counts[np.unique(tokens, return_inverse=True)[1]]
        together = LEVEL_COUNTS[levels[np.unique(pairs, return_inverse=True)[1]]]
        # Every text closes with an end, and begins after one.
        ends = np.flatnonzero(tokens == END)
        firsts = np.append(0, ends[:-1] + 1)
        before = np.append(0, count[:-1])
        before[firsts] = count[ends]
        alone = np.log10(count + 0.5) - scale
        likely = np.log10(pair_probability(together, before, count, 10**alone))
        n_tokens = np.diff(ends, prepend=-1)
        n_known = np.add.reduceat(count > 0, firsts, dtype=np.int64)
        base_score, score = np.add.reduceat(alone, firsts), np.add.reduceat(likely, firsts)
        return pa.table(
            {
                "id": rows["id"],
                "training": rows["training"],
                "n_tokens": n_tokens,
                "n_known": n_known,
                "base_score": base_score,
                "score": score,
            }
        )

    return run


def language_model_scores(
    documents: DataFrame,
    training: Column,
    id_column: str = "doc_id",
    text_column: str = "text",
    segment_megabytes: int = 16,
    chunk_characters: int = 16_000_000,
) -> DataFrame:
    """Log10 probability of every whole text under a model of the training texts.

    ``training`` is a condition on a document's row; NULL counts as false.  A
    text's tokens are its lower-cased words and one end.  The model grows with the
    corpus; a task holds the part that ``segment_megabytes`` of text give, and the
    texts of one chunk, of about ``chunk_characters`` or one longer text.

    Returns one row per input row: the id column, ``training``, ``n_tokens``,
    ``n_known`` (tokens that the training texts use), ``train_tokens`` (their
    number in all training texts), ``base_score`` (single words only, half an
    occurrence added to each) and ``score`` (word pairs, falling back on single
    words).  NULL and empty texts are a lone end.  Ids may be NULL or repeat;
    other columns are ignored; without training texts every word is unknown, and an
    empty table gives no rows.
    """
    spark = documents.sparkSession
    texts = documents.select(
        F.col(id_column).alias("id"),
        F.coalesce(F.col(text_column), F.lit("")).alias("text"),
        F.coalesce(training, F.lit(False)).alias("training"),
    )
    size = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    chunks = size // chunk_characters + 1
    segments = max(16, 1 << (size // (segment_megabytes << 20)).bit_length())
    folder = run_folder(spark, "language-model")
    language_model(texts.filter("training").select("text"), segments).write.parquet(folder)
    model = spark.read.parquet(folder)
    total, distinct = model.agg(
        F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("vocabulary"), F.lit(0))
    ).first()
    # Both uses of the dealt texts read one shuffle.
    dealt = texts.withColumn("chunk", F.pmod(F.xxhash64("id", "text"), F.lit(chunks)))
    answers = (
        dealt.groupBy("chunk")
        .applyInArrow(_asked(segments), "chunk long, segment int, words binary, pairs binary")
        .groupBy("segment")
        .cogroup(model.select("segment", "words", "counts", "probes", "filter").groupBy("segment"))
        .applyInArrow(_look_up, "chunk long, segment int, counts binary, levels binary")
    )
    kind = documents.schema[id_column].dataType.simpleString()
    return (
        dealt.groupBy("chunk")
        .cogroup(answers.groupBy("chunk"))
        .applyInArrow(
            _score(total, distinct),
            f"id {kind}, training boolean, n_tokens long, n_known long, "
            "base_score double, score double",
        )
        .select(
            F.col("id").alias(id_column),
            "training",
            "n_tokens",
            "n_known",
            F.lit(total).cast("long").alias("train_tokens"),
            "base_score",
            "score",
        )
    )
