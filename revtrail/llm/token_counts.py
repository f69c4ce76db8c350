"""Counting tokens without producing them.

A text falls into pre-tokens - a word with the spaces before it - which no
vocabulary piece crosses, so each can be counted on its own.  Pre-tokens not met
before are merged together: their symbols lie end to end in one ragged array,
and every round joins the best-ranked pair of each pre-token at once, until no
pair is left anywhere.  What remains are the tokens.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PRE_TOKENS = re.compile(r" *[^ ]+| +$").findall
#: Longer pre-tokens go to the tokenizer's own queue: a round for each of their
#: merges would cost time by the square of the length.
LONGEST = 256
#: Counts remembered by each worker process; beyond them it starts anew.
REMEMBERED = 1_000_000


class PieceCounter:
    """Token counts of pre-tokens for a BPE model with byte fallback."""

    def __init__(self, model_file: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        pieces = {
            self.model.id_to_piece(i): i
            for i in range(self.model.vocab_size())
            if not (self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_byte(i))
        }
        self.symbols = np.full(0x110000, -1)
        for p, i in pieces.items():
            if len(p) == 1:
                self.symbols[ord(p)] = i
        scores = np.array([self.model.get_score(i) for i in range(self.model.vocab_size())])
        rank = np.unique(-scores, return_inverse=True)[1]
        joins = sorted(
            (pieces[p[:k]] << 32 | pieces[p[k:]], rank[i], i)
            for p, i in pieces.items()
            for k in range(1, len(p))
            if p[:k] in pieces and p[k:] in pieces
        )
        # A pair of no piece finds the last entry, which never wins.
        self.pairs = np.array([j[0] for j in joins] + [np.iinfo(np.int64).max])
        self.ranks = np.array([j[1] for j in joins] + [len(rank)])
        self.joined = np.array([j[2] for j in joins] + [-1])
        self.never = len(rank)
        self.known: dict[str, int] = {}

    def _look_up(self, symbols: np.ndarray, owner: np.ndarray, at: np.ndarray):
        """Rank and joined symbol of the pairs that begin ``at`` these places."""
        left, right = symbols[at], symbols[at + 1]
        pair = np.where((owner[at] == owner[at + 1]) & (left >= 0), left << 32 | right, -1)
        found = np.searchsorted(self.pairs, pair)
        real = self.pairs[found] == pair
        return np.where(real, self.ranks[found], self.never), self.joined[found]

    def merge(self, words: list[str]) -> np.ndarray:
        """Tokens of each word, all words at once."""
        characters = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32)
        owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
        symbols = self.symbols[characters]
        # A character outside the vocabulary is spelled in bytes and joins nothing.
        width = 1 + (characters > 0x7F) + (characters > 0x7FF) + (characters > 0xFFFF)
        spelled = np.where(symbols < 0, width, 1)
        tokens = np.bincount(owner, spelled, len(words)).astype(np.int64)
        # One place more, so that the last symbol has a neighbour, of no word.
        symbols, owner = np.append(symbols, -1), np.append(owner, -1)
        rank = np.full(len(symbols), self.never)
        joined = np.full(len(symbols), -1)
        rank[:-1], joined[:-1] = self._look_up(symbols, owner, np.arange(len(symbols) - 1))
        while len(symbols) > 1:
            # The best pair of each word, the leftmost of equals.
            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            order = rank * len(symbols) + np.arange(len(symbols))
            best = np.minimum.reduceat(order, starts)
            live = best < self.never * len(symbols)
            if not live.any():
                break
            place = best[live] % len(symbols)
            tokens[owner[place]] -= 1
            symbols[place] = joined[place]
            # Words without a pair to join are finished and leave the arrays.
            live[-1] = True
            keep = np.repeat(live, np.diff(starts, append=len(symbols)))
            keep[place + 1] = False
            place = (np.cumsum(keep) - 1)[place]
            symbols, owner, rank, joined = (x[keep] for x in (symbols, owner, rank, joined))
            for at in (place, place[place > 0] - 1):
                rank[at], joined[at] = self._look_up(symbols, owner, at)
        return tokens

    def count(self, texts: list[str | None]) -> list[int]:
        """Tokens of whole texts."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        # The model sees a space before the text, and a space as U+2581.
        cut = [_PRE_TOKENS(" " + t.replace("▁", " ")) if t else [] for t in texts]
        new = list({w for words in cut for w in words if w not in self.known})
        short = [w for w in new if len(w) <= LONGEST]
        for a in range(0, len(short), 20_000):
            part = short[a : a + 20_000]
            merged = self.merge([w.replace(" ", "▁") for w in part])
            self.known.update(zip(part, merged.tolist()))
        for w in new:
            if len(w) > LONGEST:
                # The model adds a space of its own, which the word has already.
                self.known[w] = len(self.model.encode(w[1:] if w[0] == " " else w))
        tokens = self.known.__getitem__
        return [sum(map(tokens, words)) for words in cut]


@lru_cache(maxsize=1)
def piece_counter(model_file: str) -> PieceCounter:
    """The worker process's counter for a model file."""
    return PieceCounter(model_file)


def token_counts(
    documents: DataFrame,
    model_file: str | None = None,
    limit: int = 4096,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokens of every whole text under a piece model.

    ``model_file`` must exist at the same path on every executor; it defaults to
    ``piece_bpe_32k.model`` in the folder that ``TOKENIZER_DIR`` names.  Returns
    one row per input row: the id column, ``n_bytes`` (in UTF-8), ``n_tokens``
    (without markers for begin and end) and ``over_limit`` (more than ``limit``
    tokens).  NULL and empty texts have no bytes and no tokens.  Ids may be NULL
    or repeat; other columns are ignored.
    """
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = piece_counter(path)
        for batch in batches:
            tokens: list[int] = []
            for a in range(0, batch.num_rows, 500):
                tokens += counter.count(batch.column(2).slice(a, 500).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(tokens, pa.int64())],
                ["id", "n_bytes", "n_tokens"],
            )

    text = F.coalesce(F.col(text_column), F.lit(""))
    kind = documents.schema[id_column].dataType.simpleString()
    counted = documents.select(
        F.col(id_column), F.octet_length(text).cast("long"), text
    ).mapInArrow(count, f"id {kind}, n_bytes long, n_tokens long")
    return counted.select(
        F.col("id").alias(id_column),
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )
