"""Hashing the words of whole texts, a megabyte at a time.

Words are maximal runs of bytes other than space, tab, line feed, vertical tab,
form feed and carriage return, with A-Z lower-cased.  Each becomes a 64-bit hash
that is the same in every process, so hashes can be joined, counted and compared
across the cluster.  Working on slices of a megabyte keeps memory bounded
whatever the length of an Arrow batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_random = np.random.default_rng(20260601)
_PERIOD = 4096
#: Weight of a byte by its place in the word.
_WEIGHTS = _random.integers(1, 2**63, _PERIOD, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: Weight of a word by its place in a sequence of words.
_PLACES = _random.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)

_BLANK = np.zeros(256, dtype=bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
#: Lower-cased byte plus one, so that a zero byte counts too; blanks are zero.
_VALUES = np.arange(1, 257, dtype=np.uint64)
_VALUES[ord("A") + 0 : ord("Z") + 1] += np.uint64(32)
_VALUES[_BLANK] = 0
#: The same for terms: runs of ASCII letters and digits and of all other characters.
ASCII_TERMS = _VALUES.copy()
ASCII_TERMS[[b for b in range(128) if not chr(b).isalnum()]] = 0


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits; a bijection."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def ragged_positions(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``starts[i], starts[i] + 1, ...`` for ``counts[i]`` places, end to end."""
    firsts = np.cumsum(counts) - counts
    return np.arange(counts.sum()) + np.repeat(starts - firsts, counts)


def _hash_slice(data: np.ndarray, rows: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    blank = (values == 0)[data]
    starts = ~blank
    fresh = np.zeros(len(data) + 1, dtype=bool)
    fresh[rows] = True  # a text's first byte never continues the text before
    starts[1:] &= blank[:-1] | fresh[1:-1]
    first = np.flatnonzero(starts)
    if not len(first):
        return np.zeros(0, dtype=np.uint64), np.zeros(len(rows), dtype=np.int64)
    lengths = np.diff(first, append=len(data))
    place = np.arange(first[0], len(data)) - np.repeat(first, lengths)
    weight = _WEIGHTS[place % _PERIOD]
    if lengths.max() > _PERIOD:
        weight = weight + (place // _PERIOD).astype(np.uint64) * _STEP * np.uint64(2)
    sums = np.add.reduceat(values[data[first[0] :]] * weight, first - first[0])
    return mix(sums), np.searchsorted(first, rows)


def hashed_words(
    texts: pa.Array, values: np.ndarray = _VALUES
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Word hashes of an Arrow string column; NULL counts as an empty text.

    ``values`` gives each byte its value, 0 for those between words.

    Yields ``(row, hashes, bounds)`` for consecutive slices of rows, the first
    of them ``row``: the words of the slice's text ``i`` are
    ``hashes[bounds[i]:bounds[i + 1]]``.
    """
    column = texts.fill_null("").cast(pa.large_binary())
    if not len(column):
        return
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    every = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        last = int(np.searchsorted(ends, ends[row] + SLICE_BYTES, side="right")) - 1
        last = min(max(last, row + 1), len(column))
        hashes, bounds = _hash_slice(
            every[ends[row] : ends[last]], ends[row : last + 1] - ends[row], values
        )
        yield row, hashes, bounds
        row = last


def word_sequences(
    hashes: np.ndarray, bounds: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` words of each text, and their bounds.

    A text of fewer words has its whole sequence as its only run; a text
    without words has none.
    """
    words = np.diff(bounds)
    counts = np.where(words >= width, words - width + 1, np.minimum(words, 1))
    at = ragged_positions(bounds[:-1], counts)
    end = np.repeat(bounds[1:], counts)
    total = np.zeros(len(at), dtype=np.uint64)
    padded = np.append(hashes, np.zeros(width, dtype=np.uint64))
    for k in range(width):
        total += np.where(at + k < end, padded[at + k] * _PLACES[k], np.uint64(0))
    return mix(total), np.append(0, np.cumsum(counts))
