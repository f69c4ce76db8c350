"""Small corpora made up for the tests, odd rows included."""

from __future__ import annotations

import random

COLUMNS = "doc_id long, text string, lang string, source string, id string, size string, n int"


def words(seed: int, count: int) -> list[str]:
    """Invented words; the same for the same seed."""
    rng = random.Random(seed)
    return ["".join(rng.choices("aeioumnrst", k=rng.randint(2, 7))) for _ in range(count)]


def odd_texts() -> list[str | None]:
    """Texts that trip careless code."""
    return [
        None,
        "",
        "   \t\n ",
        "one",
        "Two words",
        "x" * 30_000,
        " ".join(words(99, 20_000)),
        "tab\tand\x0bother\x0cblanks\r\n",
        "nul \x00 byte",
        "naïve café 漢字 😀",
        "<|endoftext|> in a text <s>",
        "a   b    c   ",
    ]


def documents(spark, texts, ids=None):
    """A documents table whose extra columns have names that operators use too."""
    ids = range(len(texts)) if ids is None else ids
    rows = [
        (i, t, "en", f"src{k % 3}" if k % 7 else None, "clash", "clash", k)
        for k, (i, t) in enumerate(zip(ids, texts))
    ]
    return spark.createDataFrame(rows, COLUMNS)


def varied_texts(seed: int = 1) -> list[str | None]:
    """Odd texts, distinct ones, exact copies and copies with a few words changed."""
    rng = random.Random(seed)
    texts = odd_texts()
    for k in range(12):
        original = words(seed * 100 + k, rng.randint(20, 300))
        texts.append(" ".join(original))
        for _ in range(rng.randint(0, 4)):
            copy = list(original)
            for _ in range(rng.randint(0, 6)):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append((" " if rng.random() < 0.5 else "\n").join(copy))
    return texts + ["", "one", " ".join(words(99, 20_000))]


def by_id(frame) -> dict:
    """Rows by document id, which must be unique."""
    rows = frame.collect()
    found = {row["doc_id"]: row for row in rows}
    assert len(found) == len(rows)
    return found
