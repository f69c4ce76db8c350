"""Ranked search, token alignment and whole-document packing against brute force."""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from corpus import by_id, documents, varied_texts, words
from revtrail.llm import ranked_search as search
from revtrail.llm.alignment import Rows, align_tokens, row_products, score_links
from revtrail.llm.best_fit import OpenSequences, best_fit_packing

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def terms(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return Counter(TERM.findall(lower))


def ranked(texts, queries, limit):
    """Every document scored for every query."""
    found = {i: terms(t) for i, t in texts if terms(t)}
    count, total = len(found), sum(sum(f.values()) for f in found.values())
    frequency = Counter(t for f in found.values() for t in f)
    rows = []
    for key, query in queries:
        scores = []
        for i, f in found.items():
            m = 25 + 75 * sum(f.values()) * count // total
            score = 0
            for term, times in terms(query).items():
                if f[term]:
                    ratio = (2 * count + 2) / (2 * frequency[term] + 1)
                    impact = 10**9 * f[term] // (1000 * f[term] + 8 * m)
                    score += times * math.floor(1000 * math.log(ratio)) * impact
            if score:
                scores.append((-score, i))
        rows += [(key, r, i, -s) for r, (s, i) in enumerate(sorted(scores)[:limit], 1)]
    return sorted(rows)


@pytest.mark.parametrize("visit", [1, search.VISIT])
def test_search_ranks_like_brute_force(spark, monkeypatch, visit):
    monkeypatch.setattr(search, "VISIT", visit)
    monkeypatch.setattr(search, "PASS_TERMS", 500)
    rng = random.Random(5)
    vocabulary = words(1, 60) + ["Été", "é", "漢字", "x1"]
    texts = varied_texts() + [
        " ".join(rng.choices(vocabulary, k=rng.choice([1, 3, 3, 40, 200]))) for _ in range(300)
    ]
    queries = [(k, " ".join(rng.choices(vocabulary, k=k))) for k in range(1, 40)]
    queries += [(50, None), (51, ""), (52, "never-met"), (53, "CHANGED changed, one!"), (54, texts[5])]
    table = spark.createDataFrame(queries, "item_id long, text string")
    found = search.ranked_search(documents(spark, texts).repartition(3), table, limit=7)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == ranked(list(enumerate(texts)), queries, 7)


def test_search_with_empty_tables_and_without_ids(spark):
    some = spark.createDataFrame([(1, "a b"), (None, "a")], "item_id long, text string")
    assert search.ranked_search(documents(spark, []), some).collect() == []
    assert search.ranked_search(documents(spark, ["a"]), some.limit(0)).collect() == []
    texts = ["a", "a", "b", "a", "c", "c", "c", "c"]
    found = search.ranked_search(documents(spark, texts, [None, 4, 5, 4, 6, 7, 8, 9]), some)
    rows = sorted((r["item_id"] or 0, r["rank"], r["doc_id"]) for r in found.collect() if r["rank"] > 1)
    assert rows == [(0, 2, 4), (0, 3, None), (1, 2, 4), (1, 3, 4), (1, 4, None)]


def byte_alphabet():
    """The character that a byte-level vocabulary writes for each byte, reversed."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


def aligned(text, left, right, alphabet):
    """Tokens of both sides, groups and links of one text, byte by byte."""
    if not text:
        return 0, 0, 0, "", Counter()
    a = left.encode(" " + text, add_special_tokens=False).ids
    b = right.encode(text)
    pieces = [right.id_to_piece(i) for i in b]
    spelled = (
        [bytes(alphabet[c] for c in left.id_to_token(i)) for i in a],
        [
            bytes([int(p[3:5], 16)]) if right.is_byte(i) else p.replace("▁", " ").encode()
            for i, p in zip(b, pieces)
        ],
    )
    if {b"".join(s) for s in spelled} != {(" " + text).encode()}:
        return 0, 0, 0, "", Counter()
    ends = [np.cumsum([len(t) for t in s]) for s in spelled]
    shared = np.intersect1d(*ends)
    groups = [([], []) for _ in shared]
    for side, (ids, end) in enumerate(zip((a, b), ends)):
        for i, e in zip(ids, end):
            groups[np.searchsorted(shared, e)][side].append(i)
    written = ";".join("|".join(",".join(map(str, ids)) for ids in g) for g in groups)
    links = Counter((x, y) for one, other in groups for x in one for y in other)
    return len(a), len(b), len(groups), written, links


def test_alignment_equals_brute_force(spark):
    rng = random.Random(3)
    # Made up to mix white space, scripts and characters outside both vocabularies.
    alphabet = " \n\taBé漢😀.'s1▁\x85,"
    texts = varied_texts() + ["".join(rng.choices(alphabet, k=rng.randint(1, 25))) for _ in range(400)]
    texts += ["▁a", "a ", " ", "\n \n x", "<s> </s><|endoftext|>"]
    left = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    left.encode_special_tokens = True
    right = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    true = [aligned(t, left, right, byte_alphabet()) for t in texts]
    counts = Counter(pair for t in true for pair in t[4])
    highest = Counter()
    for (a, _), n in counts.items():
        highest[a] = max(highest[a], n)
    found = by_id(score_links(align_tokens(documents(spark, texts).repartition(3))))
    for i, (n_a, n_b, n_groups, written, links) in enumerate(true):
        row = found[i]
        assert (row["n_a"], row["n_b"], row["n_groups"], row["groups"]) == (n_a, n_b, n_groups, written)
        assert row["n_links"] == sum(links.values())
        assert row["n_best"] == sum(n for p, n in links.items() if counts[p] == highest[p[0]])
        assert row["count_sum"] == sum(n * counts[p] for p, n in links.items())


def test_rare_links_find_their_counts(spark, monkeypatch):
    aligned_texts = align_tokens(documents(spark, varied_texts())).drop("groups").collect()
    frame = spark.createDataFrame(aligned_texts, align_tokens(documents(spark, [])).drop("groups").schema)
    everything = sorted(map(tuple, score_links(frame).collect()))
    monkeypatch.setattr("revtrail.llm.alignment.COMMON_PAIRS", 100)
    assert sorted(map(tuple, score_links(frame).collect())) == everything
    assert score_links(frame.limit(0)).collect() == []


def test_row_products_multiply_matrices(monkeypatch):
    monkeypatch.setattr("revtrail.llm.alignment.PRODUCT_BLOCK", 5)
    rng = np.random.default_rng(2)
    for _ in range(20):
        one, other = (rng.integers(0, 4, s) * (rng.random(s) < 0.4) for s in ((9, 7), (7, 11)))
        sparse = [
            Rows(np.append(0, np.cumsum((m > 0).sum(axis=1))), np.nonzero(m)[1], m[m > 0])
            for m in (one, other)
        ]
        product = np.zeros((9, 11), dtype=np.int64)
        for row, column, value in row_products(*sparse):
            np.add.at(product, (row, column), value)
        assert (product == one @ other).all()


def test_each_piece_goes_where_it_fits_best():
    rng = random.Random(4)
    sequences, rooms = OpenSequences(20), []
    for _ in range(2000):
        size = rng.randint(1, 20)
        sequence, offset = sequences.place(size)
        enough = [r for r in rooms if r >= size]
        if sequence == len(rooms):
            assert not enough and offset == 0
            rooms.append(20)
        else:
            assert rooms[sequence] == min(enough) and offset == 20 - rooms[sequence]
        rooms[sequence] -= size


def test_whole_documents_are_packed_tightly(spark):
    texts = varied_texts()
    library = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    pieces = best_fit_packing(documents(spark, texts).coalesce(1), length=256).collect()
    sizes = []
    for i, text in enumerate(texts):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        mine = sorted((p for p in pieces if p["doc_id"] == i), key=lambda p: p["piece"])
        assert [p["piece"] for p in mine] == list(range(-(-len(ids) // 256)))
        assert [x for p in mine for x in p["ids"]] == ids
        assert all(p["length"] == 256 for p in mine[1:])
        for p in mine:
            part = ids[p["start"] : p["start"] + p["length"]]
            assert part == p["ids"] and p["ids_crc32"] == zlib.crc32(np.array(part, "<u4").tobytes())
            sizes.append(len(part))
    sequences = {}
    for p in sorted(pieces, key=lambda p: p["offset"]):
        assert p["offset"] == sequences.get(p["sequence_id"], 0)
        sequences[p["sequence_id"]] = p["offset"] + p["length"]
    assert max(sequences.values()) <= 256
    # Best fit decreasing never needs more than this.
    assert len(sequences) <= 11 / 9 * math.ceil(sum(sizes) / 256) + 1
    assert best_fit_packing(documents(spark, [])).collect() == []
    odd = best_fit_packing(documents(spark, ["a", None, ""], [None, None, 1])).collect()
    assert sorted(p["length"] for p in odd) == [1, 1, 2]
