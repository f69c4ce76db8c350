"""Exact and near duplicates, and near vectors, against brute force."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import combinations

import numpy as np
import pytest

from corpus import by_id, documents, varied_texts, words
from revtrail.llm.exact_duplicates import exact_duplicates
from revtrail.llm.near_duplicates import near_duplicates
from revtrail.llm.near_vectors import band_plan, near_vectors

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def components(nodes, links):
    """Smallest node reachable from each node."""
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= (root[a], root[b]) != (low, low)
            root[a] = root[b] = low
    return root


def shingles(text, width):
    found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return {tuple(found[k : k + width]) for k in range(max(len(found) - width + 1, min(len(found), 1)))}


@pytest.mark.parametrize("width, percent", [(3, 85), (5, 80)])
def test_near_duplicates_match_brute_force(spark, width, percent):
    texts = varied_texts()
    sets = [shingles(t, width) for t in texts]
    links = [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    expected = components(range(len(sets)), links)
    found = by_id(near_duplicates(documents(spark, texts), width=width, percent=percent))
    assert {i: r["component_id"] for i, r in found.items()} == expected
    assert {i: r["n_shingles"] for i, r in found.items()} == {i: len(s) for i, s in enumerate(sets)}
    assert all(r["kept"] == (i == expected[i]) for i, r in found.items())


def test_copies_that_are_near_to_their_original_alone_are_found(spark):
    original = words(5, 300)
    texts = []
    for k in range(60):
        copy = list(original)
        for place in random.Random(k).sample(range(10, 290, 10), 5):
            copy[place] = f"edit{k}"
        texts.append(" ".join(copy))
    sets = [shingles(t, 5) for t in texts]
    apart = [100 * len(a & b) < 80 * len(a | b) for a, b in combinations(sets, 2)]
    assert sum(apart) > 0.9 * len(apart)
    texts.insert(40, " ".join(original))
    found = by_id(near_duplicates(documents(spark, texts)))
    assert {r["component_id"] for r in found.values()} == {0}


@pytest.mark.parametrize("block", [1024, 64])
def test_near_copies_among_texts_of_one_template_are_found(spark, monkeypatch, block):
    import revtrail.llm.near_duplicates as module

    monkeypatch.setattr(module, "BLOCK", block, raising=False)
    phrases = [words(k, 10) for k in range(40)]
    texts = []
    for k in range(100):
        # Twenty phrases that all share, and ten chosen from two each.
        chosen = random.Random(k)
        filled = sum(phrases[:20], [])
        for slot in range(20, 40, 2):
            filled += phrases[slot + chosen.randrange(2)]
        copy = list(filled)
        for place in chosen.sample(range(5, 295, 10), 3):
            copy[place] = f"edit{k}"
        texts += [" ".join(filled), " ".join(copy)]
    sets = [shingles(t, 5) for t in texts]
    links = [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    ]
    expected = components(range(len(sets)), links)
    found = by_id(near_duplicates(documents(spark, texts)))
    assert {i: r["component_id"] for i, r in found.items()} == expected


def test_near_duplicates_without_ids_or_rows(spark):
    text = "the same few words in a row"
    rows = near_duplicates(documents(spark, [text] * 4, [None, 7, 5, 5])).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"], r["kept"]) for r in rows) == [
        (0, None, True), (5, 5, True), (5, 5, True), (7, 5, False),
    ]
    assert near_duplicates(documents(spark, [])).collect() == []


def test_exact_duplicates_match_brute_force(spark):
    texts = varied_texts(2) + ["one ", "o n e"]
    groups = {}
    for i, text in enumerate(texts):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append(i)
    found = by_id(exact_duplicates(documents(spark, texts)))
    assert len(found) == len(texts)
    for text, members in groups.items():
        keep = min(members, key=lambda i: (-len(texts[i] or ""), i))
        for i in members:
            row = found[i]
            assert (row["keep_id"], row["group_size"], row["kept"]) == (keep, len(members), i == keep)
            assert row["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_one_text_that_fills_many_tasks(spark):
    texts = [f"{'same text ' * 3}{' ' * (k == 411)}" for k in range(900)] + ["other"] * 3
    docs = documents(spark, texts).repartition(7)
    rows = exact_duplicates(docs).groupBy("keep_id", "group_size").count().collect()
    assert sorted(map(tuple, rows)) == [(411, 900, 900), (900, 3, 3)]


def test_exact_duplicates_without_ids_or_rows(spark):
    rows = exact_duplicates(documents(spark, ["a", "a", "b"], [None, 3, None])).collect()
    assert sorted((r["doc_id"] or 0, r["keep_id"] or 0, r["kept"]) for r in rows) == [
        (0, 0, True), (0, 3, False), (3, 3, True),
    ]
    assert exact_duplicates(documents(spark, [])).collect() == []


def odd_vectors():
    nan, inf = float("nan"), float("inf")
    return [None, [], [0.0] * 16, [nan] + [1.0] * 15, [inf] + [1.0] * 15, [None] + [1.0] * 15, [1.0]]


def test_near_vectors_match_brute_force(spark):
    random = np.random.default_rng(3)
    base = random.standard_normal((60, 16))
    near = np.repeat(base[:6], 8, axis=0) + 0.09 * random.standard_normal((48, 16))
    # A copy, a longer vector of the same direction, and a chain around a centre.
    sound = np.vstack([base, near, base[:2], base[2:3] * 3]).astype(np.float32)
    unit = sound.astype(float) / np.linalg.norm(sound.astype(float), axis=1, keepdims=True)
    u, v = np.nonzero(unit @ unit.T >= 0.9)
    links = [(a, b) for a, b in zip(u.tolist(), v.tolist()) if a != b]
    every = sound.tolist() + odd_vectors()
    rows = [(i, x, "clash") for i, x in enumerate(every)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, id string")
    expected = components(range(len(every)), links)
    found = {r["vec_id"]: r for r in near_vectors(frame).collect()}
    assert {i: r["component_id"] for i, r in found.items()} == expected
    counts = {i: sum(a == i for a, _ in links) for i in range(len(every))}
    assert {i: r["n_links"] for i, r in found.items()} == counts
    assert near_vectors(frame.limit(0)).collect() == []


def test_crowded_buckets_are_compared_in_blocks(spark, monkeypatch):
    import revtrail.llm.near_vectors as module

    monkeypatch.setattr(module, "BLOCK", 16)
    random = np.random.default_rng(5)
    vectors = random.standard_normal(16) + 0.01 * random.standard_normal((90, 16))
    frame = spark.createDataFrame(
        [(i, x) for i, x in enumerate(vectors.tolist())], "vec_id long, embedding array<double>"
    )
    found = near_vectors(frame).collect()
    assert {(r["n_links"], r["component_id"]) for r in found} == {(89, 0)}


def test_more_vectors_get_longer_bands():
    (few_bits, few), (many_bits, many) = band_plan(1_000, 0.9), band_plan(1_000_000, 0.9)
    assert few_bits < many_bits and few < many
