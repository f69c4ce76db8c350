"""Language-model and toxicity scores, source mixing and the pipeline."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from corpus import by_id, documents, odd_texts, varied_texts, words
from revtrail.llm import jobs
from revtrail.llm import language_model as lm
from revtrail.llm.language_model import language_model_scores
from revtrail.llm.source_mixing import mix_sources, repeat_texts, water_fill
from revtrail.llm.toxicity import toxicity_scores

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def tokens(text):
    return [w.lower() if w.isascii() else w for w in WORD.findall(text or "")] + ["\n"]


def test_base_scores_are_exact(spark):
    texts = varied_texts()
    counts = Counter(w for i, t in enumerate(texts) if i % 4 for w in tokens(t))
    total, distinct = sum(counts.values()), len(counts)
    found = by_id(
        language_model_scores(
            documents(spark, texts), F.col("doc_id") % 4 != 0, segment_megabytes=1,
            chunk_characters=50_000,
        )
    )
    for i, text in enumerate(texts):
        base = sum(
            math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in tokens(text)
        )
        row = found[i]
        assert row["base_score"] == pytest.approx(base)
        assert (row["n_tokens"], row["train_tokens"]) == (len(tokens(text)), total)
        assert row["n_known"] == sum(counts[w] > 0 for w in tokens(text))


def test_word_order_matters_to_the_model(spark):
    rng = random.Random(4)
    follows = {w: rng.choices(words(5, 60), k=3) for w in words(5, 60)}

    def text(length=80):
        out = [rng.choice(words(5, 60))]
        while len(out) < length:
            out.append(rng.choice(follows[out[-1]]))
        return " ".join(out)

    texts = [text() for _ in range(240)]
    scores = language_model_scores(
        documents(spark, texts), F.col("doc_id") % 6 != 0, segment_megabytes=1
    ).filter("not training")
    better = scores.select(F.avg((F.col("score") > F.col("base_score") + 5).cast("int"))).first()[0]
    assert better > 0.95


@pytest.mark.parametrize("size", [1_000, 300_000])
def test_unseen_pairs_weigh_as_little_in_any_vocabulary(size):
    pairs = np.unique(np.random.default_rng(size).integers(0, 2**64, 2 * size, dtype=np.uint64))
    np.random.default_rng(1).shuffle(pairs)
    counts = np.arange(size) % 50 + 1
    probes = lm.first_probes(size)
    built = lm.build_filter(pairs[:size], counts, probes)
    seen = lm.LEVEL_COUNTS[lm.pair_levels(pairs[:size], built, probes)]
    assert (seen >= counts * 0.75).all() and (seen[counts < 4] >= counts[counts < 4]).all()
    assert seen.sum() == pytest.approx(counts.sum(), rel=0.03)
    unseen = lm.LEVEL_COUNTS[lm.pair_levels(pairs[size:], built, probes)]
    assert unseen.sum() < 4 * lm.FALSE_SHARE * lm.PRIOR


def test_packed_hashes_come_back():
    hashes = np.sort(np.random.default_rng(2).integers(0, 2**64, 999, dtype=np.uint64))
    for part in (hashes, hashes[:1], hashes[:0]):
        assert (lm.unpack(lm.pack(part)) == part).all()


def test_scores_are_probabilities_that_sum_to_one(spark):
    # Texts of one word after "lead": their probabilities after it, with that of any unknown
    # word, are all there is.
    rng = random.Random(8)
    vocabulary = words(9, 300)
    texts = ["lead " + rng.choice(vocabulary[: 1 + k % 300]) for k in range(3000)]
    follows = Counter(t.split()[1] for t in texts)
    asked = [f"lead {w}" for w in [*follows, "lead", "unheardof"]] + ["lead"]
    found = by_id(
        language_model_scores(documents(spark, texts + asked), F.col("doc_id") < len(texts))
    )
    count = Counter(w for t in texts for w in tokens(t))
    total, distinct = sum(count.values()), len(count)

    def alone(word):
        return (count[word] + 0.5) / (total + 0.5 * (distinct + 1))

    def after(before, word, together):
        return (together + lm.PRIOR * alone(word)) / (count[before] + lm.PRIOR)

    first = after("\n", "lead", len(texts))
    ways = 0
    for k, text in enumerate(asked):
        score = found[len(texts) + k]["score"]
        last = text.split()[1] if " " in text else "\n"
        ended = 1 if last == "\n" else after(last, "\n", count[last] if last in follows else 0)
        exact = first * ended * after("lead", last, follows[last])
        # Counts keep three bits, so each of up to three factors may be a quarter off.
        assert abs(score - math.log10(exact)) < 3 * math.log10(1.34)
        ways += 10**score / (first * ended)
    assert ways == pytest.approx(1, abs=0.15)


def test_scores_without_rows_or_training_texts(spark):
    assert language_model_scores(documents(spark, []), F.lit(True), segment_megabytes=1).collect() == []
    rows = language_model_scores(
        documents(spark, ["a b", None], [None, None]), F.lit(None).cast("boolean"), segment_megabytes=1
    ).collect()
    assert sorted((r["n_tokens"], r["n_known"], r["train_tokens"]) for r in rows) == [
        (1, 0, 0), (3, 0, 0),
    ]


def test_toxicity_on_held_out_texts(spark):
    # The marker words stand for insults.
    rng = random.Random(6)
    markers = ["zorbish", "quaggy", "flembic"]
    texts, toxic = odd_texts(), [0] * len(odd_texts())
    for k in range(900):
        toxic.append(int(k % 5 == 0))
        text = rng.choices(words(7, 2000), k=rng.randint(30, 200))
        for at in range(0, len(text), 25) if toxic[-1] else []:
            text[at] = rng.choice(markers)
        texts.append(" ".join(text))
    docs = documents(spark, texts)
    labels = spark.createDataFrame(list(enumerate(toxic)), "doc_id long, toxic int")
    found = by_id(toxicity_scores(docs, labels, learn=jobs.fold() != 0))
    held_out = {r["doc_id"] for r in docs.filter(jobs.fold() == 0).select("doc_id").collect()}
    right = [found[i]["predicted"] == toxic[i] for i in held_out]
    assert sum(right) / len(right) > 0.97
    assert all(0 <= r["score"] <= 1 for r in found.values())
    assert not any(found[i]["predicted"] for i in range(3))
    unlabelled = toxicity_scores(docs, labels.limit(0)).agg(F.max("score")).first()[0]
    assert unlabelled <= 0.5
    assert toxicity_scores(docs.limit(0), labels).collect() == []


def test_water_filling(spark):
    sizes = {"a": 10, "b": 100, "c": 1000, "d": 0}
    frame = spark.createDataFrame(
        [(s, n, w) for (s, n), w in zip(sizes.items(), (5.0, 2.0, 1.0, 5.0))],
        "source string, source_size long, weight double",
    )
    found = {r["source"]: r["target"] for r in water_fill(frame, 0.5, 2.0).collect()}
    assert found == pytest.approx({"a": 20, "b": 200, "c": 335, "d": 0})
    full = water_fill(frame, 5.0, 2.0).agg(F.sum("target")).first()[0]
    assert full == pytest.approx(2220)


def test_mixing_reaches_its_targets(spark):
    docs = documents(spark, varied_texts())
    mix = mix_sources(docs, jobs.ranked_weights(docs), share=1.2, docs_per_slice=5).cache()
    assert mix.columns == [*docs.columns, "_mix"]
    plan = mix.select("doc_id", "source", "_mix.*")
    rows = plan.collect()
    assert all(0 <= r["taken"] <= 2 * r["size"] for r in rows)
    for source in {r["source"] for r in rows}:
        mine = [r for r in rows if r["source"] == source]
        assert abs(sum(r["taken"] for r in mine) - mine[0]["target"]) <= len(mine)
    again = mix_sources(docs.repartition(5), jobs.ranked_weights(docs), share=1.2, docs_per_slice=5)
    assert by_id(again.select("doc_id", "_mix.taken")) == by_id(plan.select("doc_id", "taken"))
    texts = repeat_texts(mix)
    taken = texts.groupBy("doc_id").agg(F.sum(F.regexp_count("text", F.lit(WORD.pattern))).alias("n"))
    assert {r["doc_id"]: r["n"] for r in taken.collect() if r["n"]} == {
        r["doc_id"]: r["taken"] for r in rows if r["taken"]
    }
    empty = documents(spark, [])
    assert mix_sources(empty, jobs.ranked_weights(empty), share=1.5).collect() == []


def test_pipeline_on_odd_rows(spark, tmp_path):
    texts = varied_texts()
    documents(spark, [*texts, texts[20]], [*range(len(texts)), None]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    spark.createDataFrame([(1, 0), (2, 1), (None, 1)], "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs = jobs.read(spark, str(tmp_path), "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, str(tmp_path))
        assert out.columns == docs.columns
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert packed.agg(F.max("length")).first()[0] <= 1024


def test_pipeline_keeps_clean_documents(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = jobs.read(spark, root, "documents")
    labels = jobs.read(spark, root, "labels")
    kept = corpus_pipeline.drop_toxic(spark, docs, root)
    clean = labels.filter("toxic = 0").join(docs, "doc_id")
    assert clean.join(kept, "doc_id", "left_anti").count() <= 0.02 * clean.count()
    once = corpus_pipeline.drop_exact_copies(spark, docs, root)
    bare = F.translate("text", " \t\n\x0b\x0c\r", "")
    assert once.count() == docs.select(bare).distinct().count()


def test_pipeline_judges_rows_not_ids(spark, tmp_path):
    """Made-up rows: copies under one id, under none, and different texts under one id."""
    copy, other, third = " ".join(words(1, 80)), " ".join(words(2, 80)), " ".join(words(3, 80))
    near = copy + " more"
    texts = [copy, copy, copy, near, other, third, third, None, ""]
    docs = documents(spark, texts, [7, 7, None, 8, 8, None, None, 3, 3])
    once = corpus_pipeline.drop_exact_copies(spark, docs, "")
    assert once.columns == docs.columns
    kept = sorted(r["text"] or "" for r in once.collect())
    assert kept == sorted(["", copy, near, other, third])
    apart = corpus_pipeline.drop_near_copies(spark, once, "")
    rows = [(r["doc_id"], r["text"]) for r in apart.collect() if r["text"]]
    assert len(rows) == 3 and (8, other) in rows and (None, third) in rows

    curse = " ".join(["vile"] * 30)
    labelled = [(k, curse if k % 2 else other, k % 2) for k in range(100, 140)]
    labels = spark.createDataFrame([(k, 1, t) for k, _, t in labelled], "doc_id long, quality int, toxic int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    docs = documents(
        spark, [t for _, t, _ in labelled] + [curse, third, curse],
        [k for k, _, _ in labelled] + [7, 7, None],
    )
    left = corpus_pipeline.drop_toxic(spark, docs, str(tmp_path)).collect()
    assert {r["text"] for r in left} == {other, third}
    assert [r["doc_id"] for r in left if r["text"] == third] == [7]
