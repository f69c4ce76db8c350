"""Token counts and packing against the tokenizer libraries."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
import sentencepiece
from tokenizers import Tokenizer

from corpus import by_id, documents, odd_texts, varied_texts
from revtrail.llm.packing import choose_cuts, pack_documents, split_batch
from revtrail.llm.token_counts import token_counts


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_counts_equal_the_library(spark):
    texts = varied_texts() + ["   a", "▁▁a ▁", " " * 700 + "龘 b", "   龘   龘", "a" * 255 + " " * 300]
    model = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    found = by_id(token_counts(documents(spark, texts), limit=100))
    for i, text in enumerate(texts):
        tokens = len(model.encode(text or ""))
        assert (found[i]["n_tokens"], found[i]["over_limit"]) == (tokens, tokens > 100)
        assert found[i]["n_bytes"] == len((text or "").encode())
    assert token_counts(documents(spark, [])).collect() == []


def test_packing_loses_no_token(spark):
    texts = varied_texts()
    library = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    pieces = pack_documents(documents(spark, texts).repartition(3), length=256).collect()
    assert len({(p["doc_id"], p["start"]) for p in pieces}) == len(pieces)
    for i, text in enumerate(texts):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        mine = sorted((p for p in pieces if p["doc_id"] == i), key=lambda p: p["start"])
        assert [x for p in mine for x in p["ids"]] == ids
        for p in mine:
            part = ids[p["start"] : p["start"] + p["length"]]
            assert p["ids_crc32"] == zlib.crc32(np.array(part, "<u4").tobytes())
            assert p["doc_tokens"] == len(ids)
    sequences = {}
    for p in sorted(pieces, key=lambda p: p["offset"]):
        assert p["offset"] == sequences.get(p["sequence_id"], 0)
        sequences[p["sequence_id"]] = p["offset"] + p["length"]
    assert max(sequences.values()) <= 256
    assert pack_documents(documents(spark, [])).collect() == []


def test_large_batches_are_packed_in_parts():
    texts = ["ab", None, "c" * 9, "", "é" * 2, "d", "e"]
    batch = pa.RecordBatch.from_pydict({"id": range(7), "text": texts})
    parts = [part.column(1).to_pylist() for part in split_batch(batch, 5)]
    assert parts == [["ab", None], ["c" * 9], ["", "éé", "d"], ["e"]]
    assert list(split_batch(batch.slice(0, 0))) == []


def test_cuts_are_the_cheapest():
    random = np.random.default_rng(1)
    for _ in range(30):
        places = np.append(0, np.cumsum(random.integers(1, 9, 12)))
        costs = random.integers(0, 9, len(places)).astype(float)
        best = [0.0] + [np.inf] * 12
        for j in range(1, 13):
            for i in range(j):
                length = places[j] - places[i]
                if length <= 10:
                    best[j] = min(best[j], best[i] + costs[j] + 10 - length)
        cuts = choose_cuts(places, costs, 10)
        sizes = np.diff(cuts)
        paid = costs[np.searchsorted(places, cuts[1:])].sum() + (10 - sizes).sum()
        assert sizes.max() <= 10 and paid == best[-1]


def test_rows_without_ids_are_packed_too(spark):
    rows = pack_documents(documents(spark, ["a", None], [None, None])).collect()
    assert [(r["doc_id"], r["doc_tokens"]) for r in rows] == [(None, 2), (None, 1)]
    assert len(token_counts(documents(spark, odd_texts()[:3], [None, 1, 1])).collect()) == 3
