"""Ranked lexical search over an index stratified by document length.

A document's score for a query sums, over the query's terms, the term's weight times
an impact that depends on how often the document has the term (tf) and on the
document's normaliser m, which comes from its length alone.  So each shard of the
index groups its documents into strata of equal m, and orders a term's postings by
stratum and tf: every impact is computed once for a whole run of documents.

The highest impact of each term in a stratum bounds what any of its documents can
score.  A query visits the strata from the highest bound down, and stops where no
document can enter the best ones any more.

All arithmetic after the terms' weights is in integers, so results do not depend on
how the documents are dealt out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revtrail.llm.words import ASCII_TERMS, hashed_words, ragged_positions
from revtrail.sources.sinks import run_folder

#: Postings that a shard holds at least, unless the task has no more.
SHARD_POSTINGS = 1 << 21
#: Documents scored at once when a query visits strata.
VISIT = 4096
#: Most terms of queries, repeats included, that one pass over the index answers.
PASS_TERMS = 1_000_000
_NO_ID = np.iinfo(np.int64).max


def index_terms(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The terms of every whole text, counted.

    Returns one row per input row: the id column, ``n_terms`` (with repeats), ``terms``
    (a 64-bit hash of each distinct term) and ``tfs`` (how often it occurs).  Terms are
    maximal runs of letters and digits, with A-Z lower-cased; every character outside
    ASCII counts as a letter.  NULL and empty texts have none.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, hashes, bounds in hashed_words(batch.column(1), ASCII_TERMS):
                sizes = np.diff(bounds)
                terms, tfs = [], []
                for a, b in zip(bounds[:-1], bounds[1:]):
                    term, tf = np.unique(hashes[a:b].view(np.int64), return_counts=True)
                    terms.append(term)
                    tfs.append(tf)
                ends = pa.array(np.append(0, np.cumsum([len(t) for t in terms])), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(row, len(sizes)),
                        pa.array(sizes, pa.int64()),
                        pa.ListArray.from_arrays(ends, pa.array(np.concatenate(terms))),
                        pa.ListArray.from_arrays(ends, pa.array(np.concatenate(tfs), pa.int32())),
                    ],
                    ["id", "n_terms", "terms", "tfs"],
                )

    return (
        documents.select(F.col(id_column).cast("long"), F.col(text_column))
        .mapInArrow(run, "id long, n_terms long, terms array<long>, tfs array<int>")
        .withColumnRenamed("id", id_column)
    )


class Queries:
    """Queries as runs of term numbers, and the terms' weights."""

    def __init__(self, rows: list, texts: int, frequency: dict[int, int]):
        #: The terms that any document has; the others score nothing.
        self.terms = np.array(sorted(frequency), dtype=np.int64)
        ratio = [(2 * texts + 2) / (2 * frequency[t] + 1) for t in self.terms.tolist()]
        self.weights = np.array([math.floor(1000 * math.log(r)) for r in ratio], dtype=np.int64)
        self.keys = [row["query"] for row in rows]
        self.wanted = []
        for row in rows:
            terms = np.array(row["terms"], dtype=np.int64)
            at = np.searchsorted(self.terms, terms)
            known = np.append(self.terms, 0)[at] == terms
            known &= at < len(self.terms)
            self.wanted.append((at[known], np.array(row["tfs"], dtype=np.int64)[known]))


def normaliser(lengths: np.ndarray, texts: int, total: int) -> np.ndarray:
    """``m`` of documents with so many terms: 100 at the mean length, 25 at least."""
    distinct, which = np.unique(lengths, return_inverse=True)
    values = [25 + 75 * n * texts // total for n in distinct.tolist()]
    return np.array(values, dtype=np.int64)[which]


class Shard:
    """Postings of some documents by term, stratum and tf."""

    def __init__(self, ids, m, owner, term, tf, weights: np.ndarray):
        order = np.lexsort((ids, m))
        self.ids, m = ids[order], m[order]
        first = np.flatnonzero(np.append(True, m[1:] != m[:-1]))
        self.bounds = np.append(first, len(m))
        place = np.empty(len(ids), dtype=np.int64)
        place[order] = np.arange(len(ids))
        document = place[owner]
        stratum = np.searchsorted(first, document, side="right") - 1
        order = np.lexsort((document, tf, stratum, term))
        self.document, term, stratum, tf = (x[order] for x in (document, term, stratum, tf))
        change = (term[1:] != term[:-1]) | (stratum[1:] != stratum[:-1])
        run = np.flatnonzero(np.append(True, change | (tf[1:] != tf[:-1])))
        impact = weights[term[run]] * (
            1_000_000_000 * tf[run] // (1000 * tf[run] + 8 * m[first[stratum[run]]])
        )
        self.impact = np.repeat(impact, np.diff(run, append=len(term)))
        # A term's cell in a stratum ends with its highest tf, so with its highest impact.
        self.cells = np.append(np.flatnonzero(np.append(True, change)), len(term))
        self.cell_stratum = stratum[self.cells[:-1]]
        self.highest = self.impact[self.cells[1:] - 1]
        self.term_cells = np.searchsorted(term[self.cells[:-1]], np.arange(len(weights) + 1))

    def search(self, terms: np.ndarray, times: np.ndarray, best: "Best") -> None:
        """Offer the documents that may be among the best for a query."""
        counts = self.term_cells[terms + 1] - self.term_cells[terms]
        cells = ragged_positions(self.term_cells[terms], counts)
        times = np.repeat(times, counts)
        strata = self.cell_stratum[cells]
        n = len(self.bounds) - 1
        bound = np.zeros(n, dtype=np.int64)
        np.add.at(bound, strata, self.highest[cells] * times)
        visits = np.argsort(-bound, kind="stable")
        # Strata are visited several at a time; each visit begins with the highest bound.
        size = np.cumsum((self.bounds[1:] - self.bounds[:-1])[visits])
        turn = np.empty(n, dtype=np.int64)
        turn[visits] = (size - 1) // VISIT
        for k in np.unique(turn[visits]).tolist():
            here = turn == k
            if bound[here].max() < max(best.least, 1):
                break
            mine = here[strata]
            cell = cells[mine]
            length = self.cells[cell + 1] - self.cells[cell]
            at = ragged_positions(self.cells[cell], length)
            score = np.zeros(len(self.ids), dtype=np.int64)
            np.add.at(score, self.document[at], self.impact[at] * np.repeat(times[mine], length))
            found = np.flatnonzero(score >= max(best.least, 1))
            best.offer(score[found], self.ids[found])


class Best:
    """The ``limit`` highest scores of a query; of equal ones, the smallest ids."""

    def __init__(self, limit: int):
        self.limit = limit
        self.scores = np.zeros(0, dtype=np.int64)
        self.ids = np.zeros(0, dtype=np.int64)
        #: No lower score can enter.
        self.least = 0

    def offer(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.append(self.scores, scores), np.append(self.ids, ids)
        order = np.lexsort((ids, -scores))[: self.limit]
        self.scores, self.ids = scores[order], ids[order]
        if len(order) == self.limit:
            self.least = int(self.scores[-1])


def _search(queries: Queries, texts: int, total: int, limit: int):
    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Shard]:
        parts: list[tuple] = []
        held = documents = 0
        for batch in batches:
            sizes = batch.column(1).to_numpy()
            ids = batch.column(0).fill_null(_NO_ID).to_numpy()
            lists, tfs = batch.column(2), batch.column(3).flatten().to_numpy()
            terms = lists.flatten().to_numpy()
            owner = np.repeat(np.arange(len(ids)), lists.value_lengths().to_numpy())
            at = np.searchsorted(queries.terms, terms)
            wanted = np.append(queries.terms, 0)[at] == terms
            wanted &= at < len(queries.terms)
            parts.append((ids, sizes, owner[wanted] + documents, at[wanted], tfs[wanted]))
            held += int(wanted.sum())
            documents += len(ids)
            if held >= SHARD_POSTINGS:
                yield shard(parts)
                parts, held, documents = [], 0, 0
        if held:
            yield shard(parts)

    def shard(parts: list[tuple]) -> Shard:
        ids, sizes, owner, term, tf = (np.concatenate(x) for x in zip(*parts))
        return Shard(
            ids, normaliser(sizes, texts, total), owner, term, tf.astype(np.int64), queries.weights
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(limit) for _ in queries.keys]
        for one in shards(batches):
            for (terms, times), found in zip(queries.wanted, best):
                one.search(terms, times, found)
        keys = np.repeat(np.array(queries.keys, dtype=np.int64), [len(b.ids) for b in best])
        if len(keys):
            ids = np.concatenate([b.ids for b in best])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(keys),
                    pa.array(ids, mask=ids == _NO_ID),
                    pa.array(np.concatenate([b.scores for b in best])),
                ],
                ["query", "id", "score"],
            )

    return run


def ranked_search(
    documents: DataFrame,
    queries: DataFrame,
    limit: int = 10,
    id_column: str = "doc_id",
    text_column: str = "text",
    query_column: str = "item_id",
    query_text_column: str = "text",
) -> DataFrame:
    """The ``limit`` highest-scoring documents for each query, among all documents.

    With N documents that have a term, df of them having this one, L terms in all and n
    in the document, a term weighs ``w = floor(1000 ln((2N+2) / (2df+1)))``, a document's
    normaliser is ``m = 25 + floor(75nN / L)``, and a document's score sums
    ``w * floor(10^9 tf / (1000tf + 8m))`` over the query's terms, repeats included.

    Returns the query column, ``rank`` (from 1), the id column (a long) and ``score``.
    Only scores above 0 count.  Equal scores are ranked by ascending id, documents
    without an id last.  Queries that are NULL, empty or match nothing have no rows.
    Every row is a document or query of its own, also where ids are NULL or repeat.
    Other columns are ignored; an empty table on either side gives an empty result.

    The index is written to the shared scratch folder once.  Queries are broadcast, at
    most about ``PASS_TERMS`` terms in one pass over the index; more take more passes.
    """
    spark = documents.sparkSession
    folder = run_folder(spark, "ranked-search")
    index_terms(documents, id_column, text_column).write.parquet(f"{folder}/index")
    index = spark.read.parquet(f"{folder}/index").filter("n_terms > 0")
    asked = queries.select(
        F.monotonically_increasing_id().alias("doc_id"),
        F.col(query_column).alias("key"),
        F.col(query_text_column).alias("text"),
    )
    asked.write.parquet(f"{folder}/queries")
    asked = spark.read.parquet(f"{folder}/queries")
    index_terms(asked).filter("n_terms > 0").write.parquet(f"{folder}/query-terms")
    terms = spark.read.parquet(f"{folder}/query-terms").withColumnRenamed("doc_id", "query")

    size = index.agg(F.count("*").alias("texts"), F.sum("n_terms").alias("total")).first()
    passes = (terms.agg(F.sum("n_terms")).first()[0] or 0) // PASS_TERMS + 1
    found = None
    for k in range(passes if size["texts"] else 0):
        part = terms.filter(F.pmod(F.xxhash64("query"), F.lit(passes)) == k)
        words = part.select(F.explode("terms").alias("term")).distinct()
        frequency = (
            index.select(F.explode("terms").alias("term")).join(words, "term").groupBy("term").count()
        )
        block = Queries(
            part.orderBy("query").collect(), size["texts"], {r[0]: r[1] for r in frequency.collect()}
        )
        if block.keys:
            ranked = index.mapInArrow(
                _search(block, size["texts"], size["total"], limit), "query long, id long, score long"
            )
            found = ranked if found is None else found.union(ranked)
    if found is None:
        found = spark.createDataFrame([], "query long, id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    best = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= limit)
    return best.join(asked.select(F.col("doc_id").alias("query"), "key"), "query").select(
        F.col("key").alias(query_column), "rank", F.col("id").alias(id_column), "score"
    )
