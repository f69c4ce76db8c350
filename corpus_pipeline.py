"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, root)`` - the
session, what the step before kept, and the folder of raw tables - and returns a
DataFrame.  ``run`` applies them to the folder's documents; every step's result is
written to the shared workspace and read again by the next, so a lost executor
costs no more than the step under way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revtrail.llm import jobs
from revtrail.llm.exact_duplicates import exact_duplicates
from revtrail.llm.near_duplicates import near_duplicates
from revtrail.llm.packing import pack_documents
from revtrail.llm.source_mixing import mix_sources, repeat_texts
from revtrail.llm.toxicity import toxicity_scores
from revtrail.sources.sinks import run_folder


_GIVEN = "_given_id"


def with_own_ids(docs: DataFrame) -> DataFrame:
    """The documents, each under an id of its own; ``_given_id`` keeps the one it had.

    Rows whose id is missing or repeated get new ids, above all others.  Only these rows
    are written, to the shared workspace, so that their new ids stay the same.
    """
    counts = docs.groupBy("doc_id").agg(F.count("*").alias("rows"))
    shared = counts.filter("doc_id IS NULL OR rows > 1").select("doc_id")
    kept_id = F.col("doc_id").alias(_GIVEN)
    if shared.isEmpty():
        return docs.select("*", kept_id)
    highest = docs.agg(F.max("doc_id")).first()[0] or 0
    folder = run_folder(docs.sparkSession, "rows-under-new-ids")
    unclear = docs.filter("doc_id IS NULL").unionByName(docs.join(shared, "doc_id", "left_semi"))
    unclear.select("*", kept_id).withColumn(
        "doc_id", F.monotonically_increasing_id() + (max(highest, 0) + 1)
    ).write.parquet(folder)
    alone = docs.filter("doc_id IS NOT NULL").join(shared, "doc_id", "left_anti")
    return alone.select("*", kept_id).unionByName(docs.sparkSession.read.parquet(folder))


def _without(own: DataFrame, judged: DataFrame, rejected) -> DataFrame:
    """Rows that ``judged`` doesn't reject, under the ids that they were given."""
    kept = own.join(judged.filter(rejected).select("doc_id"), "doc_id", "left_anti")
    columns = [c for c in own.columns if c != _GIVEN]
    return kept.withColumn("doc_id", F.col(_GIVEN)).select(columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that are more likely toxic than not.

    Empty and NULL texts stay.  Rows that repeat an id are judged one by one.
    """
    docs = with_own_ids(docs)
    scores = toxicity_scores(docs, jobs.read(spark, root, "labels"))
    return _without(docs, scores, F.col("predicted") == 1)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of those that are equal but for white space.

    Empty and NULL texts are equal.  Identical rows are copies too, also under one id.
    """
    docs = with_own_ids(docs)
    return _without(docs, exact_duplicates(docs), ~F.col("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its five-word shingles.

    Texts without words have no near copies and stay.
    """
    docs = with_own_ids(docs)
    return _without(docs, near_duplicates(docs), ~F.col("kept"))


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat and cut documents so that the sources reach their target weights.

    Every row counts by itself; those without words or a source's share leave no text.
    """
    mixed = mix_sources(docs, jobs.ranked_weights(docs), share=1.5)
    return repeat_texts(mixed).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack the documents into sequences of 1,024 tokens."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("source mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply every stage to the documents of ``root``; returns the packed pieces."""
    docs = jobs.read(spark, root, "documents")
    folder = run_folder(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
