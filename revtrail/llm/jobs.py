"""Corpus jobs: each operator applied to the tables of a folder.

Every job takes ``(spark, root)``, where ``root`` holds ``documents.parquet``
(``doc_id, text, lang, source``) and, where a job needs them, ``labels.parquet``
and ``embeddings.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revtrail.llm import exact_duplicates as exact
from revtrail.llm import near_duplicates as near
from revtrail.llm import alignment, best_fit, language_model, near_vectors, packing
from revtrail.llm import ranked_search, source_mixing, toxicity
from revtrail.llm import credential_scan as credentials
from revtrail.llm import personal_data as personal
from revtrail.llm import token_counts as tokens
from revtrail.llm.spans import count_kind, written


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A table of the folder."""
    return spark.read.parquet(f"{root}/{table}.parquet")


def fold(id_column: str = "doc_id", folds: int = 5) -> Column:
    """Stable fold of a row: checksum of its id as text, modulo ``folds``."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % folds


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 85% of their three-word shingles."""
    return near.near_duplicates(read(spark, root, "documents"), width=3, percent=85)


def ranked_weights(documents: DataFrame, cycle: tuple[int, ...] = (5, 2, 1)) -> DataFrame:
    """Weights for the sources of a table: ``cycle``, repeated in the order of their names.

    Documents without a source come last.
    """
    sources = documents.select("source").distinct()
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    place = (rank - 1) % len(cycle) + 1
    return sources.select("source", F.element_at(F.array(*map(F.lit, cycle)), place).alias("weight"))


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """Words that each document gives to a mix of 1.5 times the corpus.

    No source is passed over more than twice.
    """
    documents = read(spark, root, "documents").select("doc_id", "text", "source")
    mixed = source_mixing.mix_sources(documents, ranked_weights(documents), share=1.5)
    return mixed.select("doc_id", "_mix.*", "source")


def count_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document and whether they exceed a context of 4,096."""
    return tokens.token_counts(read(spark, root, "documents"))


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that are equal but for white space."""
    return exact.exact_duplicates(read(spark, root, "documents"))


def scan_credentials(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in every document, judged by how many sources have them.

    A source is an owner, and its documents in one language are a repository.
    """
    found = credentials.scan_credentials(
        read(spark, root, "documents"), F.col("source"), F.struct("source", "lang")
    )
    spans = F.col("spans")
    kinds = credentials.BASE_KINDS
    base = F.filter(spans, lambda s: s["kind"].isin(kinds))
    return found.select(
        "doc_id",
        *[count_kind(spans, kind).alias(f"n_{kind}") for kind in kinds],
        F.sha2(written(base, kinds), 256).alias("base_sha256"),
        written(spans, credentials.KINDS).alias("spans"),
        F.size(F.filter(spans, lambda s: s["live"])).cast("long").alias("n_live"),
    )


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Log-probability of every document, learned from four fifths of them."""
    scores = language_model.language_model_scores(read(spark, root, "documents"), fold() != 1)
    return scores.select(
        "doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
        "base_score", "score",
    )


def link_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more."""
    return near_vectors.near_vectors(read(spark, root, "embeddings"), threshold=0.9)


def find_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document, and the words that reveal it."""
    found = personal.find_personal_data(read(spark, root, "documents"))
    spans = F.col("spans")
    kinds = personal.BASE_KINDS
    base = F.filter(spans, lambda s: s["kind"].isin(kinds))
    return found.select(
        "doc_id",
        *[count_kind(spans, kind).alias(f"n_{kind}") for kind in kinds],
        F.sha2(written(base, kinds, by_kind=True), 256).alias("base_sha256"),
        written(spans, personal.KINDS, by_kind=True).alias("spans"),
    )


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    scores = toxicity.toxicity_scores(
        read(spark, root, "documents"), read(spark, root, "labels"), learn=fold() != 0
    )
    return scores.select("doc_id", (fold() == 0).alias("held_out"), "score", "predicted")


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document cut and packed into sequences of 1,024 tokens."""
    return packing.pack_documents(read(spark, root, "documents")).drop("ids")


def search_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents closest to every benchmark item by the terms that they share."""
    return ranked_search.ranked_search(
        read(spark, root, "documents"), read(spark, root, "benchmark"), limit=10
    )


def align_tokenizers(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document.

    The groups of aligned tokens are given as a checksum, empty without tokens.
    """
    groups = F.col("groups")
    aligned = alignment.align_tokens(read(spark, root, "documents")).withColumn(
        "groups_sha256", F.when(groups != "", F.sha2(groups, 256)).otherwise("")
    )
    return alignment.score_links(aligned.drop("groups")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )


def pack_whole_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document packed whole, where it fits, into few sequences of 2,048 tokens."""
    return best_fit.best_fit_packing(read(spark, root, "documents"), length=2048).drop("ids")
