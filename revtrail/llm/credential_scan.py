"""Credentials in texts, told apart by who else has them.

Patterns find candidates.  A value that many owners publish is an example copied
from somewhere; one that a single owner has looks live.  Ownership is counted
over the whole corpus on digests of the values, by distinct repositories and
owners.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revtrail.llm.spans import find_spans
from revtrail.sources.sinks import ensure_checkpoint_dir

ASSIGNMENT = (
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
#: Kinds that patterns alone decide, in the order in which they are listed.
BASE_KINDS = ["assign", "access", "hex"]
#: A long value in mixed characters, reported only where one owner has it.
OPAQUE = "opaque"
KINDS = [*BASE_KINDS, OPAQUE]

_PLACEHOLDER = r"(?i)example|sample|placeholder|changeme|your|(.)\1{5}"


def secret_of(span: Column) -> Column:
    """The credential inside a span."""
    return F.when(span["kind"] == "assign", F.regexp_extract(span["value"], ASSIGNMENT, 1)).otherwise(
        span["value"]
    )


def credential_candidates(text: Column) -> Column:
    """Spans of every candidate, opaque values included."""
    base = F.concat(
        F.filter(
            find_spans(text, "assign", ASSIGNMENT), lambda s: F.char_length(secret_of(s)) >= 12
        ),
        find_spans(text, "access", "AKIA[A-Z0-9]{14,}+", "AKIA"),
        find_spans(text, "hex", "(?<![0-9a-f])[0-9a-f]{16,}+"),
    )
    opaque = F.filter(
        find_spans(text, OPAQUE, "(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+"),
        lambda s: F.rlike(s["value"], F.lit("[a-z]"))
        & F.rlike(s["value"], F.lit("[A-Z]"))
        & F.rlike(s["value"], F.lit("[0-9]")),
    )
    return F.concat(base, opaque)


def scan_credentials(
    documents: DataFrame,
    owner: Column,
    repository: Column,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Find credentials in whole texts and judge them by their owners.

    ``owner`` and ``repository`` are columns of ``documents``; NULL counts as one
    owner and one repository.  Returns one row per input row: the id column and
    ``spans``, an array of structs with ``kind``, ``start``, ``end``, ``value``,
    ``owners``, ``repositories`` and ``live`` (one owner, and not a placeholder).
    Opaque values are left out unless they are live and outside other spans.

    NULL and empty texts have no spans.  Rows repeating an id are judged one by
    one; ids may be NULL; other columns are ignored.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    text = F.coalesce(F.col(text_column), F.lit(""))
    found = documents.select(
        F.col(id_column).alias("id"),
        F.xxhash64(text).alias("of_text"),
        F.coalesce(owner.cast("string"), F.lit("")).alias("owner"),
        F.coalesce(repository.cast("string"), F.lit("")).alias("repository"),
        credential_candidates(text).alias("candidates"),
    ).checkpoint()
    candidates = found.select(
        "id", "of_text", "owner", "repository", F.explode("candidates").alias("span")
    ).withColumn("digest", F.sha2(secret_of(F.col("span")), 256))
    ownership = (
        candidates.groupBy("digest", "owner", "repository")
        .agg(F.lit(1).alias("one"))
        .groupBy("digest", "owner")
        .agg(F.count("*").alias("repositories"))
        .groupBy("digest")
        .agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))
    )
    live = (F.col("owners") == 1) & ~F.rlike(F.col("span.value"), F.lit(_PLACEHOLDER))
    # Equal rows gather equal spans, which count once.
    judged = (
        candidates.join(ownership, "digest")
        .groupBy("id", "of_text")
        .agg(
            F.collect_set(
                F.struct("span.*", "owners", "repositories", live.alias("live"))
            ).alias("spans")
        )
        .select(F.col("id").alias("judged_id"), F.col("of_text").alias("judged_text"), "spans")
    )
    spans = F.col("spans")
    reported = F.filter(
        spans,
        lambda s: (s["kind"] != OPAQUE)
        | (
            s["live"]
            & ~F.exists(
                spans,
                lambda b: (b["kind"] != OPAQUE)
                & (b["start"] < s["end"])
                & (s["start"] < b["end"]),
            )
        ),
    )
    return found.join(
        judged,
        F.col("id").eqNullSafe(F.col("judged_id")) & (F.col("of_text") == F.col("judged_text")),
        "left",
    ).select(
        F.col("id").alias(id_column),
        F.coalesce(reported, F.array().cast(judged.schema["spans"].dataType)).alias("spans"),
    )
