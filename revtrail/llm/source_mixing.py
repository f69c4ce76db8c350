"""Mixing sources to target weights by capped water-filling.

A budget of words is shared among the sources by weight.  A source whose share
exceeds the allowed number of passes over its documents is clamped there, and
what it leaves is shared among the others by weight, until no share is too
large.  A share then becomes passes: whole repetitions of every document, and a
fractional one that takes documents in a seeded order until its words are
reached, the last of them in part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revtrail.sources.sinks import ensure_checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def water_fill(sources: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to a frame of ``source_size`` and ``weight`` per source.

    The targets add up to ``share`` times all sizes, or to as much as the clamps
    allow.  Each round clamps every source whose share is too large and spreads
    the rest again; only three sums reach the driver.
    """
    cap = F.col("source_size") * max_epochs
    level = 0.0
    while True:
        clamped = F.col("weight") * level >= cap
        sums = sources.agg(
            F.sum("source_size").alias("all"),
            F.sum(F.when(clamped, cap)).alias("clamped"),
            F.sum(F.when(~clamped, F.col("weight"))).alias("weights"),
        ).first()
        if not sums["weights"]:
            break
        rest = share * sums["all"] - (sums["clamped"] or 0.0)
        risen = rest / sums["weights"]
        if risen <= level * (1 + 1e-12):
            break
        level = risen
    return sources.withColumn("target", F.least(cap, F.col("weight") * level).cast("double"))


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    share: float,
    max_epochs: float = 2.0,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    docs_per_slice: int = 20_000,
) -> DataFrame:
    """Decide how many words of each document a mix takes.

    ``weights`` has one row per source, with columns ``source`` and ``weight``;
    its NULL source stands for documents without one.  ``share`` is the size of
    the mix as a multiple of all words.  Returns the input's columns and
    ``_mix``, a struct of ``size`` (words of the text, 0 for NULL),
    ``source_size``, ``target`` (words that the source should give) and ``taken``
    (words that the document gives, repetitions counted; never over
    ``max_epochs`` times its size).  Apart from names with a leading underscore,
    the input may have any other columns.

    The fractional pass runs separately in slices of about ``docs_per_slice``
    documents of a source, so a large source isn't one task's work.  Documents
    without words give none; documents of sources missing from ``weights`` give
    none either.  Rows repeating an id are taken one by one.  The same rows and
    seed always give the same mix.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    sized = documents.withColumn("_size", word_count(F.col(text_column)))
    totals = sized.groupBy(F.col(source_column).alias("source")).agg(
        F.sum("_size").alias("source_size"), F.count("*").alias("documents")
    )
    known = weights.select(F.col("source").alias("of"), F.col("weight").cast("double"))
    sources = (
        totals.join(known, F.col("source").eqNullSafe(F.col("of")), "left")
        .drop("of")
        .fillna(0.0, ["weight"])
        .checkpoint()
    )
    plan = water_fill(sources, share, max_epochs).select(
        F.struct(
            "source_size",
            "target",
            F.ceil(F.col("documents") / docs_per_slice).alias("slices"),
            F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size"))
            .otherwise(0.0)
            .alias("epochs"),
        ).alias("_plan"),
        F.col("source").alias("_source"),
    )
    order = F.xxhash64(F.lit(seed), F.col(id_column))
    planned = (
        sized.join(plan, F.col(source_column).eqNullSafe(F.col("_source")))
        .withColumn("_order", order)
        .withColumn("_slice", F.pmod(F.xxhash64("_order"), F.col("_plan.slices")))
    )
    in_slice = Window.partitionBy("_source", "_slice")
    before = in_slice.orderBy("_order", "_size").rowsBetween(Window.unboundedPreceding, -1)
    fraction = F.col("_plan.epochs") - F.floor("_plan.epochs")
    left = F.round(fraction * F.sum("_size").over(in_slice)) - F.coalesce(
        F.sum("_size").over(before), F.lit(0)
    )
    partly = F.greatest(F.lit(0), F.least(F.col("_size"), left)).cast("long")
    return planned.select(
        *documents.columns,
        F.struct(
            F.col("_size").alias("size"),
            F.col("_plan.source_size").alias("source_size"),
            F.col("_plan.target").alias("target"),
            (F.floor("_plan.epochs") * F.col("_size") + partly).alias("taken"),
        ).alias("_mix"),
    )


def repeat_texts(mixed: DataFrame, text_column: str = "text") -> DataFrame:
    """Turn what a mix takes into rows: a text as often as the mix takes it whole, and its rest.

    The rest of a text is its first words, with the white space between them.
    Texts of which nothing is taken go, but for those that have no words: these
    stay as they are.
    """
    size, taken = F.col("_mix.size"), F.col("_mix.taken")
    whole = F.when(size > 0, F.floor(taken / size)).otherwise(1)
    rest = F.when(size > 0, taken % size).otherwise(0)
    first_words = F.concat(F.lit(r"^(?:[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++){"), rest, F.lit("}+"))
    copies = F.concat(
        F.array_repeat(F.col(text_column), whole.cast("int")),
        F.when(rest > 0, F.array(F.regexp_substr(F.col(text_column), first_words))).otherwise(
            F.array().cast("array<string>")
        ),
    )
    exploded = mixed.withColumn("_copy", F.explode(copies))
    return exploded.select(
        *[
            F.col("_copy").alias(text_column) if c == text_column else F.col(c)
            for c in mixed.columns
            if c != "_mix"
        ]
    )
