"""Personal data in texts, and the words that give it away.

Patterns find addresses and numbers that name a person: the protected entities.
A word used in the same texts may reveal it too, even where the entity itself is gone.
How strongly is estimated over the whole corpus: of the texts that use the word,
what share has the entity?  A word that mostly occurs with one entity, and far more
often than chance would have it, exceeds the threshold and is removed wherever it
stands, also in texts without the entity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revtrail.llm.spans import find_spans, replace_spans
from revtrail.sources.sinks import ensure_checkpoint_dir, run_folder

#: Kinds that patterns alone decide, in the order in which they are listed.
BASE_KINDS = ["email", "ip", "card", "phone"]
TERM = "term"
KINDS = [*BASE_KINDS, TERM]

_LOCAL = "[A-Za-z0-9._%+-]"
EMAIL = rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9]){15,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

_PART = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
WORD = r"\p{L}{3,}+"
_OUTSIDE = r"\P{L}+"


def personal_spans(text: Column) -> Column:
    """Spans of e-mail and IP addresses, payment cards and phone numbers."""

    def digits(s: Column) -> Column:
        return F.regexp_replace(s["value"], "[^0-9]", "")

    return F.concat(
        find_spans(text, "email", EMAIL, "@"),
        F.filter(
            find_spans(text, "ip", IP, "."),
            lambda s: F.rlike(s["value"], F.lit(rf"^{_PART}(?:\.{_PART}){{3}}$")),
        ),
        F.filter(
            find_spans(text, "card", CARD),
            lambda s: (F.length(digits(s)) <= 19) & F.call_function("luhn_check", digits(s)),
        ),
        F.filter(
            find_spans(text, "phone", PHONE, "+"), lambda s: F.length(digits(s)).between(8, 15)
        ),
    )


def used_words(text: Column) -> Column:
    """Distinct lower-cased words of a text, without those inside its entities."""
    # Of all entities, only e-mail addresses have letters.
    bare = F.when(F.contains(text, F.lit("@")), F.regexp_replace(text, EMAIL, " ")).otherwise(text)
    words = F.filter(F.split(bare, _OUTSIDE), lambda w: F.char_length(w) >= 3)
    return F.array_distinct(F.transform(words, F.lower))


def find_personal_data(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    support: int = 3,
    share: float = 0.5,
    information: float = 4.0,
) -> DataFrame:
    """Find personal data in whole texts, and the words that reveal it.

    A word is reported, wherever it occurs, if it and an entity occur together in
    ``support`` texts or more, if at least ``share`` of the texts with the word have
    the entity, and if their pointwise mutual information reaches ``information``
    bits.  Returns one row per input row: the id column and ``spans``, an array of
    structs with ``kind``, ``start``, ``end`` and ``value``.

    NULL and empty texts have no spans.  Texts that repeat count each time.  Ids
    may be NULL or repeat; other columns are ignored.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    text = F.coalesce(F.col(text_column), F.lit(""))
    given = documents.select(
        F.col(id_column).alias("id"), F.xxhash64(text).alias("of_text"), text.alias("text")
    )
    found = (
        given.withColumn("base", personal_spans(F.col("text")))
        .withColumn("terms", F.when(F.size("base") > 0, used_words(F.col("text"))))
        .select("id", "of_text", "base", "terms")
        .checkpoint()
    )
    holders = found.select(F.explode(F.array_distinct("base.value")).alias("entity"), "terms")
    entities = (
        holders.groupBy("entity").agg(F.count("*").alias("texts")).filter(F.col("texts") >= support)
    )
    together = (
        holders.join(entities, "entity")
        .select("entity", "texts", F.explode("terms").alias("term"))
        .groupBy("entity", "texts", "term")
        .agg(F.count("*").alias("together"))
        .filter(F.col("together") >= support)
    )
    words = given.select("id", "of_text", F.explode(used_words(F.col("text"))).alias("term"))
    uses = words.groupBy("term").agg(F.count("*").alias("uses"))
    every = found.count()
    # Read from files, a short list of terms has a known size and is sent to every task.
    folder = run_folder(documents.sparkSession, "revealing-terms")
    (
        together.join(uses, "term")
        .filter(F.col("together") >= F.col("uses") * share)
        .filter(
            F.log2(F.col("together") / F.col("uses") * every / F.col("texts")) >= information
        )
        .select("term")
        .distinct()
        .write.parquet(folder)
    )
    revealing = documents.sparkSession.read.parquet(folder)
    concerned = (
        words.join(revealing, "term")
        .groupBy(F.col("id").alias("with_id"), F.col("of_text").alias("with_text"))
        .agg(F.collect_set("term").alias("revealing"))
    )
    same_row = F.col("id").eqNullSafe(F.col("with_id")) & (F.col("of_text") == F.col("with_text"))
    added = (
        given.join(concerned, same_row)
        .dropDuplicates(["with_id", "with_text"])
        .select(
            "with_id",
            "with_text",
            F.filter(
                find_spans(F.col("text"), TERM, WORD),
                lambda s: F.array_contains("revealing", F.lower(s["value"])),
            ).alias("added"),
        )
    )
    # Words inside an entity go with it.
    outside = F.filter(
        "added",
        lambda t: ~F.exists("base", lambda e: (t["start"] < e["end"]) & (e["start"] < t["end"])),
    )
    return found.join(added, same_row, "left").select(
        F.col("id").alias(id_column),
        F.when(F.col("added").isNull(), F.col("base"))
        .otherwise(F.concat("base", outside))
        .alias("spans"),
    )


def sanitise(text: Column, spans: Column) -> Column:
    """The text with personal data and revealing words replaced by their kinds."""
    return replace_spans(text, spans)
