"""Positions of pattern matches, with built-in functions only.

A span is a struct of ``kind``, ``start`` and ``end`` (in characters, the end
exclusive) and ``value``, the matched text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<kind:string,start:int,end:int,value:string>"
_STRIDE = 256


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _total(sizes: Column) -> Column:
    return F.aggregate(sizes, F.lit(0), lambda a, x: a + x)


def no_spans() -> Column:
    """An empty array of spans."""
    return F.array().cast(f"array<{SPAN}>")


def find_spans(text: Column, kind: str, pattern: str, hint: str | None = None) -> Column:
    """Leftmost non-overlapping matches of ``pattern``, as an array of spans.

    ``hint`` is a string that every match contains; texts without it are not
    searched.  The pattern must not match an empty string.
    """

    def place(found: Column) -> Column:
        # The text between matches, and so what lies before each of them.
        gaps = F.transform(F.split(text, pattern, -1), F.char_length)
        sizes = F.zip_with(
            gaps, F.transform(found, F.char_length), lambda g, m: g + F.coalesce(m, F.lit(0))
        )
        blocks = F.transform(
            F.sequence(F.lit(0), F.floor(F.size(found) / _STRIDE).cast("int")),
            lambda b: b * _STRIDE,
        )

        def spans(s: Column) -> Column:
            def span(value: Column, i: Column) -> Column:
                block = F.floor(i / _STRIDE).cast("int")
                inside = F.slice(s["sizes"], block * _STRIDE + 1, i - block * _STRIDE)
                start = (
                    _total(F.slice(s["sums"], F.lit(1), block)) + _total(inside) + s["gaps"][i]
                )
                return F.struct(
                    F.lit(kind).alias("kind"),
                    start.alias("start"),
                    (start + F.char_length(value)).alias("end"),
                    value.alias("value"),
                )

            return F.transform(found, span)

        return let(
            F.struct(gaps.alias("gaps"), sizes.alias("sizes")),
            lambda s: let(
                F.struct(
                    s["gaps"].alias("gaps"),
                    s["sizes"].alias("sizes"),
                    F.transform(
                        blocks, lambda b: _total(F.slice(s["sizes"], b + 1, F.lit(_STRIDE)))
                    ).alias("sums"),
                ),
                spans,
            ),
        )

    searched = let(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda found: F.when(F.size(found) > 0, place(found)).otherwise(no_spans()),
    )
    if hint is not None:
        searched = F.when(F.contains(text, F.lit(hint)), searched)
    return F.coalesce(searched, no_spans())


def count_kind(spans: Column, kind: str) -> Column:
    """Number of spans of a kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def written(spans: Column, kinds: list[str], by_kind: bool = False) -> Column:
    """Spans as ``kind:start:end``, comma-joined.

    They are in the order of their starts and then of ``kinds``, or, with
    ``by_kind``, the other way round.
    """
    ranked = F.transform(
        spans,
        lambda s: F.struct(
            *(
                [F.array_position(F.lit(kinds), s["kind"]).alias("rank"), s["start"].alias("start")]
                if by_kind
                else [s["start"].alias("start"), F.array_position(F.lit(kinds), s["kind"]).alias("rank")]
            ),
            s["end"].alias("end"),
            s["kind"].alias("kind"),
        ),
    )
    return F.array_join(
        F.transform(
            F.array_sort(ranked), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        ),
        ",",
    )


def replace_spans(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets.

    Of overlapping spans the one that starts first is named, and all go.
    """

    def step(done: Column, s: Column) -> Column:
        ahead = s["start"] >= done["at"]
        kept = F.substring(text, done["at"] + 1, F.greatest(s["start"] - done["at"], F.lit(0)))
        return F.struct(
            F.greatest(done["at"], s["end"]).alias("at"),
            F.when(ahead, F.concat(done["out"], kept, F.lit("["), s["kind"], F.lit("]")))
            .otherwise(done["out"])
            .alias("out"),
        )

    in_order = F.array_sort(
        F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
    )
    return F.aggregate(
        in_order,
        F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        step,
        lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.char_length(text))),
    )
