"""Finding, listing and masking spans of a text with built-in functions alone.

A span has a ``start`` and an exclusive ``end``, counted in code points from 0, and a ``kind``.
"""

from collections.abc import Callable, Sequence
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from inkledger.llm.arrays import let, running

# How much of the text before a match is kept with it.
CONTEXT_CHARS = 64

_UTF32_BYTES = 4
_UTF32_BOM = b"\x00\x00\xfe\xff"


def find_matches(
    text: Column, pattern: str, accept: Callable[[Column], Column], needs: str = ""
) -> Column:
    """The leftmost non-overlapping matches that ``accept`` keeps: ``start``, ``end``, ``value`` and ``before``.

    The pattern must not match the empty string. Texts without the literal ``needs`` are not searched.
    """

    def located(values: Column, gaps: Column) -> Column:
        ends = running(
            F.transform(values, lambda value, at: F.length(gaps[at]) + F.length(value)),
            add,
        )
        return F.transform(
            ends,
            lambda end, at: F.struct(
                (end - F.length(values[at])).alias("start"),
                end.alias("end"),
                values[at].alias("value"),
                F.right(gaps[at], F.lit(CONTEXT_CHARS)).alias("before"),
            ),
        )

    def accepted(values: Column) -> Column:
        matches = let(F.split(text, pattern), lambda gaps: located(values, gaps))
        return F.when(
            F.exists(values, accept),
            F.filter(matches, lambda match: accept(match["value"])),
        )

    found = F.when(
        text.contains(needs),
        let(F.regexp_extract_all(text, F.lit(pattern), 0), accepted),
    )
    return F.coalesce(found, F.array())


def span(match: Column, kind: Column) -> Column:
    return F.struct(
        match["start"].alias("start"), match["end"].alias("end"), kind.alias("kind")
    )


def sort_spans(spans: Column, kinds: Sequence[str]) -> Column:
    """Spans by their start, then by the place of their kind in ``kinds``."""
    ranks = F.lit(list(kinds))
    keyed = F.transform(
        spans,
        lambda one: F.struct(
            one["start"], F.array_position(ranks, one["kind"]), one.alias("span")
        ),
    )
    return F.sort_array(keyed)["span"]


def format_spans(spans: Column) -> Column:
    """``kind:start:end`` for each span, joined by commas."""
    return F.array_join(
        F.transform(
            spans, lambda one: F.concat_ws(":", one["kind"], one["start"], one["end"])
        ),
        ",",
    )


def drop_overlapping_spans(spans: Column) -> Column:
    """Of spans in order of their start, those that overlap no other."""

    def apart(ordered: Column, reach: Column) -> Column:
        def is_alone(one: Column, at: Column) -> Column:
            touches = (F.get(reach, at - 1) > one["start"]) | (
                F.get(ordered, at + 1)["start"] < one["end"]
            )
            return ~F.coalesce(touches, F.lit(False))

        return F.filter(ordered, is_alone)

    return let(
        spans,
        lambda ordered: let(
            running(ordered["end"], F.greatest), lambda reach: apart(ordered, reach)
        ),
    )


def mask_spans(text: Column, spans: Column) -> Column:
    """The text with ``[KIND]`` in place of each of its ordered spans. Spans that overlap share the first's mark."""

    def rewrite(wide: Column, reach: Column) -> Column:
        # In a fixed-width encoding a piece is found at once, not by counting characters from the start.
        def piece(start: Column, end: Column) -> Column:
            encoded = F.substring(
                wide, start * _UTF32_BYTES + 1, (end - start) * _UTF32_BYTES
            )
            return F.decode(F.concat(F.lit(_UTF32_BOM), encoded), "UTF-32")

        def up_to_mark(one: Column, at: Column) -> Column:
            done = F.coalesce(F.get(reach, at - 1), F.lit(0))
            mark = F.concat(F.lit("["), F.upper(one["kind"]), F.lit("]"))
            return F.when(
                one["start"] >= done, F.concat(piece(done, one["start"]), mark)
            )

        rest = piece(
            F.element_at(reach, -1), (F.length(wide) / _UTF32_BYTES).cast("int")
        )
        return F.concat(F.array_join(F.transform(spans, up_to_mark), ""), rest)

    ends = running(spans["end"], F.greatest)
    rewritten = let(
        F.encode(text, "UTF-32"),
        lambda wide: let(ends, lambda reach: rewrite(wide, reach)),
    )
    return F.when(F.size(spans) > 0, rewritten).otherwise(text)
