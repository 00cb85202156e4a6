"""Native expressions over spans of a text, whose cost stays in proportion to its length.

A span is a struct with a ``start`` and an exclusive ``end``, counted from 0.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with `value` computed once however often `body` reads it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def span(start: Column, end: Column) -> Column:
    """The span from `start` up to `end`."""
    return F.struct(start.cast("int").alias("start"), end.cast("int").alias("end"))


def total_span_length(spans: Column) -> Column:
    """The summed lengths of `spans`."""
    zero = F.lit(0).cast("bigint")
    return F.aggregate(
        spans, zero, lambda total, one: total + one["end"] - one["start"]
    )


def prefix_sums(values: Column) -> Column:
    """The inclusive prefix sums of an integer array.

    Appending to an array copies it, so the sums are built block by block.
    """

    def sums_from(origin: Column, addends: Column) -> Column:
        return F.aggregate(
            addends,
            F.array(origin),
            lambda sums, addend: F.array_append(sums, F.element_at(sums, -1) + addend),
        )

    def in_blocks(bound: Column) -> Column:
        firsts = F.sequence(F.lit(0), F.size(bound), F.lit(BLOCK))
        return F.transform(firsts, lambda first: F.slice(bound, first + 1, BLOCK))

    def summed(blocks: Column) -> Column:
        totals = F.transform(
            blocks, lambda block: F.aggregate(block, F.lit(0), lambda a, b: a + b)
        )
        origins = F.slice(sums_from(F.lit(0), totals), 1, F.size(blocks))
        return F.flatten(
            F.zip_with(
                origins,
                blocks,
                lambda at, block: F.slice(sums_from(at, block), 2, BLOCK),
            )
        )

    return let(let(values, in_blocks), summed)


def merge_spans(spans: Column) -> Column:
    """The maximal runs that `spans` cover, in order. Spans that touch are joined.

    With starts and ends sorted apart, a gap lies wherever a start exceeds the previous end.
    """

    def runs(edges: Column) -> Column:
        starts, ends = edges["starts"], edges["ends"]
        opening = F.filter(
            starts, lambda start, i: (i == 0) | (start > F.get(ends, i - 1))
        )
        closing = F.filter(
            ends, lambda end, i: (i == F.size(ends) - 1) | (F.get(starts, i + 1) > end)
        )
        return F.zip_with(opening, closing, span)

    def sorted_edges(bound: Column) -> Column:
        starts = F.sort_array(bound["start"])
        ends = F.sort_array(bound["end"])
        return F.struct(starts.alias("starts"), ends.alias("ends"))

    return let(let(spans, sorted_edges), runs)


def gaps_between(runs: Column, length: Column) -> Column:
    """The spans before, between and after the ordered, disjoint `runs` of a text of `length`."""

    def gaps(bound: Column) -> Column:
        starts = F.array_prepend(bound["end"], 0)
        ends = F.array_append(bound["start"], length)
        return F.zip_with(starts, ends, span)

    return let(runs, gaps)


def substrings(text: Column, spans: Column) -> Column:
    """The text under each span of code points.

    ``substring`` walks from the start of a string, so the text is first cut into blocks.
    """

    def under(blocks: Column, one: Column) -> Column:
        first = F.floor(one["start"] / BLOCK)
        last = F.floor(one["end"] / BLOCK)
        around = F.array_join(F.slice(blocks, first + 1, last - first + 1), "")
        return F.substring(around, one["start"] % BLOCK + 1, one["end"] - one["start"])

    cut = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}"), 0)
    return let(cut, lambda blocks: F.transform(spans, lambda one: under(blocks, one)))
