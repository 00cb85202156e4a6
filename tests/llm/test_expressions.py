"""Test the span expressions, including inputs that cross block boundaries."""

from itertools import accumulate

from pyspark.sql import functions as F

from ledgerline.llm.expressions import (
    gaps_between,
    merge_spans,
    prefix_sums,
    substrings,
)
from tests.llm.support import table

SPANS_TYPE = "array<struct<start: int, end: int>>"


def test_prefix_sums(spark):
    lists = [list(range(size)) for size in (0, 1, 255, 256, 257, 512, 1000)]
    df = table(spark, [(values,) for values in lists], "values array<int>")
    actual = df.select(prefix_sums(F.col("values"))).collect()
    assert [sums for (sums,) in actual] == [
        list(accumulate(values)) for values in lists
    ]


def test_merges_overlapping_nested_and_adjacent_spans(spark):
    df = table(
        spark,
        [([(20, 22), (0, 9), (2, 3), (9, 11), (12, 21)],), ([],)],
        f"spans {SPANS_TYPE}",
    )
    merged = merge_spans(F.col("spans"))
    assert df.select(merged, gaps_between(merged, F.lit(30))).collect() == [
        ([(0, 11), (12, 22)], [(0, 0), (11, 12), (22, 30)]),
        ([], [(0, 30)]),
    ]


def test_substrings_use_code_point_offsets(spark):
    text = "a😀é\n" * 256
    spans = [(0, 0), (0, 1024), (255, 257), (256, 512), (700, 1024), (1024, 1024)]
    df = table(spark, [(text, spans)], f"text string, spans {SPANS_TYPE}")
    (actual,) = df.select(substrings(F.col("text"), F.col("spans"))).first()
    assert actual == [text[start:end] for start, end in spans]
