"""Remove byte ranges from documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.corpus import KEY, text_of, with_results
from ledgerline.llm.expressions import gaps_between, let, merge_spans, span


def merge_ranges_by_document(ranges: DataFrame) -> DataFrame:
    """Merge byte ranges (`KEY`, ``start``, ``end``) into one array of ``runs`` per document."""
    grouped = ranges.groupBy(*KEY).agg(
        F.collect_set(span(F.col("start"), F.col("end"))).alias("runs")
    )
    return grouped.withColumn("runs", merge_spans(F.col("runs")))


def remove_byte_runs(
    docs: DataFrame, runs: DataFrame, output_col: str, dtype: str
) -> DataFrame:
    """Return `docs` with ``removed_spans`` and the remaining text in `output_col`, as `dtype`."""
    removed = F.coalesce(runs["runs"], F.array().cast(runs.schema["runs"].dataType))
    remaining = let(
        text_of(docs).cast("binary"),
        lambda raw: F.transform(
            gaps_between(removed, F.length(raw)),
            lambda gap: raw.substr(gap["start"] + 1, gap["end"] - gap["start"]).cast(
                "string"
            ),
        ),
    )
    outputs = {
        "removed_spans": removed,
        output_col: F.array_join(remaining, "").cast(dtype),
    }
    return with_results(docs, runs, outputs)
