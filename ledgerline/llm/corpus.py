"""Shared helpers for document tables, which have an integer ``doc_id`` and a ``text`` column.

Ids may be null or duplicated, so intermediate results identify a document by `KEY`: its id and a
hash of its text. Operators that add columns overwrite input columns of the same name and preserve
all others.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEY = ("doc", "version")
KEY_SCHEMA = "doc bigint, version bigint"
# Sentinel for null ids, chosen so that they sort last.
NO_ID = 2**63 - 1


def document_key(docs: DataFrame) -> list[Column]:
    """Return the column expressions that compute `KEY` for `docs`."""
    doc_id = docs["doc_id"].cast("bigint")
    return [F.coalesce(doc_id, F.lit(NO_ID)), F.xxhash64(doc_id, docs["text"])]


def text_of(docs: DataFrame) -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(docs["text"], F.lit(""))


def keyed_texts(docs: DataFrame) -> DataFrame:
    """Select `KEY` and a non-null ``text`` for every row."""
    return docs.select(*document_key(docs), text_of(docs)).toDF(*KEY, "text")


def distinct_texts(docs: DataFrame) -> DataFrame:
    """Return `keyed_texts` deduplicated by `KEY`. A join on the key reuses this shuffle."""
    return keyed_texts(docs).dropDuplicates(list(KEY))


def join_results(docs: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Join `docs` to a materialized table that has at most one row per `KEY`."""
    join_condition = [
        key_expr == results[name] for key_expr, name in zip(document_key(docs), KEY)
    ]
    return docs.join(results, join_condition, how)


def with_results(
    docs: DataFrame, results: DataFrame, outputs: Mapping[str, Column]
) -> DataFrame:
    """Add `outputs`, which are expressions over ``docs[...]`` and ``results[...]``, to `docs`."""
    base_df = docs.drop(*outputs)
    output_cols = [expr.alias(name) for name, expr in outputs.items()]
    return join_results(base_df, results, "left").select(base_df["*"], *output_cols)


def deduplicate_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one row of `docs` for each `KEY` in `keys`, breaking ties on the non-text columns."""
    tiebreaker = F.struct(F.lit(0), docs.drop("text")["*"]).cast("string")
    keyed_df = docs.select(*document_key(docs), tiebreaker, F.struct("*")).toDF(
        *KEY, "others", "row"
    )
    row_number = F.row_number().over(Window.partitionBy(*KEY).orderBy("others"))
    deduplicated_df = keyed_df.withColumn("place", row_number).filter("place = 1")
    return deduplicated_df.join(keys, list(KEY), "left_semi").select("row.*")


def in_sample(key_cols: Sequence[str], fraction: Column | float) -> Column:
    """Return a deterministic predicate sampling about `fraction` of rows by hashing `key_cols`."""
    return (
        F.pmod(F.xxhash64(F.lit("sample"), *key_cols), F.lit(2**52)) / 2**52 < fraction
    )


def bounded_sample(df: DataFrame, max_rows: int, key_cols: Sequence[str]) -> DataFrame:
    """Sample at most `max_rows` rows, selected and ordered by a hash of `key_cols`."""
    sampled_df = df.filter(
        in_sample(key_cols, (2 * max_rows + 32) / max(df.count(), 1))
    )
    return sampled_df.orderBy(F.xxhash64(*key_cols)).limit(max_rows)
