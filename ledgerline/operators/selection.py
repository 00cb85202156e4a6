"""Row selection helpers: top N per key, filters on parsed columns, and multi-table unions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `limit` rows per key, with a 1-based rank in `rank_col`.

    Spark applies the limit before and after the shuffle, so a hot key sends only `limit` rows from
    each input partition. The hash is the first sort key because keys often share a prefix, which
    would force a full comparison every time.
    """
    window = Window.partitionBy(F.xxhash64(*keys), *keys).orderBy(*order)
    return rows.withColumn(rank_col, F.row_number().over(window)).filter(
        F.col(rank_col) <= limit
    )


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row per key when sorted by the `order` columns."""
    return top_per_key(rows, keys, [F.desc(name) for name in order], 1, "_rank").drop(
        "_rank"
    )


def last_per_key_with_aggregates(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Compute `last_per_key` and `aggregates` over all rows of each key in a single shuffle.

    Every input column is shuffled, so select only the required columns first.
    """
    non_key_cols = [name for name in rows.columns if name not in keys]
    last_row = F.max_by(F.struct(*non_key_cols), F.struct(*order)).alias("_last")
    aggregated_df = rows.groupBy(F.xxhash64(*keys).alias("_hash"), *keys).agg(
        last_row, *aggregates
    )
    return aggregated_df.select("*", "_last.*").drop("_hash", "_last")


def filter_without_pushdown(rows: DataFrame, condition: Column) -> DataFrame:
    """Filter `rows` by `condition` while preventing predicate pushdown.

    Catalyst pushes a regular filter down by inlining the projections it depends on, which would run
    the parsers several times per row. A generator that emits zero or one row is not pushed down.
    """
    return rows.withColumn(
        "_kept", F.explode(F.when(condition, F.array(F.lit(1))))
    ).drop("_kept")


def explode_matching_conditions(
    rows: DataFrame, conditions: Mapping[str, str], output_col: str
) -> DataFrame:
    """Return each row once per matching SQL condition, with the condition name in `output_col`."""
    exploded_df = rows.selectExpr(
        "*", f"explode({_build_condition_array_sql(conditions)}) AS {output_col}"
    )
    return exploded_df.filter(f"{output_col} IS NOT NULL")


def concat_matching_conditions(conditions: Mapping[str, str]) -> Column:
    """Return the sorted, comma-separated names of the matching SQL conditions, or null if none."""
    return F.expr(
        f"nullif(array_join({_build_condition_array_sql(conditions)}, ','), '')"
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames that have the same column names."""
    return reduce(DataFrame.unionByName, dfs)


def _build_condition_array_sql(conditions: Mapping[str, str]) -> str:
    name_exprs = [
        f"IF({conditions[name]}, '{name}', NULL)" for name in sorted(conditions)
    ]
    return f"array({', '.join(name_exprs)})"
