"""Exact per-group quantiles, including for groups too large for a single task.

Spark's built-in ``median`` collects a whole group in one task. This module only collects groups
known to be small. For the rest, a histogram over narrow value bands locates the target ranks, and
only the distinct values in those bands are sorted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.sizing import hot_groups, may_have_skewed_groups
from ledgerline.sources.scratch import store

# Bands have a relative width of 0.01%, so all 64-bit amounts fit in under half a million bands.
BANDS_PER_LOG = 10_000


def group_medians(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    output_column: str,
    *aggregates: Column,
    lazy: bool = False,
) -> DataFrame:
    """Compute the exact median of each group as `output_column`. See `group_quantiles`."""
    return group_quantiles(
        df, keys, value_column, {output_column: 0.5}, *aggregates, lazy=lazy
    )


def group_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    quantiles: Mapping[str, float],
    *aggregates: Column,
    lazy: bool = False,
) -> DataFrame:
    """Return one row per group with its `keys`, a double column per quantile, and the `aggregates`.

    Quantile q is interpolated at position ``q * (n - 1)`` of the n sorted non-null values. `df` may
    be read more than once, so materialize it first if it is expensive to compute. With `lazy`, the
    plan is built without running a job: skew detection is skipped and every group of a large table
    is treated as hot.
    """
    if lazy:
        is_hot = F.lit(True) if may_have_skewed_groups(df) else None
    else:
        is_hot = hot_groups(df, keys)
    value = F.col(value_column).cast("double")
    sorted_values = F.sort_array(
        F.collect_list(value if is_hot is None else F.when(~is_hot, value))
    )
    aggregated = df.groupBy(*keys).agg(sorted_values.alias("_sorted"), *aggregates)
    agg_columns = aggregated.columns[len(keys) + 1 :]
    quantile_exprs = {
        name: _build_interpolation_sql(
            f"{q}D * (size(_sorted) - 1)", "get(_sorted, int({rank}))"
        )
        for name, q in quantiles.items()
    }
    if is_hot is not None:
        group_key = F.struct(*keys).alias("_group")
        hot_values = df.filter(is_hot & value.isNotNull()).select(
            group_key, value.alias("value")
        )
        value_counts = hot_values.groupBy("_group", "value").count()
        hot_quantiles = _compute_banded_quantiles(
            value_counts if lazy else store(value_counts), quantiles
        )
        aggregated = aggregated.select("*", group_key).join(
            hot_quantiles, "_group", "left"
        )
        quantile_exprs = {
            name: f"coalesce(_hot_{name}, {sql})"
            for name, sql in quantile_exprs.items()
        }
    return aggregated.selectExpr(
        *keys,
        *[f"{sql} AS {name}" for name, sql in quantile_exprs.items()],
        *agg_columns,
    )


def weighted_medians(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    weight_column: str,
    *aggregates: Column,
    like: DataFrame,
) -> DataFrame:
    """Compute each group's median from distinct values and their frequencies in `weight_column`.

    The median is returned in `value_column`. `like` is a materialized table at least as large as
    `df`. If it could contain a hot group, all groups use the banded algorithm.
    """
    if not may_have_skewed_groups(like):
        median = F.percentile(value_column, 0.5, F.col(weight_column)).alias(
            value_column
        )
        return df.groupBy(*keys).agg(median, *aggregates)
    group_key = F.struct(*keys).alias("_group")
    value = F.col(value_column).cast("double")
    value_counts = df.select(group_key, value, weight_column).toDF(
        "_group", "value", "count"
    )
    aggregated = df.groupBy(*keys).agg(*aggregates).select("*", group_key)
    medians = aggregated.join(
        _compute_banded_quantiles(store(value_counts), {value_column: 0.5}), "_group"
    )
    return medians.withColumnRenamed(f"_hot_{value_column}", value_column).drop(
        "_group"
    )


def _compute_banded_quantiles(
    value_counts: DataFrame, quantiles: Mapping[str, float]
) -> DataFrame:
    band_sql = f"floor(signum(value) * log1p(abs(value)) * {BANDS_PER_LOG}) AS band"
    value_counts = value_counts.selectExpr("*", band_sql)

    group_window = Window.partitionBy("_group")
    contains_target_rank = " OR ".join(
        f"(band_start <= ceil({q}D * (n - 1)) AND floor({q}D * (n - 1)) < band_start + band_size)"
        for q in quantiles.values()
    )
    target_bands = (
        value_counts.groupBy("_group", "band")
        .agg(F.sum("count").alias("band_size"))
        .withColumn("n", F.sum("band_size").over(group_window))
        .withColumn(
            "band_start",
            F.sum("band_size").over(group_window.orderBy("band")) - F.col("band_size"),
        )
        .filter(contains_target_rank)
    )

    cumulative_count = F.sum("count").over(
        Window.partitionBy("_group", "band").orderBy("value")
    )
    ranked = value_counts.join(target_bands, ["_group", "band"]).withColumn(
        "ranks_so_far", F.col("band_start") + cumulative_count
    )
    value_at_rank = "min(IF(ranks_so_far > {rank}, value, NULL))"
    quantile_exprs = [
        F.expr(_build_interpolation_sql(f"{q}D * (n - 1)", value_at_rank)).alias(
            f"_hot_{name}"
        )
        for name, q in quantiles.items()
    ]
    return ranked.groupBy("_group", "n").agg(*quantile_exprs).drop("n")


def _build_interpolation_sql(position: str, value_at_rank: str) -> str:
    """Build SQL that linearly interpolates the value at a fractional `position`.

    `value_at_rank` is a SQL template for the value at an integer ``{rank}``.
    """
    low, high = (
        value_at_rank.format(rank=f"{round_fn}({position})")
        for round_fn in ("floor", "ceil")
    )
    return f"{low} + ({high} - {low}) * ({position} - floor({position}))"
