"""Skew-tolerant row numbers and previous or next values within ordered groups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ledgerline.operators.joins import Lookup
from ledgerline.operators.sizing import hot_groups
from ledgerline.runtime import get_shuffle_partitions
from ledgerline.sources.scratch import store

SLICE_COLUMN = "_slice"
# Slices are hash partitioned, so each partition needs several for an even distribution.
SLICES_PER_PARTITION = 4


class OrderedGroups:
    """Window operations on rows grouped by `keys` and sorted by `order`, which must have no ties.

    A regular window sorts a whole group in one task. To avoid that, hot groups are range
    partitioned into slices, windows run per slice, and one summary row per slice propagates the
    result across slice boundaries. Every other group is a single slice, numbered 0.

    The methods accept `self.rows` or any DataFrame derived from it by adding columns and filtering.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> None:
        self._keys, self._order = list(keys), list(order)
        is_hot_key = hot_groups(rows, keys)
        self._has_cuts = is_hot_key is not None
        self.rows = rows.withColumn(SLICE_COLUMN, F.lit(0))
        if is_hot_key is not None:
            partitioned_df = rows.filter(is_hot_key).repartitionByRange(
                SLICES_PER_PARTITION * get_shuffle_partitions(rows.sparkSession),
                *keys,
                *order,
            )
            # Materialize, because Spark would sample different range bounds on every evaluation.
            sliced_df = store(
                partitioned_df.withColumn(SLICE_COLUMN, F.spark_partition_id() + 1)
            )
            self.rows = self.rows.filter(~is_hot_key).unionByName(sliced_df)

    def numbered(
        self, rows: DataFrame, output_col: str, *, backwards: bool = False
    ) -> DataFrame:
        """Add a 1-based row number within each group, counting from the end if `backwards`."""
        row_number = F.row_number().over(self._within_slice(backwards)).cast("bigint")
        numbered_df = rows.withColumn(output_col, row_number)
        if not self._has_cuts:
            return numbered_df
        slice_sizes_df = self._slices(rows, F.count("*").alias("_offset"))
        offsets_df = slice_sizes_df.withColumn(
            "_offset", F.sum("_offset").over(self._slices_before(backwards))
        )
        return (
            self._carry(numbered_df, offsets_df)
            .withColumn(output_col, F.col(output_col) + F.zeroifnull("_offset"))
            .drop("_offset")
        )

    def with_previous(
        self,
        rows: DataFrame,
        value_exprs: Mapping[str, Column],
        *,
        backwards: bool = False,
    ) -> DataFrame:
        """Add a column for each entry in `value_exprs` with its nearest preceding non-null value.

        If `backwards` is set, use the nearest following non-null value instead.
        """
        preceding_rows_window = self._within_slice(backwards).rowsBetween(
            Window.unboundedPreceding, -1
        )
        with_previous_df = rows.withColumns(
            {
                name: F.last(value, ignorenulls=True).over(preceding_rows_window)
                for name, value in value_exprs.items()
            }
        )
        if not self._has_cuts:
            return with_previous_df
        boundary_agg = F.min_by if backwards else F.max_by
        sort_key = F.struct(*self._order)
        carried_cols = {name: f"_carried_{name}" for name in value_exprs}
        boundaries_df = self._slices(
            rows,
            *[
                boundary_agg(value, F.when(value.isNotNull(), sort_key)).alias(
                    carried_cols[name]
                )
                for name, value in value_exprs.items()
            ],
        )
        preceding_slices_window = self._slices_before(backwards)
        boundaries_df = boundaries_df.withColumns(
            {
                name: F.last(name, ignorenulls=True).over(preceding_slices_window)
                for name in carried_cols.values()
            }
        )
        return (
            self._carry(with_previous_df, boundaries_df)
            .withColumns(
                {name: F.coalesce(name, carried_cols[name]) for name in value_exprs}
            )
            .drop(*carried_cols.values())
        )

    def _within_slice(self, backwards: bool) -> WindowSpec:
        direction = F.desc if backwards else F.asc
        window = Window.partitionBy(F.xxhash64(*self._keys), *self._keys, SLICE_COLUMN)
        return window.orderBy(*map(direction, self._order))

    def _slices_before(self, backwards: bool) -> WindowSpec:
        window = Window.partitionBy(*self._keys).orderBy(
            F.desc(SLICE_COLUMN) if backwards else SLICE_COLUMN
        )
        return window.rowsBetween(Window.unboundedPreceding, -1)

    def _slices(self, rows: DataFrame, *aggregates: Column) -> DataFrame:
        return (
            rows.filter(f"{SLICE_COLUMN} > 0")
            .groupBy(*self._keys, SLICE_COLUMN)
            .agg(*aggregates)
        )

    def _carry(self, rows: DataFrame, slice_summary_df: DataFrame) -> DataFrame:
        return Lookup(slice_summary_df, [*self._keys, SLICE_COLUMN]).onto(
            rows, spread_by=self._order
        )
