"""Join-based upserts: compute the rows to write when merging a source into a target by key."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class MergeRule:
    """Conflict resolution for keys in both source and target. By default the source overwrites.

    The target row is kept if it sorts strictly after the source on the `keep_later` columns, or
    strictly before it on the `keep_earlier` columns. Whichever row is kept, each column in `combine`
    is computed from the target and source values.

    If `inserts` is false, keys missing from the target are ignored. If `skip_equal` is true, rows
    that are unchanged apart from ``updated_at`` are not written.
    """

    keep_later: Sequence[str] = ()
    keep_earlier: Sequence[str] = ()
    combine: Mapping[str, Callable[[Column, Column], Column]] = field(
        default_factory=dict
    )
    inserts: bool = True
    skip_equal: bool = False


OVERWRITE = MergeRule()


def build_merged_rows(
    target: DataFrame,
    source: DataFrame,
    key_columns: Sequence[str],
    rule: MergeRule = OVERWRITE,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return the full merged row for each `source` row, followed by its `carry` columns.

    Source nulls overwrite target values, while columns missing from the source keep the target's
    value. This is a plain join, so filter a large target to the source's keys first.
    """
    key_columns = list(key_columns)
    how = "left" if rule.inserts else "inner"
    joined = source.join(
        target.select(*key_columns, F.struct("*").alias("_old")), key_columns, how
    )
    is_new = F.isnull(f"_old.{key_columns[0]}")

    def build_comparison_structs(columns: Sequence[str]) -> tuple[Column, Column]:
        return F.struct(*[f"_old.{name}" for name in columns]), F.struct(*columns)

    keep_target = F.lit(False)
    if rule.keep_later:
        old, new = build_comparison_structs(rule.keep_later)
        keep_target = ~is_new & (old > new)
    elif rule.keep_earlier:
        old, new = build_comparison_structs(rule.keep_earlier)
        keep_target = ~is_new & (old < new)

    def merge_column(name: str) -> Column:
        if name not in source.columns:
            return F.col(f"_old.{name}")
        if name in rule.combine:
            combined = rule.combine[name](F.col(f"_old.{name}"), F.col(name))
            return F.when(is_new, F.col(name)).otherwise(combined)
        return F.expr(f"IF(_stands, _old.`{name}`, `{name}`)")

    merged_columns = [merge_column(name).alias(name) for name in target.columns]
    merged = joined.withColumn("_stands", keep_target).select(
        *merged_columns, *carry, "_old"
    )
    if rule.skip_equal:
        old, new = build_comparison_structs(
            [name for name in target.columns if name != "updated_at"]
        )
        merged = merged.filter(is_new | (old != new))
    return merged.drop("_old")


def with_merge_action(
    merged: DataFrame, target: DataFrame, source: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Add ``merge_action`` to the merged table: ``inserted``, ``updated`` or ``kept``."""
    key_columns = list(key_columns)
    actions = source.select(*key_columns).join(
        target.selectExpr(*key_columns, "true AS _stored"), key_columns, "left"
    )
    actions = actions.selectExpr(
        *key_columns, "IF(_stored, 'updated', 'inserted') AS merge_action"
    )
    return merged.join(actions, key_columns, "left").fillna({"merge_action": "kept"})
