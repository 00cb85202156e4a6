"""Prepare a series of merges into one table in a single pass, to be committed one at a time.

Merging each batch separately would rewrite every file that contains one of its keys. When all
batches are available up front, the steps at which each row version is added and superseded are
known. Versions with the same validity interval are written to the same files. Each step then only
adds and removes files, and every version is written once regardless of the number of steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.constraints import require_valid
from ledgerline.operators.key_sets import KeySet
from ledgerline.operators.merge import OVERWRITE, MergeRule, build_merged_rows
from ledgerline.runtime import run_concurrently
from ledgerline.sources.scratch import store
from ledgerline.sources.warehouse import TableChange, Warehouse
from ledgerline.tables import Table

MERGE_STEP = "enters_in_turn"
VALIDITY_COLUMNS = (MERGE_STEP, "leaves_in_turn")
# Cap the steps per pass: the number of validity intervals, and thus files, grows quadratically.
MOST_TURNS = 24


def prepare_merge_series(
    warehouse: Warehouse,
    table: Table,
    source: DataFrame,
    num_steps: int,
    rule: MergeRule = OVERWRITE,
) -> list[TableChange]:
    """Return one change per merge step, to be applied in order with no intervening writes.

    `source` must have at most one row per key and zero-based `MERGE_STEP`. Each row supersedes
    earlier source rows with the same key and is merged with the target row according to `rule`.
    Raises `ConstraintError` if any step would violate a table constraint.
    """
    table_def = warehouse.declared(table)
    key_cols = list(table.key)
    updates = table_def.supplied(
        source.withColumn("updated_at", F.current_timestamp()), MERGE_STEP
    )
    versions = updates.unionByName(
        table_def.empty(warehouse.spark), allowMissingColumns=True
    )
    changes = [TableChange() for _ in range(num_steps)]
    if warehouse.row_count(table):
        updates = store(updates)
        source_keys = KeySet(updates, key_cols)
        matched_files = warehouse.locate(table, source_keys)
        rows_to_rewrite = warehouse.read_files(table, matched_files)
        matched, staged_unmatched = run_concurrently(
            warehouse.spark,
            lambda: store(source_keys.within(rows_to_rewrite)),
            lambda: warehouse.draft(table, source_keys.outside(rows_to_rewrite)),
        )
        changes[0] = TableChange(
            staged_unmatched.pieces, [*matched_files], -sum(matched_files.values())
        )
        versions = build_merged_rows(
            matched, updates, key_cols, rule, carry=[MERGE_STEP]
        )
        versions = versions.unionByName(matched.withColumn(MERGE_STEP, F.lit(-1)))

    next_step = F.lead(MERGE_STEP, 1, num_steps).over(
        Window.partitionBy(*key_cols).orderBy(MERGE_STEP)
    )
    validity = dict(
        zip(VALIDITY_COLUMNS, (F.greatest(MERGE_STEP, F.lit(0)), next_step))
    )
    versions = store(
        versions.withColumns({**validity, "_is_offered": F.col(MERGE_STEP) >= 0})
    )
    visible = versions.filter(" < ".join(VALIDITY_COLUMNS))
    get_group_piece, group_counts, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.draft_groups(table, visible, VALIDITY_COLUMNS),
        lambda: visible.groupBy(*VALIDITY_COLUMNS).count().collect(),
        lambda: require_valid(
            versions.filter("_is_offered"), table, within=[MERGE_STEP]
        ),
    )
    for valid_from, valid_to, count in group_counts:
        changes[valid_from].added.append(get_group_piece(valid_from, valid_to))
        changes[valid_from].growth += count
        if valid_to < num_steps:
            changes[valid_to].removed.append(get_group_piece(valid_from, valid_to))
            changes[valid_to].growth -= count
    return changes
