"""Merge into warehouse tables with constraint validation, and define views over them."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline import tables
from ledgerline.operators.constraints import require_valid
from ledgerline.operators.key_sets import KeySet
from ledgerline.operators.merge import OVERWRITE, MergeRule, build_merged_rows
from ledgerline.operators.repeats import identity
from ledgerline.operators.sizing import is_small
from ledgerline.plans import gold
from ledgerline.plans.arr_series import compute_latest_arr, compute_quarterly_arr
from ledgerline.plans.model import MasterData
from ledgerline.runtime import run_concurrently
from ledgerline.sources.scratch import store
from ledgerline.sources.warehouse import StagedWrite, Warehouse

LATEST_VIEW = "company_arr_latest"
QUARTERLY_VIEW = "company_arr_quarterly"

# Resolve conflicts by arrival order rather than merge order, keeping the latest record. The result
# is then the same even if batches are loaded late, twice or in different groupings.
GOLD_MERGE_RULES = {
    tables.DIM_COMPANY: OVERWRITE,
    tables.DIM_ARTICLE: MergeRule(keep_later=tables.ARRIVAL_ORDER),
    tables.FACT: MergeRule(
        keep_later=tables.ARRIVAL_ORDER, combine={"first_batch_id": F.least}
    ),
    tables.QUARANTINE: MergeRule(keep_later=["batch_id"]),
}


def merge(
    warehouse: Warehouse,
    table: tables.Table,
    source: DataFrame,
    rule: MergeRule = OVERWRITE,
) -> DataFrame:
    """Upsert `source` into `table` by key. Rows are never deleted.

    Returns the written rows. See `prepare_merge` for details.
    """
    return _upsert_all(
        warehouse, {table: prepare_merge(warehouse, table, source, rule)}
    )[table]


def prepare_merge(
    warehouse: Warehouse,
    table: tables.Table,
    source: DataFrame,
    rule: MergeRule = OVERWRITE,
    clustered: bool = False,
) -> StagedWrite:
    """Stage and validate the rows that a merge would write, without modifying the table.

    Columns missing from the source keep their existing values, and ``updated_at`` is set to the
    current timestamp. Raises `ConstraintError` if the rows would violate a table constraint.

    For a large table, only the key columns are scanned, and only matching files are read in full.
    If the source is already `clustered`, loading an empty table needs no shuffle.
    """
    timestamped = source.withColumn("updated_at", F.current_timestamp())
    updates = warehouse.declared(table).supplied(timestamped)
    target = warehouse.read(table)
    if rule.inserts and not warehouse.row_count(table):
        rows = updates.unionByName(target, allowMissingColumns=True)
        return stage_and_validate(warehouse, table, rows, clustered)

    candidate_files = None
    if not is_small(target):
        updates = store(updates)
        source_keys = KeySet(updates, table.key)
        candidate_files = warehouse.locate(table, source_keys)
        target = source_keys.within(warehouse.read_files(table, candidate_files))
    staged = warehouse.draft(
        table, _clustered(build_merged_rows(target, updates, table.key, rule), table)
    )

    def find_files_to_rewrite() -> dict[str, int]:
        if candidate_files is not None and not rule.skip_equal:
            return candidate_files
        return (
            warehouse.locate(table, KeySet(staged.rows, table.key), candidate_files)
            if staged.count
            else {}
        )

    matched_files, _ = run_concurrently(
        warehouse.spark,
        find_files_to_rewrite,
        lambda: require_valid(staged.rows, table),
    )
    return replace(staged, matches=matched_files)


def stage_and_validate(
    warehouse: Warehouse, table: tables.Table, rows: DataFrame, clustered: bool = False
) -> StagedWrite:
    """Stage `rows` without committing. Raises `ConstraintError` if they violate a constraint."""
    staged = warehouse.draft(table, rows if clustered else _clustered(rows, table))
    require_valid(staged.rows, table)
    return staged


def build_gold_source(
    table: tables.Table, silver: DataFrame, master: MasterData, clustered: bool = False
) -> DataFrame:
    """Build the merge source for one of `STAR_TABLES` from stored `silver`, with audit columns.

    If `clustered`, rows are colocated by batch: most keep their silver order, the rest are sorted.
    """
    standard_rows = tables.SILVER_ARTICLES.supplied(silver)
    cluster = partial(_clustered, table=table) if clustered else identity
    builders = {
        tables.DIM_COMPANY: lambda: cluster(master.dim_company),
        tables.DIM_ARTICLE: lambda: gold.build_articles_from_stored(silver, cluster),
        tables.FACT: lambda: gold.build_audited_fact_from_stored(
            standard_rows, master.founding_years, cluster
        ),
        tables.QUARANTINE: lambda: gold.build_quarantine_from_stored(
            standard_rows, cluster
        ),
    }
    return builders[table]()


def merge_gold(
    warehouse: Warehouse,
    silver: DataFrame,
    master: MasterData,
    targets: Sequence[tables.Table] = tables.STAR_TABLES,
    skip_equal: bool = False,
) -> dict[tables.Table, DataFrame]:
    """Merge silver rows into `targets` and return the rows written to each table.

    All merges are validated first, then committed atomically. With `skip_equal`, unchanged rows are
    skipped and keep their ``updated_at``.
    """

    def stage_table(table: tables.Table) -> StagedWrite:
        rule = replace(GOLD_MERGE_RULES[table], skip_equal=skip_equal)
        is_initial_load = not warehouse.row_count(table)
        source = build_gold_source(table, silver, master, clustered=is_initial_load)
        return prepare_merge(warehouse, table, source, rule, clustered=is_initial_load)

    staged_writes = run_concurrently(
        warehouse.spark, *[partial(stage_table, table) for table in targets]
    )
    return _upsert_all(warehouse, dict(zip(targets, staged_writes)))


def define_views(warehouse: Warehouse) -> None:
    """Register the latest and quarterly ARR views over the fact table. Triggers no Spark job."""
    columns = ("company_key", "observed_date", "arr_usd", "date_status")
    define = partial(warehouse.define_view, table=tables.FACT)
    define(
        LATEST_VIEW,
        build=lambda fact: compute_latest_arr(fact.select(*columns), lazy=True),
    )
    define(
        QUARTERLY_VIEW,
        build=lambda fact: compute_quarterly_arr(fact.select(*columns), lazy=True),
    )


def _clustered(rows: DataFrame, table: tables.Table) -> DataFrame:
    if not table.cluster_by:
        return rows
    return rows.hint("rebalance", *table.cluster_by).sortWithinPartitions(
        *table.cluster_by
    )


def _upsert_all(
    warehouse: Warehouse, staged_writes: dict[tables.Table, StagedWrite]
) -> dict[tables.Table, DataFrame]:
    with warehouse.transaction():
        if tables.FACT in staged_writes:
            define_views(warehouse)
        upserts = [
            partial(warehouse.upsert, table, staged)
            for table, staged in staged_writes.items()
        ]
        return dict(zip(staged_writes, run_concurrently(warehouse.spark, *upserts)))
