"""Load articles into gold through strict loads, incremental loads, backfills or full rebuilds."""

from __future__ import annotations

import logging
import math
from collections import Counter
from collections.abc import Mapping, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline import tables
from ledgerline.jobs import merging
from ledgerline.jobs.batches import collect_batch_ids, filter_batches
from ledgerline.jobs.companies import read_company_list, with_approved_aliases
from ledgerline.jobs.landing import land_article_records
from ledgerline.jobs.merge_series import MOST_TURNS, MERGE_STEP, prepare_merge_series
from ledgerline.jobs.replay import Replay
from ledgerline.operators.sizing import is_small
from ledgerline.plans import batch_rules, gold, load_log
from ledgerline.plans.model import CleanArticles, MasterData
from ledgerline.plans.promoted import with_promoted
from ledgerline.runtime import run_concurrently
from ledgerline.settings import DEFAULT_SETTINGS, Settings
from ledgerline.sources.scratch import scratch_scope, store
from ledgerline.sources.warehouse import TableChange, StagedWrite, Warehouse

log = logging.getLogger(__name__)


def write_silver(
    warehouse: Warehouse, records: DataFrame, master: MasterData
) -> DataFrame:
    """Clean complete batches, overwrite their silver partitions and return the written rows.

    Applies the warehouse's approved aliases and promoted columns. Raises `ValueError` if the row
    count shows that records were dropped or duplicated.
    """
    silver = _clean_records(warehouse, records, master)
    if is_small(records):
        silver = silver.hint("rebalance", "batch_id")
    staged, landed_count = run_concurrently(
        warehouse.spark,
        lambda: warehouse.draft(tables.SILVER_ARTICLES, silver),
        records.count,
    )
    if staged.count != landed_count:
        raise ValueError(
            f"silver has {staged.count} rows for {landed_count} landed records"
        )
    return warehouse.replace_partitions(tables.SILVER_ARTICLES, staged)


def stage_silver(records: DataFrame, master: MasterData) -> DataFrame:
    """Clean complete batches and materialize them in scratch space for reuse across gold tables."""
    return store(tables.SILVER_ARTICLES.public(CleanArticles(records, master).silver))


def run_quality_checks(warehouse: Warehouse, silver: DataFrame) -> DataFrame:
    """Validate each stored silver batch separately, and save the results and violating records."""
    counted = batch_rules.with_repeat_counts(silver.select(*batch_rules.RULE_COLUMNS))
    with warehouse.transaction():
        results, _ = run_concurrently(
            warehouse.spark,
            lambda: warehouse.upsert(
                tables.BATCH_CHECKS, batch_rules.rule_results(counted)
            ),
            lambda: warehouse.upsert(
                tables.VIOLATING_RECORDS, batch_rules.violating_records(counted)
            ),
        )
    return results


def quarantine_unloadable_rows(warehouse: Warehouse, silver: DataFrame) -> None:
    """Record the rows excluded from gold because they lack an ID or a positive amount."""
    unloadable = batch_rules.unloadable_records(
        silver.select(*batch_rules.RULE_COLUMNS)
    )
    warehouse.upsert(tables.VIOLATING_RECORDS, unloadable)


def load_batches_strict(
    warehouse: Warehouse, records: DataFrame, master: MasterData
) -> DataFrame:
    """Load the batches in `records` in order, rejecting a whole batch on any constraint violation.

    Merges are prepared together as a series, but each accepted batch is committed separately, so
    earlier batches survive an interruption. Returns `LOAD_REPORT` rows with the table row counts
    after each batch.
    """
    spark = warehouse.spark
    silver_table = warehouse.declared(tables.SILVER_ARTICLES)
    with scratch_scope(spark):
        with warehouse.transaction():
            silver, _ = run_concurrently(
                spark,
                lambda: store(
                    silver_table.public(_clean_records(warehouse, records, master))
                ),
                lambda: merging.merge(
                    warehouse, tables.DIM_COMPANY, master.dim_company
                ),
            )
            for table in load_log.LOGGED_TABLES:
                warehouse.apply(table, TableChange())
            violations = _count_violations_by_batch(warehouse, silver)

        pending = [
            batch_id
            for batch_id, violation_count in violations.items()
            if not violation_count
        ]
        batch_changes, report_rows = {}, []
        for batch_id, violation_count in violations.items():
            if not violation_count and batch_id not in batch_changes:
                batch_changes = _prepare_batch_changes(
                    warehouse, silver, pending[:MOST_TURNS], master
                )
                pending = pending[MOST_TURNS:]
            with warehouse.transaction():
                for table, change in zip(
                    load_log.LOGGED_TABLES, batch_changes.get(batch_id, ())
                ):
                    warehouse.apply(table, change)
            row_counts = map(warehouse.row_count, tables.STAR_TABLES)
            report_rows.append(
                dict(
                    zip(
                        tables.LOAD_REPORT.columns,
                        (batch_id, not violation_count, violation_count, *row_counts),
                    )
                )
            )
        merging.define_views(warehouse)
        if not report_rows:
            return tables.LOAD_REPORT.empty(spark)
        report = spark.createDataFrame(pa.Table.from_pylist(report_rows))
        return warehouse.upsert(tables.LOAD_REPORT, report.coalesce(1))


def ingest(warehouse: Warehouse, records: DataFrame, master: MasterData) -> list[str]:
    """Append the new batches in `records` to bronze, then run `load_pending`."""
    land_article_records(warehouse, records)
    return load_pending(warehouse, master)


def load_pending(warehouse: Warehouse, master: MasterData) -> list[str]:
    """Clean and merge bronze batches that are new or have new records, and return their IDs.

    Records that would violate a constraint are quarantined. The merges and the load log are
    committed atomically, so an interrupted run leaves the same batches pending.
    """
    sizes = get_landed_batch_sizes(warehouse)
    pending = collect_batch_ids(
        sizes.join(warehouse.read(tables.LOAD_LOG), sizes.columns, "left_anti")
    )
    with scratch_scope(warehouse.spark), warehouse.transaction():
        merging.define_views(warehouse)
        if pending:
            records = filter_batches(warehouse.read(tables.BRONZE_ARTICLES), pending)
            silver = write_silver(warehouse, records, master)
            snapshots = {
                table: warehouse.read(table) for table in load_log.LOGGED_TABLES
            }
            row_counts = {table: warehouse.row_count(table) for table in snapshots}
            compute_growth = partial(
                load_log.table_growth, silver, snapshots, row_counts
            )
            run_concurrently(
                warehouse.spark,
                lambda: warehouse.upsert(tables.LOAD_LOG, compute_growth()),
                lambda: merging.merge_gold(warehouse, silver, master),
                lambda: quarantine_unloadable_rows(warehouse, silver),
            )
    return pending


def get_landed_batch_sizes(warehouse: Warehouse) -> DataFrame:
    """Return each batch's ``record_count`` from the bronze log."""
    by_batch = warehouse.read(tables.BRONZE_LOG).groupBy("batch_id")
    return by_batch.agg(F.sum("record_count").alias("record_count"))


def reprocess(
    warehouse: Warehouse, master: MasterData, first_batch: str, last_batch: str
) -> None:
    """Reprocess an inclusive range of bronze batches and merge the result.

    Refreshes the range's silver partitions and the fact table, plus the article dimension and the
    quarantine table if they exist. Rows from later-arriving records are never overwritten.
    Unchanged rows are skipped, so the operation is idempotent.

    Batches are committed in smaller ranges. Rerunning an interrupted call skips the completed
    ranges.
    """
    targets = [
        tables.FACT,
        *filter(warehouse.has, (tables.DIM_ARTICLE, tables.QUARANTINE)),
    ]

    def process_batches(batch_ids: list[str]) -> None:
        records = filter_batches(warehouse.read(tables.BRONZE_ARTICLES), batch_ids)
        silver = write_silver(warehouse, records, master)
        run_concurrently(
            warehouse.spark,
            lambda: merging.merge_gold(
                warehouse, silver, master, targets, skip_equal=True
            ),
            lambda: quarantine_unloadable_rows(warehouse, silver),
        )

    in_range = F.col("batch_id").between(first_batch, last_batch)
    replay = Replay(
        warehouse,
        "backfill",
        f"{first_batch, last_batch} {_cleaning_rules_fingerprint(warehouse, master)}",
    )
    replay.run(get_landed_batch_sizes(warehouse).filter(in_range), process_batches)
    replay.finish()


def rebuild(
    warehouse: Warehouse,
    aliases: DataFrame,
    category_map: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    budget: float = math.inf,
) -> bool:
    """Rebuild silver, the star schema and the quarantine table by replaying all of bronze.

    Bronze is cleaned one batch range at a time into a staging silver table hidden from readers, and
    gold is then built from it in one pass. Rerunning an interrupted call skips the completed
    ranges, unless the master data or settings have changed. The existing tables stay in place until
    all replacements are written and validated.

    Pauses after about `budget` records to fit a maintenance window. Returns True once complete.
    """
    spark = warehouse.spark
    staging_warehouse = warehouse.aside("rebuild")

    def clean_batches(batch_ids: list[str]) -> None:
        write_silver(
            staging_warehouse,
            filter_batches(warehouse.read(tables.BRONZE_ARTICLES), batch_ids),
            master,
        )

    def stage_table(table: tables.Table) -> StagedWrite:
        silver = staging_warehouse.read(tables.SILVER_ARTICLES)
        rows = merging.build_gold_source(table, silver, master, clustered=True)
        return merging.stage_and_validate(warehouse, table, rows, clustered=True)

    with scratch_scope(spark):
        master = MasterData(
            read_company_list(warehouse), aliases, category_map, settings
        )
        master = with_approved_aliases(warehouse, master)
        replay = Replay(
            warehouse, "rebuild", _cleaning_rules_fingerprint(warehouse, master)
        )
        if not replay.run(get_landed_batch_sizes(warehouse), clean_batches, budget):
            return False
        with warehouse.transaction():
            _, *staged_writes = run_concurrently(
                spark,
                lambda: warehouse.replace(
                    tables.SILVER_COMPANIES, master.silver_companies
                ),
                *[partial(stage_table, table) for table in tables.STAR_TABLES],
            )
            for table, staged in zip(tables.STAR_TABLES, staged_writes):
                warehouse.replace(table, staged)
            warehouse.take_over(tables.SILVER_ARTICLES, staging_warehouse)
            staging_warehouse.clear(tables.SILVER_ARTICLES)
            replay.finish()
            merging.define_views(warehouse)
    return True


def _clean_records(
    warehouse: Warehouse, records: DataFrame, master: MasterData
) -> DataFrame:
    silver = CleanArticles(records, with_approved_aliases(warehouse, master)).silver
    return with_promoted(silver, warehouse.added_columns(tables.SILVER_ARTICLES))


def _cleaning_rules_fingerprint(warehouse: Warehouse, master: MasterData) -> str:
    """Return a fingerprint of all cleaning inputs other than the records themselves."""
    aliases_version = warehouse.version_of([tables.STORED_ALIASES])
    return f"{master.digest()} {aliases_version} {warehouse.added_columns(tables.SILVER_ARTICLES)}"


def _count_violations_by_batch(
    warehouse: Warehouse, silver: DataFrame
) -> Mapping[str, int]:
    violations = Counter()
    for check in sorted(run_quality_checks(warehouse, silver).collect()):
        violations[check.batch_id] += check.violations
        if not check.passed:
            log_args = check.batch_id, check.violations, check.rule_name
            log.warning("batch %s is refused: %d record(s) violate %s", *log_args)
    return violations


def _prepare_batch_changes(
    warehouse: Warehouse, silver: DataFrame, batch_ids: list[str], master: MasterData
) -> dict[str, Sequence[TableChange]]:
    """Prepare each batch's changes to `LOGGED_TABLES`. The batches must have no violations."""
    rows = filter_batches(silver, batch_ids)
    standard_rows = tables.SILVER_ARTICLES.supplied(rows)
    source_builders = {
        tables.DIM_ARTICLE: lambda: gold.to_article_rows(rows),
        tables.FACT: lambda: gold.build_fact_versions(
            standard_rows, master.founding_years
        ),
        tables.QUARANTINE: lambda: gold.to_quarantine_rows(
            gold.explode_failures(standard_rows)
        ),
    }
    step_index = F.array_position(F.lit(batch_ids), F.col("batch_id")).cast("int") - 1

    def prepare_changes(table: tables.Table) -> list[TableChange]:
        source = source_builders[table]().withColumn(MERGE_STEP, step_index)
        return prepare_merge_series(
            warehouse, table, source, len(batch_ids), merging.GOLD_MERGE_RULES[table]
        )

    tasks = [partial(prepare_changes, table) for table in load_log.LOGGED_TABLES]
    return dict(zip(batch_ids, zip(*run_concurrently(warehouse.spark, *tasks))))
