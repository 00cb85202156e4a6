"""Apply incoming company files to an existing warehouse without rereading article files."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from ledgerline import tables
from ledgerline.jobs import landing, loading, merging
from ledgerline.jobs.ai_export import renew_ai_export
from ledgerline.jobs.companies import read_company_list, with_approved_aliases
from ledgerline.jobs.run import load_master_data, publish_if_stale
from ledgerline.plans import changes, rematching
from ledgerline.plans.model import MasterData
from ledgerline.runtime import run_concurrently
from ledgerline.sources.inbox import fresh_batch_id, read_inbox
from ledgerline.sources.scratch import scratch_scope, store
from ledgerline.sources.warehouse import Warehouse


def refresh_companies(
    warehouse: Warehouse,
    inbox: str,
    master: MasterData,
    output_dir: str,
    batch_id: str | None = None,
) -> DataFrame:
    """Ingest the JSON files in `inbox` and update silver, gold and the CSV exports to match.

    Valid records are appended to the stored company list; invalid records and unreadable files are
    logged in `COMPANY_FILE_PROBLEMS`. `master` supplies the aliases, taxonomy and settings, plus
    the initial company list if none is stored yet. Every distinct company name is rematched, but
    only records whose match or company founding year has changed are merged. Bronze articles and
    the quarantine are unchanged.

    Returns `changes.observation_changes`, so a rerun with the same files returns no rows.
    """
    spark = warehouse.spark
    new_batch_id = fresh_batch_id()
    files_df = read_inbox(spark, inbox, batch_id, unlabelled=new_batch_id)
    files_df = landing.relabel_unchanged_files(
        warehouse, tables.COMPANY_FILE_LOG, files_df, new_batch_id
    )
    with warehouse.transaction():
        if not warehouse.has(tables.BRONZE_COMPANY_METADATA):
            warehouse.replace(tables.BRONZE_COMPANY_METADATA, master.company_list)
        run_concurrently(
            spark,
            lambda: landing.land_company_files(warehouse, files_df),
            lambda: renew_ai_export(warehouse, master.settings),
        )
    old_fact_df = warehouse.read(tables.FACT)
    old_export_df = warehouse.read(tables.AI_EXPORT)

    with scratch_scope(spark), warehouse.transaction():
        master = replace(master, company_list=read_company_list(warehouse))
        run_concurrently(
            spark,
            lambda: load_master_data(warehouse, master, master.digest()),
            lambda: _rematch_companies(
                warehouse, with_approved_aliases(warehouse, master)
            ),
        )
    publish_if_stale(warehouse, output_dir, master.settings)
    return changes.observation_changes(
        facts=(old_fact_df, warehouse.read(tables.FACT)),
        exports=(old_export_df, warehouse.read(tables.AI_EXPORT)),
    )


def _rematch_companies(warehouse: Warehouse, master: MasterData) -> None:
    silver_df = warehouse.read(tables.SILVER_ARTICLES)
    outdated_df = rematching.find_outdated_matches(
        silver_df, warehouse.read(tables.FACT), master
    )
    affected_df = store(rematching.with_updated_match(silver_df, outdated_df))
    rematched_df = affected_df.filter("_is_rematched")
    target_tables = (tables.DIM_ARTICLE, tables.FACT)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.upsert(
            tables.SILVER_ARTICLES, rematched_df.hint("rebalance", "batch_id")
        ),
        lambda: merging.merge_gold(
            warehouse, affected_df, master, target_tables, skip_equal=True
        ),
        lambda: loading.quarantine_unloadable_rows(warehouse, rematched_df),
    )
