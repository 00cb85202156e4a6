"""Queries that run the load and update jobs end to end, each starting from an empty warehouse."""

from __future__ import annotations

import uuid
from dataclasses import replace
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import tables
from ledgerline.jobs import catalog, companies, landing, latest_arr, loading, merging
from ledgerline.jobs.aliases import approve_aliases
from ledgerline.jobs.batches import collect_batch_ids, exclude_batches
from ledgerline.jobs.change_feed import read_changes_since
from ledgerline.jobs.company_refresh import refresh_companies
from ledgerline.jobs.promotion import promote_columns
from ledgerline.jobs.refresh import load_history, refresh
from ledgerline.jobs.run import publish, run
from ledgerline.operators.merge import with_merge_action
from ledgerline.operators.selection import union_all
from ledgerline.plans import curation, gold, history, manifests
from ledgerline.plans.load_log import LOGGED_TABLES
from ledgerline.plans.model import MasterData
from ledgerline.queries import common
from ledgerline.runtime import run_concurrently
from ledgerline.sources.csv_export import CsvExports
from ledgerline.sources.scratch import scratch_path, store

# Batch range to reprocess once the parser supports amounts like "USD 5M".
BACKFILL_RANGE = ("BATCH_20240101T000000", "BATCH_20241231T235959")
# Columns that sources have started sending, mapped to their types.
DELIVERED_COLUMNS = {"edition": "text", "paywalled": "flag"}


def arr_warehouse_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on delivered files and return facts with their article and company."""
    master = common.load_master_data(spark, data_dir)
    inboxes = run_concurrently(
        spark,
        lambda: common.unpack_archive(spark, data_dir, tables.ARTICLE_FILES),
        lambda: common.unpack_archive(spark, data_dir, tables.COMPANY_FILES),
    )
    result = run(
        *inboxes,
        scratch_path(spark, "output"),
        company_metadata=master.company_list,
        aliases=master.aliases,
        category_map=master.category_map,
    )
    source_tables = (
        tables.FACT,
        tables.DIM_ARTICLE,
        tables.DIM_COMPANY,
        tables.AI_EXPORT,
    )
    return gold.denormalize_facts(*map(result.warehouse.read, source_tables))


def scheduled_refresh_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each delivered batch to a preloaded warehouse and return the changes in latest ARR."""
    warehouse = common.create_scratch_warehouse(spark)
    master = common.load_master_data(spark, data_dir)
    inbox, _ = run_concurrently(
        spark,
        lambda: common.unpack_archive(spark, data_dir, tables.ARTICLE_FILES),
        lambda: load_history(warehouse, common.records(spark, data_dir), master),
    )
    return refresh(warehouse, inbox, master, scratch_path(spark, "output")).changes


def alias_approval_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approve all near matches in the review queue and return recovered records and their impact."""
    warehouse = common.create_scratch_warehouse(spark)
    master = common.load_master_data(spark, data_dir)
    load_history(warehouse, common.records(spark, data_dir), master)
    queue_df = curation.build_review_queue(
        warehouse.read(tables.SILVER_ARTICLES), master.resolver
    )
    return approve_aliases(warehouse, store(curation.suggest_aliases(queue_df)), master)


def company_refresh_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply delivered company files to a preloaded warehouse and return changed observations."""
    warehouse = common.create_scratch_warehouse(spark)
    master = common.load_master_data(spark, data_dir)
    inbox, _ = run_concurrently(
        spark,
        lambda: common.unpack_archive(spark, data_dir, tables.COMPANY_FILES),
        lambda: load_history(warehouse, common.records(spark, data_dir), master),
    )
    return refresh_companies(warehouse, inbox, master, scratch_path(spark, "output"))


def column_promotion_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all valid deliveries, promote `DELIVERED_COLUMNS`, and return the articles."""
    warehouse = common.create_scratch_warehouse(spark)
    master = common.load_master_data(spark, data_dir)
    files_df, _ = run_concurrently(
        spark,
        lambda: common.read_delivered_files(spark, data_dir, tables.ARTICLE_FILES),
        lambda: landing.land_article_records(
            warehouse, common.records(spark, data_dir)
        ),
    )
    files_df = exclude_batches(
        files_df, collect_batch_ids(warehouse.read(tables.BRONZE_LOG))
    )
    landing.land_article_files(warehouse, files_df, landing.SchemaPolicy.PER_BATCH)
    loading.load_pending(warehouse, master)
    promote_columns(warehouse, DELIVERED_COLUMNS)
    base_columns = (
        "article_sk",
        "article_id",
        "company_key",
        "title",
        "published_date",
    )
    return warehouse.read(tables.DIM_ARTICLE).select(*base_columns, *DELIVERED_COLUMNS)


def warehouse_catalog_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the history to the catalog, then load the latest batch.

    Return summaries of the data visible to new sessions after each load.
    """
    warehouse = common.create_scratch_warehouse(spark)
    master = common.load_master_data(spark, data_dir)
    history_df, latest_df = _split_latest_batch(common.records(spark, data_dir), master)
    namespace = f"arr_{uuid.uuid4().hex}"

    def summarize_table(load_num: int, name: str) -> pa.Table:
        df = catalog.run_query(spark, namespace, f"SELECT * FROM {name}")
        return (
            manifests.amount_summary(name, df)
            .selectExpr(f"{load_num} load_num", "*")
            .toArrow()
        )

    def summarize_catalog(load_num: int) -> list[pa.Table]:
        return run_concurrently(
            spark,
            *[
                partial(summarize_table, load_num, name)
                for name in catalog.PUBLISHED_NAMES
            ],
        )

    merging.merge_gold(warehouse, history_df, master)
    catalog.publish_to_catalog(warehouse, namespace)
    initial_summaries = summarize_catalog(1)
    merging.merge_gold(warehouse, latest_df, master, LOGGED_TABLES)
    all_summaries = pa.concat_tables(
        initial_summaries + summarize_catalog(2), promote_options="default"
    )
    return spark.createDataFrame(all_summaries)


def warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load batches in order, rejecting any that violate a constraint, and report each outcome."""
    articles = common.load_clean_articles(spark, data_dir)
    warehouse = common.create_scratch_warehouse(spark)
    return loading.load_batches_strict(warehouse, articles.records, articles.master)


def incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the history in one run and the latest batch in the next, and return the load log."""
    warehouse = common.create_scratch_warehouse(spark)
    master = common.load_master_data(spark, data_dir)
    records_df = common.records(spark, data_dir)
    loading.ingest(
        warehouse,
        records_df.filter(F.col("batch_id") < common.get_latest_batch_id(records_df)),
        master,
    )
    loading.ingest(warehouse, records_df, master)
    return tables.LOAD_LOG.public(warehouse.read(tables.LOAD_LOG))


def backfill_reprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess `BACKFILL_RANGE` with the parser fix and return facts with their backfill action."""
    warehouse = common.create_scratch_warehouse(spark)
    articles = common.load_clean_articles(spark, data_dir)
    master = articles.master
    with warehouse.transaction():
        before_df, _ = run_concurrently(
            spark,
            lambda: warehouse.replace(tables.FACT, articles.audited_fact),
            lambda: landing.land_article_records(warehouse, articles.records),
        )
    updated_master = replace(
        master, settings=replace(master.settings, read_leading_usd=True)
    )
    loading.reprocess(warehouse, updated_master, *BACKFILL_RANGE)
    after_df = history.with_backfill_action(warehouse.read(tables.FACT), before_df)
    return tables.FACT.public(after_df, "backfill_action")


def full_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild gold from stored bronze only and summarize the keys of each table and the view."""
    warehouse = common.create_scratch_warehouse(spark)
    master = common.load_master_data(spark, data_dir)
    landing.land_article_records(warehouse, common.records(spark, data_dir))
    warehouse.replace(tables.BRONZE_COMPANY_METADATA, master.company_list)
    loading.rebuild(warehouse, master.aliases, master.category_map)
    gold_dfs = {table.name: warehouse.read(table) for table in tables.STAR_TABLES}
    gold_dfs[merging.LATEST_VIEW] = warehouse.view(merging.LATEST_VIEW)
    return union_all(manifests.key_summary(name, df) for name, df in gold_dfs.items())


def resumed_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild over two maintenance windows and return each batch's replay count and row counts."""
    warehouse = common.create_scratch_warehouse(spark)
    master = common.load_master_data(spark, data_dir)
    landing.land_article_records(warehouse, common.records(spark, data_dir))
    warehouse.replace(tables.BRONZE_COMPANY_METADATA, master.company_list)
    rebuild = partial(loading.rebuild, warehouse, master.aliases, master.category_map)
    if not rebuild(budget=warehouse.row_count(tables.BRONZE_ARTICLES) / 3):
        rebuild()
    report = warehouse.read(tables.REPLAY_LOG).groupBy("batch_id", "record_count")
    report = report.agg(F.count("*").alias("times_cleaned"))
    for count_column, table in (
        ("silver_rows", tables.SILVER_ARTICLES),
        ("fact_rows", tables.FACT),
    ):
        counts_df = (
            warehouse.read(table)
            .groupBy("batch_id")
            .agg(F.count("*").alias(count_column))
        )
        report = report.join(counts_df, "batch_id", "left")
    return report.fillna(0)


def latest_arr_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the latest batch to the latest ARR table and return the companies that changed."""
    warehouse = common.create_scratch_warehouse(spark)
    master = common.load_master_data(spark, data_dir)
    for silver_df in _split_latest_batch(common.records(spark, data_dir), master):
        merging.merge_gold(warehouse, silver_df, master, [tables.FACT])
        changes_df = latest_arr.catch_up(warehouse)
    return changes_df


def fact_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest batch into the fact table and return the resulting change feed."""
    warehouse = common.create_scratch_warehouse(spark)
    master = common.load_master_data(spark, data_dir)
    for silver_df in _split_latest_batch(common.records(spark, data_dir), master):
        version_before = warehouse.version
        merging.merge_gold(warehouse, silver_df, master, [tables.FACT])
    return read_changes_since(warehouse, tables.FACT, version_before).selectExpr(
        *tables.FACT.key,
        "change_kind",
        "array_join(changed_columns, ',') AS changed_columns",
        "after.company_key",
        "before.batch_id AS previous_batch_id",
        "before.observed_date AS previous_observed_date",
        "after.observed_date",
        "before.arr_usd AS previous_arr_usd",
        "after.arr_usd",
    )


def gold_csv_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the history, then only the latest batch's changes, and summarize the final CSVs."""
    warehouse = common.create_scratch_warehouse(spark)
    master = common.load_master_data(spark, data_dir)
    output_dir = scratch_path(spark, "output")
    for silver_df in _split_latest_batch(common.records(spark, data_dir), master):
        merging.merge_gold(warehouse, silver_df, master, skip_equal=True)
        publish(warehouse, output_dir)
    exports = CsvExports(spark, f"{output_dir}/exports")
    return union_all(
        manifests.content_summary(table.name, exports.read(table))
        for table in tables.GOLD_TABLES
    )


def fact_merge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest batch into a fact table of all earlier batches and return the result."""
    warehouse = common.create_scratch_warehouse(spark)
    articles = common.load_clean_articles(spark, data_dir)
    latest_batch_id, silver_df = run_concurrently(
        spark,
        lambda: common.get_latest_batch_id(articles.records),
        lambda: articles.parsed,
    )
    history_df, latest_df = (
        gold.audited_fact(
            silver_df.filter(batch_filter), articles.master.founding_years
        )
        for batch_filter in (
            F.col("batch_id") < latest_batch_id,
            F.col("batch_id") == latest_batch_id,
        )
    )
    target_df = warehouse.replace(tables.FACT, history_df)
    upserted_df = merging.merge(
        warehouse, tables.FACT, latest_df, merging.GOLD_MERGE_RULES[tables.FACT]
    )
    merged_df = with_merge_action(
        warehouse.read(tables.FACT), target_df, upserted_df, tables.FACT.key
    )
    return tables.FACT.public(merged_df, "merge_action", "updated_at")


def dim_company_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the delivered company files into the company dimension and return the result."""
    warehouse = common.create_scratch_warehouse(spark)
    master = common.load_master_data(spark, data_dir)
    files_df, _ = run_concurrently(
        spark,
        lambda: common.read_delivered_files(spark, data_dir, tables.COMPANY_FILES),
        lambda: companies.load_company_list(warehouse, master),
    )
    target_df = warehouse.read(tables.DIM_COMPANY)
    upserted_df = companies.apply_company_files(warehouse, files_df, master)
    merged_df = warehouse.read(tables.DIM_COMPANY)
    return with_merge_action(merged_df, target_df, upserted_df, tables.DIM_COMPANY.key)


def _split_latest_batch(
    records_df: DataFrame, master: MasterData
) -> tuple[DataFrame, DataFrame]:
    """Stage the records as silver rows and split them into (earlier batches, latest batch)."""
    latest_batch_id, silver_df = run_concurrently(
        records_df.sparkSession,
        lambda: common.get_latest_batch_id(records_df),
        lambda: loading.stage_silver(records_df, master),
    )
    return silver_df.filter(F.col("batch_id") < latest_batch_id), silver_df.filter(
        F.col("batch_id") == latest_batch_id
    )
