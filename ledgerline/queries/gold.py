"""Queries that build each gold table from the raw records and write it with its declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline import tables
from ledgerline.jobs.companies import load_company_list
from ledgerline.jobs.loading import quarantine_unloadable_rows, stage_silver
from ledgerline.operators.selection import union_all
from ledgerline.plans import batch_rules, gold, manifests
from ledgerline.plans.model import build_gold_tables
from ledgerline.queries.common import (
    load_clean_articles,
    load_master_data,
    create_scratch_warehouse,
    records,
)
from ledgerline.runtime import run_concurrently
from ledgerline.sources.csv_export import CsvExports
from ledgerline.sources.scratch import scratch_path, store


def dim_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the company dimension, with deterministic keys and size categories."""
    warehouse = create_scratch_warehouse(spark)
    load_company_list(warehouse, load_master_data(spark, data_dir))
    return warehouse.read(tables.DIM_COMPANY)


def dim_article(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the article dimension from the latest records, quarantining those without an ID."""
    warehouse = create_scratch_warehouse(spark)
    articles = load_clean_articles(spark, data_dir)
    dim_df = gold.articles(articles.silver)
    missing_id_df = batch_rules.records_without_id(articles.records)
    with warehouse.transaction():
        written_df, _ = run_concurrently(
            spark,
            lambda: warehouse.replace(tables.DIM_ARTICLE, dim_df),
            lambda: warehouse.replace(tables.VIOLATING_RECORDS, missing_id_df),
        )
    return tables.DIM_ARTICLE.public(written_df)


def fact_arr_observation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ARR fact table (at most one row per article), quarantining invalid candidates."""
    warehouse = create_scratch_warehouse(spark)
    articles = load_clean_articles(spark, data_dir)
    outcomes = articles.stored_outcomes()
    fact_df = gold.audited_fact(outcomes, articles.master.founding_years)
    with warehouse.transaction():
        written_df, _ = run_concurrently(
            spark,
            lambda: warehouse.replace(tables.FACT, fact_df),
            lambda: quarantine_unloadable_rows(warehouse, outcomes),
        )
    return tables.FACT.public(written_df)


def quarantine_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine amount, company and date failures with stage, reason, raw value and lineage."""
    failures = gold.quarantine(load_clean_articles(spark, data_dir).parsed)
    return create_scratch_warehouse(spark).replace(tables.QUARANTINE, failures)


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize the star schema by joining each observation to its article and company."""
    return load_clean_articles(spark, data_dir).star


def ai_articles_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 2022-2024 AI articles reporting over $50M, with company data, and export to CSV."""
    export_df = store(
        tables.AI_EXPORT.public(load_clean_articles(spark, data_dir).ai_articles)
    )
    CsvExports(spark, scratch_path(spark, "exports")).publish(
        {tables.AI_EXPORT: export_df}
    )
    return export_df


def gold_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the five gold tables as CSV, then read each back and summarize its contents."""
    master = load_master_data(spark, data_dir)
    exports = CsvExports(spark, scratch_path(spark, "exports"))
    exports.publish(
        build_gold_tables(stage_silver(records(spark, data_dir), master), master)
    )
    return union_all(
        manifests.content_summary(table.name, exports.read(table))
        for table in tables.GOLD_TABLES
    )
