"""Queries for the individual cleaning steps and the silver tables that combine them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline import tables
from ledgerline.functions.amounts import with_amount
from ledgerline.jobs.loading import write_silver
from ledgerline.operators.sizing import repartition_if_small
from ledgerline.plans import dates, silver, taxonomy
from ledgerline.queries.common import (
    load_clean_articles,
    load_master_data,
    create_scratch_warehouse,
    records,
)
from ledgerline.sources.inputs import read_input
from ledgerline.tables import ARRIVAL_ORDER


def revenue_to_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's revenue into whole US dollars, with status, currency and FX rate."""
    return with_amount(
        repartition_if_small(records(spark, data_dir), ARRIVAL_ORDER), "revenue"
    ).select(
        *ARRIVAL_ORDER,
        "arr_status",
        "arr_usd",
        "parse_method",
        "source_currency",
        "fx_rate_applied",
        "currency_inferred",
    )


def date_conventions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch's date formats and inferred day/month order."""
    return dates.conventions(records(spark, data_dir))


def date_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's date, reporting its format and any day/month ambiguity."""
    raw_df = records(spark, data_dir)
    repartitioned_df = repartition_if_small(raw_df, ARRIVAL_ORDER)
    return dates.with_date(
        repartitioned_df, "published_date", dates.build_convention_lookup(raw_df)
    ).select(
        *ARRIVAL_ORDER,
        "published_date",
        "date_status",
        "date_family",
        "date_convention_used",
    )


def taxonomy_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lookup that maps each normalized label variant to a single taxonomy code."""
    return taxonomy.build_label_lookup(read_input(spark, data_dir, tables.CATEGORY_MAP))


def category_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category and industry label in use, with its taxonomy code and usage counts."""
    master = load_master_data(spark, data_dir)
    return taxonomy.count_label_usage(
        records(spark, data_dir), master.company_list, master.taxonomy
    )


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the surrogate keys and hashes that trace each raw record to the gold tables."""
    return silver.build_record_keys(
        repartition_if_small(records(spark, data_dir), ARRIVAL_ORDER)
    )


def silver_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver companies table, with typed columns and industry codes."""
    companies = load_master_data(spark, data_dir).silver_companies
    return create_scratch_warehouse(spark).replace(tables.SILVER_COMPANIES, companies)


def silver_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver articles table, with each record's raw values, parsed values and statuses."""
    articles = load_clean_articles(spark, data_dir)
    return write_silver(
        create_scratch_warehouse(spark), articles.records, articles.master
    )
