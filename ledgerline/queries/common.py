"""Shared helpers for loading the input tables from a data directory."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import tables
from ledgerline.plans import gold
from ledgerline.plans.model import CleanArticles, MasterData
from ledgerline.sources import inbox
from ledgerline.sources.inputs import read_input
from ledgerline.sources.scratch import scratch_path, store
from ledgerline.sources.warehouse import Warehouse

# The fact columns that every report reads.
BASE_FACT_COLUMNS = ("article_id", "company_key", "observed_date", "arr_usd")


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw article records."""
    return read_input(spark, data_dir, tables.ARTICLE_RECORDS)


def load_master_data(spark: SparkSession, data_dir: str) -> MasterData:
    """Load the company list, aliases and taxonomy with the default settings."""
    sources = (tables.COMPANY_METADATA, tables.COMPANY_ALIASES, tables.CATEGORY_MAP)
    return MasterData(*[read_input(spark, data_dir, table) for table in sources])


def load_clean_articles(spark: SparkSession, data_dir: str) -> CleanArticles:
    """Load all raw article records along with the master data used to clean them."""
    return CleanArticles(records(spark, data_dir), load_master_data(spark, data_dir))


def materialize_facts(articles: CleanArticles, *extra_columns: str) -> DataFrame:
    """Materialize `BASE_FACT_COLUMNS` and `extra_columns` so reports avoid recomputing facts."""
    return store(
        gold.observations(articles.parsed).select(*BASE_FACT_COLUMNS, *extra_columns)
    )


def get_latest_batch_id(df: DataFrame) -> str | None:
    """Return the maximum batch ID, or None if there are no rows."""
    return df.agg(F.max("batch_id")).first()[0]


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty scratch warehouse with a unique view name prefix."""
    return Warehouse(spark, scratch_path(spark, "warehouse"), f"vw_{uuid.uuid4().hex}_")


def unpack_archive(spark: SparkSession, data_dir: str, archive: tables.Table) -> str:
    """Extract the source files in an archive table to an inbox directory and return its path."""
    path = scratch_path(spark, "inbox")
    inbox.unpack(read_input(spark, data_dir, archive), path)
    return path


def read_delivered_files(
    spark: SparkSession, data_dir: str, archive: tables.Table
) -> DataFrame:
    """Extract the archived source files and read them from the file system."""
    return inbox.read_inbox(spark, unpack_archive(spark, data_dir, archive))
