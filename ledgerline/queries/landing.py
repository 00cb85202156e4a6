"""Queries that validate source files and ingest them into the bronze layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline import tables
from ledgerline.jobs import landing
from ledgerline.operators.sizing import repartition_if_small
from ledgerline.queries.common import read_delivered_files, create_scratch_warehouse
from ledgerline.sources import article_csv
from ledgerline.sources.csv_records import split_files
from ledgerline.sources.inputs import read_input


def schema_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, added and retyped columns per article file, and whether its batch can load."""
    files = repartition_if_small(
        read_input(spark, data_dir, tables.ARTICLE_FILES), ["file_name"]
    )
    return article_csv.with_batch_verdict(
        landing.validate_article_files(split_files(files))
    )


def bronze_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest article CSV records unchanged, with source file, row number and batch ID."""
    return tables.BRONZE_ARTICLES.public(_ingest_bronze_articles(spark, data_dir))


def bronze_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns added by sources, read from bronze with their schema version."""
    return article_csv.added_cells(_ingest_bronze_articles(spark, data_dir))


def bronze_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest company JSON entries as strings, with source file, row number and batch ID."""
    warehouse = create_scratch_warehouse(spark)
    landing.land_company_files(
        warehouse, read_delivered_files(spark, data_dir, tables.COMPANY_FILES)
    )
    return warehouse.read(tables.BRONZE_COMPANIES)


def _ingest_bronze_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    warehouse = create_scratch_warehouse(spark)
    landing.land_article_files(
        warehouse, read_delivered_files(spark, data_dir, tables.ARTICLE_FILES)
    )
    return warehouse.read(tables.BRONZE_ARTICLES)
