"""Company name matching queries: the registry, entity resolution and manual review."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline import tables
from ledgerline.plans import curation, matching
from ledgerline.queries.common import load_clean_articles, load_master_data, records
from ledgerline.runtime import run_concurrently
from ledgerline.settings import DEFAULT_SETTINGS
from ledgerline.sources.inputs import read_input


def name_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw company name with the normalized forms used for matching and keys."""
    return curation.build_spelling_forms(records(spark, data_dir), DEFAULT_SETTINGS)


def company_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the canonical company name for each match key and the number of names sharing it."""
    return matching.build_registry(read_input(spark, data_dir, tables.COMPANY_METADATA))


def match_fuzzy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return misspelled names with their closest registry match and similarity score."""
    return curation.find_misspellings(
        records(spark, data_dir), load_master_data(spark, data_dir).resolver
    )


def entity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's canonical company name and match method."""
    return load_clean_articles(spark, data_dir).matched.select(
        *tables.ARRIVAL_ORDER, "company_name_raw", "company_name", "match_method"
    )


def match_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unmatched names with near matches and the observations a new alias would recover."""
    articles = load_clean_articles(spark, data_dir)
    # Join companies first so Catalyst parses only the unmatched records.
    matched, _ = run_concurrently(
        spark, lambda: articles.matched, lambda: articles.conventions
    )
    return curation.build_review_queue(
        articles.with_values(matched), articles.master.resolver
    )


def unmatched_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster unmatched name variants so that each new company is added only once."""
    articles = load_clean_articles(spark, data_dir)
    return curation.cluster_unmatched_names(articles.matched, articles.master.settings)
