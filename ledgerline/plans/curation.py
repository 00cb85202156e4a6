"""Review queues and reports for maintaining the company registry and its aliases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.text import (
    has_text,
    normalize_company_key,
    normalize_match_name,
)
from ledgerline.operators.components import connected_components
from ledgerline.operators.fuzzy import FuzzyIndex
from ledgerline.operators.joins import Lookup
from ledgerline.plans.matching import NO_MATCH, NameResolver
from ledgerline.settings import Settings
from ledgerline.sources.scratch import store

IS_UNMATCHED_NAME = f"match_method = '{NO_MATCH}' AND company_name_raw IS NOT NULL"


def build_spelling_forms(records_df: DataFrame, settings: Settings) -> DataFrame:
    """Return each non-blank company name with its record count, ``match_form`` and ``key_form``."""
    return (
        records_df.groupBy("company_name")
        .agg(F.count("*").alias("record_count"))
        .filter(has_text("company_name"))
        .withColumn(
            "match_form", normalize_match_name("company_name", settings.legal_suffixes)
        )
        .withColumn("key_form", normalize_company_key("company_name"))
    )


def find_misspellings(records_df: DataFrame, resolver: NameResolver) -> DataFrame:
    """Return normalized names that are missing from the registry but fuzzy-match an entry."""
    normalized_name = normalize_match_name(
        "company_name", resolver.settings.legal_suffixes
    ).alias("match_form")
    names_df = records_df.select("company_name").distinct().select(normalized_name)
    unmatched_df = names_df.join(resolver.index.entries, "match_form", "left_anti")
    return resolver.closest_entries(unmatched_df, resolver.settings.accept_score)


def build_review_queue(silver_df: DataFrame, resolver: NameResolver) -> DataFrame:
    """Return each unmatched company name with its best fuzzy-match candidate, if any.

    ``recoverable_records`` counts the observations that adding an alias would recover.
    """
    is_recoverable = (
        "article_id IS NOT NULL AND arr_usd > 0 AND date_status != 'invalid'"
    )
    unmatched_df = store(
        silver_df.filter(IS_UNMATCHED_NAME)
        .groupBy("company_name_raw")
        .agg(
            F.count("*").alias("record_count"),
            F.count_if(F.expr(is_recoverable)).alias("recoverable_records"),
            F.min("batch_id").alias("first_batch_id"),
            F.max("batch_id").alias("last_batch_id"),
        )
        .withColumn(
            "match_form",
            normalize_match_name("company_name_raw", resolver.settings.legal_suffixes),
        )
    )
    candidate_lookup = Lookup(
        resolver.closest_entries(unmatched_df, resolver.settings.review_score),
        ["match_form"],
    )
    return (
        candidate_lookup.onto(unmatched_df, spread_by=["company_name_raw"])
        .withColumnRenamed("company_name", "best_candidate")
        .drop("match_form")
    )


def suggest_aliases(review_queue_df: DataFrame) -> DataFrame:
    """Suggest an alias for each name from `build_review_queue` that has a candidate company."""
    return review_queue_df.filter("best_candidate IS NOT NULL").selectExpr(
        "company_name_raw AS alias_name", "best_candidate AS company_name"
    )


def cluster_unmatched_names(
    match_results_df: DataFrame, settings: Settings
) -> DataFrame:
    """Cluster unmatched normalized names into connected components of accepted fuzzy matches.

    ``suggested_form`` is the cluster's most frequent name and the one to add to the registry.
    """
    normalized_name = normalize_match_name(
        "company_name_raw", settings.legal_suffixes
    ).alias("match_form")
    counts_df = (
        match_results_df.filter(IS_UNMATCHED_NAME)
        .groupBy(normalized_name)
        .agg(F.count("*").alias("record_count"))
    )
    index = FuzzyIndex(counts_df.filter("match_form != ''"), "match_form")
    edges_df = index.matches(index.entries, settings.accept_score).selectExpr(
        "probe AS a", "entry AS b"
    )
    components_df = connected_components(edges_df).withColumnRenamed(
        "node", "match_form"
    )
    members_df = index.entries.join(components_df, "match_form", "left").selectExpr(
        "match_form", "record_count", "coalesce(component, match_form) AS cluster_id"
    )
    clusters_df = members_df.groupBy("cluster_id").agg(
        F.expr(
            "min_by(match_form, struct(-record_count, match_form)) AS suggested_form"
        ),
        F.expr("count(*) AS cluster_forms"),
        F.expr("sum(record_count) AS cluster_records"),
    )
    return (
        Lookup(clusters_df, ["cluster_id"])
        .onto(members_df, spread_by=["match_form"], how="inner")
        .select("match_form", "record_count", *clusters_df.columns)
    )
