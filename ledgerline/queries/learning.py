"""Machine learning queries: embeddings, classification, clustering and ARR estimation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline import tables
from ledgerline.functions.keys import article_key
from ledgerline.jobs.summaries import report_metric
from ledgerline.jobs.vectors import store_encodings
from ledgerline.learning import arr_estimate, categories, encoder, topics
from ledgerline.plans import similarity
from ledgerline.plans.arr_series import compute_latest_arr
from ledgerline.plans.taxonomy import Taxonomy
from ledgerline.queries.common import (
    load_clean_articles,
    create_scratch_warehouse,
    materialize_facts,
)
from ledgerline.settings import DEFAULT_SETTINGS
from ledgerline.sources.inputs import read_input
from ledgerline.sources.scratch import store


def article_embedding_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and store a 384-dimensional embedding of each article's latest title and summary."""
    texts = load_clean_articles(spark, data_dir).latest_texts
    embeddings = encoder.encode_articles(texts, DEFAULT_SETTINGS.embedding_dimensions)
    warehouse = create_scratch_warehouse(spark)
    return store_encodings(warehouse, embeddings).drop("embedded_at", "version_count")


def category_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a taxonomy code for each article from its title and summary."""
    taxonomy = Taxonomy(read_input(spark, data_dir, tables.CATEGORY_MAP))
    texts = load_clean_articles(spark, data_dir).latest_texts
    articles = taxonomy.with_code(texts, "category_raw", "category_std")
    articles_with_key = articles.withColumn("article_sk", article_key("article_id"))
    predictions = store(categories.predict_categories(articles_with_key))
    report_metric(
        create_scratch_warehouse(spark),
        "category_classifier",
        categories.holdout_accuracy(predictions),
    )
    return predictions


def article_topic_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster article embeddings into eight topics for comparison with the curated taxonomy."""
    vectors = similarity.current_vectors(
        read_input(spark, data_dir, tables.ARTICLE_EMBEDDINGS)
    )
    return topics.cluster_topics(
        similarity.full_width_vectors(vectors, DEFAULT_SETTINGS)
    )


def company_arr_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each company's ARR from its attributes, even if it has no reported ARR."""
    articles = load_clean_articles(spark, data_dir)
    latest_arr = compute_latest_arr(materialize_facts(articles))
    estimates = arr_estimate.estimate_arr(articles.master.dim_company, latest_arr)
    report_metric(
        create_scratch_warehouse(spark),
        "company_arr_estimate",
        arr_estimate.holdout_error(estimates),
    )
    return estimates
