"""Reports on company ARR and the underlying news coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline import tables
from ledgerline.jobs import merging, summaries
from ledgerline.plans import arr_doubts, arr_series, coverage, gold, segments, sketches
from ledgerline.queries.common import (
    BASE_FACT_COLUMNS,
    load_clean_articles,
    create_scratch_warehouse,
    records,
    materialize_facts,
)
from ledgerline.runtime import run_concurrently
from ledgerline.sources.scratch import store


def company_arr_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each company's median ARR on its latest observed date from the warehouse view."""
    return _load_view(spark, data_dir, merging.LATEST_VIEW)


def top_companies_by_arr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten companies by latest ARR."""
    return arr_series.rank_top_companies(
        _load_view(spark, data_dir, merging.LATEST_VIEW)
    )


def company_arr_quarterly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ARR statistics and counts per company and calendar quarter from the warehouse view."""
    return _load_view(spark, data_dir, merging.QUARTERLY_VIEW)


def company_arr_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's quarter-over-quarter and year-over-year ARR growth."""
    return arr_series.growth(
        arr_series.compute_quarterly_arr(_load_facts(spark, data_dir, "date_status"))
    )


def company_arr_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return observations with recency rank, same-day statistics and gap to the previous report."""
    return arr_series.build_timeline(_load_facts(spark, data_dir, "arr_observation_id"))


def arr_quarter_end_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a snapshot of each company's last known ARR as of every quarter end."""
    return arr_series.build_quarter_end_snapshots(_load_facts(spark, data_dir))


def company_arr_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a long-term ARR trend for each company observed on at least three dates."""
    return arr_series.fit_arr_trend(_load_facts(spark, data_dir))


def article_arr_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each article to its company's last reported ARR before publication."""
    articles = load_clean_articles(spark, data_dir)
    article_dates = gold.articles(articles.parsed).select(
        "article_id", "company_key", "published_date"
    )
    return arr_series.join_prior_arr(
        *run_concurrently(
            spark, lambda: store(article_dates), lambda: materialize_facts(articles)
        )
    )


def same_day_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conflicting ARR values reported for the same company and date."""
    return arr_doubts.find_same_day_conflicts(_load_facts(spark, data_dir))


def arr_scale_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find parsed amounts that are order-of-magnitude outliers for their company and year."""
    return arr_doubts.find_scale_outliers(
        _load_facts(spark, data_dir, "arr_observation_id", "source_value_raw")
    )


def ambiguous_date_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how misparsed ambiguous dates would affect each company's quarters and latest ARR."""
    return arr_doubts.compute_ambiguous_date_exposure(
        _load_facts(spark, data_dir, "date_status")
    )


def currency_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much ARR per year depends on each fixed exchange rate and on range midpoints."""
    return arr_doubts.compute_currency_exposure(
        gold.observations(load_clean_articles(spark, data_dir).parsed)
    )


def segment_arr_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate latest ARR by industry and company size, with subtotals and a grand total."""
    articles = load_clean_articles(spark, data_dir)
    return segments.summarize_segments(
        materialize_facts(articles), articles.master.dim_company
    )


def industry_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three companies by ARR per industry and year, with their industry share."""
    articles = load_clean_articles(spark, data_dir)
    return segments.rank_industry_leaders(
        materialize_facts(articles), articles.master.dim_company
    )


def arr_by_company_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ARR quartiles by industry and company age, counting each company once per age."""
    articles = load_clean_articles(spark, data_dir)
    fact = gold.with_company_age(
        gold.observations(articles.parsed), articles.master.founding_years
    )
    materialized_fact = store(fact.select(*BASE_FACT_COLUMNS, "company_age_at_obs"))
    return segments.compute_arr_by_age(materialized_fact, articles.master.dim_company)


def company_coverage_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each company's news coverage, ARR observations and reliance on uncertain matches."""
    articles = load_clean_articles(spark, data_dir)
    article_attributes = gold.articles(articles.silver).select(
        "company_key",
        "company_match_method",
        "author",
        "published_date",
        "category_std",
    )
    materialized_dfs = run_concurrently(
        spark, lambda: store(article_attributes), lambda: materialize_facts(articles)
    )
    return coverage.build_company_profiles(
        articles.master.dim_company, *materialized_dfs
    )


def category_coverage_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's monthly article count and share of total coverage."""
    return coverage.compute_monthly_category_coverage(
        gold.articles(load_clean_articles(spark, data_dir).silver)
    )


def ai_qualification_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the AI export rows that qualify by category, industry or both."""
    articles = load_clean_articles(spark, data_dir)
    return coverage.summarize_ai_qualification(
        articles.ai_selection, articles.master.settings
    )


def arr_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of reported ARR per industry and year."""
    articles = load_clean_articles(spark, data_dir)
    return sketches.estimate_arr_quantiles(
        gold.observations(articles.parsed), articles.master.dim_company
    )


def batch_cardinality_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-batch and cumulative distinct counts of articles, company names and authors."""
    warehouse = create_scratch_warehouse(spark)
    summaries.sketch_new_batches(warehouse, records(spark, data_dir))
    return sketches.estimate_batch_cardinalities(warehouse.read(tables.BATCH_SKETCHES))


def frequent_failures_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequently quarantined raw values to help prioritize new cleaning rules."""
    return sketches.find_frequent_failures(
        gold.quarantine(load_clean_articles(spark, data_dir).parsed)
    )


def _load_facts(spark: SparkSession, data_dir: str, *extra_columns: str) -> DataFrame:
    return materialize_facts(load_clean_articles(spark, data_dir), *extra_columns)


def _load_view(spark: SparkSession, data_dir: str, view_name: str) -> DataFrame:
    warehouse = create_scratch_warehouse(spark)
    articles = load_clean_articles(spark, data_dir)
    warehouse.replace(tables.FACT, articles.audited_fact)
    merging.define_views(warehouse)
    return warehouse.view(view_name)
