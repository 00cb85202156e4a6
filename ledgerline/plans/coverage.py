"""News coverage reports by company, by category and month, and for the AI export."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.quantiles import group_medians
from ledgerline.settings import Settings
from ledgerline.sources.scratch import store


def build_company_profiles(
    dim_company_df: DataFrame, dim_article_df: DataFrame, fact_df: DataFrame
) -> DataFrame:
    """Return each company's top category and article, author and observation counts (0 if none)."""
    matched_df = dim_article_df.filter("company_key IS NOT NULL")
    article_stats_df = matched_df.groupBy("company_key").agg(
        F.expr("count(*) AS article_count"),
        F.expr(
            "count_if(company_match_method IN ('fuzzy', 'alias_lossy')) AS uncertain_match_count"
        ),
        F.expr("count(DISTINCT author) AS author_count"),
        F.expr("min(published_date) AS first_published"),
        F.expr("max(published_date) AS last_published"),
    )
    top_categories_df = (
        matched_df.groupBy("company_key", "category_std")
        .count()
        .groupBy("company_key")
        .agg(
            F.expr("min_by(category_std, struct(-count, category_std)) AS top_category")
        )
    )
    observation_counts_df = fact_df.groupBy("company_key").agg(
        F.count("*").alias("observation_count")
    )
    return (
        dim_company_df.select("company_key", "company_name")
        .join(article_stats_df, "company_key", "left")
        .join(top_categories_df, "company_key", "left")
        .join(observation_counts_df, "company_key", "left")
        .fillna(0)
    )


def compute_monthly_category_coverage(dim_article_df: DataFrame) -> DataFrame:
    """Count articles by category and month, with monthly share and trailing three-month total."""
    monthly_df = (
        dim_article_df.filter("published_date IS NOT NULL")
        .groupBy(
            "category_std", F.trunc("published_date", "month").alias("month_start")
        )
        .agg(
            F.count("*").alias("article_count"),
            F.count_distinct("company_key").alias("company_count"),
        )
    )
    trailing_3m_window = (
        Window.partitionBy("category_std")
        .orderBy(F.expr("year(month_start) * 12 + month(month_start)"))
        .rangeBetween(-2, 0)
    )
    article_count = F.col("article_count")
    return monthly_df.withColumns(
        {
            "month_share": article_count
            / F.sum(article_count).over(Window.partitionBy("month_start")),
            "trailing_3m_count": F.sum(article_count).over(trailing_3m_window),
        }
    )


def summarize_ai_qualification(
    ai_articles_df: DataFrame, settings: Settings
) -> DataFrame:
    """Summarize the AI export by year and qualification reason: category, industry or both."""
    is_ai_category, is_ai_industry = (
        F.col(name) == settings.ai_code for name in ("category_std", "industry_std")
    )
    reason = (
        F.when(is_ai_category & is_ai_industry, "both")
        .when(is_ai_category, "category_only")
        .otherwise("industry_only")
    )
    classified_df = ai_articles_df.select(
        "published_year", reason.alias("route"), "company_name", "arr_usd"
    )
    return group_medians(
        store(classified_df),
        ["published_year", "route"],
        "arr_usd",
        "median_arr_usd",
        F.count("*").alias("article_count"),
        F.count_distinct("company_name").alias("company_count"),
    ).select(
        "published_year", "route", "article_count", "company_count", "median_arr_usd"
    )
