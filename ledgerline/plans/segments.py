"""ARR aggregations by industry, company size and company age."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.quantiles import group_medians, group_quantiles
from ledgerline.operators.selection import top_per_key
from ledgerline.plans.arr_series import compute_latest_arr
from ledgerline.sources.scratch import store


def summarize_segments(fact: DataFrame, dim_company: DataFrame) -> DataFrame:
    """Aggregate latest ARR by industry and size, with subtotals for each and a grand total."""
    companies = dim_company.fillna({"company_size_category": "Unknown"}).join(
        compute_latest_arr(fact), "company_key", "left"
    )
    group_keys = ["summary_level", "industry_std", "company_size_category"]
    grouping_set_rows = companies.selectExpr(
        f"""stack(4, 'segment', industry_std, company_size_category,
                     'industry', industry_std, 'ALL',
                     'size', 'ALL', company_size_category,
                     'total', 'ALL', 'ALL') AS ({", ".join(group_keys)})""",
        "arr_usd",
    )
    return group_medians(
        store(grouping_set_rows),
        group_keys,
        "arr_usd",
        "median_arr_usd",
        F.count("*").alias("company_count"),
        F.count("arr_usd").alias("reporting_count"),
        F.sum("arr_usd").alias("total_arr_usd"),
    ).select(
        *group_keys,
        "company_count",
        "reporting_count",
        "total_arr_usd",
        "median_arr_usd",
    )


def rank_industry_leaders(
    fact: DataFrame, dim_company: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the `top_n` companies per industry and year, ranked by their latest ARR that year."""
    group_keys = ["industry_std", "observed_year"]
    fact_with_year = fact.withColumn("observed_year", F.year("observed_date"))
    yearly_arr = store(
        compute_latest_arr(fact_with_year, ["company_key", "observed_year"])
        .join(dim_company, "company_key")
        .select(*group_keys, "company_key", "company_name", "arr_usd")
    )
    totals = yearly_arr.groupBy(*group_keys).agg(
        F.sum("arr_usd").alias("industry_total"), F.count("*").alias("competitor_count")
    )
    return (
        top_per_key(
            yearly_arr,
            group_keys,
            [F.desc("arr_usd"), "company_key"],
            top_n,
            "arr_rank",
        )
        .join(totals, group_keys)
        .selectExpr(
            *group_keys,
            "arr_rank",
            "company_key",
            "company_name",
            "arr_usd",
            "arr_usd / industry_total AS industry_share",
            "competitor_count",
        )
    )


def compute_arr_by_age(fact: DataFrame, dim_company: DataFrame) -> DataFrame:
    """Compute ARR quartiles per industry and company age.

    Each company contributes one median per age, so heavily covered companies do not dominate.
    """
    fact_with_age = fact.withColumnRenamed("company_age_at_obs", "company_age").filter(
        "company_age >= 0"
    )
    company_medians = group_medians(
        fact_with_age,
        ["company_key", "company_age"],
        "arr_usd",
        "arr_usd",
        F.count("*").alias("reports"),
    ).join(dim_company.select("company_key", "industry_std"), "company_key")
    group_keys = ["industry_std", "company_age"]
    quartiles = {"p25_arr_usd": 0.25, "median_arr_usd": 0.5, "p75_arr_usd": 0.75}
    return group_quantiles(
        store(company_medians),
        group_keys,
        "arr_usd",
        quartiles,
        F.count("*").alias("company_count"),
        F.sum("reports").alias("observation_count"),
    ).select(*group_keys, "company_count", "observation_count", *quartiles)
