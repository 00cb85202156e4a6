"""ARR data quality reports: conflicts, outliers, ambiguous dates and fixed exchange rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.joins import Lookup
from ledgerline.operators.quantiles import group_medians
from ledgerline.plans.arr_series import (
    COMPANY_DAY_KEY,
    IS_AMBIGUOUS,
    compute_latest_arr,
)


def find_same_day_conflicts(fact_df: DataFrame) -> DataFrame:
    """Return company-days with conflicting amounts and the articles reporting the min and max."""
    return (
        group_medians(
            fact_df,
            COMPANY_DAY_KEY,
            "arr_usd",
            "median_arr_usd",
            F.count("*").alias("observation_count"),
            F.count_distinct("arr_usd").alias("distinct_amounts"),
            F.expr("min(struct(arr_usd, article_id)) AS low"),
            F.expr("min(struct(-arr_usd AS negated, article_id)) AS high"),
        )
        .filter("distinct_amounts > 1")
        .selectExpr(
            *COMPANY_DAY_KEY,
            "observation_count",
            "distinct_amounts",
            "low.arr_usd AS min_arr_usd",
            "-high.negated AS max_arr_usd",
            "median_arr_usd",
            "low.article_id AS low_article_id",
            "high.article_id AS high_article_id",
        )
    )


def find_scale_outliers(
    fact_df: DataFrame, factor: float = 10.0, min_peer_count: int = 5
) -> DataFrame:
    """Return observations at least `factor` times above or below the company's median that year."""
    company_year_key = ["company_key", "observed_year"]
    with_year_df = fact_df.withColumn("observed_year", F.year("observed_date"))
    medians_df = group_medians(
        with_year_df,
        company_year_key,
        "arr_usd",
        "year_median_usd",
        F.count("*").alias("peer_count"),
    ).filter(F.col("peer_count") >= min_peer_count)
    amount = F.col("arr_usd").cast("double")
    median = F.col("year_median_usd")
    outlier_side = F.when(amount >= median * factor, "high").when(
        amount * factor <= median, "low"
    )
    return (
        Lookup(medians_df, company_year_key)
        .onto(with_year_df, spread_by=["article_id"], how="inner")
        .select(
            "arr_observation_id",
            *COMPANY_DAY_KEY,
            "arr_usd",
            "source_value_raw",
            "year_median_usd",
            "peer_count",
            outlier_side.alias("outlier_side"),
        )
        .filter("outlier_side IS NOT NULL")
    )


def compute_ambiguous_date_exposure(fact_df: DataFrame) -> DataFrame:
    """Measure the impact of parsing ambiguous dates as month-first instead of day-first.

    Returns one row per company with an ambiguous date. The day and month of such a date are both at
    most 12, so the swapped date is always valid.
    """
    swapped_date_sql = (
        "make_date(year(observed_date), day(observed_date), month(observed_date))"
    )
    both_dates_df = fact_df.selectExpr(
        "*", f"IF({IS_AMBIGUOUS}, {swapped_date_sql}, observed_date) AS other_date"
    )
    counts_df = both_dates_df.groupBy("company_key").agg(
        F.expr("count(*) AS observation_count"),
        F.expr(f"count_if({IS_AMBIGUOUS}) AS ambiguous_count"),
        F.expr(
            "count_if(quarter(other_date) != quarter(observed_date)) AS quarter_shift_count"
        ),
    )
    scenarios_df = both_dates_df.selectExpr(
        "company_key",
        "article_id",
        "arr_usd",
        "stack(2, false, observed_date, true, other_date) AS (swapped, observed_date)",
    )
    latest_arr_df = (
        compute_latest_arr(scenarios_df, ["company_key", "swapped"])
        .groupBy("company_key")
        .agg(
            F.expr("max(observed_date) FILTER (WHERE NOT swapped) AS latest_date"),
            F.expr("max(arr_usd) FILTER (WHERE NOT swapped) AS latest_arr_usd"),
            F.expr("max(observed_date) FILTER (WHERE swapped) AS swapped_latest_date"),
            F.expr("max(arr_usd) FILTER (WHERE swapped) AS swapped_latest_arr_usd"),
        )
    )
    latest_changes_sql = (
        "latest_date != swapped_latest_date OR latest_arr_usd != swapped_latest_arr_usd"
    )
    return (
        counts_df.filter("ambiguous_count > 0")
        .join(latest_arr_df, "company_key")
        .withColumn("latest_changes", F.expr(latest_changes_sql))
    )


def compute_currency_exposure(fact_df: DataFrame) -> DataFrame:
    """Summarize exchange rate exposure and range-midpoint counts by year and source currency."""
    totals_df = fact_df.groupBy(
        F.year("observed_date").alias("observed_year"), "source_currency"
    ).agg(
        F.expr("count(*) AS observation_count"),
        F.expr("count_if(parse_method = 'range_midpoint') AS range_count"),
        F.expr("count(DISTINCT company_key) AS company_count"),
        F.expr("sum(CAST(arr_usd AS decimal(38, 0))) AS arr_usd_total"),
    )
    year_total = F.sum("arr_usd_total").over(Window.partitionBy("observed_year"))
    return totals_df.withColumn(
        "year_share", F.col("arr_usd_total").cast("double") / year_total.cast("double")
    )
