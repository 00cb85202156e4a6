"""Per-company ARR time series, built from the irregular observations in the fact table.

Several articles can report on the same day, so the daily value is their exact median. Observations
are aggregated by day or quarter before any window function runs, which limits a company's window
partition to one row per calendar day regardless of its article count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.dates import calendar_parts, quarter_end
from ledgerline.operators.joins import Lookup
from ledgerline.operators.quantiles import group_medians

COMPANY_DAY_KEY = ("company_key", "observed_date")
COMPANY_QUARTER_KEY = ("company_key", "observed_year", "observed_quarter")
DAYS_PER_YEAR = 365.25
IS_AMBIGUOUS = "date_status = 'ambiguous_resolved'"


def compute_daily_arr(
    fact_df: DataFrame, keys: Sequence[str] = ("company_key",), *, lazy: bool = False
) -> DataFrame:
    """Compute the median ``arr_usd`` and the observation count per key and ``observed_date``."""
    observation_count = F.count("*").alias("observation_count_on_date")
    return group_medians(
        fact_df,
        [*keys, "observed_date"],
        "arr_usd",
        "arr_usd",
        observation_count,
        lazy=lazy,
    )


def compute_latest_arr(
    fact_df: DataFrame, keys: Sequence[str] = ("company_key",), *, lazy: bool = False
) -> DataFrame:
    """Apply `compute_daily_arr` to each key's latest date. Building a `lazy` plan runs no job."""
    latest_dates_df = fact_df.groupBy(*keys).agg(
        F.max("observed_date").alias("observed_date")
    )
    join_keys = latest_dates_df.columns
    if lazy:
        # The median reads these rows three times. Filters on a generated column are not pushed
        # below the generator, so all three reads reuse one shuffle of the fact table.
        amount = F.explode(F.array("arr_usd"))
        latest_df = fact_df.join(latest_dates_df, join_keys, "left_semi").withColumn(
            "arr_usd", amount
        )
    else:
        latest_df = Lookup(latest_dates_df, join_keys).onto(
            fact_df, spread_by=["article_id"], how="left_semi"
        )
    return compute_daily_arr(latest_df, keys, lazy=lazy)


def rank_top_companies(latest_arr_df: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top `limit` companies by latest ARR with an ``arr_rank``, breaking ties by key."""
    order = [F.desc("arr_usd"), "company_key"]
    rank = F.row_number().over(Window.orderBy(*order)).alias("arr_rank")
    return latest_arr_df.orderBy(*order).limit(limit).select(rank, "*")


def compute_quarterly_arr(fact_df: DataFrame, *, lazy: bool = False) -> DataFrame:
    """Compute median, min and max ARR and observation counts per company and observed quarter."""
    return group_medians(
        fact_df.withColumns(calendar_parts("observed_date", "observed")),
        COMPANY_QUARTER_KEY,
        "arr_usd",
        "median_arr_usd",
        F.min("arr_usd").alias("min_arr_usd"),
        F.max("arr_usd").alias("max_arr_usd"),
        F.count("*").alias("observation_count"),
        F.count_if(F.expr(IS_AMBIGUOUS)).alias("ambiguous_count"),
        lazy=lazy,
    )


def growth(quarterly_df: DataFrame) -> DataFrame:
    """Compute the ratio of each quarter's median to those exactly one and four quarters earlier."""
    quarter_window = Window.partitionBy("company_key").orderBy(
        F.expr("observed_year * 4 + observed_quarter")
    )
    median = F.col("median_arr_usd")
    ratios = [
        (median / F.max(median).over(quarter_window.rangeBetween(-lag, -lag))).alias(
            name
        )
        for name, lag in (("quarter_ratio", 1), ("year_ratio", 4))
    ]
    return quarterly_df.select(*COMPANY_QUARTER_KEY, median, *ratios)


def build_timeline(fact_df: DataFrame) -> DataFrame:
    """Return each observation with its daily count, recency rank and days since the prior one."""
    recency_window = Window.partitionBy("company_key").orderBy(F.desc("observed_date"))
    previous_date = F.lead("observed_date").over(recency_window)
    daily_stats_df = (
        fact_df.groupBy(*COMPANY_DAY_KEY)
        .agg(F.count("*").alias("observation_count_on_date"))
        .withColumns(
            {
                "recency": F.row_number().over(recency_window),
                "days_since_previous": F.datediff("observed_date", previous_date),
            }
        )
    )
    return (
        Lookup(daily_stats_df, COMPANY_DAY_KEY)
        .onto(fact_df, spread_by=["arr_observation_id"], how="inner")
        .select(
            "arr_observation_id",
            *COMPANY_DAY_KEY,
            "arr_usd",
            *daily_stats_df.drop(*COMPANY_DAY_KEY).columns,
        )
    )


def build_quarter_end_snapshots(fact_df: DataFrame) -> DataFrame:
    """Return each company's last known ARR at the end of every quarter present in `fact_df`.

    Each quarter's closing value is forward-filled until the company's next one, so the cost is
    proportional to the output size.
    """
    with_quarter_df = fact_df.withColumn("quarter_end", quarter_end("observed_date"))
    # Years 1 to 9999 have under 40,000 quarters, which bounds this window and the broadcasts.
    quarter_window = Window.orderBy("quarter_end")
    calendar_df = F.broadcast(
        with_quarter_df.select("quarter_end")
        .distinct()
        .withColumns(
            {
                "place": F.row_number().over(quarter_window),
                "last_place": F.count("*").over(Window.partitionBy()).cast("int"),
            }
        )
    )
    next_quarter_index = F.lead("place").over(
        Window.partitionBy("company_key").orderBy("place")
    )
    return (
        compute_latest_arr(with_quarter_df, ["company_key", "quarter_end"])
        .join(calendar_df, "quarter_end")
        .withColumn("valid_until", F.coalesce(next_quarter_index - 1, "last_place"))
        .selectExpr(
            *COMPANY_DAY_KEY,
            "arr_usd",
            "explode(sequence(place, valid_until)) AS place",
        )
        .join(calendar_df, "place")
        .selectExpr(
            "company_key",
            "quarter_end",
            "observed_date",
            "arr_usd",
            "datediff(quarter_end, observed_date) AS days_stale",
        )
    )


def join_prior_arr(articles_df: DataFrame, fact_df: DataFrame) -> DataFrame:
    """As-of join each article to its company's latest daily ARR strictly before publication.

    Distinct publication dates are unioned with the daily observations and forward-filled.
    Publication rows sort before observations on the same date, which excludes same-day values.
    """
    join_keys = ["company_key", "published_date"]
    publication_dates_df = articles_df.select(*join_keys).dropna().distinct()
    daily_arr_df = compute_daily_arr(fact_df).selectExpr(
        "company_key",
        "observed_date AS published_date",
        """named_struct('prior_date', observed_date, 'prior_arr_usd', arr_usd,
                        'prior_count', observation_count_on_date) AS figure""",
    )
    as_of_window = (
        Window.partitionBy("company_key")
        .orderBy("published_date", F.isnotnull("figure"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    prior_arr_df = (
        daily_arr_df.unionByName(publication_dates_df, allowMissingColumns=True)
        .withColumn("prior", F.last("figure", ignorenulls=True).over(as_of_window))
        .filter("figure IS NULL AND prior IS NOT NULL")
        .select(*join_keys, "prior.*")
    )
    return (
        Lookup(prior_arr_df, join_keys)
        .onto(articles_df, spread_by=["article_id"])
        .select("article_id", *prior_arr_df.columns)
    )


def fit_arr_trend(fact_df: DataFrame, min_points: int = 3) -> DataFrame:
    """Fit a least-squares line to the logarithm of each company's daily ARR.

    Time is measured in years relative to the company's latest date, so the intercept is the fitted
    current level.
    """
    last_date = F.max("observed_date").over(Window.partitionBy("company_key"))
    points_df = compute_daily_arr(fact_df).withColumns(
        {
            "x": F.datediff("observed_date", last_date) / DAYS_PER_YEAR,
            "y": F.ln("arr_usd"),
        }
    )
    return (
        points_df.groupBy("company_key")
        .agg(
            F.expr("count(*) AS point_count"),
            F.expr("max(observed_date) AS last_date"),
            F.expr("round(regr_slope(y, x), 6) AS log_growth_per_year"),
            F.expr("round(regr_intercept(y, x), 6) AS fitted_log_arr"),
            F.expr(
                "IF(min(arr_usd) < max(arr_usd), round(regr_r2(y, x), 6), NULL) AS r_squared"
            ),
        )
        .filter(F.col("point_count") >= min_points)
    )
