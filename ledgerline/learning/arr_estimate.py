"""Estimate a company's ARR from its attributes using linear regression on log ARR."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.learning.features import HOLDOUT, TRAIN, data_split
from ledgerline.sources.scratch import store

# Minimal regularization to keep the fit solvable when features are constant or collinear.
RIDGE_REG_PARAM = 1e-3

# Each attribute has an indicator so that missing or out-of-range values get their own coefficient.
NUMERIC_FEATURES = (
    "ln(greatest(employee_count, 1))",
    "(employee_count >= 1) IS NOT TRUE",
    "IF(founded_year BETWEEN 1800 AND 2100, founded_year - 2000, 0)",
    "(founded_year BETWEEN 1800 AND 2100) IS NOT TRUE",
    "is_public IS TRUE",
    "is_public IS NULL",
)


def estimate_arr(dim_company: DataFrame, latest_arr: DataFrame) -> DataFrame:
    """Return every company with its ``latest_arr_usd``, ``data_split`` and ``estimated_arr_usd``.

    The model is fitted on the ``train`` split only, and estimates are clipped to its label range.
    """
    output_cols = ["company_key", "company_name", "latest_arr_usd", "data_split"]
    labels = latest_arr.selectExpr(
        "company_key", "arr_usd AS latest_arr_usd", "ln(arr_usd) AS label"
    )
    companies = store(
        dim_company.join(labels, "company_key", "left").withColumn(
            "data_split", data_split("company_key", F.isnull("label"), "unreported")
        )
    )
    is_train = F.col("data_split") == TRAIN
    min_label, max_label, industries = (
        companies.filter(is_train)
        .agg(
            F.min("label"), F.max("label"), F.sort_array(F.collect_set("industry_std"))
        )
        .first()
    )
    if min_label == max_label:
        return companies.select(
            *output_cols, F.exp(F.lit(min_label)).alias("estimated_arr_usd")
        )

    features_df = companies.withColumn("features", _build_feature_vector(industries))
    model = LinearRegression(solver="normal", regParam=RIDGE_REG_PARAM).fit(
        features_df.filter(is_train)
    )
    clipped = F.least(F.greatest("prediction", F.lit(min_label)), F.lit(max_label))
    return model.transform(features_df).select(
        *output_cols, F.exp(clipped).alias("estimated_arr_usd")
    )


def holdout_error(estimates: DataFrame) -> DataFrame:
    """Return one row with the holdout company count and median absolute log error."""
    return estimates.filter(F.col("data_split") == HOLDOUT).selectExpr(
        "'median_abs_log_error' AS metric",
        "count(*) AS holdout_rows",
        "percentile_approx(abs(ln(estimated_arr_usd / latest_arr_usd)), 0.5) AS metric_value",
    )


def _build_feature_vector(industries: list[str]) -> Column:
    features = [
        *map(F.expr, NUMERIC_FEATURES),
        *[F.col("industry_std") == code for code in industries],
    ]
    return array_to_vector(F.array(*[feature.cast("double") for feature in features]))
