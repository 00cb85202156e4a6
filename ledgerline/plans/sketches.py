"""Bounded-size sketches that can be merged across partitions and batches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.text import article_ref, blank_to_null
from ledgerline.operators.joins import Lookup
from ledgerline.plans.taxonomy import UNKNOWN
from ledgerline.sources.scratch import store

PERCENTILES = (10, 25, 50, 75, 90, 99)
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
# 2**14 registers give a standard error of 0.8% and use 16 KB per sketch.
HLL_BITS = 14
CARDINALITY_METRICS = ("articles", "names", "authors")


def estimate_arr_quantiles(
    fact: DataFrame, dim_company: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute approximate percentiles of reported ARR per industry and year."""
    industry_lookup = Lookup(
        dim_company.select("company_key", "industry_std"), ["company_key"]
    )
    quantiles = F.percentile_approx(
        "arr_usd", [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return (
        industry_lookup.onto(fact, spread_by=["article_id"])
        .fillna({"industry_std": UNKNOWN})
        .groupBy("industry_std", F.year("observed_date").alias("observed_year"))
        .agg(F.count("*").alias("observation_count"), quantiles.alias("amounts"))
        .withColumn(
            "by_percentile", F.map_from_arrays(F.lit(list(percentiles)), "amounts")
        )
        .selectExpr("*", "explode(by_percentile) AS (percentile, arr_usd)")
        .select(
            "industry_std",
            "observed_year",
            "percentile",
            "observation_count",
            "arr_usd",
        )
    )


def build_batch_sketches(records: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of article IDs, raw company names and authors for each batch."""
    columns = (article_ref(), blank_to_null("company_name"), blank_to_null("author"))
    return records.groupBy("batch_id").agg(
        F.count("*").alias("record_count"),
        *[
            F.hll_sketch_agg(column, HLL_BITS).alias(name)
            for name, column in zip(CARDINALITY_METRICS, columns)
        ],
    )


def estimate_batch_cardinalities(sketches: DataFrame) -> DataFrame:
    """Estimate per-batch and cumulative distinct counts from `build_batch_sketches` output."""
    cumulative_window = Window.orderBy("batch_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return sketches.select(
        "batch_id",
        "record_count",
        *[
            F.hll_sketch_estimate(name).alias(f"distinct_{name}")
            for name in CARDINALITY_METRICS
        ],
        *[
            F.hll_sketch_estimate(F.hll_union_agg(name).over(cumulative_window)).alias(
                f"{name}_to_date"
            )
            for name in CARDINALITY_METRICS
        ],
    )


def find_frequent_failures(quarantine: DataFrame, min_percent: float = 1) -> DataFrame:
    """Return raw values that make up at least `min_percent` of a stage's quarantined values.

    The estimate is an exact count, because counting with map-side aggregation costs less than
    building the quarantine table.
    """
    counts = store(
        quarantine.filter("raw_value IS NOT NULL")
        .groupBy("failure_stage", "raw_value")
        .agg(F.count("*").alias("estimated_count"))
    )
    # Small enough to broadcast: one row for each of the three stages.
    totals = counts.groupBy("failure_stage").agg(
        F.sum("estimated_count").alias("stage_rows")
    )
    return (
        counts.join(F.broadcast(totals), "failure_stage")
        .filter(F.col("estimated_count") * 100 >= F.col("stage_rows") * min_percent)
        .select("failure_stage", "raw_value", "stage_rows", "estimated_count")
    )
