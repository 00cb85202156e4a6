"""Data quality metrics for the cleaning stages: overall, per batch, per file and per hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.text import article_ref
from ledgerline.plans import gold
from ledgerline.plans.silver import (
    IS_CANDIDATE,
    IS_VALID_OBSERVATION,
    STAGE_FAILURE_CONDITIONS,
)
from ledgerline.sources.scratch import store
from ledgerline.tables import ARRIVAL_ORDER

PROFILED_COLUMNS = (
    "arr_status",
    "parse_method",
    "date_status",
    "category_std",
    "match_method",
)

BATCH_METRICS = {
    "record_count": "count(*)",
    "observation_count": f"count_if({IS_VALID_OBSERVATION})",
    "parse_failure_rate": f"count_if({STAGE_FAILURE_CONDITIONS['arr_parse']}) / count(*)",
    "not_disclosed_rate": "count_if(arr_status = 'not_disclosed') / count(*)",
    "invalid_date_rate": f"count_if({STAGE_FAILURE_CONDITIONS['date_parse']}) / count(*)",
    "fuzzy_rate": "count_if(match_method = 'fuzzy') / count(*)",
    "no_match_rate": f"count_if({STAGE_FAILURE_CONDITIONS['company_match']}) / count(*)",
}
# Prevents floating-point error from triggering an alert exactly at the tolerance.
DRIFT_EPSILON = 1e-9

HOURLY_COUNTS = {
    "record_count": "true",
    "missing_count": "arr_status = 'missing'",
    "not_disclosed_count": "arr_status = 'not_disclosed'",
    "unparseable_count": "arr_status = 'unparseable'",
    "fuzzy_count": "match_method = 'fuzzy'",
    "no_match_count": STAGE_FAILURE_CONDITIONS["company_match"],
}


def profile_statuses(silver: DataFrame) -> DataFrame:
    """Compute the record count and share of all records for each value of each status column."""
    counts = (
        silver.groupBy(*PROFILED_COLUMNS)
        .count()
        .unpivot("count", list(PROFILED_COLUMNS), "column_name", "column_value")
        .fillna({"column_value": "none"})
        .groupBy("column_name", "column_value")
        .agg(F.sum("count").alias("record_count"))
    )
    total = F.sum("record_count").over(Window.partitionBy("column_name"))
    return counts.withColumn("record_share", F.col("record_count") / total)


def detect_batch_drift(
    silver: DataFrame, lookback: int = 6, tolerance: float = 0.5
) -> DataFrame:
    """Flag batch metrics that drift from their mean over the previous `lookback` batches.

    A sudden shift usually indicates a source format change rather than a real trend.
    """
    metrics = (
        silver.groupBy("batch_id")
        .agg(
            *[F.expr(f"double({sql}) AS {name}") for name, sql in BATCH_METRICS.items()]
        )
        .unpivot("batch_id", list(BATCH_METRICS), "metric", "metric_value")
    )
    lookback_window = (
        Window.partitionBy("metric").orderBy("batch_id").rowsBetween(-lookback, -1)
    )
    baseline = F.col("baseline")
    exceeds_tolerance = (
        F.abs(F.col("metric_value") - baseline) > baseline * tolerance + DRIFT_EPSILON
    )
    return metrics.withColumn(
        "baseline", F.avg("metric_value").over(lookback_window)
    ).withColumn("is_drift", exceeds_tolerance.eqNullSafe(True))


def reconcile_record_counts(silver: DataFrame) -> DataFrame:
    """Count the quarantined, rejected, superseded and fact rows for each landed file."""
    file_key = ["batch_id", "source_file"]
    outcomes = store(
        silver.select(
            *ARRIVAL_ORDER,
            "article_id",
            "arr_usd",
            *gold.FAILURE_REASON_COLUMNS.values(),
        )
    )
    failure_count_sql = " + ".join(
        f"count_if({condition})" for condition in STAGE_FAILURE_CONDITIONS.values()
    )
    counts = outcomes.groupBy(*file_key).agg(
        F.expr("count(*) AS landed_rows"),
        F.expr(f"count_if({IS_CANDIDATE}) AS candidates"),
        F.expr(f"count_if({IS_VALID_OBSERVATION}) AS qualifying"),
        F.expr(f"{failure_count_sql} AS failed_values"),
    )
    facts = gold.get_latest_deliveries(outcomes.filter(IS_VALID_OBSERVATION))
    fact_counts = facts.groupBy(*file_key).agg(F.count("*").alias("fact_rows"))
    return (
        counts.join(fact_counts, file_key, "left")
        .fillna({"fact_rows": 0})
        .selectExpr(
            *file_key,
            "landed_rows",
            "landed_rows - candidates AS quarantined_rows",
            "candidates - qualifying AS rejected_rows",
            "qualifying - fact_rows AS superseded_rows",
            "fact_rows",
            "failed_values",
        )
    )


def summarize_landed_files(file_log: DataFrame, bronze: DataFrame) -> DataFrame:
    """Return each logged file with its row count and distinct article count in bronze."""
    bronze_counts = bronze.groupBy(
        F.col("source_file").alias("file_name"), "batch_id"
    ).agg(
        F.count("*").alias("bronze_rows"),
        F.count_distinct(article_ref()).alias("distinct_articles"),
    )
    file_statuses = file_log.select("file_name", "batch_id", "landed")
    return file_statuses.join(bronze_counts, ["file_name", "batch_id"], "left").fillna(
        0
    )


def compute_hourly_counts(outcomes: DataFrame) -> DataFrame:
    """Compute `HOURLY_COUNTS` per UTC hour of ``ingested_at``, regardless of session time zone."""
    return (
        outcomes.groupBy(F.window("ingested_at", "1 hour"))
        .agg(
            *[
                F.expr(f"count_if({sql}) AS {name}")
                for name, sql in HOURLY_COUNTS.items()
            ]
        )
        .selectExpr("window.start AS window_start", *HOURLY_COUNTS)
    )


def with_failure_rate(hourly_counts: DataFrame) -> DataFrame:
    """Derive ``parse_failure_rate`` from the output of `compute_hourly_counts`."""
    failure_count = F.expr("missing_count + not_disclosed_count + unparseable_count")
    return hourly_counts.withColumn(
        "parse_failure_rate", failure_count / F.col("record_count")
    )
