"""Size estimates and skew detection, used to decide whether a plan should split hot groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType

from ledgerline.runtime import GROUP_ROWS, get_shuffle_partitions

# Expected sample count for a group at the row limit. Exceeding half of it marks a group as hot.
# The probability of missing a group at the limit is below one in ten billion.
TARGET_SAMPLE_HITS = 200
# Any group ranked below this holds under 0.01% of the rows, so it cannot skew a stage.
MAX_HOT_KEYS = 10_000
# Approximate minimum size of a distinct row, even after compression.
MIN_ROW_BYTES = 4
# Minimum input size that justifies a separate task.
MIN_TASK_BYTES = 32 * 1024


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate without running a job. Ignores generator fan-out."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def is_small(df: DataFrame) -> bool:
    """Whether `rows` are within ``spark.sql.autoBroadcastJoinThreshold``."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimate_size_bytes(df) <= sql_conf.autoBroadcastJoinThreshold()


def estimate_task_count(df: DataFrame) -> int:
    """Return the number of tasks to use for expensive per-row work on `df`."""
    spark = df.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    if is_small(df):
        return min(parallelism, 1 + estimate_size_bytes(df) // MIN_TASK_BYTES)
    return max(parallelism, get_shuffle_partitions(spark))


def repartition_if_small(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Repartition a small DataFrame to parallelize expensive per-row work.

    Spark reads a few megabytes in a single task. A larger input is already partitioned by its scan
    and is returned unchanged, without a shuffle.
    """
    return (
        df.repartition(estimate_task_count(df), *partition_cols) if is_small(df) else df
    )


def total_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression that estimates the uncompressed size of `df`."""
    row_bytes = F.lit(16 * len(df.columns)).cast("bigint")
    for field in df.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            row_bytes += F.zeroifnull(F.octet_length(field.name))
        elif not isinstance(field.dataType, AtomicType):
            row_bytes += F.zeroifnull(F.octet_length(F.to_json(field.name)))
    return F.sum(row_bytes)


def may_have_skewed_groups(df: DataFrame) -> bool:
    """Return False if all of `df` fits in a single task. Does not run a job."""
    return estimate_size_bytes(df) > GROUP_ROWS.of(df.sparkSession) * MIN_ROW_BYTES


def hot_groups(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate for rows in groups too large for one task, or None if there are none."""
    if not may_have_skewed_groups(df):
        return None
    return build_hot_key_predicate(df, keys, GROUP_ROWS.of(df.sparkSession))


def build_hot_key_predicate(
    df: DataFrame, keys: Sequence[str], row_limit: int
) -> Column | None:
    """Return a predicate for groups of about `row_limit` rows or more, or None if there are none.

    Group sizes are estimated from a small random sample of the key columns. The estimate only
    selects which of two exact plans a group uses, so sampling never affects the results.
    """
    fraction = min(1.0, TARGET_SAMPLE_HITS / row_limit)
    key_hash = F.xxhash64(*keys)
    largest_groups = (
        df.select(key_hash.alias("key_hash"))
        .sample(fraction, seed=0)
        .groupBy("key_hash")
        .count()
        .filter(F.col("count") > row_limit * fraction / 2)
        .orderBy(F.desc("count"))
        .take(MAX_HOT_KEYS)
    )
    return (
        key_hash.isin([group.key_hash for group in largest_groups])
        if largest_groups
        else None
    )
