"""Filter by literal batch IDs so that Spark can prune the files of other batches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def collect_batch_ids(df: DataFrame) -> list[str]:
    """Collect the distinct batch IDs, sorted. There is one per run, regardless of data volume."""
    return sorted(
        batch_id for (batch_id,) in df.select("batch_id").distinct().collect()
    )


def filter_batches(df: DataFrame, batch_ids: Sequence[str]) -> DataFrame:
    """Keep the rows whose ``batch_id`` is in `batch_ids`."""
    return df.filter(F.col("batch_id").isin(list(batch_ids)))


def exclude_batches(df: DataFrame, batch_ids: Sequence[str]) -> DataFrame:
    """Keep the rows whose ``batch_id`` is not in `batch_ids`."""
    return df.filter(~F.col("batch_id").isin(list(batch_ids)))
