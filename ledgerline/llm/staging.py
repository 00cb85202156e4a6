"""Helpers for running multi-step operators with bounded disk and memory use and no join skew."""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerline.operators.joins import salted_join
from ledgerline.operators.sizing import hot_groups
from ledgerline.runtime import override_session_options
from ledgerline.sources.scratch import scratch_path, scratch_scope, store

STAGE_OPTIONS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
ARROW_BATCH_OPTION = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4 * 1024 * 1024


def materialized_stage(build: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame transform to materialize its result and delete its intermediate data.

    Each step writes a table to shared storage, so its shuffle files are released immediately and
    losing an executor only affects the current step.
    """

    @functools.wraps(build)
    def wrapper(df: DataFrame, *args: object, **kwargs: object) -> DataFrame:
        spark = df.sparkSession
        path = scratch_path(spark, "result")
        with scratch_scope(spark), override_session_options(spark, STAGE_OPTIONS):
            result = build(df, *args, **kwargs)
            result.write.parquet(path)
        return spark.read.schema(result.schema).parquet(path)

    return wrapper


def balanced_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    like: DataFrame | None = None,
) -> DataFrame:
    """Shuffle-join `df` to `table`, salting the hot keys of `df`.

    If `df` is expensive to compute, pass a materialized table with the same keys as `like`; hot
    keys are then detected from that table instead.
    """
    key_source = df if like is None else like
    spread_by = [name for name in df.columns if name not in keys]
    return salted_join(
        df, table, keys, hot=hot_groups(key_source, keys), spread_by=spread_by, how=how
    )


def find_duplicate_rows(df: DataFrame, key: str) -> DataFrame:
    """Return rows with a duplicate `key`, adding its ``occurrences`` count. Scans `df` twice."""
    counts = df.groupBy(key).agg(F.count("*").alias("occurrences"))
    return balanced_join(df, store(counts.where("occurrences > 1")), [key])


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python workers at 4 MiB, unless the session sets its own limit."""
    if spark.conf.get(ARROW_BATCH_OPTION, None) is None:
        spark.conf.set(ARROW_BATCH_OPTION, ARROW_BATCH_BYTES)


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def map_batches(
    df: DataFrame, batch_fn: Callable[[pa.RecordBatch], Iterable[dict]], schema: str
) -> DataFrame:
    """Apply `batch_fn` to each size-limited Arrow batch of `df`.

    `batch_fn` yields zero or more output batches, each a dict mapping column names to values.
    """
    limit_arrow_batch_size(df.sparkSession)
    output_schema = arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in batch_fn(batch):
                yield pa.RecordBatch.from_pydict(columns, output_schema)

    return df.mapInArrow(process_partition, schema)
