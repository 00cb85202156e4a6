"""Join the article and embedding streams to measure the lag until articles become searchable."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline import tables
from ledgerline.functions.text import article_ref
from ledgerline.functions.vectors import unusable_reason
from ledgerline.operators.joins import salted_join
from ledgerline.operators.sizing import hot_groups
from ledgerline.runtime import run_concurrently, get_shuffle_partitions
from ledgerline.sources.scratch import store
from ledgerline.sources.warehouse import Warehouse
from ledgerline.streaming import sink
from ledgerline.tables import Table

ONE_WEEK = timedelta(hours=168)
MICROSECOND = timedelta(microseconds=1)


def join_with_vectors(
    records_df: DataFrame,
    embeddings_df: DataFrame,
    warehouse: Warehouse,
    max_lag: timedelta = ONE_WEEK,
    interval: str | None = None,
) -> StreamingQuery:
    """Join records to valid vectors embedded up to `max_lag` later and append to `EMBEDDING_LAGS`.

    Join keys and timestamps from both sides are retained indefinitely, so each pair is emitted
    exactly once, in the micro-batch where its second side arrives, however late. This state is
    partitioned by week, and a micro-batch reads only the partitions within `max_lag` of its rows.
    """
    valid_records_df = records_df.withColumn("article_id", article_ref()).filter(
        "article_id IS NOT NULL"
    )
    valid_vectors_df = embeddings_df.filter(unusable_reason("embedding").isNull())
    events_df = tables.RECORD_ARRIVALS.public(valid_records_df).unionByName(
        tables.VECTOR_ARRIVALS.public(valid_vectors_df), allowMissingColumns=True
    )

    def read_state(
        table: Table, df: DataFrame, event_time: Column, offset: timedelta
    ) -> DataFrame:
        weeks = F.sequence(_week_bucket(event_time), _week_bucket(event_time, offset))
        weeks_df = df.select(F.explode(weeks).alias("week"))
        return table.public(warehouse.read_around(table, weeks_df))

    def append_state(table: Table, df: DataFrame, event_time_col: str) -> DataFrame:
        weekly_df = df.withColumn("week", _week_bucket(F.col(event_time_col)))
        weekly_df = weekly_df.repartitionByRange(
            get_shuffle_partitions(warehouse.spark), "week", "article_id"
        )
        return table.public(warehouse.append(table, weekly_df))

    def process_batch(batch_df: DataFrame) -> None:
        batch_df = store(batch_df)
        old_records_df = read_state(
            tables.RECORD_ARRIVALS, batch_df, F.col("embedded_at"), -max_lag
        )
        event_time = F.coalesce("embedded_at", "ingested_at")
        old_vectors_df = read_state(
            tables.VECTOR_ARRIVALS, batch_df, event_time, max_lag
        )
        vectors_df = tables.VECTOR_ARRIVALS.public(
            batch_df.filter("embedded_at IS NOT NULL")
        ).distinct()
        deduplicated_df = vectors_df.join(
            old_vectors_df, vectors_df.columns, "left_anti"
        )
        new_records_df, new_vectors_df = run_concurrently(
            warehouse.spark,
            lambda: append_state(
                tables.RECORD_ARRIVALS,
                batch_df.filter("embedded_at IS NULL"),
                "ingested_at",
            ),
            lambda: append_state(
                tables.VECTOR_ARRIVALS, deduplicated_df, "embedded_at"
            ),
        )
        pairs_df = _interval_join(
            new_records_df, old_vectors_df.unionByName(new_vectors_df), max_lag
        ).unionByName(_interval_join(old_records_df, new_vectors_df, max_lag))
        warehouse.append(tables.EMBEDDING_LAGS, pairs_df)

    return sink.start(
        events_df, warehouse, "pair_with_vectors", process_batch, interval
    )


def _week_bucket(event_time: Column, offset: timedelta = timedelta()) -> Column:
    return F.floor(
        (F.unix_micros(event_time) + offset // MICROSECOND) / (ONE_WEEK // MICROSECOND)
    )


def _interval_join(
    records_df: DataFrame, vectors_df: DataFrame, max_lag: timedelta
) -> DataFrame:
    """Join on time buckets of width `max_lag`. A match is in its record's bucket or the next."""
    max_lag_us = max_lag // MICROSECOND
    left_df = records_df.selectExpr(
        "*", f"unix_micros(ingested_at) DIV {max_lag_us} AS period"
    )
    period = f"unix_micros(embedded_at) DIV {max_lag_us}"
    right_df = vectors_df.selectExpr(
        "*", f"explode(array({period}, {period} - 1)) AS period"
    )
    join_keys = ["article_id", "period"]
    return (
        salted_join(
            left_df,
            right_df,
            join_keys,
            hot=hot_groups(left_df, join_keys),
            spread_by=tables.ARRIVAL_ORDER,
        )
        .withColumn("lag", F.unix_micros("embedded_at") - F.unix_micros("ingested_at"))
        .filter(f"lag BETWEEN 0 AND {max_lag_us}")
        .selectExpr("*", "lag DIV 1000000 AS lag_seconds")
    )
