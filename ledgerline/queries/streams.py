"""Streaming queries that replay a full table out of order and return the final output.

Each stream is restarted from its checkpoint for every increment, as it would be by a scheduler.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerline import tables
from ledgerline.plans import monitoring
from ledgerline.queries.common import (
    load_master_data,
    create_scratch_warehouse,
    records,
)
from ledgerline.runtime import run_concurrently, override_session_options
from ledgerline.sources import inbox
from ledgerline.sources.inputs import read_input
from ledgerline.sources.scratch import scratch_path
from ledgerline.streaming import articles, embeddings
from ledgerline.streaming.feeds import (
    REPLAY_INCREMENTS,
    Replay,
    assign_replay_increment,
)

LISTING_PARALLELISM_OPTION = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def stream_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest article files as they arrive and return each file's status and bronze row count."""
    warehouse = create_scratch_warehouse(spark)
    inbox_path = scratch_path(spark, "inbox")
    archive_df = read_input(spark, data_dir, tables.ARTICLE_FILES)
    # By default, Spark launches one listing task per file in a micro-batch.
    with override_session_options(
        spark, {LISTING_PARALLELISM_OPTION: spark.sparkContext.defaultParallelism}
    ):
        for increment in range(REPLAY_INCREMENTS):
            inbox.unpack(
                archive_df.filter(assign_replay_increment("file_name") == increment),
                inbox_path,
            )
            articles.land_files(inbox_path, warehouse).awaitTermination()
    return monitoring.summarize_landed_files(
        warehouse.read(tables.ARTICLE_FILE_LOG), warehouse.read(tables.BRONZE_ARTICLES)
    )


def stream_fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of complete batches and return the facts with each article's first batch."""
    warehouse = create_scratch_warehouse(spark)
    master = load_master_data(spark, data_dir)
    replay = Replay(records(spark, data_dir), assign_replay_increment("batch_id"))
    _replay_increments(
        lambda: articles.merge_facts(replay.stream, warehouse, master), replay
    )
    return tables.FACT.public(warehouse.read(tables.FACT), "first_batch_id")


def stream_company_arr_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each company's latest ARR from a stream of articles and restatements."""
    warehouse = create_scratch_warehouse(spark)
    master = load_master_data(spark, data_dir)
    replay = Replay(records(spark, data_dir), assign_replay_increment("batch_id"))
    _replay_increments(
        lambda: articles.track_latest_arr(replay.stream, warehouse, master), replay
    )
    return warehouse.read(tables.LATEST_ARR)


def stream_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count amount and company failures per ingestion hour to detect format changes early."""
    warehouse = create_scratch_warehouse(spark)
    master = load_master_data(spark, data_dir)
    replay = Replay(records(spark, data_dir), assign_replay_increment("source_file"))
    _replay_increments(
        lambda: articles.count_failures(replay.stream, warehouse, master), replay
    )
    return warehouse.read(tables.HOURLY_FAILURES)


def stream_resend_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate streamed articles by content and return each one's first delivery and resends."""
    warehouse = create_scratch_warehouse(spark)
    replay = Replay(records(spark, data_dir), assign_replay_increment("source_file"))
    _replay_increments(
        lambda: articles.filter_resends(replay.stream, warehouse), replay
    )
    return warehouse.read(tables.SEEN_CONTENT)


def stream_embedding_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each delivered article to embeddings that follow within a week and report the lag."""
    warehouse = create_scratch_warehouse(spark)
    arrivals_df = tables.RECORD_ARRIVALS.public(records(spark, data_dir))
    embeddings_df = read_input(spark, data_dir, tables.ARTICLE_EMBEDDINGS)
    left, right = run_concurrently(
        spark,
        lambda: Replay(arrivals_df, assign_replay_increment("source_file")),
        lambda: Replay(embeddings_df, assign_replay_increment("embedded_at")),
    )
    _replay_increments(
        lambda: embeddings.join_with_vectors(left.stream, right.stream, warehouse),
        left,
        right,
    )
    return warehouse.read(tables.EMBEDDING_LAGS)


def _replay_increments(
    start_query: Callable[[], StreamingQuery], *replays: Replay
) -> None:
    for increment in range(REPLAY_INCREMENTS):
        for replay in replays:
            replay.release(increment)
        start_query().awaitTermination()
