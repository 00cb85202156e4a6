"""Streams handle restarts and replayed input without data loss or duplicates."""

from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from ledgerline import tables
from ledgerline.jobs.batches import filter_batches
from ledgerline.queries import common
from ledgerline.sources.files import TemporaryFolder
from ledgerline.streaming import articles
from ledgerline.streaming.feeds import Replay, assign_replay_increment, read_feed
from tests.odd_tables import BATCHES
from tests.support import assert_same_rows, run_reference_query, fail_before_write


def test_micro_batch_is_applied_exactly_once_across_failures(spark, warehouse, odd_dir):
    replay = Replay(
        common.records(spark, odd_dir), assign_replay_increment("source_row_num")
    )

    def run_stream():
        articles.filter_resends(replay.stream, warehouse).awaitTermination()

    replay.release(0)
    with fail_before_write("upsert", tables.SEEN_CONTENT):
        run_stream()
    assert not warehouse.has(tables.DISTINCT_CONTENT)
    run_stream()

    # Fail after the warehouse commits the micro-batch but before Spark checkpoints the commit.
    replay.release(1)
    with patch.object(TemporaryFolder, "remove", side_effect=OSError), pytest.raises(
        StreamingQueryException
    ):
        run_stream()
    replay.release(2)
    run_stream()

    expected = run_reference_query("stream_resend_filter", odd_dir)
    assert_same_rows(warehouse.read(tables.SEEN_CONTENT), expected)
    assert_same_rows(
        warehouse.read(tables.DISTINCT_CONTENT).select("source_value_hash"),
        expected.select([0]),
    )


def test_late_and_replayed_batches_do_not_overwrite_newer_rows(
    spark, warehouse, odd_dir, tmp_path
):
    records_df = common.records(spark, odd_dir)
    master = common.load_master_data(spark, odd_dir)
    feed_dir = str(tmp_path / "feed")
    for batch_ids in (BATCHES[2:], BATCHES[:3]):
        filter_batches(records_df, batch_ids).write.mode("append").parquet(feed_dir)
        articles.merge_facts(
            read_feed(spark, feed_dir, tables.ARTICLE_RECORDS.schema), warehouse, master
        ).awaitTermination()
    fact_df = tables.FACT.public(warehouse.read(tables.FACT), "first_batch_id")
    assert_same_rows(fact_df, run_reference_query("stream_fact_upsert", odd_dir))
    assert_same_rows(
        warehouse.read(tables.QUARANTINE),
        run_reference_query("quarantine_record", odd_dir),
    )
    assert warehouse.row_count(tables.VIOLATING_RECORDS) > 0


def test_restatement_retracts_previous_arr_observation(
    spark, warehouse, odd_dir, tmp_path
):
    master = common.load_master_data(spark, odd_dir)
    feed_dir = str(tmp_path / "feed")
    fields = ("article_id", "company_name", "published_date", "revenue")
    rows_by_batch = {
        "B1": [
            ("a", "VLX", "2023-01-01", "$1"),
            ("b", "VLX", "2024-01-01", "$2"),
            ("c", "Inc", "2024-01-01", "$3"),
        ],
        "B2": [
            ("b", "Orbanite", "2022-01-01", "$100"),
            ("c", "Orbanite", "2022-01-01", "$201"),
        ],
    }
    for batch_id, rows in rows_by_batch.items():
        lineage = {"batch_id": batch_id, "source_file": "file"}
        records = [
            dict(zip(fields, row), source_row_num=row_num, **lineage)
            for row_num, row in enumerate(rows)
        ]
        spark.createDataFrame(records, tables.ARTICLE_RECORDS.schema).write.mode(
            "append"
        ).parquet(feed_dir)
        stream_df = read_feed(spark, feed_dir, tables.ARTICLE_RECORDS.schema)
        articles.track_latest_arr(stream_df, warehouse, master).awaitTermination()
    actual_df = warehouse.read(tables.LATEST_ARR).selectExpr(
        "year(observed_date)", "arr_usd", "observation_count"
    )
    assert sorted(actual_df.collect()) == [(2022, 150.5, 2), (2023, 1.0, 1)]
    assert {row.arr_usd for row in spark.table("vw_company_arr_latest").collect()} == {
        1.0,
        150.5,
    }


def test_running_file_stream_ingests_valid_files_and_rejects_invalid_ones(
    warehouse, tmp_path
):
    batch_dir = Path(tmp_path / "inbox" / "batch_id=B1")
    batch_dir.mkdir(parents=True)
    query = articles.land_files(
        str(batch_dir.parent), warehouse, interval="100 milliseconds"
    )
    try:
        for name, text in (
            ("empty.csv", ""),
            ("good.csv", ",".join(tables.ARTICLE_FIELDS) + "\nA1"),
        ):
            (tmp_path / name).write_text(text)
            (tmp_path / name).rename(batch_dir / name)
            query.processAllAvailable()
            query.processAllAvailable()
    finally:
        query.stop()
    rejection_reasons = {
        row.file_name: row.refusal_reason
        for row in warehouse.read(tables.ARTICLE_FILE_LOG).collect()
    }
    assert rejection_reasons == {
        "good.csv": None,
        "empty.csv": "missing columns: " + ",".join(sorted(tables.ARTICLE_FIELDS)),
    }
    assert warehouse.read(tables.BRONZE_ARTICLES).select(
        "article_id", "batch_id"
    ).collect() == [("A1", "B1")]
