"""Streaming jobs for article files and records. Results do not depend on micro-batch boundaries."""

from __future__ import annotations

import operator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline import tables
from ledgerline.functions.amounts import with_amount
from ledgerline.functions.text import article_ref
from ledgerline.jobs import landing, latest_arr, loading, merging
from ledgerline.jobs.companies import with_approved_aliases
from ledgerline.operators.key_sets import KeySet
from ledgerline.operators.merge import MergeRule, build_merged_rows
from ledgerline.operators.selection import last_per_key
from ledgerline.plans import monitoring
from ledgerline.plans.model import CleanArticles, MasterData
from ledgerline.plans.silver import with_fingerprint
from ledgerline.runtime import run_concurrently
from ledgerline.sources import inbox
from ledgerline.sources.scratch import store
from ledgerline.sources.warehouse import Warehouse
from ledgerline.streaming import sink

SUM_COUNTS_RULE = MergeRule(
    combine=dict.fromkeys(monitoring.HOURLY_COUNTS, operator.add)
)
FIRST_SEEN_RULE = MergeRule(
    keep_earlier=tables.ARRIVAL_ORDER,
    combine={"times_seen": operator.add, "last_batch_id": F.greatest},
)


def land_files(
    path: str, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Ingest each new CSV file in the inbox, or log why its schema was rejected."""
    spark = warehouse.spark

    def process_batch(files_df: DataFrame) -> None:
        file_log_df = warehouse.read(tables.ARTICLE_FILE_LOG)
        empty_files_df = inbox.empty_files(spark, path).join(
            file_log_df, inbox.FILE_KEY, "left_anti"
        )
        landing.land_article_files(
            warehouse,
            files_df.unionByName(empty_files_df),
            landing.SchemaPolicy.PER_FILE,
        )

    return sink.start(
        inbox.stream_inbox(spark, path),
        warehouse,
        "land_files",
        process_batch,
        interval,
    )


def merge_facts(
    records_df: DataFrame,
    warehouse: Warehouse,
    master: MasterData,
    interval: str | None = None,
) -> StreamingQuery:
    """Merge into the fact and quarantine tables. Batches must arrive complete, in any order."""
    master = with_approved_aliases(warehouse, master)

    def process_batch(batch_df: DataFrame) -> None:
        silver = CleanArticles(batch_df, master).stored_outcomes()
        run_concurrently(
            warehouse.spark,
            lambda: merging.merge_gold(
                warehouse, silver, master, [tables.FACT, tables.QUARANTINE]
            ),
            lambda: loading.quarantine_unloadable_rows(warehouse, silver),
        )

    return sink.start(records_df, warehouse, "merge_facts", process_batch, interval)


def track_latest_arr(
    records_df: DataFrame,
    warehouse: Warehouse,
    master: MasterData,
    interval: str | None = None,
) -> StreamingQuery:
    """Update the fact table and `LATEST_ARR`. Batches must arrive complete, in any order.

    A restatement can reassign an article to another company, so both the current and the previous
    companies of the merged observations are recomputed.
    """
    master = with_approved_aliases(warehouse, master)

    def process_batch(batch_df: DataFrame) -> None:
        updates_df = CleanArticles(batch_df, master).audited_fact
        merging.merge(
            warehouse, tables.FACT, updates_df, merging.GOLD_MERGE_RULES[tables.FACT]
        )
        latest_arr.catch_up(warehouse)

    return sink.start(
        records_df, warehouse, "track_latest_arr", process_batch, interval
    )


def count_failures(
    records_df: DataFrame,
    warehouse: Warehouse,
    master: MasterData,
    interval: str | None = None,
) -> StreamingQuery:
    """Add each micro-batch's counts to the affected hourly windows in `HOURLY_FAILURES`."""
    table, master = tables.HOURLY_FAILURES, with_approved_aliases(warehouse, master)

    def process_batch(batch_df: DataFrame) -> None:
        parsed_df = with_amount(
            CleanArticles(batch_df, master).matched, "revenue_raw", master.settings
        )
        counts_df = monitoring.compute_hourly_counts(parsed_df)
        merged_df = build_merged_rows(
            warehouse.read(table), counts_df, table.key, SUM_COUNTS_RULE
        )
        warehouse.upsert(table, monitoring.with_failure_rate(merged_df))

    return sink.start(records_df, warehouse, "count_failures", process_batch, interval)


def filter_resends(
    records_df: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate records into `DISTINCT_CONTENT` and track their occurrences in `SEEN_CONTENT`.

    The deduplication key is the row fingerprint. Records without an article ID are dropped.
    """
    key = list(tables.SEEN_CONTENT.key)

    def process_batch(batch_df: DataFrame) -> None:
        incoming_df = with_fingerprint(batch_df).filter("article_id IS NOT NULL")
        first_seen = F.min(
            F.struct(*tables.ARRIVAL_ORDER, article_ref().alias("article_id"))
        )
        occurrences_df = store(
            incoming_df.groupBy(*key)
            .agg(
                first_seen.alias("first"),
                F.count("*").alias("times_seen"),
                F.max("batch_id").alias("last_batch_id"),
            )
            .select(*key, "first.*", "times_seen", "last_batch_id")
        )
        seen_df = store(
            KeySet(occurrences_df, key).within(warehouse.read(tables.SEEN_CONTENT))
        )
        merged_df = build_merged_rows(seen_df, occurrences_df, key, FIRST_SEEN_RULE)
        new_df = last_per_key(
            KeySet(seen_df, key).outside(incoming_df), key, tables.ARRIVAL_ORDER
        )
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.upsert(tables.SEEN_CONTENT, merged_df),
            lambda: warehouse.append(tables.DISTINCT_CONTENT, new_df),
        )

    return sink.start(records_df, warehouse, "filter_resends", process_batch, interval)
