"""Ingest source files into bronze exactly once, preserving the raw values."""

from __future__ import annotations

import logging
from enum import Enum, auto

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline import tables
from ledgerline.jobs.batches import collect_batch_ids, filter_batches, exclude_batches
from ledgerline.operators.joins import Lookup
from ledgerline.operators.key_sets import KeySet
from ledgerline.operators.sizing import repartition_if_small
from ledgerline.plans.audits import company_file_problems
from ledgerline.plans.file_log import with_file_action
from ledgerline.runtime import run_concurrently
from ledgerline.sources import article_csv, company_json
from ledgerline.sources.csv_records import split_files
from ledgerline.sources.inbox import FILE_KEY
from ledgerline.sources.scratch import scratch_scope, store, store_with_metrics
from ledgerline.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

FILE_LOG_COLUMNS = (*FILE_KEY, "content_sha256")
REJECTION_REASON_SQL = """
    CASE WHEN file_ok THEN 'another file of the batch was refused'
         ELSE concat_ws('; ', 'missing columns: ' || missing_columns,
                        IF(word_count_retyped, 'word_count is no longer a number', NULL))
    END
"""


class SchemaPolicy(Enum):
    """Schema enforcement for article files: accept all, valid files, or fully valid batches."""

    OPEN = auto()
    PER_FILE = auto()
    PER_BATCH = auto()


def validate_article_files(split_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Validate the schemas of split files without loading them, and log each failing batch."""
    validated, metrics = store_with_metrics(
        article_csv.check_files(split_df, *passthrough_cols),
        broken=F.expr("count_if(NOT file_ok)"),
    )
    if metrics["broken"]:
        first_failure = F.expr(
            f"min(file_name || ' (' || {REJECTION_REASON_SQL} || ')')"
        )
        failed = (
            validated.filter("NOT file_ok")
            .groupBy("batch_id")
            .agg(F.count("*"), first_failure)
        )
        for batch in sorted(failed.collect()):
            log.warning(
                "batch %s has %d file(s) with a broken schema, first %s", *batch
            )
    return validated


def read_landed_article_files(warehouse: Warehouse) -> DataFrame:
    """Return the file log entries for article files that have landed in bronze."""
    return warehouse.read(tables.ARTICLE_FILE_LOG).filter("landed")


def relabel_unchanged_files(
    warehouse: Warehouse, file_log: tables.Table, files: DataFrame, new_batch_id: str
) -> DataFrame:
    """Reassign unchanged files in batch `new_batch_id` to the batch they last landed in.

    They are then treated as already landed, like files with an explicit batch ID, and their text is
    not reread. A file keeps `new_batch_id` if its path is new or its content has changed since it
    last landed.
    """
    if not warehouse.has(file_log):
        return files
    is_article_log = file_log is tables.ARTICLE_FILE_LOG
    landed = (
        read_landed_article_files(warehouse)
        if is_article_log
        else warehouse.read(file_log)
    )
    incoming = filter_batches(files, [new_batch_id])
    classified = store(
        with_file_action(incoming.select("file_name", "content_sha256"), landed)
    )
    changed = KeySet(
        classified.filter("file_action != 'unchanged'"), ["file_name"]
    ).within(incoming)
    unchanged = classified.filter("file_action = 'unchanged'").selectExpr(
        "file_name",
        "last_batch_id AS batch_id",
        "content_sha256",
        "string(NULL) AS file_text",
    )
    return (
        exclude_batches(files, [new_batch_id])
        .unionByName(changed)
        .unionByName(unchanged)
    )


def land_article_files(
    warehouse: Warehouse,
    files: DataFrame,
    policy: SchemaPolicy = SchemaPolicy.OPEN,
    in_place: Column | None = None,
) -> None:
    """Append CSV records to bronze and log each file as landed or rejected.

    Previously landed files are skipped, and previously rejected files are revalidated. Files
    matching the `in_place` condition are parsed by the task that reads them.
    """
    with scratch_scope(warehouse.spark), warehouse.transaction():
        if warehouse.has(tables.ARTICLE_FILE_LOG):
            files = _find_unlogged_files(files, read_landed_article_files(warehouse))
        if files is None:
            return
        split_df = split_files(files)
        if policy is SchemaPolicy.OPEN:
            statuses = files.selectExpr(
                *FILE_LOG_COLUMNS, "true AS landed", "NULL AS refusal_reason"
            )
        else:
            statuses = _apply_schema_policy(split_df, policy)
        rows = article_csv.article_rows(
            _exclude_files(split_df, statuses.filter("NOT landed")), in_place
        )
        run_concurrently(
            warehouse.spark,
            lambda: _append_articles(warehouse, rows),
            lambda: warehouse.upsert(
                tables.ARTICLE_FILE_LOG, statuses.hint("rebalance")
            ),
        )


def land_article_records(warehouse: Warehouse, records: DataFrame) -> None:
    """Append pre-split `records` to bronze, skipping batches that have already landed."""
    if warehouse.has(tables.BRONZE_LOG):
        records = exclude_batches(
            records, collect_batch_ids(warehouse.read(tables.BRONZE_LOG))
        )
    if not records.isEmpty():
        rows = article_csv.with_standard_header(
            repartition_if_small(records, ["batch_id"])
        )
        _append_articles(warehouse, rows)


def land_company_files(warehouse: Warehouse, files: DataFrame) -> None:
    """Append JSON entries to bronze and record unreadable files and invalid entries.

    Files already in the file log are skipped.
    """
    with scratch_scope(warehouse.spark), warehouse.transaction():
        if warehouse.has(tables.COMPANY_FILE_LOG):
            files = _find_unlogged_files(files, warehouse.read(tables.COMPANY_FILE_LOG))
        if files is None:
            return
        decoded = store(company_json.decode_files(files.hint("rebalance")))
        rows = company_json.company_rows(decoded)
        problems = company_file_problems(decoded, rows)
        unreadable_count, *_ = run_concurrently(
            warehouse.spark,
            decoded.filter("members IS NULL").count,
            lambda: warehouse.append(tables.BRONZE_COMPANIES, rows),
            lambda: warehouse.append(tables.COMPANY_FILE_PROBLEMS, problems),
            lambda: warehouse.append(tables.COMPANY_FILE_LOG, decoded),
        )
    if unreadable_count:
        log.warning(
            "%d unreadable file(s), see %s",
            unreadable_count,
            tables.COMPANY_FILE_PROBLEMS.name,
        )


def _apply_schema_policy(split_df: DataFrame, policy: SchemaPolicy) -> DataFrame:
    validated = validate_article_files(split_df, "content_sha256")
    accept_col = "file_ok"
    if policy is SchemaPolicy.PER_BATCH:
        validated = article_csv.with_batch_verdict(validated)
        accept_col = "batch_accepted"
    return validated.selectExpr(
        *FILE_LOG_COLUMNS,
        f"{accept_col} AS landed",
        f"IF({accept_col}, NULL, {REJECTION_REASON_SQL}) AS refusal_reason",
    )


def _append_articles(warehouse: Warehouse, rows: DataFrame) -> None:
    with warehouse.transaction():
        appended = warehouse.append(tables.BRONZE_ARTICLES, rows)
        counts = appended.groupBy("batch_id").agg(F.count("*").alias("record_count"))
        warehouse.append(tables.BRONZE_LOG, counts)


def _find_unlogged_files(files: DataFrame, logged: DataFrame) -> DataFrame | None:
    """Return the files missing from the log, or None. Fully logged batches are not read."""
    batch_ids = collect_batch_ids(files.join(logged, FILE_KEY, "left_anti"))
    return (
        _exclude_files(
            filter_batches(files, batch_ids), filter_batches(logged, batch_ids)
        )
        if batch_ids
        else None
    )


def _exclude_files(files: DataFrame, excluded: DataFrame) -> DataFrame:
    excluded_keys = Lookup(excluded.select(*FILE_KEY), FILE_KEY)
    return excluded_keys.onto(files, spread_by=FILE_KEY, how="left_anti")
