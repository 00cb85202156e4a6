"""Incrementally load new and corrected article files from a directory tree into a warehouse."""

from __future__ import annotations

import time
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline import tables
from ledgerline.jobs import landing, merging
from ledgerline.jobs.batches import filter_batches
from ledgerline.jobs.run import load_articles, load_master_data
from ledgerline.plans.file_log import with_file_action
from ledgerline.plans.model import MasterData
from ledgerline.runtime import run_concurrently
from ledgerline.sources.folder_tree import HIDDEN, STAMP, FolderTree
from ledgerline.sources.inbox import fresh_batch_id
from ledgerline.sources.scratch import scratch_scope, store, store_with_metrics
from ledgerline.sources.warehouse import COMPRESSION, Warehouse

# Tables that track each row's source file, keyed by their output column in `count_rows_by_file`.
LINEAGE_TABLES = {
    "bronze_rows": tables.BRONZE_ARTICLES,
    "fact_rows": tables.FACT,
    "quarantine_rows": tables.QUARANTINE,
}
# Minimum file age before caching its fingerprint. A newer file could be rewritten within one tick
# of the storage clock (which may also lag ours), leaving its fingerprint unchanged.
SETTLING_SECONDS = 300
# Files are already distributed across tasks on read, so only larger ones justify a record shuffle.
ONE_TASK_BYTES = 64 * 1024 * 1024


@dataclass(frozen=True)
class SweepResult:
    """A sweep's batch ID, hashed and landed file counts, and each file's ``file_action``."""

    batch_id: str
    hashed: int
    landed: int
    files: DataFrame


def sweep(
    warehouse: Warehouse,
    folder: str,
    master: MasterData,
    batch_id: str | None = None,
    hidden: Sequence[str] = HIDDEN,
    trust_stamps: bool = False,
) -> SweepResult:
    """Land, clean and merge the ``new`` or ``corrected`` CSV files under `folder`.

    A file is identified by its relative path, and is ``unchanged`` if its SHA-256 matches the last
    landed version, regardless of modification time. New and corrected files are committed
    atomically as one batch, using `batch_id` or a timestamp-based ID. If there are none, no table
    is written. Rows from deleted files are retained.

    With `trust_stamps`, hashes are cached in `FILE_FINGERPRINTS` and a file is read only if its
    size or modification time has changed. This reduces the cost to a listing plus the changed
    files, but a correction that preserves both is missed until a sweep runs without this option.

    Raises `ValueError` if the batch ID does not sort after a corrected file's previous batch ID.
    """
    spark = warehouse.spark
    sweep_batch_id = batch_id or fresh_batch_id()
    tree = FolderTree(spark, folder)
    is_changed = F.col("file_action") != "unchanged"
    listing = tree.listing(hidden)
    landed = landing.read_landed_article_files(warehouse)
    hashes = (
        _hash_files_cached(warehouse, tree, listing, landed)
        if trust_stamps
        else _hash_files(tree, listing)
    )
    classified, metrics = store_with_metrics(
        with_file_action(hashes, landed),
        hashed=F.count_if("was_hashed"),
        arrived=F.count_if(is_changed),
        backdated=F.count_if(is_changed & (F.col("last_batch_id") >= sweep_batch_id)),
    )
    if metrics["backdated"]:
        raise ValueError(
            f"{metrics['backdated']} corrected file(s) need a later label than {sweep_batch_id}"
        )

    def load_changed_files() -> None:
        contents = tree.texts(classified.filter(is_changed))
        contents = contents.withColumn("size", F.octet_length("file_text"))
        files = store(contents, compression=COMPRESSION).withColumn(
            "batch_id", F.lit(sweep_batch_id)
        )
        landing.land_article_files(
            warehouse, files, in_place=F.col("size") <= ONE_TASK_BYTES
        )
        records = filter_batches(
            warehouse.read(tables.BRONZE_ARTICLES), [sweep_batch_id]
        )
        load_articles(warehouse, records, master)

    with scratch_scope(spark), warehouse.transaction():
        tasks = [load_changed_files] if metrics["arrived"] else []
        run_concurrently(
            spark, lambda: load_master_data(warehouse, master, master.digest()), *tasks
        )
        merging.define_views(warehouse)
    actions = classified.selectExpr("file_name AS source_file", "file_action")
    return SweepResult(sweep_batch_id, metrics["hashed"], metrics["arrived"], actions)


def count_rows_by_file(warehouse: Warehouse, sweep_result: SweepResult) -> DataFrame:
    """Return each file in a sweep with its row count in each of the `LINEAGE_TABLES`."""
    report = sweep_result.files
    for name, table in LINEAGE_TABLES.items():
        counts = (
            warehouse.read(table).groupBy("source_file").agg(F.count("*").alias(name))
        )
        report = report.join(counts, "source_file", "left")
    return report.fillna(0).select(F.lit(sweep_result.batch_id).alias("batch_id"), "*")


def _hash_files(tree: FolderTree, listing: DataFrame) -> DataFrame:
    return tree.digests(listing).withColumn("was_hashed", F.lit(True))


def _hash_files_cached(
    warehouse: Warehouse, tree: FolderTree, listing: DataFrame, landed: DataFrame
) -> DataFrame:
    """Hash files like `_hash_files`, reusing the cached hash when a file's fingerprint matches.

    A cache entry is used only if it matches the file's last landed version. Entries therefore
    cannot cause a file to land twice, and are safe to commit even if the sweep later fails.
    """
    cache = warehouse.read(tables.FILE_FINGERPRINTS).filter(F.col("folder") == tree.uri)
    cache = with_file_action(cache, landed).filter("file_action = 'unchanged'")
    joined = store(
        listing.join(cache.select(*STAMP, "content_sha256"), list(STAMP), "left")
    )
    is_cacheable = F.col("modified_ns") < time.time_ns() - SETTLING_SECONDS * 10**9
    hashed, metrics = store_with_metrics(
        _hash_files(tree, joined.filter("content_sha256 IS NULL")),
        settled=F.count_if(is_cacheable),
    )
    if metrics["settled"]:
        fingerprints = hashed.filter(is_cacheable).withColumn("folder", F.lit(tree.uri))
        warehouse.upsert(tables.FILE_FINGERPRINTS, fingerprints)
    cache_hits = joined.filter("content_sha256 IS NOT NULL").withColumn(
        "was_hashed", F.lit(False)
    )
    return hashed.unionByName(cache_hits)
