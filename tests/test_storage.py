"""Tests for table storage, constraint-checked merges and scratch storage."""

import csv
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from ledgerline.jobs.merge_series import MERGE_STEP, prepare_merge_series
from ledgerline.jobs.merging import merge
from ledgerline.operators.constraints import ConstraintError
from ledgerline.operators.key_sets import KeySet
from ledgerline.operators.merge import MergeRule
from ledgerline.runtime import FILE_ROWS, override_session_options
from ledgerline.sources.scratch import scratch_scope, store
from ledgerline.sources.warehouse import Warehouse
from ledgerline.tables import Table
from tests.support import get_physical_plan, get_file_row_counts

ACCOUNTS = Table(
    "accounts",
    "id int, name string, note string, amount bigint",
    audit="updated_at timestamp",
    key=("id",),
    required=("name",),
    unique=("name",),
    checks={"amount_positive": "amount > 0"},
    export_order=("note", "id"),
    bloom_filtered=True,
)
NOTES = Table(
    "notes",
    "batch_id string, note string",
    key=("batch_id", "note"),
    partition_by="batch_id",
)


@pytest.fixture
def accounts(spark):
    def create_df(*rows):
        return spark.createDataFrame(
            [(*row, None) for row in rows], ACCOUNTS.stored_schema
        ).repartition(1)

    return create_df


def read_accounts(warehouse):
    return sorted(map(tuple, ACCOUNTS.public(warehouse.read(ACCOUNTS)).collect()))


def uri_to_path(uri):
    return Path(urlparse(uri).path)


def test_merge_inserts_overwrites_with_nulls_and_never_deletes(warehouse, accounts):
    merge(warehouse, ACCOUNTS, accounts((1, "a", "kept", 1), (2, "b", "old", 2)))
    merge(warehouse, ACCOUNTS, accounts((2, "b", None, 5), (3, "c", "new", 3)))
    merge(warehouse, ACCOUNTS, accounts())
    assert read_accounts(warehouse) == [
        (1, "a", "kept", 1),
        (2, "b", None, 5),
        (3, "c", "new", 3),
    ]
    unchanged_ts, updated_ts, inserted_ts = (
        row.updated_at for row in warehouse.read(ACCOUNTS).orderBy("id").collect()
    )
    assert unchanged_ts < updated_ts == inserted_ts


def test_merge_preserves_columns_missing_from_source(spark, warehouse, accounts):
    merge(warehouse, ACCOUNTS, accounts((1, "a", "kept", 1)))
    merge(
        warehouse, ACCOUNTS, spark.createDataFrame([(1, "9")], "id long, amount string")
    )
    assert read_accounts(warehouse) == [(1, "a", "kept", 9)]


def test_merge_rule_keeps_latest_row_and_combines_columns(
    warehouse, accounts, any_limits
):
    merge(warehouse, ACCOUNTS, accounts((1, "a", "2", 1), (2, "b", "2", 1)))
    rule = MergeRule(keep_later=["note"], combine={"amount": F.try_add})
    merge(
        warehouse,
        ACCOUNTS,
        accounts((1, "late", "1", 10), (2, "newer", "3", 10), (3, "c", None, 10)),
        rule,
    )
    assert read_accounts(warehouse) == [
        (1, "a", "2", 11),
        (2, "newer", "3", 11),
        (3, "c", None, 10),
    ]


def test_constraint_violations_leave_table_unchanged(warehouse, accounts):
    merge(warehouse, ACCOUNTS, accounts((1, "a", None, 1)))
    with pytest.raises(ConstraintError) as exc_info:
        merge(
            warehouse,
            ACCOUNTS,
            accounts(
                (1, "a", None, 0), (2, "b", "", 1), (2, None, "", 1), (None, "b", "", 1)
            ),
        )
    assert exc_info.value.violations == {
        "amount_positive": 1,
        "id_not_null": 1,
        "name_not_null": 1,
        "id_unique": 2,
        "name_unique": 2,
    }
    assert read_accounts(warehouse) == [(1, "a", None, 1)]


def test_transaction_commits_atomically(spark, warehouse, accounts):
    reader = Warehouse(spark, warehouse.path)
    with pytest.raises(KeyboardInterrupt), warehouse.transaction():
        warehouse.upsert(ACCOUNTS, accounts((1, "lost", None, 1)))
        raise KeyboardInterrupt
    with warehouse.transaction():
        warehouse.upsert(ACCOUNTS, accounts((2, "b", None, 1)))
        assert warehouse.has(ACCOUNTS) and not reader.has(ACCOUNTS)
    assert read_accounts(reader) == [(2, "b", None, 1)]
    assert len(warehouse.unused_files(ACCOUNTS)) == 1


def test_concurrent_write_conflict_is_detected(spark, warehouse, accounts):
    with pytest.raises(FileExistsError), warehouse.transaction():
        warehouse.upsert(ACCOUNTS, accounts((1, "slow", None, 1)))
        Warehouse(spark, warehouse.path).upsert(
            ACCOUNTS, accounts((2, "quick", None, 1))
        )
    assert read_accounts(warehouse) == [(2, "quick", None, 1)]


def numbered(spark, *range_args, note=None):
    df = spark.range(*range_args, numPartitions=1).selectExpr(
        "int(id)", "'n' || id name", "1L amount"
    )
    return df.withColumns(
        {"note": F.lit(note).cast("string"), "updated_at": F.lit(None)}
    )


def test_insert_rewrites_no_files_and_update_rewrites_one(spark, warehouse, any_limits):
    with override_session_options(spark, {FILE_ROWS.option: 100}):
        warehouse.replace(ACCOUNTS, numbered(spark, 800))
    initial_files = get_file_row_counts(warehouse, ACCOUNTS)
    merge(warehouse, ACCOUNTS, numbered(spark, 800, 1100))
    files_after_insert = get_file_row_counts(warehouse, ACCOUNTS)
    assert (
        len(initial_files) == 8 and initial_files.items() < files_after_insert.items()
    )
    assert sum(files_after_insert.values()) == warehouse.row_count(ACCOUNTS) == 1100

    merge(warehouse, ACCOUNTS, numbered(spark, 207, 208, note="restated"))
    files_after_update = get_file_row_counts(warehouse, ACCOUNTS)
    assert (
        len(files_after_insert.keys() - files_after_update.keys())
        == len(warehouse.unused_files(ACCOUNTS))
        == 1
    )
    assert (
        sum(
            files_after_update[file]
            for file in files_after_update.keys() - files_after_insert.keys()
        )
        == 100
    )
    assert read_accounts(warehouse) == [
        (n, f"n{n}", "restated" if n == 207 else None, 1) for n in range(1100)
    ]
    assert warehouse.row_count(ACCOUNTS) == 1100
    assert "Join" not in get_physical_plan(warehouse.read(ACCOUNTS))

    update_only_rule = MergeRule(inserts=False, skip_equal=True)
    merge(warehouse, ACCOUNTS, numbered(spark, 300, 1200), update_only_rule)
    assert get_file_row_counts(warehouse, ACCOUNTS) == files_after_update


def test_small_key_set_prunes_row_groups_and_large_set_uses_bloom_filter(
    spark, warehouse, tight_limits
):
    unsorted_df = numbered(spark, 40_000).withColumn("id", F.expr("id * 7919 % 40000"))
    with override_session_options(spark, {FILE_ROWS.option: 5000}):
        stored_df = warehouse.replace(ACCOUNTS, unsorted_df).select("id")

    pruned_df = KeySet(numbered(spark, 20_000, 20_001), ["id"]).sieved(stored_df)
    assert pruned_df.collect() == [(20_000,)]
    scan = pruned_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == 5000

    large_key_set = KeySet(spark.range(0, 50_000, 50), ["id"])
    assert 800 <= large_key_set.sieved(stored_df).count() < 820
    assert ") Exchange" not in get_physical_plan(large_key_set.sieved(stored_df))
    assert (
        large_key_set.within(stored_df).count(),
        large_key_set.outside(stored_df).count(),
    ) == (800, 39_200)


def test_merge_series_matches_sequential_merges_and_writes_each_version_once(
    spark, warehouse, any_limits
):
    with override_session_options(spark, {FILE_ROWS.option: 10}):
        warehouse.replace(ACCOUNTS, numbered(spark, 30, note="1"))
    id_ranges = [(8, 9), (5, 15), (0, 0), (12, 14), (40, 50), (13, 14)]
    source_rows = [
        (n, f"n{n}", str(step), 1, step)
        for step, bounds in enumerate(id_ranges)
        for n in range(*bounds)
    ]
    source_df = spark.createDataFrame(
        source_rows, f"{ACCOUNTS.schema}, {MERGE_STEP} int"
    ).coalesce(1)
    expected = {row[0]: row for row in read_accounts(warehouse)}
    written_files = {}
    rule = MergeRule(keep_later=["note"])
    for step, change in enumerate(
        prepare_merge_series(warehouse, ACCOUNTS, source_df, len(id_ranges), rule)
    ):
        warehouse.apply(ACCOUNTS, change)
        expected |= {row[0]: row[:-1] for row in source_rows if row[-1] == step > 0}
        assert read_accounts(warehouse) == sorted(expected.values())
        assert warehouse.row_count(ACCOUNTS) == len(expected)
        written_files |= get_file_row_counts(warehouse, ACCOUNTS)
    assert sum(written_files.values()) < 30 + len(source_rows)
    with pytest.raises(ConstraintError):
        prepare_merge_series(
            warehouse, ACCOUNTS, source_df.withColumn(MERGE_STEP, F.lit(0)), 1
        )


def test_views_reflect_writes_to_their_own_warehouse(
    spark, warehouse, accounts, tmp_path
):
    other_warehouse = Warehouse(spark, str(tmp_path / "other"), view_prefix="other_")
    for target in (warehouse, other_warehouse):
        target.define_view("ids", ACCOUNTS, lambda df: df.select("id"))
    other_warehouse.upsert(ACCOUNTS, accounts((1, "a", None, 1)))
    assert (spark.table("vw_ids").count(), spark.table("other_ids").count()) == (0, 1)
    Warehouse(spark, warehouse.path).upsert(ACCOUNTS, accounts((2, "b", None, 1)))
    assert warehouse.view("ids").collect() == [(2,)]


def test_arbitrary_partition_values_round_trip(spark, warehouse):
    rows = [(batch_id, "note") for batch_id in ("007", "", "a/b=c%20 +é", "2024-01-01")]
    warehouse.append(NOTES, NOTES.empty(spark))
    warehouse.append(NOTES, spark.createDataFrame(rows, NOTES.schema))
    warehouse.upsert(NOTES, spark.createDataFrame(rows[1:], NOTES.schema))
    assert sorted(map(tuple, warehouse.read(NOTES).collect())) == sorted(rows)
    assert warehouse.row_count(NOTES) == len(rows)


def test_scratch_scope_uses_checkpoint_dir_and_removes_only_its_own_files(spark):
    unscoped_df = store(spark.range(3))
    with scratch_scope(spark):
        scoped_file = uri_to_path(store(spark.range(3)).inputFiles()[0])
        assert scoped_file.exists()
    assert not scoped_file.exists() and unscoped_df.count() == 3
    assert scoped_file.is_relative_to(
        uri_to_path(spark.conf.get("spark.checkpoint.dir", "/"))
    )


def test_large_key_set_anti_join_avoids_shuffling_most_rows(spark, tight_limits):
    df = spark.range(20_000, numPartitions=1).selectExpr(
        "nullif(id, 1) AS id", "id AS place"
    )
    unmatched_df = KeySet(spark.range(0, 20_000, 4), ["id"]).outside(df)
    actual = unmatched_df.selectExpr(
        "place", "spark_partition_id() = 0 AS stayed"
    ).collect()
    assert sorted(row.place for row in actual) == [n for n in range(20_000) if n % 4]
    unshuffled = [row.place for row in actual if row.stayed]
    assert unshuffled == sorted(unshuffled) and 0.99 * len(actual) < len(unshuffled)
    assert "BroadcastHashJoin" in get_physical_plan(unmatched_df)
