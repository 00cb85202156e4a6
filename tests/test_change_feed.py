"""Test the change feed between warehouse versions against a full snapshot diff."""

import random
from datetime import datetime
from itertools import combinations

import pytest

from ledgerline.jobs.change_feed import read_changes_since
from ledgerline.operators.row_changes import diff_rows
from ledgerline.runtime import FILE_ROWS, override_session_options
from ledgerline.tables import Table

PRICES = Table(
    "prices", "id bigint, note string, price bigint", audit="load int", key=("id",)
)


def create_prices_df(spark, values_by_id, load_id=0):
    rows = [(key, *values, load_id) for key, values in sorted(values_by_id.items())]
    return spark.createDataFrame(rows, PRICES.stored_schema).coalesce(1)


def collect_changes(changes_df):
    def get_non_key_values(row):
        return row and tuple(row[1:])

    rows = changes_df.collect()
    return sorted(
        (*row[:3], get_non_key_values(row.before), get_non_key_values(row.after))
        for row in rows
    )


def diff_snapshots(before, after):
    for key in sorted({*before, *after}):
        old, new = before.get(key), after.get(key)
        if old is None or new is None:
            yield key, "deleted" if old else "inserted", [], old, new
        elif old != new:
            changed_columns = [
                name for name, a, b in zip(PRICES.columns[1:], old, new) if a != b
            ]
            yield key, "updated", changed_columns, old, new


def test_changes_between_versions_match_snapshot_diff(spark, warehouse):
    rng, snapshots = random.Random(1), [{}]
    for load_id in range(3):
        batch = {
            key: (rng.choice([None, "", "a"]), rng.choice([None, 1]))
            for key in rng.sample(range(40), 20)
        }
        with override_session_options(spark, {FILE_ROWS.option: 4}):
            write = warehouse.replace if load_id == 2 else warehouse.upsert
            write(PRICES, create_prices_df(spark, batch, load_id))
        snapshots.append(batch if load_id == 2 else {**snapshots[-1], **batch})
    for start_version, end_version in [*combinations(range(1, 4), 2), (0, 1), (2, 2)]:
        expected = list(
            diff_snapshots(snapshots[start_version], snapshots[end_version])
        )
        assert (
            collect_changes(
                read_changes_since(warehouse, PRICES, start_version, end_version)
            )
            == expected
        )


def test_single_update_reads_only_affected_files(spark, warehouse, any_limits):
    with override_session_options(spark, {FILE_ROWS.option: 10}):
        warehouse.replace(
            PRICES, create_prices_df(spark, dict.fromkeys(range(200), ("a", 1)))
        )
        warehouse.upsert(PRICES, create_prices_df(spark, {7: ("a", 2)}))
    changes_df = read_changes_since(warehouse, PRICES, 1)
    assert collect_changes(changes_df) == [
        (7, "updated", ["price"], ("a", 1), ("a", 2))
    ]
    assert len([file for file in changes_df.inputFiles() if "/prices/" in file]) == 3


def test_added_column_is_null_in_earlier_version(spark, warehouse):
    prices_df = create_prices_df(spark, {1: ("a", 1), 2: ("b", 2)})
    warehouse.replace(PRICES, prices_df)
    warehouse.add_columns(PRICES, {"unit": "string"})
    warehouse.upsert(
        PRICES, prices_df.selectExpr("*", "IF(id = 2, 'kg', NULL) AS unit")
    )
    actual = collect_changes(read_changes_since(warehouse, PRICES, 1))
    assert actual == [(2, "updated", ["unit"], ("b", 2, None), ("b", 2, "kg"))]


def test_detects_microsecond_timestamp_change(spark):
    before_df, after_df = (
        spark.createDataFrame(
            [(1, datetime(2024, 1, 1, microsecond=n))], "id int, at timestamp"
        )
        for n in (1, 2)
    )
    assert diff_rows(before_df, after_df, ["id"]).first().changed_columns == ["at"]


def test_rejects_time_travel_writes_unknown_versions_and_keyless_tables(warehouse):
    with pytest.raises(PermissionError):
        warehouse.as_of(0).clear(PRICES)
    with pytest.raises(ValueError, match="no version 1"):
        read_changes_since(warehouse, PRICES, 1)
    with pytest.raises(ValueError, match="no key"):
        read_changes_since(warehouse, Table("log", "line string"), 0)
