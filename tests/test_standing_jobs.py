"""Compare alias approval and scheduled refresh results with full rebuilds."""

from pathlib import Path

import numpy as np
import pytest

from ledgerline import tables
from ledgerline.functions.keys import company_key
from ledgerline.queries.warehouse import alias_approval_run, scheduled_refresh_run
from tests import brute_force
from tests.support import (
    assert_same_rows,
    to_dicts,
    read_rows,
    run_reference_query,
    write_tables,
)

LATEST_ARR_COLUMNS = ("observed_date", "arr_usd", "observation_count_on_date")
APPROVALS_SCHEMA = "alias_name string, company_name string"


def arrival_sort_key(row):
    return tuple(row[name] for name in tables.ARRIVAL_ORDER)


def get_latest_arr_by_company(data_dir):
    latest = to_dicts(run_reference_query("company_arr_latest", data_dir))
    return {
        row["company_key"]: {name: row[name] for name in LATEST_ARR_COLUMNS}
        for row in latest
    }


def write_approved_fuzzy_aliases(
    data_dir: str, output_dir: Path
) -> tuple[dict[str, str], str]:
    queue = to_dicts(run_reference_query("match_review_queue", data_dir))
    approved = {
        r["company_name_raw"]: r["best_candidate"] for r in queue if r["best_candidate"]
    }
    aliases = {
        row["alias_name"]: row for row in read_rows(data_dir, tables.COMPANY_ALIASES)
    }
    for name, company in approved.items():
        aliases[name] = {"alias_name": name, "company_name": company, "is_lossy": False}
    return approved, write_tables(
        output_dir, {tables.COMPANY_ALIASES: [*aliases.values()]}, data_dir
    )


def get_latest_eligible_records(silver_rows):
    """Map each trimmed article ID to the arrival key of its latest fact-eligible record."""
    return {
        row["article_id"].strip(): arrival_sort_key(row)
        for row in sorted(silver_rows, key=arrival_sort_key)
        if row["article_id"] and row["company_name"] and row["published_date"]
        if row["arr_status"] == "ok" and row["arr_usd"] > 0
    }


def test_alias_approval_changes_match_full_rebuild(spark, any_dir, tmp_path):
    _, approved_dir = write_approved_fuzzy_aliases(any_dir, tmp_path)
    old_rows, new_rows = (
        to_dicts(run_reference_query("silver_articles", data_dir))
        for data_dir in (any_dir, approved_dir)
    )
    old_methods = {arrival_sort_key(row): row["match_method"] for row in old_rows}
    old_eligible = get_latest_eligible_records(old_rows)
    new_eligible = get_latest_eligible_records(new_rows)
    actual = alias_approval_run(spark, any_dir).withColumn(
        "key", company_key("company_name")
    )
    actual = to_dicts(actual)
    company_keys = {row["company_name"]: row.pop("key") for row in actual}
    snapshots = {
        "previous_latest": get_latest_arr_by_company(any_dir),
        "latest": get_latest_arr_by_company(approved_dir),
    }

    expected = []
    for row in (
        row
        for row in new_rows
        if row["match_method"] != old_methods[arrival_sort_key(row)]
    ):
        article_id = (row["article_id"] or "").strip()
        action = "none"
        if new_eligible.get(article_id) == arrival_sort_key(row):
            action = "replaced" if article_id in old_eligible else "inserted"
        output_columns = (
            "article_id",
            "company_name_raw",
            "company_name",
            "match_method",
        )
        change = {name: row[name] for name in (*tables.ARRIVAL_ORDER, *output_columns)}
        change["fact_action"] = action
        for prefix, snapshot in snapshots.items():
            change[f"{prefix}_arr_usd"] = snapshot.get(
                company_keys[row["company_name"]], {}
            ).get("arr_usd")
        expected.append(change)
    assert_same_rows(actual, expected)


def test_scheduled_refresh_changes_match_full_rebuild(spark, any_dir, tmp_path):
    records = read_rows(any_dir, tables.ARTICLE_RECORDS)
    bronze_rows = brute_force.expected_bronze_articles(any_dir)
    accepted_batches = {
        row["batch_id"]
        for row in brute_force.expected_file_checks(any_dir)
        if row["batch_accepted"]
    }
    expected, before = [], get_latest_arr_by_company(any_dir)
    for index, batch_id in enumerate(
        sorted(accepted_batches - {row["batch_id"] for row in records})
    ):
        records += [row for row in bronze_rows if row["batch_id"] == batch_id]
        snapshot_dir = write_tables(
            tmp_path / str(index), {tables.ARTICLE_RECORDS: records}, any_dir
        )
        after = get_latest_arr_by_company(snapshot_dir)
        for key in (key for key in before | after if before.get(key) != after.get(key)):
            change_kind = (
                "added"
                if key not in before
                else "changed" if key in after else "removed"
            )
            expected.append(
                {"batch_id": batch_id, "company_key": key, "change_kind": change_kind}
                | {
                    f"previous_{name}": before.get(key, {}).get(name)
                    for name in LATEST_ARR_COLUMNS
                }
                | after.get(key, dict.fromkeys(LATEST_ARR_COLUMNS))
            )
        before = after
    assert_same_rows(scheduled_refresh_run(spark, any_dir), expected)
