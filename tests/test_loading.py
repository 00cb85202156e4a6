"""Test gold loads: merges, batch rejection, idempotency, recovery, backfills and rebuilds."""

import re
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerline import tables
from ledgerline.jobs import landing, loading, merging
from ledgerline.jobs.batches import collect_batch_ids, filter_batches
from ledgerline.queries import common
from ledgerline.queries import warehouse as warehouse_queries
from ledgerline.runtime import FILE_ROWS, REPLAY_RECORDS, override_session_options
from ledgerline.settings import Settings
from ledgerline.sources.files import Folder
from ledgerline.sources.warehouse import Warehouse
from tests.odd_tables import BATCHES, CLEAN_BATCHES
from tests.support import (
    assert_same_rows,
    to_dicts,
    read_rows,
    run_reference_query,
    fail_before_write,
    get_file_row_counts,
    write_tables,
)


@pytest.fixture(scope="module")
def records(spark, odd_dir):
    return common.records(spark, odd_dir)


@pytest.fixture(scope="module")
def master(spark, odd_dir):
    return common.load_master_data(spark, odd_dir)


def assert_gold_is_built_from(warehouse, data_dir):
    for table in tables.STAR_TABLES:
        assert_same_rows(
            table.public(warehouse.read(table)),
            run_reference_query(table.name, data_dir),
        )
    assert_same_rows(
        warehouse.spark.table("vw_company_arr_latest"),
        run_reference_query("company_arr_latest", data_dir),
    )


def test_merge_updates_timestamps_only_for_latest_batch(spark, any_dir):
    merged_df = warehouse_queries.fact_merge_upsert(spark, any_dir)
    assert_same_rows(
        merged_df.drop("updated_at"), run_reference_query("fact_merge_upsert", any_dir)
    )
    timestamps = sorted(
        {
            (row["updated_at"], row["merge_action"] == "kept")
            for row in to_dicts(merged_df)
        }
    )
    assert [is_unchanged for _, is_unchanged in timestamps] in ([], [True, False])


def test_batch_merge_rewrites_only_files_with_matching_keys(spark, warehouse, data_dir):
    loads_df = spark.createDataFrame(
        run_reference_query("observations_by_load", data_dir)
    )
    incoming_df = loads_df.filter(
        F.col("batch_id") == common.get_latest_batch_id(loads_df)
    )
    with override_session_options(spark, {FILE_ROWS.option: 40}):
        merging.merge(
            warehouse, tables.FACT, loads_df.filter("load_num = 1").coalesce(1)
        )
    before = get_file_row_counts(warehouse, tables.FACT)
    key_columns = tables.FACT.key
    merging.merge(warehouse, tables.FACT, incoming_df)
    after = get_file_row_counts(warehouse, tables.FACT)

    incoming_keys = {key for (key,) in incoming_df.select(*key_columns).collect()}
    keys_by_file = {
        file: pq.ParquetFile(file).read(key_columns)[0].to_pylist() for file in before
    }
    matched_files = {
        file for file in before if incoming_keys.intersection(keys_by_file[file])
    }
    copied_row_count = sum(
        key not in incoming_keys for file in matched_files for key in keys_by_file[file]
    )
    assert before.keys() - after.keys() == matched_files
    assert (
        sum(after[file] for file in after.keys() - before.keys())
        == len(incoming_keys) + copied_row_count
    )
    assert 0 < copied_row_count < sum(before.values()) / 2


def test_backfill_applies_fix_only_within_batch_range(spark, any_dir, tmp_path):
    first_batch, last_batch = warehouse_queries.BACKFILL_RANGE
    fixed_records = read_rows(any_dir, tables.ARTICLE_RECORDS)
    for record in fixed_records:
        if record["revenue"] and first_batch <= record["batch_id"] <= last_batch:
            record["revenue"] = re.sub(r"(?i)^(\s*)usd", r"\1$", record["revenue"])
    fixed_dir = write_tables(tmp_path, {tables.ARTICLE_RECORDS: fixed_records}, any_dir)

    def get_latest_observations(input_dir):
        observations = sorted(
            to_dicts(run_reference_query("offered_observations", input_dir)),
            key=lambda obs: obs["arrival"],
        )
        return {obs["arr_observation_id"]: obs for obs in observations}

    source_rows = {
        row["arrival"]: row
        for row in to_dicts(run_reference_query("cleaned_articles", any_dir))
    }
    before = get_latest_observations(any_dir)
    expected = []
    for key, row in get_latest_observations(fixed_dir).items():
        arrival = row.pop("arrival")
        row["source_value_raw"] = source_rows[arrival]["revenue_raw"]
        row["source_value_hash"] = source_rows[arrival]["source_value_hash"]
        action = (
            "inserted"
            if key not in before
            else "unchanged" if before[key]["arrival"] == arrival else "replaced"
        )
        expected.append({**row, "backfill_action": action})
    assert_same_rows(warehouse_queries.backfill_reprocess(spark, any_dir), expected)


def test_backfill_is_idempotent(warehouse, records, master):
    fixed_master = replace(master, settings=Settings(read_leading_usd=True))
    landing.land_article_records(warehouse, records)
    loading.reprocess(warehouse, fixed_master, BATCHES[1], BATCHES[3])
    first_run_df = warehouse.read(tables.FACT)
    file_row_counts = get_file_row_counts(warehouse, tables.FACT)
    loading.reprocess(warehouse, fixed_master, BATCHES[1], BATCHES[2])
    assert_same_rows(warehouse.read(tables.FACT), first_run_df)
    assert get_file_row_counts(warehouse, tables.FACT) == file_row_counts


def test_strict_load_rejects_entire_batches_and_is_idempotent(
    warehouse, records, master, odd_dir, tmp_path, caplog
):
    report = (
        loading.load_batches_strict(warehouse, records, master)
        .orderBy("batch_id")
        .collect()
    )
    assert [result.batch_id for result in report if result.accepted] == CLEAN_BATCHES
    assert f"batch {BATCHES[0]} is refused" in caplog.text

    (rerun_result,) = loading.load_batches_strict(
        warehouse, filter_batches(records, CLEAN_BATCHES[-1:]), master
    ).collect()
    assert rerun_result[3:] == report[-1][3:]
    accepted_records = [
        row
        for row in read_rows(odd_dir, tables.ARTICLE_RECORDS)
        if row["batch_id"] in CLEAN_BATCHES
    ]
    assert_gold_is_built_from(
        warehouse,
        write_tables(
            tmp_path / "clean", {tables.ARTICLE_RECORDS: accepted_records}, odd_dir
        ),
    )


def test_strict_load_commits_each_batch_and_reports_table_row_counts(
    spark, warehouse, records, master, monkeypatch
):
    reader = Warehouse(spark, warehouse.path)
    original_create_text = Folder.create_text
    row_counts = []

    def create_and_record_counts(folder, name, text):
        original_create_text(folder, name, text)
        row_counts.append(
            tuple(
                sum(get_file_row_counts(reader, table).values())
                for table in tables.STAR_TABLES
            )
        )

    monkeypatch.setattr(Folder, "create_text", create_and_record_counts)
    monkeypatch.setattr(loading, "MOST_TURNS", 1)
    report_df = loading.load_batches_strict(
        warehouse, filter_batches(records, CLEAN_BATCHES), master
    )
    assert [
        result[3:] for result in report_df.orderBy("batch_id").collect()
    ] == row_counts[1:-1]
    assert row_counts[0] < row_counts[1] < row_counts[2]


@pytest.mark.parametrize("job", ["rebuild", "backfill"])
def test_interrupted_replay_resumes_from_unfinished_batches(
    spark, warehouse, records, master, odd_dir, monkeypatch, job
):
    landing.land_article_records(warehouse, records)
    warehouse.replace(tables.BRONZE_COMPANY_METADATA, master.company_list)
    original_write_silver = loading.write_silver
    attempted_batches = []

    def fail_on_second_write(target, df, master_data):
        attempted_batches.append(collect_batch_ids(df))
        if len(attempted_batches) == 2:
            raise RuntimeError("stopped by the test")
        return original_write_silver(target, df, master_data)

    def replay():
        if job == "rebuild":
            loading.rebuild(warehouse, master.aliases, master.category_map)
        else:
            loading.reprocess(warehouse, master, BATCHES[0], BATCHES[-1])

    monkeypatch.setattr(loading, "write_silver", fail_on_second_write)
    with override_session_options(spark, {REPLAY_RECORDS.option: 450}):
        with pytest.raises(RuntimeError, match="stopped by the test"):
            replay()
        assert warehouse.has(tables.SILVER_ARTICLES) == (job == "backfill")
        replay()
    assert attempted_batches == [BATCHES[:3], BATCHES[3:], BATCHES[3:]]
    assert collect_batch_ids(warehouse.read(tables.REPLAY_LOG)) == BATCHES
    assert warehouse.input_version(f"unfinished {job}") == ""
    for table in (tables.SILVER_ARTICLES, tables.FACT):
        assert_same_rows(
            table.public(warehouse.read(table)),
            run_reference_query(table.name, odd_dir),
        )


def test_views_are_lazy_and_reflect_fact_updates(
    spark, warehouse, odd_dir, tight_limits
):
    fact_df = spark.createDataFrame(
        run_reference_query("fact_arr_observation", odd_dir)
    )
    merging.merge(warehouse, tables.FACT, fact_df)
    for name in (merging.LATEST_VIEW, merging.QUARTERLY_VIEW):
        assert_same_rows(spark.table(f"vw_{name}"), run_reference_query(name, odd_dir))
    merging.merge(warehouse, tables.FACT, fact_df.withColumn("arr_usd", F.lit(999)))
    assert {row.arr_usd for row in spark.table("vw_company_arr_latest").collect()} == {
        999
    }

    get_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup
    last_job_id = max(get_job_ids())
    merging.define_views(warehouse)
    assert max(get_job_ids()) == last_job_id


def test_rebuild_removes_stale_rows_and_preserves_data_on_failure(
    warehouse, records, master, odd_dir
):
    landing.land_article_records(warehouse, records)
    warehouse.replace(tables.BRONZE_COMPANY_METADATA, master.company_list)
    stale_df = warehouse.replace(
        tables.DIM_COMPANY,
        master.dim_company.withColumn("company_key", F.md5("company_key")),
    )

    with fail_before_write("replace", tables.QUARANTINE):
        loading.rebuild(warehouse, master.aliases, master.category_map)
    assert_same_rows(warehouse.read(tables.DIM_COMPANY), stale_df)

    loading.rebuild(warehouse, master.aliases, master.category_map)
    assert_gold_is_built_from(warehouse, odd_dir)
