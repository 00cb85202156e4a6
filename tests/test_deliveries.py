"""Compare file ingestion queries with reference results from standard library parsers."""

import re

from ledgerline import tables
from ledgerline.queries import landing, streams
from ledgerline.queries import warehouse as warehouse_queries
from tests import brute_force
from tests.support import (
    assert_same_rows,
    to_dicts,
    read_rows,
    run_reference_query,
    write_tables,
)


def test_ingests_article_files_verbatim(spark, any_dir):
    bronze_df = landing.bronze_articles(spark, any_dir)
    assert_same_rows(
        bronze_df.drop("ingested_at"), brute_force.expected_bronze_articles(any_dir)
    )
    assert bronze_df.filter("ingested_at IS NULL").isEmpty()


def test_ingests_company_fields_as_strings(spark, any_dir):
    bronze_df = landing.bronze_companies(spark, any_dir)
    assert_same_rows(
        bronze_df.drop("ingested_at"), brute_force.expected_bronze_companies(any_dir)
    )
    assert bronze_df.filter("ingested_at IS NULL").isEmpty()


def test_schema_contract_validates_files_and_logs_failed_batches(
    spark, any_dir, caplog
):
    expected = brute_force.expected_file_checks(any_dir)
    assert_same_rows(landing.schema_contract(spark, any_dir), expected)
    assert all(
        check["batch_id"] in caplog.text for check in expected if not check["file_ok"]
    )


def test_added_columns_can_be_read_back_from_bronze(spark, any_dir):
    files = brute_force.read_csv_files(any_dir)
    expected = [
        {
            "source_file": file["file_name"],
            "source_row_num": row_num,
            "column_name": name,
            "batch_id": file["batch_id"],
            "article_id": record.get("article_id"),
            "cell_value": record[name],
        }
        for file, _, records in files
        for row_num, record in enumerate(records)
        for name in set(record) - {"", *tables.ARTICLE_FIELDS}
    ]
    cells_df = landing.bronze_schema_evolution(spark, any_dir)
    assert_same_rows(cells_df.drop("schema_version"), expected)

    headers = {file["file_name"]: frozenset(header) for file, header, _ in files}
    pairs = {
        (headers[cell["source_file"]], cell["schema_version"])
        for cell in to_dicts(cells_df)
    }
    assert (
        len(pairs)
        == len({header for header, _ in pairs})
        == len({version for _, version in pairs})
    )


def test_streaming_ingest_skips_only_files_with_invalid_schema(spark, any_dir):
    expected = []
    for (file, _, records), check in zip(
        brute_force.read_csv_files(any_dir), brute_force.expected_file_checks(any_dir)
    ):
        ingested_records = records if check["file_ok"] else []
        expected.append(
            {
                "file_name": file["file_name"],
                "batch_id": file["batch_id"],
                "landed": check["file_ok"],
                "bronze_rows": len(ingested_records),
                "distinct_articles": len(
                    {record["article_id"].strip() for record in ingested_records} - {""}
                ),
            }
        )
    assert_same_rows(streams.stream_file_ingest(spark, any_dir), expected)


def test_upserts_company_files_into_dimension(spark, any_dir, tmp_path):
    source_dir = write_tables(
        tmp_path,
        {tables.COMPANY_METADATA: brute_force.expected_delivered_companies(any_dir)},
        any_dir,
    )
    existing, incoming = (
        {
            row["company_key"]: row
            for row in to_dicts(run_reference_query("dim_company", input_dir))
        }
        for input_dir in (
            any_dir,
            source_dir,
        )
    )
    actions = {
        (True, False): "kept",
        (True, True): "updated",
        (False, True): "inserted",
    }
    expected = [
        {
            **row,
            "merge_action": actions[key in existing, key in incoming],
        }
        for key, row in (existing | incoming).items()
    ]
    assert_same_rows(warehouse_queries.dim_company_merge(spark, any_dir), expected)


def test_full_run_builds_star_schema_from_accepted_batches(spark, any_dir, tmp_path):
    accepted_batch_ids = {
        check["batch_id"]
        for check in brute_force.expected_file_checks(any_dir)
        if check["batch_accepted"]
    }
    inputs = {
        tables.ARTICLE_RECORDS: [
            row
            for row in brute_force.expected_bronze_articles(any_dir)
            if row["batch_id"] in accepted_batch_ids
        ],
        tables.COMPANY_METADATA: read_rows(any_dir, tables.COMPANY_METADATA)
        + brute_force.expected_delivered_companies(any_dir),
    }
    input_dir = write_tables(tmp_path, inputs, any_dir)
    articles = {
        row["article_id"]: row
        for row in to_dicts(run_reference_query("dim_article", input_dir))
    }
    companies = {
        row["company_key"]: row
        for row in to_dicts(run_reference_query("dim_company", input_dir))
    }
    exported_ids = set(
        run_reference_query("ai_articles_enriched", input_dir)["article_id"].to_pylist()
    )
    expected = [
        {
            **{
                name: fact[name]
                for name in (
                    "article_id",
                    "observed_date",
                    "arr_usd",
                    "company_age_at_obs",
                    "batch_id",
                )
            },
            **{
                name: articles.get(fact["article_id"], {}).get(name)
                for name in ("title", "category_std")
            },
            **{
                name: companies.get(fact["company_key"], {}).get(name)
                for name in ("company_name", "industry_std")
            },
            "in_ai_export": fact["article_id"] in exported_ids,
        }
        for fact in to_dicts(run_reference_query("fact_arr_observation", input_dir))
    ]
    assert_same_rows(warehouse_queries.arr_warehouse_run(spark, any_dir), expected)
