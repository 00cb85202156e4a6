"""Tests for file sweeps, catalog publishing and column promotion, compared with full rebuilds.

The articles and companies defined here are synthetic test data.
"""

import os
import uuid

import pytest

from ledgerline import tables
from ledgerline.jobs import catalog, loading, merging
from ledgerline.jobs.promotion import SchemaChangeError, promote_columns
from ledgerline.jobs.sweep import sweep
from ledgerline.queries import common
from ledgerline.queries.warehouse import column_promotion_run, warehouse_catalog_run
from ledgerline.sources.warehouse import Warehouse
from tests import brute_force
from tests.support import (
    assert_same_rows,
    to_dicts,
    read_rows,
    run_reference_query,
    get_file_row_counts,
    write_tables,
)

LAYER_TABLES = (tables.BRONZE_ARTICLES, tables.SILVER_ARTICLES, *tables.STAR_TABLES)


@pytest.fixture(scope="module")
def master(spark, odd_dir):
    return common.load_master_data(spark, odd_dir)


def write_article_file(path, *articles, added=""):
    """Write a CSV file from (article ID, revenue, values of the `added` columns) tuples."""
    lines = [
        f"{article_id},t,s,VLX,2024-01-01,c,{arr},u,a,1,{extra_values}"
        for article_id, arr, extra_values in articles
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join([",".join([*tables.ARTICLE_FIELDS, added]), *lines]))


def test_sweep_with_trust_stamps_skips_files_with_unchanged_metadata(
    warehouse, master, tmp_path
):
    old_file = tmp_path / "in/eu/news.csv"
    recent_file = tmp_path / "in/us/news.csv"
    write_article_file(old_file, ("A", "$1M", ""))
    write_article_file(recent_file, ("B", "$2M", ""))
    os.utime(old_file, (1, 1))

    def run_sweep(batch_id, trust_stamps=True):
        result = sweep(
            warehouse, str(tmp_path / "in"), master, batch_id, trust_stamps=trust_stamps
        )
        return result.hashed, result.landed

    assert run_sweep("S1") == (2, 2)
    version = warehouse.version
    assert run_sweep("S2") == (1, 0) and warehouse.version == version
    os.utime(old_file, (2, 2))
    os.utime(recent_file, (2, 2))
    assert run_sweep("S3") == (2, 0)

    write_article_file(old_file, ("A", "$7M", ""))
    os.utime(old_file, (2, 2))
    assert run_sweep("S4") == (0, 0)
    assert run_sweep("S5", trust_stamps=False) == (2, 1)
    assert run_sweep("S6")[1] == 0
    amounts_df = warehouse.read(tables.FACT).select("article_id", "arr_usd")
    assert dict(amounts_df.collect()) == {"A": 7_000_000, "B": 2_000_000}


def test_new_sessions_see_each_load_through_catalog_views(spark, any_dir, tmp_path):
    records = read_rows(any_dir, tables.ARTICLE_RECORDS)
    latest_batch_id = max((row["batch_id"] for row in records), default="")
    history = {
        tables.ARTICLE_RECORDS: [
            row for row in records if row["batch_id"] < latest_batch_id
        ]
    }
    expected = []
    for load_num, data_dir in enumerate(
        (write_tables(tmp_path, history, any_dir), any_dir), start=1
    ):
        for name in catalog.PUBLISHED_NAMES:
            columns = run_reference_query(
                name.removeprefix("vw_"), data_dir
            ).to_pydict()
            keys = next(iter(columns.values()))
            amounts = columns.get("arr_usd") or columns.get("median_arr_usd")
            expected.append(
                {
                    "load_num": load_num,
                    "object_name": name,
                    "column_names": ",".join(columns)
                    + ",updated_at" * (name == tables.FACT.name),
                    "row_count": len(keys),
                    "key_checksum": sum(int(key[:8], 16) for key in keys),
                    "arr_usd_total": float(sum(amounts)) if amounts else None,
                }
            )
    assert_same_rows(warehouse_catalog_run(spark, any_dir), expected)


def test_catalog_views_reflect_external_writes_and_can_be_republished(
    spark, warehouse, odd_dir
):
    namespace = f"test_{uuid.uuid4().hex}"
    catalog.publish_to_catalog(warehouse, namespace)
    reader_session = spark.newSession()
    assert reader_session.table(f"{namespace}.vw_company_arr_latest").isEmpty()

    fact_df = spark.createDataFrame(
        run_reference_query("fact_arr_observation", odd_dir)
    )
    merging.merge(Warehouse(spark, warehouse.path), tables.FACT, fact_df)
    latest_df = reader_session.table(f"{namespace}.vw_company_arr_latest")
    assert_same_rows(latest_df, run_reference_query("company_arr_latest", odd_dir))

    for name in reversed(catalog.PUBLISHED_NAMES):
        spark.sql(f"DROP VIEW {namespace}.{name}")
    catalog.publish_to_catalog(Warehouse(spark, warehouse.path), namespace)
    quarterly_df = catalog.run_query(
        spark, namespace, "SELECT * FROM vw_company_arr_quarterly"
    )
    assert_same_rows(
        quarterly_df, run_reference_query("company_arr_quarterly", odd_dir)
    )


def test_promoted_columns_come_from_latest_record_per_article(spark, any_dir, tmp_path):
    records = read_rows(any_dir, tables.ARTICLE_RECORDS)
    accepted_batches = {
        row["batch_id"]
        for row in brute_force.expected_file_checks(any_dir)
        if row["batch_accepted"]
    }
    accepted_batches -= {row["batch_id"] for row in records}
    csv_records = [
        record
        for _, _, file_records in brute_force.read_csv_files(any_dir)
        for record in file_records
    ]
    for source_record, row in zip(
        csv_records, brute_force.expected_bronze_articles(any_dir)
    ):
        records += [source_record | row] * (row["batch_id"] in accepted_batches)
    records.sort(key=lambda row: [row[name] for name in tables.ARRIVAL_ORDER])
    latest_by_article = {(row["article_id"] or "").strip(): row for row in records}

    expected = []
    data_dir = write_tables(tmp_path, {tables.ARTICLE_RECORDS: records}, any_dir)
    output_columns = (
        "article_sk",
        "article_id",
        "company_key",
        "title",
        "published_date",
    )
    for article in to_dicts(run_reference_query("dim_article", data_dir)):
        source_record = latest_by_article[article["article_id"].strip()]
        edition = source_record.get("edition", "")
        paywalled = source_record.get("paywalled", "").strip().lower()
        promoted_values = {"edition": edition if edition.strip() else None}
        promoted_values["paywalled"] = paywalled == "true" if paywalled else None
        expected.append(
            {name: article[name] for name in output_columns} | promoted_values
        )
    assert_same_rows(column_promotion_run(spark, any_dir), expected)


def test_column_promotion_persists_and_never_alters_existing_columns(
    spark, warehouse, master, tmp_path
):
    namespace = f"test_{uuid.uuid4().hex}"
    column_types = {"stage": "flag", "order": "integer"}
    warehouse.replace(tables.BRONZE_COMPANY_METADATA, master.company_list)
    catalog.publish_to_catalog(warehouse, namespace)

    def load_batch(batch_id, *articles, added=""):
        write_article_file(tmp_path / "in" / batch_id, *articles, added=added)
        sweep(warehouse, str(tmp_path / "in"), master, batch_id)

    def read_published_rows():
        query = "SELECT article_id, stage, `order` FROM dim_article ORDER BY 1"
        return catalog.run_query(spark, namespace, query).collect()

    load_batch("S1", ("A", "$1", "true"), added="Stage")
    initial_files = get_file_row_counts(warehouse, tables.DIM_ARTICLE)
    load_batch(
        "S2", ("B", "$1", " TRUE ,7.0"), ("C", "$1", " ,many"), added="stage,order"
    )
    assert promote_columns(warehouse, column_types) == [*column_types]
    assert read_published_rows() == [
        ("A", None, None),
        ("B", True, 7),
        ("C", None, None),
    ]
    assert (
        initial_files.items()
        < get_file_row_counts(warehouse, tables.DIM_ARTICLE).items()
    )

    version = warehouse.version_of(LAYER_TABLES)
    assert promote_columns(warehouse, {"stage": "flag"}) == []
    for name, column_type in [
        ("stage", "text"),
        ("Title", "text"),
        ("a b", "text"),
        ("fine", "date"),
    ]:
        with pytest.raises(SchemaChangeError):
            promote_columns(warehouse, {"other": "text", name: column_type})
    assert warehouse.version_of(LAYER_TABLES) == version

    load_batch("S3", ("B", "$1", ""), ("D", "none", "yes"), added="stage")
    expected = [
        ("A", None, None),
        ("B", None, None),
        ("C", None, None),
        ("D", False, None),
    ]
    assert read_published_rows() == expected
    loading.rebuild(warehouse, master.aliases, master.category_map)
    assert read_published_rows() == expected
