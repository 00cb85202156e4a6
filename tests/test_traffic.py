"""Tests for the shuffle, storage and broadcast data volumes of large tables."""

import re
from os.path import getsize
from unittest.mock import patch

import numpy as np
import pyarrow as pa

from ledgerline import tables
from ledgerline.jobs import merging
from ledgerline.jobs.loading import stage_silver
from ledgerline.operators.key_sets import KeySet
from ledgerline.queries import common
from ledgerline.runtime import BROADCAST_BYTES, override_session_options
from ledgerline.sources.scratch import store
from ledgerline.sources.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    to_dicts,
    get_physical_plan,
    get_file_row_counts,
)

NO_AUTO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1}


def test_name_matching_does_not_broadcast_large_registry(spark, odd_dir):
    names_df = common.records(spark, odd_dir).selectExpr(
        "company_name AS company_name_raw"
    )

    def build_match_tiers():
        resolver = common.load_master_data(spark, odd_dir).resolver
        direct_df = resolver.direct_matches(names_df.distinct())
        return direct_df, resolver.closest_entries(
            store(direct_df.filter("match_form != ''")), 0.9
        )

    expected = [to_dicts(df) for df in build_match_tiers()]
    with override_session_options(spark, NO_AUTO_BROADCAST_CONF):
        for actual_df, expected_rows in zip(build_match_tiers(), expected):
            assert "BroadcastExchange" not in get_physical_plan(actual_df)
            assert_same_rows(actual_df, expected_rows)


def test_initial_load_shuffles_only_redelivered_records(
    spark, warehouse, odd_dir, tmp_path
):
    master = common.load_master_data(spark, odd_dir)
    silver_df = stage_silver(common.records(spark, odd_dir), master)
    expected = merging.merge_gold(
        Warehouse(spark, str(tmp_path / "small")), silver_df, master
    )
    for table in (tables.DIM_ARTICLE, tables.FACT, tables.QUARANTINE):
        clustered_patch = patch.object(merging, "_clustered", wraps=merging._clustered)
        with override_session_options(
            spark, NO_AUTO_BROADCAST_CONF
        ), clustered_patch as clustered_spy:
            actual_df = merging.merge_gold(warehouse, silver_df, master, [table])[table]
        assert_same_rows(
            actual_df.drop("updated_at"), expected[table].drop("updated_at")
        )
        assert (
            sum(call.args[0].count() for call in clustered_spy.call_args_list)
            < actual_df.count()
        )


def test_hashed_keys_are_compressed_on_disk(spark, warehouse):
    table = tables.Table("digests", "id string", key=("id",))
    warehouse.replace(
        table, spark.range(20_000).selectExpr("md5(string(id)) AS id").coalesce(1)
    )
    assert sum(map(getsize, get_file_row_counts(warehouse, table))) < 0.7 * 32 * 20_000


def test_uses_bloom_filter_when_keys_fit_one_broadcast_but_exceed_merge_budget(spark):
    df = spark.range(40_000)
    with override_session_options(
        spark, {**NO_AUTO_BROADCAST_CONF, BROADCAST_BYTES.option: 200_000}
    ):
        keys = KeySet(spark.range(0, 40_000, 4), ["id"])
        matched_df = keys.within(df)
        unmatched_df = keys.outside(df)
        plans = get_physical_plan(matched_df) + get_physical_plan(unmatched_df)
        assert (matched_df.count(), unmatched_df.count()) == (10_000, 30_000)
    broadcast_inputs = re.findall(r"\) BroadcastExchange\nInput (.*)", plans)
    assert broadcast_inputs and all("_bits" in columns for columns in broadcast_inputs)
