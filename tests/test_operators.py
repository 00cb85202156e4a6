"""Compare the generic operators with plain Python results, with and without skew handling."""

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.operators.components import connected_components
from ledgerline.operators.joins import Lookup
from ledgerline.operators.quantiles import group_quantiles
from ledgerline.operators.sequences import OrderedGroups
from ledgerline.operators.sizing import build_hot_key_predicate
from ledgerline.runtime import BROADCAST_BYTES, override_session_options
from tests.support import get_physical_plan


def test_quantiles_are_exact(spark, any_limits):
    rng = random.Random(1)
    groups = {
        "pair": [100, 201],
        "single": [7, None],
        "wide": [rng.randrange(-(10**12), 10**12) for _ in range(200)],
        "one band": [10**9 + rng.randrange(40) for _ in range(101)],
        "copies": [5] * 50 + [9] * 50,
        None: [0, 0, None, *range(30)],
    }
    rows = [
        (key, value)
        for key, values in {**groups, "nulls": [None] * 20}.items()
        for value in values
    ]
    probabilities = {"least": 0, "lower": 0.25, "middle": 0.5, "most": 1}
    df = spark.createDataFrame(rows, "key string, value long")
    actual = {
        row.key: row[1:]
        for row in group_quantiles(
            df, ["key"], "value", probabilities, F.count("*").alias("n")
        ).collect()
    }
    assert actual.pop("nulls") == (None, None, None, None, 20)
    assert actual == {
        key: (
            *np.quantile(
                [value for value in values if value is not None],
                list(probabilities.values()),
            ),
            len(values),
        )
        for key, values in groups.items()
    }


@pytest.mark.parametrize("backwards", [False, True])
def test_row_numbers_and_previous_values_carry_across_slices(
    spark, any_limits, backwards
):
    rng = random.Random(2)
    rows = [
        (rng.choice(["hot", "warm", f"k{n % 40}"]), n, rng.choice([n, *[None] * 20]))
        for n in range(300)
    ]
    groups = OrderedGroups(
        spark.createDataFrame(rows, "key string, time int, mark int"), ["key"], ["time"]
    )
    numbered_df = groups.numbered(
        groups.rows.where("time % 7 != 0"), "position", backwards=backwards
    )
    actual_df = groups.with_previous(
        numbered_df,
        {"last_mark": F.col("mark"), "last_time": F.col("time")},
        backwards=backwards,
    )

    seen, expected = defaultdict(list), {}
    for key, time, mark in [row for row in rows if row[1] % 7][
        :: -1 if backwards else 1
    ]:
        marks = [
            None,
            *[prev_mark for _, prev_mark in seen[key] if prev_mark is not None],
        ]
        expected[time] = (
            len(seen[key]) + 1,
            marks[-1],
            seen[key][-1][0] if seen[key] else None,
        )
        seen[key].append((time, mark))
    assert {
        row.time: (row.position, row.last_mark, row.last_time)
        for row in actual_df.collect()
    } == expected


def test_connected_components_handle_long_chains_and_star_graphs(spark, any_limits):
    chain = [f"c{number:03d}" for number in random.Random(3).sample(range(60), 60)]
    leaves = [f"s{number:02d}" for number in range(40)]
    edges = [
        *zip(chain, chain[1:]),
        *[(leaf, "star") for leaf in leaves],
        ("😀", "ﬁ"),
        ("ﬁ", "😀"),
        ("loop", "loop"),
    ]
    actual = dict(
        connected_components(
            spark.createDataFrame(edges, "a string, b string")
        ).collect()
    )
    assert actual == {
        **dict.fromkeys(chain, "c000"),
        **dict.fromkeys([*leaves, "star"], "s00"),
        "😀": "ﬁ",
        "ﬁ": "ﬁ",
    }


def test_small_sample_detects_hot_key(spark):
    df = spark.range(300_000).selectExpr("IF(id % 3 = 0, NULL, id % 1000) AS key")
    assert df.where(
        build_hot_key_predicate(df, ["key"], 50_000)
    ).distinct().collect() == [(None,)]
    assert build_hot_key_predicate(df, ["key"], 1_000_000) is None


def test_lookup_is_broadcast_only_within_size_threshold(spark):
    lookup_df = spark.range(100).selectExpr("id AS key", "repeat('x', 1000) AS text")
    for limit, should_broadcast in ((200_000, True), (50_000, False)):
        with override_session_options(
            spark,
            {"spark.sql.autoBroadcastJoinThreshold": -1, BROADCAST_BYTES.option: limit},
        ):
            joined_df = Lookup(lookup_df, ["key"]).onto(
                spark.range(10).toDF("key"), spread_by=["key"]
            )
            assert (
                "BroadcastHashJoin" in get_physical_plan(joined_df)
            ) == should_broadcast


def test_shuffle_lookup_salts_hot_key_and_preserves_all_rows(spark, tight_limits):
    skewed_df = spark.range(3000).selectExpr("id", "IF(id < 2000, 0, id) AS key")
    lookup = Lookup(
        spark.range(2500).selectExpr("id AS key", "id + 1 AS successor"), ["key"]
    )
    with override_session_options(spark, {"spark.sql.adaptive.enabled": False}):
        joined_pdf = (
            lookup.onto(skewed_df, spread_by=["id"])
            .withColumn("task", F.spark_partition_id())
            .toPandas()
        )
    assert sorted(joined_pdf.id) == list(range(3000))
    assert (
        (joined_pdf.successor == joined_pdf.key + 1) == (joined_pdf.key < 2500)
    ).all()
    assert joined_pdf.task.value_counts().max() < 1200
    assert lookup.onto(skewed_df, spread_by=["id"], how="left_anti").count() == 500
