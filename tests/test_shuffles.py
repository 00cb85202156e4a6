"""Large-table code paths match small-table results and shuffle only the rows that require it."""

from pyspark.sql import functions as F

from ledgerline import tables
from ledgerline.jobs.loading import stage_silver
from ledgerline.jobs.merging import build_gold_source
from ledgerline.operators import joins
from ledgerline.operators.key_sets import KeySet
from ledgerline.plans import gold
from ledgerline.plans.model import build_gold_tables
from ledgerline.queries import common
from ledgerline.runtime import override_session_options
from ledgerline.streaming import articles
from ledgerline.streaming.feeds import Replay
from tests.support import assert_same_rows, get_physical_plan

NO_AUTO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1}


def track_input_row_counts(monkeypatch, module, func_name):
    """Patch a function and return a list that records the input row count of each call."""
    original_func = getattr(module, func_name)
    counts = []

    def counting_wrapper(df, *args):
        counts.append(df.count())
        return original_func(df, *args)

    monkeypatch.setattr(module, func_name, counting_wrapper)
    return counts


def test_only_redelivered_articles_are_ranked(spark, odd_dir, monkeypatch):
    master = common.load_master_data(spark, odd_dir)
    silver_df = stage_silver(common.records(spark, odd_dir), master)
    expected = build_gold_tables(silver_df, master)
    ranked_counts = track_input_row_counts(monkeypatch, gold, "articles")
    with override_session_options(spark, NO_AUTO_BROADCAST_CONF):
        actual = build_gold_tables(silver_df, master)
        source_df = build_gold_source(tables.DIM_ARTICLE, silver_df, master)
    assert_same_rows(source_df, expected[tables.DIM_ARTICLE])
    for table in actual:
        assert_same_rows(table.public(actual[table]), table.public(expected[table]))
    assert 0 < max(ranked_counts) < silver_df.count()


def test_hot_key_detection_does_not_broadcast_bloom_filter(
    spark, tight_limits, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        joins, "hot_groups", lambda df, _: plans.append(get_physical_plan(df))
    )
    keys = KeySet(spark.range(0, 2000, 4), ["id"])
    df = spark.range(2000)
    assert (keys.within(df).count(), keys.outside(df).count()) == (500, 1500)
    assert len(plans) == 2 and not any("Broadcast" in plan for plan in plans)


def test_resent_content_is_dropped_before_ranking(
    spark, warehouse, odd_dir, monkeypatch
):
    records_df = common.records(spark, odd_dir)
    duplicated_df = records_df.withColumn("batch_id", F.explode(F.lit(["0", "1"])))
    replay = Replay(duplicated_df, F.col("batch_id").cast("int"))
    ranked_counts = track_input_row_counts(monkeypatch, articles, "last_per_key")
    for increment in range(2):
        replay.release(increment)
        articles.filter_resends(replay.stream, warehouse).awaitTermination()
    assert ranked_counts[0] > 0 and ranked_counts[1:] == [0]
