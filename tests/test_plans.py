"""Regression tests for physical plan properties that affect scalability."""

import re
from unittest.mock import patch

import pytest

from ledgerline import tables
from ledgerline.jobs.batches import filter_batches
from ledgerline.jobs.landing import land_article_records
from ledgerline.plans import gold, model
from ledgerline.queries import common
from ledgerline.runtime import override_session_options
from tests.support import get_physical_plan

# The JVM does not JIT-compile methods whose bytecode exceeds this size in bytes.
JIT_METHOD_LIMIT = 8000


@pytest.fixture(scope="module")
def articles(spark, odd_dir):
    """Build cleaned articles with auto-broadcast disabled to force the large-input plan."""
    with override_session_options(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        cleaned = common.load_clean_articles(spark, odd_dir)
        assert cleaned.silver.columns
    return cleaned


def get_plan_operators(df):
    return re.findall(r"^\(\d+\) (\w+)", get_physical_plan(df), re.MULTILINE)


def test_silver_plan_has_no_shuffles_or_python_udfs(articles):
    assert not {"Exchange", "ArrowEvalPython", "BatchEvalPython"} & set(
        get_plan_operators(articles.silver)
    )


def test_observations_apply_window_group_limit_before_single_shuffle(articles):
    operators = get_plan_operators(gold.observations(articles.parsed))
    assert operators.count("Exchange") == 1
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


def test_report_prunes_text_columns_and_parses_once(articles):
    plan = get_physical_plan(
        gold.observations(articles.parsed).select(*common.BASE_FACT_COLUMNS)
    )
    assert not re.search(r"ReadSchema: .*(title|summary|url)", plan)
    assert plan.count("rint(") == 1


@pytest.mark.parametrize("result", ["star", "ai_articles"])
def test_text_columns_are_joined_last_without_reparsing(articles, tight_limits, result):
    with patch.object(model, "store", wraps=model.store) as store_spy:
        plan = get_physical_plan(getattr(articles, result))
    (stored_plan,) = (
        get_physical_plan(call.args[0]) for call in store_spy.call_args_list
    )
    assert (
        stored_plan.count("rint(") == 1
        and "summary" not in stored_plan
        and "rint(" not in plan
    )
    assert len(re.findall(r"\) Exchange\nInput .*summary", plan)) == 1


def test_generated_methods_stay_below_jit_size_limit(spark, articles):
    with override_session_options(spark, {"spark.sql.adaptive.enabled": False}):
        code = get_physical_plan(
            tables.SILVER_ARTICLES.public(articles.silver), "codegen"
        )
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) < JIT_METHOD_LIMIT
    )


def test_batch_filter_prunes_bronze_partitions(warehouse, articles):
    land_article_records(warehouse, articles.records)
    plan = get_physical_plan(
        filter_batches(warehouse.read(tables.BRONZE_ARTICLES), ["B1", "B2"])
    )
    assert re.search(r"PartitionFilters: .*batch_id.*B1", plan)
