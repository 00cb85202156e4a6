"""Test that approximate aggregates and ML models stay within their error bounds."""

import math
from collections import Counter, defaultdict
from statistics import median

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline import tables
from ledgerline.learning.arr_estimate import estimate_arr
from ledgerline.learning.categories import predict_categories
from ledgerline.learning.encoder import encode_articles
from ledgerline.learning.topics import cluster_topics
from ledgerline.plans.sketches import PERCENTILES
from ledgerline.queries import learning, reports
from tests.support import assert_same_rows, to_dicts, read_rows, run_reference_query


def test_quantile_rank_error_is_within_one_percent(spark, any_dir):
    industries = {
        row["company_key"]: row["industry_std"]
        for row in to_dicts(run_reference_query("dim_company", any_dir))
    }
    groups = defaultdict(list)
    for fact in to_dicts(run_reference_query("fact_arr_observation", any_dir)):
        groups[
            industries.get(fact["company_key"], "UNKNOWN"), fact["observed_date"].year
        ].append(fact["arr_usd"])

    actual = reports.arr_quantiles_approx(spark, any_dir).collect()
    assert sorted(row[:3] for row in actual) == sorted(
        (*group, p) for group in groups for p in PERCENTILES
    )
    for row in actual:
        amounts, probability = groups[row[:2]], row.percentile / 100
        assert row.observation_count == len(amounts) and row.arr_usd in amounts
        assert sum(amount < row.arr_usd for amount in amounts) <= (
            probability + 0.01
        ) * len(amounts)
        assert sum(amount <= row.arr_usd for amount in amounts) >= (
            probability - 0.01
        ) * len(amounts)


def test_distinct_counts_are_within_five_percent(spark, any_dir):
    records = read_rows(any_dir, tables.ARTICLE_RECORDS)
    actual = to_dicts(reports.batch_cardinality_approx(spark, any_dir))
    assert {row["batch_id"]: row["record_count"] for row in actual} == Counter(
        r["batch_id"] for r in records
    )
    for name, field, normalize in (
        ("articles", "article_id", str.strip),
        ("names", "company_name", str),
        ("authors", "author", str),
    ):
        values = [
            (record["batch_id"], normalize(record[field]))
            for record in records
            if (record[field] or "").strip()
        ]
        for row in actual:
            batch_distinct = len(
                {value for batch, value in values if batch == row["batch_id"]}
            )
            cumulative_distinct = len(
                {value for batch, value in values if batch <= row["batch_id"]}
            )
            assert row[f"distinct_{name}"] == pytest.approx(
                batch_distinct, rel=0.05, abs=2
            )
            assert row[f"{name}_to_date"] == pytest.approx(
                cumulative_distinct, rel=0.05, abs=2
            )


def test_frequent_failures_use_one_percent_threshold_per_stage(spark, any_dir):
    failures = [
        row
        for row in to_dicts(run_reference_query("quarantine_record", any_dir))
        if row["raw_value"] is not None
    ]
    stage_counts = Counter(row["failure_stage"] for row in failures)
    expected = [
        {
            "failure_stage": stage,
            "raw_value": value,
            "stage_rows": stage_counts[stage],
            "estimated_count": count,
        }
        for (stage, value), count in Counter(
            (row["failure_stage"], row["raw_value"]) for row in failures
        ).items()
        if 100 * count >= stage_counts[stage]
    ]
    assert_same_rows(reports.frequent_failures_approx(spark, any_dir), expected)


def test_topic_clustering_warns_when_not_converged(spark, caplog):
    points = enumerate(np.random.default_rng(0).normal(size=(60, 4)).tolist())
    embeddings_df = spark.createDataFrame(
        points, "article_id string, embedding array<double>"
    )
    cluster_topics(embeddings_df, most_passes=1)
    assert "may not have settled" in caplog.text


def test_every_article_gets_a_category_that_was_seen_in_training(spark, any_dir):
    predictions_df = learning.category_classifier(spark, any_dir)
    columns = ["article_sk", "article_id", "category_std"]
    assert_same_rows(
        predictions_df.select(*columns),
        run_reference_query("dim_article", any_dir).select(columns),
    )
    rows = predictions_df.collect()
    training_categories = {
        row.category_std for row in rows if row.data_split == "train"
    }
    for row in rows:
        expected_split = "holdout" if row.article_sk[0] in "012" else "train"
        assert row.data_split == (
            "unlabelled" if row.category_std == "UNKNOWN" else expected_split
        )
        assert (
            row.predicted_category in training_categories and 0 <= row.confidence <= 1
        )


def test_classifier_holdout_accuracy_is_at_least_65_percent(spark, data_dir):
    holdout_pdf = (
        learning.category_classifier(spark, data_dir)
        .where("data_split = 'holdout'")
        .toPandas()
    )
    assert (holdout_pdf.predicted_category == holdout_pdf.category_std).mean() >= 0.65


def test_holdout_labels_do_not_leak_into_predictions(spark):
    articles_df = spark.createDataFrame(
        [
            ("a", "1", "AI_ML", "neural nets", None),
            ("b", "2", "PAY", None, "card fees"),
            ("0", "3", "PAY", "neural", ""),
        ],
        "article_sk string, article_id string, category_std string, title string, summary string",
    )
    relabelled_df = articles_df.withColumn(
        "category_std", F.expr("IF(article_sk = '0', 'OTHER', category_std)")
    )
    assert_same_rows(
        *[
            predict_categories(df).drop("category_std")
            for df in (articles_df, relabelled_df)
        ]
    )


def test_classifier_handles_single_class_and_empty_training_sets(spark):
    articles_df = spark.createDataFrame(
        [("a", "1", "AI_ML", None, None), ("b", "2", "UNKNOWN", "card fees", None)],
        "article_sk string, article_id string, category_std string, title string, summary string",
    )
    assert [row[-2:] for row in predict_categories(articles_df).collect()] == [
        ("AI_ML", 1.0)
    ] * 2
    assert [
        row[-2:]
        for row in predict_categories(articles_df.where("article_sk = 'b'")).collect()
    ] == [(None, None)]


def test_every_company_gets_a_positive_estimate(spark, any_dir):
    latest_arr = {
        row["company_key"]: row["arr_usd"]
        for row in to_dicts(run_reference_query("company_arr_latest", any_dir))
    }
    actual = learning.company_arr_estimate(spark, any_dir).collect()
    assert sorted(row.company_key for row in actual) == sorted(
        run_reference_query("dim_company", any_dir)["company_key"].to_pylist()
    )
    for row in actual:
        expected_split = "holdout" if row.company_key[0] in "012" else "train"
        assert row.latest_arr_usd == latest_arr.get(row.company_key)
        assert row.data_split == (
            expected_split if row.company_key in latest_arr else "unreported"
        )
        assert 0 < row.estimated_arr_usd < math.inf


def test_arr_estimates_outperform_median_baseline_on_holdout(spark, data_root):
    input_dir = str(data_root / "sf0.1")
    estimates_df = estimate_arr(
        *[
            spark.createDataFrame(run_reference_query(name, input_dir))
            for name in ("dim_company", "company_arr_latest")
        ]
    )
    rows = estimates_df.collect()
    baseline = median(row.latest_arr_usd for row in rows if row.data_split == "train")
    holdout = [row for row in rows if row.data_split == "holdout"]
    error = median(
        abs(math.log(row.estimated_arr_usd / row.latest_arr_usd)) for row in holdout
    )
    assert error <= 0.7 * median(
        abs(math.log(baseline / row.latest_arr_usd)) for row in holdout
    )


def test_every_article_has_a_unit_norm_embedding(spark, any_dir):
    actual = to_dicts(learning.article_embedding_build(spark, any_dir))
    assert sorted(row["article_id"] for row in actual) == sorted(
        run_reference_query("dim_article", any_dir)["article_id"].to_pylist()
    )
    for row in actual:
        assert len(row["embedding"]) == row["dimensions"] == 384
        assert np.linalg.norm(row["embedding"]) == pytest.approx(1, abs=1e-6)


def test_articles_with_shared_terms_have_similar_embeddings(spark):
    articles_df = spark.createDataFrame(
        [
            (
                "first",
                "Veltrix ships a speech model",
                "The speech model runs on phones.",
            ),
            (
                "same",
                "VELTRIX ships a speech model!",
                "The speech model runs on phones",
            ),
            ("related", "New speech model from Veltrix", None),
            (
                "other",
                "Card fees fall",
                "Merchants welcome cheaper checkout terminals.",
            ),
        ],
        "article_id string, title string, summary string",
    )
    embeddings = {
        row.article_id: np.array(row.embedding)
        for row in encode_articles(articles_df, 384).collect()
    }
    assert (embeddings["first"] == embeddings["same"]).all()
    assert (
        embeddings["first"] @ embeddings["related"]
        > 0.4
        > 0.2
        > embeddings["first"] @ embeddings["other"]
    )
