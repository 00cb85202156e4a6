"""Test tree-based nearest neighbour search against brute-force inner products."""

import math
from collections import defaultdict

import numpy as np
import pytest

from ledgerline.llm import queries
from ledgerline.llm.nearest_neighbours import (
    build_index,
    calibrate,
    nearest_neighbours,
    search,
)
from ledgerline.runtime import BROADCAST_BYTES, override_session_options
from ledgerline.sources.scratch import store
from tests.llm.support import read_table, table

VECTOR_SCHEMA = "vec_id bigint, embedding array<float>"


def compute_recall(result, vectors, query_ids, k):
    """Validate the ranks and scores, then return recall@k."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), float)
    neighbours_by_query, hits = defaultdict(list), 0
    for query_id, *entry in sorted(result.drop("held_out_recall").collect()):
        neighbours_by_query[query_id].append(entry)
    assert sorted(neighbours_by_query) == sorted(query_ids)
    for query_id, entries in neighbours_by_query.items():
        scores = dict(zip(ids, (matrix * vectors[query_id]).sum(axis=1)))
        del scores[query_id]
        ranks, actual_ids, actual_scores = zip(*entries)
        assert ranks == tuple(range(1, k + 1))
        assert list(actual_ids) == sorted(
            set(actual_ids), key=lambda i: (-scores[i], i)
        )
        assert actual_scores == pytest.approx(
            [scores[i] for i in actual_ids], rel=1e-12
        )
        hits += len(
            set(actual_ids) & set(sorted(scores, key=lambda i: (-scores[i], i))[:k])
        )
    return hits / k / len(query_ids)


def test_recall_on_full_table(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    vectors = {
        row["vec_id"]: row["embedding"] for row in read_table(data_dir, "embeddings")
    }
    result = queries.embedding_neighbours(spark, data_dir)
    assert (
        compute_recall(result, vectors, [i for i in vectors if i % 20 == 0], 20) >= 0.9
    )


def test_clustered_vectors_need_few_leaves_at_any_block_size(spark, any_limits):
    rng = np.random.default_rng(8)
    centroids = rng.normal(size=(30, 16)) * rng.uniform(0.5, 2, (30, 1))
    matrix = (
        centroids[rng.integers(0, 30, 1500)] + rng.normal(0, 0.1, (1500, 16))
    ).astype("f")
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    df = table(spark, vectors.items(), VECTOR_SCHEMA)
    query_df = df.filter("vec_id % 10 = 0")
    index = build_index(df, sample_size=800, leaf_size=16)
    assert index.sizes.sum() == len(vectors)
    calibration = calibrate(index, query_df, 10, 0.97, sample_size=80)
    assert (
        calibration.recall >= 0.97
        and calibration.leaves < np.count_nonzero(index.sizes) / 4
    )
    result = search(index, query_df, 10, calibration.leaves)
    assert compute_recall(result, vectors, range(0, 1500, 10), 10) >= 0.9


def generate_clustered_vectors(spark, count):
    """Generate unit vectors in clusters of about 25, grouped around 12 topic centroids."""
    rng = np.random.default_rng(9)
    topics = rng.normal(size=(12, 16))
    centroids = rng.choice(topics, count // 25) + rng.normal(0, 0.4, (count // 25, 16))
    matrix = rng.choice(centroids, count) + rng.normal(0, 0.03, (count, 16))
    matrix = (matrix / np.linalg.norm(matrix, axis=1, keepdims=True)).astype("f")
    vectors = dict(enumerate(matrix.tolist()))
    return vectors, store(table(spark, vectors.items(), VECTOR_SCHEMA))


def test_scored_fraction_decreases_as_table_grows_beyond_sample(spark):
    scored_fractions = []
    for count in (1000, 8000):
        vectors, df = generate_clustered_vectors(spark, count)
        query_df = df.filter(f"vec_id % {count // 200} = 0")
        index = build_index(df, sample_size=400, leaf_size=32)
        assert index.sizes.sum() == count
        calibration = calibrate(index, query_df, 10, 0.97, sample_size=100)
        assert calibration.held_out_recall >= 0.9
        scored_fractions.append(calibration.scored_share)
    assert scored_fractions[1] < scored_fractions[0] / 2

    result = search(index, query_df, 10, calibration.leaves)
    reported_recall = (calibration.recall + calibration.held_out_recall) / 2
    assert compute_recall(result, vectors, range(0, 8000, 40), 10) == pytest.approx(
        reported_recall, abs=0.01
    )


def test_tree_size_is_capped_by_broadcast_limit(spark):
    _, df = generate_clustered_vectors(spark, 4000)
    with override_session_options(spark, {BROADCAST_BYTES.option: 20_000}):
        index = build_index(df, sample_size=100, leaf_size=16)
    assert 10_000 < index.tree.centres.nbytes + index.tree.margins.nbytes <= 20_000
    assert index.sizes.sum() == 4000


def test_handles_edge_case_vectors_and_empty_inputs(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    valid_rows = [
        (0, [1.0, 0.0]),
        (2, [2.0, 5.0]),
        (1, [2.0]),
        (1, [2.0]),
        (3, [-1.0, 0.0, 7.0]),
    ]
    df = table(
        spark,
        [*valid_rows, (None, [9.0, 9.0]), *enumerate(invalid_vectors, 10)],
        VECTOR_SCHEMA,
    )
    df = df.selectExpr("*", "'mine' AS leaf", "'mine' AS block")
    result = nearest_neighbours(df, df.filter("vec_id = 0 OR vec_id >= 10"))
    assert sorted(result.collect()) == [(0, 1, 1, 2.0), (0, 2, 2, 2.0), (0, 3, 3, -1.0)]
    single_row_df = df.filter("vec_id = 0")
    assert nearest_neighbours(single_row_df, single_row_df).isEmpty()
    assert nearest_neighbours(df, df.limit(0)).isEmpty()
    assert nearest_neighbours(df.limit(0), df).dtypes == result.dtypes
