"""Test product quantisation against k-means that computes all distances in every iteration."""

import math
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import queries
from ledgerline.llm.adaptive_bounds import ClusterAssignment
from ledgerline.llm.vector_codes import (
    QuantiserConfig,
    compress_vectors,
    encode_vectors,
)
from tests.llm.support import read_table, table
from tests.support import to_dicts

COLLIDING_COLUMNS = ("row", "id", "point", "kept", "bounds", "tally")


def compute_squared_distances(points, codebooks):
    return ((points[:, :, None] - codebooks[None]) ** 2).sum(axis=3)


def update_centroids(points, codebooks, codes):
    codebooks = codebooks.copy()
    for subspace, cluster in np.ndindex(codebooks.shape[:2]):
        if len(members := points[codes[:, subspace] == cluster, subspace]):
            codebooks[subspace, cluster] = members.sum(axis=0) // len(members)
    return codebooks


def run_reference_k_means(vectors, config=QuantiserConfig()):
    """Return the codes, errors and codebooks for `vectors`, which must be sorted by ID."""
    points = np.floor(
        np.array(vectors, np.float32).astype(float) * config.scale
    ).astype(np.int64)
    points = points.reshape(len(points), config.parts, -1)
    codebooks = points[: config.entries].swapaxes(0, 1)
    for _ in range(config.rounds):
        codebooks = update_centroids(
            points,
            codebooks,
            compute_squared_distances(points, codebooks).argmin(axis=2),
        )
    sq_distances = compute_squared_distances(points, codebooks)
    codes = [bytes(code) for code in sq_distances.argmin(axis=2).tolist()]
    return codes, sq_distances.min(axis=2).sum(axis=1).tolist(), codebooks


def create_embeddings_df(spark, rows):
    embeddings_df = table(spark, rows, queries.EMBEDDINGS.schema)
    return embeddings_df.withColumns(
        {name: F.lit("mine") for name in (*COLLIDING_COLUMNS, "code")}
    )


@pytest.mark.parametrize(
    ("entries", "spread"), [(1, 3), (2, 2), (5, 3), (16, 2), (40, 10**8)]
)
def test_bounds_hold_and_tie_breaking_matches_exhaustive_search(entries, spread):
    points = np.random.default_rng(entries).integers(-spread, spread, (600, 3, 2))
    subvectors = points.reshape(-1, 2)
    subspaces = np.tile(np.arange(3), 600)
    assignment = ClusterAssignment.first(points[:entries].swapaxes(0, 1))
    bounds = None
    for _ in range(15):
        bounds, depths = assignment.apply(subvectors, subspaces, bounds)
        sq_distances = compute_squared_distances(points, assignment.codebooks)
        assert (bounds["entries"][:, 0] == sq_distances.argmin(axis=2).ravel()).all()

        distances = np.sqrt(sq_distances.reshape(len(subvectors), -1))
        assert (bounds["upper"] >= distances.min(axis=1)).all()
        for rank in range(assignment.tracked + 1):
            distances[np.arange(len(subvectors)), bounds["entries"][:, rank]] = np.inf
            assert (bounds["lower"][:, rank] <= distances.min(axis=1)).all()
        codebooks = update_centroids(
            points, assignment.codebooks, sq_distances.argmin(axis=2)
        )
        assignment = assignment.next(
            codebooks, np.bincount(depths, minlength=assignment.tracked + 2), 0.05
        )


def test_bounds_prune_most_searches_and_bound_count_adapts(spark, any_limits):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(16, 8))[np.arange(3000) % 16] + rng.normal(
        0, 0.2, (3000, 8)
    )
    config = QuantiserConfig(parts=2)
    result = compress_vectors(
        create_embeddings_df(spark, enumerate(vectors.tolist())).repartition(3), config
    )
    codes, errors, codebooks = run_reference_k_means(vectors, config)
    actual = result.codes.withColumn("decoded", result.decoded(F.col("code"))).orderBy(
        "vec_id"
    )
    actual = to_dicts(actual)
    assert [(row["code"], row["error"]) for row in actual] == list(zip(codes, errors))
    assert (result.codebooks == codebooks).all()
    assert actual[9]["decoded"] == [
        *(codebooks[[0, 1], [*codes[9]]].ravel() / config.scale)
    ]

    first, *_, last = result.depths
    assert (
        first == [0, 0, 0, 0, 0, 6000] and len(last) == 4 and last[0] > 0.9 * sum(last)
    )


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (1, [0.5, -0.25, 0.1]),
        (1, [0.5, -0.25, 0.1]),
        (2, []),
        (3, [-1e-9]),
        (None, [1.0]),
    ]
    invalid_rows = [(4, None), (5, [None, 1.0]), (6, [math.nan]), (7, [1.0, -math.inf])]
    config = QuantiserConfig(parts=2, rounds=2)
    result = compress_vectors(
        create_embeddings_df(spark, invalid_rows + valid_rows), config
    )
    codes, errors, codebooks = run_reference_k_means(
        [(vector + [0] * 4)[:4] for _, vector in valid_rows], config
    )
    actual = to_dicts(result.codes.orderBy(F.asc_nulls_last("vec_id")))
    assert [(row["code"], row["error"]) for row in actual] == list(zip(codes, errors))
    assert all(row[name] == "mine" for row in actual for name in COLLIDING_COLUMNS)
    assert (result.codebooks == codebooks).all()

    for rows, expected_count in (([], 0), (invalid_rows, 0), ([(1, []), (2, [])], 2)):
        result = compress_vectors(create_embeddings_df(spark, rows), config)
        assert (result.codes.count(), result.codebooks.size) == (expected_count, 0)
    with pytest.raises(ValueError, match="too large"):
        compress_vectors(create_embeddings_df(spark, [(1, [1e30])]))


def test_encodes_new_vectors_to_nearest_centroids_in_existing_codebooks(spark):
    rng = np.random.default_rng(2)
    codebooks = rng.integers(-2, 3, (2, 9, 2))
    points = rng.integers(-3, 4, (200, 2, 2))
    points[0, 1] = 0
    vectors = (points.reshape(200, 4) / 4).tolist()
    rows = [
        (0, vectors[0][:2]),
        *[*enumerate(vectors)][1:],
        (200, None),
        (201, [math.nan]),
    ]
    actual = to_dicts(
        encode_vectors(create_embeddings_df(spark, rows), codebooks, 4).orderBy(
            "vec_id"
        )
    )
    sq_distances = compute_squared_distances(points, codebooks)
    assert [[*row["code"]] for row in actual] == sq_distances.argmin(axis=2).tolist()
    assert [row["error"] for row in actual] == sq_distances.min(axis=2).sum(
        axis=1
    ).tolist()
    assert all(row[name] == "mine" for row in actual for name in COLLIDING_COLUMNS)

    assert encode_vectors(create_embeddings_df(spark, []), codebooks, 4).isEmpty()
    with pytest.raises(ValueError, match="at most 4"):
        encode_vectors(create_embeddings_df(spark, [(1, [0.0] * 5)]), codebooks, 4)
    with pytest.raises(ValueError, match="too large"):
        encode_vectors(create_embeddings_df(spark, [(1, [0.0])]), codebooks * 2**31, 4)


def test_full_table_matches_reference_k_means(spark, data_dir):
    rows = sorted(read_table(data_dir, "embeddings"), key=lambda row: row["vec_id"])
    codes, errors, codebooks = run_reference_k_means([row["embedding"] for row in rows])
    error_by_label = Counter()
    for row, error in zip(rows, errors):
        error_by_label[row["label"]] += error
    digest = sha256(
        ",".join(str(value) for value in codebooks.ravel().tolist()).encode()
    ).hexdigest()
    assert sorted(queries.embedding_codes(spark, data_dir).collect()) == [
        (row["vec_id"], code.hex(), error, error_by_label[row["label"]], digest)
        for row, code, error in zip(rows, codes, errors)
    ]
