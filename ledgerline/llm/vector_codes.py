"""Compress vectors to one byte per subvector by product quantisation, in exact integer arithmetic.

Codebooks are trained on all rows with k-means. Each iteration is a single pass that does not
shuffle vectors: it reads them with their `adaptive_bounds`, writes them back with updated bounds,
and emits one row of partial sums per task. Losing an executor therefore only reruns part of one
pass, and results are independent of partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.adaptive_bounds import ClusterAssignment, bounds_dtype
from ledgerline.llm.staging import arrow_schema, limit_arrow_batch_size, map_batches
from ledgerline.llm.words import pack_bytes
from ledgerline.operators.sizing import repartition_if_small
from ledgerline.sources.scratch import RollingCheckpoint, store_with_metrics

STATE_SCHEMA = "row bigint, point array<int>, bounds binary, tally array<bigint>"
ENCODED_SCHEMA = "row bigint, code binary, error bigint"


@dataclass(frozen=True)
class QuantiserConfig:
    """Product quantisation settings.

    Components are converted to ``floor(scale * x)``, and each vector is split into `parts`
    equal-length subvectors. Each subspace has a codebook of `entries` centroids, trained for
    `rounds` iterations. `least_use` only tunes the adaptive bounds.
    """

    parts: int = 8
    entries: int = 16
    rounds: int = 6
    scale: int = 4096
    least_use: float = 0.05

    def __post_init__(self) -> None:
        if self.parts < 1 or not 1 <= self.entries <= 256:
            raise ValueError(
                "a quantiser needs a part or more, and from 1 to 256 entries"
            )


@dataclass(frozen=True)
class CompressionResult:
    """Encoded rows and their integer `codebooks`, indexed by subspace, centroid and dimension.

    `depths` holds one search depth histogram per iteration: the number of subvectors assigned after
    computing distances to 0, 1, 2, ... competing centroids. The last bin counts full searches.
    """

    codes: DataFrame
    codebooks: np.ndarray
    scale: int
    depths: list[list[int]]

    def decoded(self, code: Column) -> Column:
        """Reconstruct the approximate vector from a ``code``."""
        n_subspaces, n_centroids, sub_dim = self.codebooks.shape
        flat_codebooks = F.lit(self.codebooks.ravel() / self.scale)

        def decode_subvector(subspace: Column) -> Column:
            centroid_id = F.conv(
                F.hex(code.substr(subspace + 1, F.lit(1))), 16, 10
            ).cast("int")
            return F.slice(
                flat_codebooks,
                (subspace * n_centroids + centroid_id) * sub_dim + 1,
                sub_dim,
            )

        return F.flatten(
            F.transform(F.sequence(F.lit(0), F.lit(n_subspaces - 1)), decode_subvector)
        )


def compress_vectors(
    vectors: DataFrame, config: QuantiserConfig = QuantiserConfig()
) -> CompressionResult:
    """Replace ``embedding`` with ``code`` (one byte per subvector) and its squared ``error``.

    Codebooks are initialised from the vectors with the lowest ``vec_id`` (nulls last, ties broken
    by vector), or from all vectors if there are too few. Each centroid is updated to the floored
    mean of its subvectors, or left unchanged if its cluster is empty. Ties go to the lower centroid
    index. Duplicate rows are all counted and encoded.

    Rows whose vector is null or contains a null or non-finite value are dropped. Shorter vectors,
    including empty ones, are zero-padded to a common length divisible by `config.parts`. Other
    columns are preserved. Empty input returns no rows and empty codebooks. Raises `ValueError` if
    values are large enough for a squared distance to overflow 64 bits.
    """
    spark = vectors.sparkSession
    limit_arrow_batch_size(spark)
    source, sub_dim = _prepare_integer_points(vectors, config)
    points = _pad_points(source, config.parts * sub_dim)

    seeds = (
        points.orderBy(F.asc_nulls_last("id"), "point")
        .select("point")
        .take(config.entries)
    )
    seeds = np.array([seed for (seed,) in seeds], np.int64)
    step = ClusterAssignment.first(
        seeds.reshape(len(seeds), config.parts, sub_dim).swapaxes(0, 1)
    )

    checkpoint = RollingCheckpoint(spark)
    state = repartition_if_small(points.select("row", "point"), ["row"])
    depth_history = []
    for _ in range(config.rounds if len(seeds) else 0):
        run_iteration = partial(
            _run_iteration, step=step, layout=arrow_schema(STATE_SCHEMA)
        )
        checkpointed = checkpoint.store(state.mapInArrow(run_iteration, STATE_SCHEMA))
        state = checkpointed.filter("row IS NOT NULL").drop("tally")
        codebooks, depth_counts = _update_codebooks(
            step.codebooks, checkpointed.filter("row IS NULL")
        )
        step = step.next(codebooks, depth_counts, config.least_use)
        depth_history.append(depth_counts.tolist())

    encoded = map_batches(state, partial(_encode, step=step), ENCODED_SCHEMA)
    codes = source.join(checkpoint.store(encoded), "row").select(
        "kept.*", "code", "error"
    )
    return CompressionResult(codes, step.codebooks, config.scale, depth_history)


def encode_vectors(vectors: DataFrame, codebooks: np.ndarray, scale: int) -> DataFrame:
    """Encode new vectors using the `codebooks` and `scale` of a `CompressionResult`.

    Existing codes remain valid. Rows and columns are handled as in `compress_vectors`. Raises
    `ValueError` if a vector exceeds the codebooks' dimension or the codebooks are empty.
    """
    n_subspaces, n_centroids, sub_dim = codebooks.shape
    codebook_range = int(codebooks.min(initial=0)), int(codebooks.max(initial=0))
    source, required_sub_dim = _prepare_integer_points(
        vectors, QuantiserConfig(n_subspaces, n_centroids, scale=scale), codebook_range
    )
    if required_sub_dim > sub_dim:
        raise ValueError(
            f"the codebooks are for vectors of at most {n_subspaces * sub_dim} components"
        )
    points = repartition_if_small(
        _pad_points(source, n_subspaces * sub_dim).select("row", "point"), ["row"]
    )
    encoded = map_batches(
        points,
        partial(_encode, step=ClusterAssignment.first(codebooks)),
        ENCODED_SCHEMA,
    )
    return source.join(encoded, "row").select("kept.*", "code", "error")


def _pad_points(source: DataFrame, length: int) -> DataFrame:
    zeros = F.array_repeat(F.lit(0), length - F.size("point"))
    return source.withColumn(
        "point", F.concat(F.col("point").cast("array<int>"), zeros)
    )


def _prepare_integer_points(
    vectors: DataFrame, config: QuantiserConfig, reference_values: Sequence[int] = (0,)
) -> tuple[DataFrame, int]:
    """Return the valid rows, materialized with row ids, and the subvector dimension.

    To avoid overflow, components must be close enough to each other and to the `reference_values`
    they will be compared against.
    """
    vector = F.col("embedding").cast("array<double>")
    # Spark orders NaN above infinity, so one comparison filters out both.
    valid_vectors = vectors.filter(F.forall(vector, lambda x: F.abs(x) < math.inf))
    points = valid_vectors.select(
        F.monotonically_increasing_id(),
        "vec_id",
        F.transform(vector, lambda x: F.floor(x * config.scale)),
        F.struct(valid_vectors.drop("embedding", "code", "error")["*"]),
    ).toDF("row", "id", "point", "kept")
    stored, metrics = store_with_metrics(
        points,
        longest=F.max(F.size("point")),
        least=F.min(F.array_min("point")),
        most=F.max(F.array_max("point")),
    )
    value_range = max(metrics["most"], *reference_values) - min(
        metrics["least"], *reference_values
    )
    if value_range >= 2**31 or value_range**2 * metrics["longest"] >= 2**63:
        raise ValueError(f"the vectors are too large for a scale of {config.scale}")
    return stored, math.ceil(metrics["longest"] / config.parts)


def _update_codebooks(
    codebooks: np.ndarray, partial_sums: DataFrame
) -> tuple[np.ndarray, np.ndarray]:
    """Return the updated codebooks and the search depth histogram for one iteration.

    Only one total per component is collected to the driver.
    """
    cells = partial_sums.select(F.posexplode("tally").alias("cell", "value"))
    totals = (
        cells.groupBy("cell").agg(F.sum(F.col("value").cast("decimal(28)"))).collect()
    )
    totals = np.array([int(total) for _, total in sorted(totals)], object)
    n_subspaces, n_centroids, sub_dim = codebooks.shape
    sums, depth_counts = np.split(totals, [n_subspaces * n_centroids * (sub_dim + 1)])
    sums, counts = np.split(
        sums.reshape(n_subspaces, n_centroids, sub_dim + 1), [sub_dim], axis=2
    )
    means = np.where(counts > 0, sums // np.maximum(counts, 1), codebooks)
    return means.astype(np.int64), depth_counts.astype(np.int64)


def _assign_centroids(
    batch: pa.RecordBatch, step: ClusterAssignment
) -> tuple[np.ndarray, ...]:
    """Return a batch's subvectors, subspace ids, bounds and search depths in row-major order."""
    n_subspaces, _, sub_dim = step.codebooks.shape
    subspace_ids = np.tile(np.arange(n_subspaces), len(batch))
    subvectors = (
        batch["point"]
        .flatten()
        .to_numpy()
        .astype(np.int64)
        .reshape(len(subspace_ids), sub_dim)
    )
    prev_bounds = None
    if step.drift is not None:
        prev_bounds = pack_bytes(batch["bounds"])[0].view(
            bounds_dtype(step.tracked_before)
        )
    return subvectors, subspace_ids, *step.apply(subvectors, subspace_ids, prev_bounds)


def _run_iteration(
    batches: Iterator[pa.RecordBatch], step: ClusterAssignment, layout: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Yield rows with updated bounds, then a ``tally`` of the task's sums, counts and depths."""
    n_subspaces, n_centroids, sub_dim = step.codebooks.shape
    sums = np.zeros((n_subspaces, n_centroids, sub_dim + 1), np.int64)
    depth_counts = np.zeros(step.tracked + 2, np.int64)
    for batch in filter(len, batches):
        subvectors, subspace_ids, bounds, depths = _assign_centroids(batch, step)
        subvectors_with_count = np.pad(subvectors, ((0, 0), (0, 1)), constant_values=1)
        np.add.at(sums, (subspace_ids, bounds["entries"][:, 0]), subvectors_with_count)
        depth_counts += np.bincount(depths, minlength=len(depth_counts))
        packed_bounds = [
            row_bounds.tobytes()
            for row_bounds in bounds.reshape(len(batch), n_subspaces)
        ]
        yield pa.record_batch(
            [batch["row"], batch["point"], packed_bounds, [None] * len(batch)], layout
        )
    yield pa.RecordBatch.from_pylist([{"tally": np.append(sums, depth_counts)}], layout)


def _encode(batch: pa.RecordBatch, step: ClusterAssignment) -> Iterator[dict]:
    subvectors, subspace_ids, bounds, _ = _assign_centroids(batch, step)
    nearest = bounds["entries"][:, :1]
    shape = (len(batch), len(step.codebooks))
    yield {
        "row": batch["row"],
        "code": [code.tobytes() for code in nearest.reshape(shape)],
        "error": step.distances(subvectors, subspace_ids, nearest)
        .reshape(shape)
        .sum(axis=1),
    }
