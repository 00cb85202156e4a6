"""Approximate maximum inner product search using a k-means tree.

The top of the tree is fitted on a bounded sample, and every vector is assigned to a leaf. The
executors then split oversized leaves, so the tree grows with the table up to the broadcast limit.
The leaves are concatenated and partitioned into equal-sized blocks, so a leaf that is still large
simply spans several blocks. Each query is routed to the blocks containing the leaves it probes.
The number of leaves to probe is calibrated against an exact search on a sample of the queries,
and recall is then measured on a held-out sample.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, islice, pairwise
from statistics import fmean

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.corpus import bounded_sample, in_sample
from ledgerline.llm.kmeans_tree import KMeansTree
from ledgerline.llm.staging import arrow_schema, map_batches, materialized_stage
from ledgerline.operators.joins import Lookup
from ledgerline.runtime import BROADCAST_BYTES, VECTOR_BLOCK_ROWS
from ledgerline.sources.scratch import store

log = logging.getLogger(__name__)

RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"
# Scores are negated so that an ascending sort orders by nearest first, then by id.
TOP_K_SCHEMA = "query_id bigint, block bigint, best array<struct<loss: double, vec_id: bigint, leaf: int>>"
PROBE_SCHEMA = (
    "query_id bigint, embedding array<double>, block bigint, leaves array<int>"
)
NODE_SCHEMA = (
    "leaf int, node int, centre array<double>, margin double, start int, stop int"
)
LISTS_PER_MERGE = 1024
PROBES_PER_BATCH = 4096
QUERIES_PER_STEP = 256
PROBE_GROWTH_FACTOR = 1.1


@dataclass(frozen=True, eq=False)
class VectorIndex:
    """A tree, its materialized `rows` (``vec_id``, ``embedding``, ``leaf``) and per-node counts."""

    tree: KMeansTree
    rows: DataFrame
    sizes: np.ndarray


@dataclass(frozen=True)
class Calibration:
    """The number of leaves to probe per query, and the resulting recall on the tuning queries.

    `held_out_recall` is the recall on held-out queries, or None if all were used for tuning.
    `scored_share` is the mean fraction of the table contained in the probed leaves.
    """

    leaves: int
    recall: float
    held_out_recall: float | None
    scored_share: float


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 20, recall: float = 0.95
) -> DataFrame:
    """Return the approximate top `k` per query: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored, and rows are filtered
    by `filter_valid_vectors`. A query never matches its own id. The score is the exact inner
    product in double precision, and ties go to the smaller id. If there are fewer than `k`
    candidates, all are returned; if there are none, the result is empty.
    """
    return calibrated_search(vectors, queries, k, recall)[0]


def calibrated_search(
    vectors: DataFrame, queries: DataFrame, k: int = 20, recall: float = 0.95
) -> tuple[DataFrame, Calibration]:
    """Return the `nearest_neighbours` result along with its measured recall and cost."""
    vectors = store(filter_valid_vectors(vectors))
    queries = store(filter_valid_vectors(queries))
    if vectors.isEmpty():
        empty_df = vectors.sparkSession.createDataFrame(
            arrow_schema(RESULT_SCHEMA).empty_table()
        )
        return empty_df, Calibration(0, 1.0, None, 0.0)
    index = build_index(vectors)
    calibration = calibrate(index, queries, k, recall)
    log.info("searching %d leaves with %s", np.count_nonzero(index.sizes), calibration)
    return search(index, queries, k, calibration.leaves), calibration


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Keep rows with an id and a finite, non-zero vector, deduplicated to the max vector per id.

    Vectors may differ in length, in which case they are compared as if zero-padded.
    """
    vector = F.col("embedding")
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists(vector, lambda value: value != 0)
    )
    by_id = df.filter(is_valid).groupBy(F.col("vec_id").cast("bigint").alias("vec_id"))
    return by_id.agg(F.max(vector).alias("embedding"))


def build_index(
    vectors: DataFrame,
    sample_size: int = 32_768,
    branching: int = 16,
    leaf_size: int = 64,
) -> VectorIndex:
    """Index valid vectors with a tree whose top is fitted on at most `sample_size` of them.

    A leaf with more than twice `leaf_size` rows is split in a task, using a similarly sized sample
    of its own rows. The node budget under `BROADCAST_BYTES` is divided among these leaves by size.
    """
    sample = bounded_sample(vectors, sample_size, ["vec_id"]).toArrow()["embedding"]
    base_index = _index_vectors(
        vectors, KMeansTree.fit(_to_matrix(sample), branching, leaf_size)
    )

    spark = vectors.sparkSession
    dim = base_index.tree.centres.shape[1]
    node_bytes = 8 * (dim + 3)
    node_budget = BROADCAST_BYTES.of(spark) // node_bytes - len(base_index.sizes)
    split_sizes = np.where(base_index.sizes > 2 * leaf_size, base_index.sizes, 0)
    quotas = (split_sizes / max(split_sizes.sum(), 1) * node_budget).astype(np.int64)
    to_split = np.flatnonzero(quotas > 2).astype(np.int32)
    if not len(to_split):
        return base_index

    plan = {
        "leaf": to_split,
        "share": sample_size / split_sizes[to_split],
        "most_nodes": quotas[to_split],
    }
    split_rows = base_index.rows.join(
        F.broadcast(spark.createDataFrame(pa.table(plan))), "leaf"
    )
    schema = arrow_schema(NODE_SCHEMA)

    def fit_subtree(rows: pa.Table) -> pa.Table:
        matrix = _to_matrix(rows["embedding"], dim)
        max_nodes = rows["most_nodes"][0].as_py()
        subtree = KMeansTree.fit(matrix, branching, leaf_size, max_nodes)
        return _serialize_subtree(rows["leaf"][0].as_py(), subtree, schema)

    by_leaf = split_rows.filter(in_sample(["leaf", "vec_id"], F.col("share"))).groupBy(
        "leaf"
    )
    nodes = by_leaf.applyInArrow(fit_subtree, NODE_SCHEMA).toArrow()
    return _index_vectors(
        base_index.rows, base_index.tree.grafted(dict(_deserialize_subtrees(nodes)))
    )


def calibrate(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    recall: float,
    sample_size: int = 256,
) -> Calibration:
    """Increase the number of probed leaves until up to `sample_size` queries reach `recall`.

    Up to `sample_size` more queries are held out from tuning and used only for evaluation.
    """
    if not 0 < recall <= 1:
        raise ValueError("recall must be above 0 and at most 1")
    sample = store(bounded_sample(queries, 2 * sample_size, ["vec_id"]))
    exact = _search_top_k_lists(sample, index, k, len(index.sizes))
    exact = exact.join(sample, exact["query_id"] == sample["vec_id"])
    exact = exact.select(
        "embedding", "best.leaf", F.xxhash64("vec_id").alias("draw")
    ).toArrow()
    exact = exact.sort_by("draw")

    probe_ranks = []
    matrix = _to_matrix(exact["embedding"], index.tree.centres.shape[1])
    for query, true_leaves in zip(matrix, exact["leaf"].to_pylist()):
        ranked, targets = enumerate(index.tree.best_bins(query), 1), set(true_leaves)
        ranks = dict(
            islice(((leaf, i) for i, leaf in ranked if leaf in targets), len(targets))
        )
        probe_ranks.append([ranks[leaf] for leaf in true_leaves])
    tuning_ranks, leaves = np.array([*chain(*probe_ranks[:sample_size])] or [1]), 1
    while (tuning_recall := float(np.mean(tuning_ranks <= leaves))) < recall:
        leaves = math.ceil(leaves * PROBE_GROWTH_FACTOR)

    held_out = [rank <= leaves for rank in chain(*probe_ranks[sample_size:])]
    scored = [
        index.sizes[[*islice(index.tree.best_bins(query), leaves)]].sum()
        for query in matrix
    ]
    scored_share = fmean(scored or [0]) / int(index.sizes.sum())
    return Calibration(
        leaves, tuning_recall, fmean(held_out) if held_out else None, scored_share
    )


def search(index: VectorIndex, queries: DataFrame, k: int, leaves: int) -> DataFrame:
    """Find each valid query's top `k` in its best `leaves`, probing more if short of candidates."""
    top_k = _search_top_k_lists(queries, index, k, leaves).select(
        "query_id", F.posexplode("best")
    )
    return top_k.selectExpr(
        "query_id", "pos + 1 AS rank", "col.vec_id", "0 - col.loss AS score"
    )


def _index_vectors(vectors: DataFrame, tree: KMeansTree) -> VectorIndex:
    @F.arrow_udf("int")
    def assign_leaf(embeddings: pa.Array) -> pa.Array:
        return pa.array(tree.leaves_of(_to_matrix(embeddings, tree.centres.shape[1])))

    rows = store(
        vectors.select("vec_id", "embedding", assign_leaf("embedding").alias("leaf"))
    )
    sizes = np.zeros(len(tree.children), np.int64)
    for leaf, size in rows.groupBy("leaf").count().collect():
        sizes[leaf] = size
    return VectorIndex(tree, rows, sizes)


def _serialize_subtree(leaf: int, subtree: KMeansTree, layout: pa.Schema) -> pa.Table:
    """Serialize the subtree rooted at `leaf` to `NODE_SCHEMA` rows."""
    count = len(subtree.children)
    starts, stops = zip(
        *[(children.start, children.stop) for children in subtree.children]
    )
    columns = [
        [leaf] * count,
        range(count),
        list(subtree.centres),
        subtree.margins,
        starts,
        stops,
    ]
    return pa.Table.from_pydict(dict(zip(layout.names, columns)), layout)


def _deserialize_subtrees(nodes: pa.Table) -> Iterator[tuple[int, KMeansTree]]:
    """Yield (leaf, subtree) pairs from `NODE_SCHEMA` rows."""
    nodes = nodes.sort_by([("leaf", "ascending"), ("node", "ascending")])
    for start, end in pairwise(
        [*np.flatnonzero(nodes["node"].to_numpy() == 0), len(nodes)]
    ):
        rows = nodes.slice(start, end - start)
        children = list(map(range, rows["start"].to_pylist(), rows["stop"].to_pylist()))
        subtree = KMeansTree(
            _to_matrix(rows["centre"]), rows["margin"].to_numpy(), children
        )
        yield rows["leaf"][0].as_py(), subtree


@materialized_stage
def _search_top_k_lists(
    queries: DataFrame, index: VectorIndex, k: int, leaves: int
) -> DataFrame:
    spark = queries.sparkSession
    max_rows = VECTOR_BLOCK_ROWS.of(spark)
    total_rows = int(index.sizes.sum())
    block_rows = min(
        max_rows, math.ceil(total_rows / spark.sparkContext.defaultParallelism)
    )
    route = partial(
        _route_queries,
        tree=index.tree,
        sizes=index.sizes,
        block_rows=block_rows,
        k=k,
        leaves=leaves,
    )
    repartitioned = queries.repartition(spark.sparkContext.defaultParallelism, "vec_id")
    probes = store(map_batches(repartitioned, route, PROBE_SCHEMA))

    tiles = probes.groupBy("block").agg(F.ceil(F.count("*") / max_rows).alias("tiles"))
    tiles = Lookup(store(tiles), ["block"])
    probes = tiles.onto(probes, spread_by=["query_id"], how="inner")
    probes = probes.withColumn("tile", F.pmod(F.xxhash64("query_id"), F.col("tiles")))
    blocks = tiles.onto(
        _assign_blocks(index, block_rows), spread_by=["vec_id"], how="inner"
    )
    tile_ids = F.sequence(F.lit(0).cast("bigint"), F.col("tiles") - 1)
    blocks = blocks.withColumn("tile", F.explode(tile_ids))

    schema = arrow_schema(TOP_K_SCHEMA)
    top_k = (
        probes.drop("tiles")
        .groupBy("block", "tile")
        .cogroup(blocks.drop("tiles").groupBy("block", "tile"))
        .applyInArrow(
            lambda tile_probes, block: _search_block(tile_probes, block, k, schema),
            TOP_K_SCHEMA,
        )
    )
    merged = F.slice(F.sort_array(F.flatten(F.collect_list("best"))), 1, k)
    lists_per_query = math.ceil(total_rows / block_rows)
    while lists_per_query > 1:
        merge_group = F.floor(F.col("block") / LISTS_PER_MERGE).alias("block")
        top_k = top_k.groupBy("query_id", merge_group).agg(merged.alias("best"))
        lists_per_query = math.ceil(lists_per_query / LISTS_PER_MERGE)
    return top_k.drop("block")


def _assign_blocks(index: VectorIndex, block_rows: int) -> DataFrame:
    """Add a ``block`` column to the indexed rows. The broadcast table has one row per tree node."""
    sizes = index.sizes
    node_ids = np.arange(len(sizes), dtype=np.int32)
    extents = pa.table(
        {"leaf": node_ids, "offset": np.cumsum(sizes) - sizes, "size": sizes}
    )
    joined = index.rows.join(
        F.broadcast(index.rows.sparkSession.createDataFrame(extents)), "leaf"
    )
    position = F.col("offset") + F.pmod(
        F.xxhash64("vec_id"), F.greatest("size", F.lit(1))
    )
    return joined.select(
        *index.rows.columns, F.floor(position / block_rows).alias("block")
    )


def _to_matrix(
    vectors: pa.Array | pa.ChunkedArray, dim: int | None = None
) -> np.ndarray:
    """Stack vectors as rows of doubles, truncated or zero-padded to `dim` (default: max length)."""
    lengths = np.asarray(pc.list_value_length(vectors))
    max_length = lengths.max(initial=0)
    matrix = np.zeros((len(vectors), max(max_length, dim or 0)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = np.asarray(
        pc.list_flatten(vectors)
    )
    return matrix[:, :dim]


def _route_queries(
    batch: pa.RecordBatch,
    tree: KMeansTree,
    sizes: np.ndarray,
    block_rows: int,
    k: int,
    leaves: int,
) -> Iterator[dict]:
    """Emit one probe per query and block, listing the leaves to search in that block."""
    ends = np.cumsum(sizes)
    blocks_by_leaf = [
        (
            range((end - size) // block_rows, (end - 1) // block_rows + 1)
            if size
            else range(0)
        )
        for end, size in zip(ends.tolist(), sizes.tolist())
    ]
    probes = []
    for row, query in enumerate(_to_matrix(batch["embedding"], tree.centres.shape[1])):
        leaves_by_block, num_candidates = {}, 0
        for num_probed, leaf in enumerate(tree.best_bins(query), 1):
            for block in blocks_by_leaf[leaf]:
                leaves_by_block.setdefault(block, []).append(leaf)
            num_candidates += sizes[leaf]
            if num_probed >= leaves and num_candidates > k:
                break
        probes += [
            (row, block, leaf_ids) for block, leaf_ids in leaves_by_block.items()
        ]
        if len(probes) >= PROBES_PER_BATCH or row == len(batch) - 1:
            rows, blocks, probed_leaves = map(list, zip(*probes))
            query_rows = batch.take(rows)
            yield {
                "query_id": query_rows["vec_id"],
                "embedding": query_rows["embedding"].cast(pa.list_(pa.float64())),
                "block": blocks,
                "leaves": probed_leaves,
            }
            probes = []


def _search_block(
    probes: pa.Table, block: pa.Table, k: int, layout: pa.Schema
) -> pa.Table:
    """Return the top `k` matches for each probe among the rows in its leaves.

    Matrix product rounding varies by position, so it is only used to shortlist candidates. These
    are rescored by sequential summation, so identical vectors get exactly the same score.
    """
    if not len(probes) or not len(block):
        return layout.empty_table()
    block = block.sort_by("leaf")
    ids = block["vec_id"].to_numpy()
    leaves = block["leaf"].to_numpy()
    vectors = _to_matrix(block["embedding"])
    tolerance = (
        4
        * vectors.shape[1]
        * np.finfo(float).eps
        * np.linalg.norm(vectors, axis=1).max()
    )

    top_k = []
    for batch in probes.combine_chunks().to_batches(QUERIES_PER_STEP):
        queries = _to_matrix(batch["embedding"], vectors.shape[1])
        products = _masked_inner_products(queries, batch["leaves"], vectors, leaves)
        for query_id, query, approx in zip(
            batch["query_id"].to_pylist(), queries, products
        ):
            rows = np.flatnonzero((approx > -np.inf) & (ids != query_id))
            if len(rows) > k:
                cutoff = np.partition(approx[rows], -k)[
                    -k
                ] - tolerance * np.linalg.norm(query)
                rows = rows[approx[rows] >= cutoff]
            losses = 0.0 - np.cumsum(vectors[rows] * query, axis=1)[:, -1]
            order = np.lexsort((ids[rows], losses))[:k]
            rows, losses = rows[order], losses[order]
            top_k.append(
                list(zip(losses.tolist(), ids[rows].tolist(), leaves[rows].tolist()))
            )
    return pa.table([probes["query_id"], probes["block"], top_k], schema=layout)


def _masked_inner_products(
    queries: np.ndarray,
    probed_leaves: pa.Array,
    vectors: np.ndarray,
    leaves: np.ndarray,
) -> np.ndarray:
    """Compute query-by-vector inner products, with -inf where the vector's leaf is not probed."""
    products = np.full((len(queries), len(vectors)), -np.inf)
    leaf_ids = probed_leaves.flatten().to_numpy()
    order = np.argsort(leaf_ids, kind="stable")
    query_idx = np.repeat(np.arange(len(queries)), probed_leaves.value_lengths())[order]
    unique_leaves, starts = np.unique(leaf_ids[order], return_index=True)
    for leaf, (start, end) in zip(unique_leaves, pairwise([*starts, len(order)])):
        lo, hi = np.searchsorted(leaves, [leaf, leaf + 1])
        products[query_idx[start:end], lo:hi] = (
            queries[query_idx[start:end]] @ vectors[lo:hi].T
        )
    return products
