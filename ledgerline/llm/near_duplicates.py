"""Near-duplicate document detection using MinHash LSH with tensored banding.

Each shingle set gets two small collections of half-keys, each built from a few minhashes. Every
(left, right) pair of half-keys is the key of one hash table, so m * m tables need only 2 * m
half-keys.

Bucket members are verified only against the bucket's most central member (its hub). If that leaves
a bucket split across components, an exact prefix filter finds the remaining edges. In both stages,
a bitmap filter with no false negatives prunes candidate pairs before their full sets are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.bitmap_filter import build_bitmaps, filter_pairs_by_bitmap
from ledgerline.llm.components import merge_connected_groups
from ledgerline.llm.corpus import (
    KEY,
    KEY_SCHEMA,
    NO_ID,
    distinct_texts,
    keyed_texts,
    deduplicate_by_key,
)
from ledgerline.llm.prefix_filter import find_cross_group_edges
from ledgerline.llm.shingles import iter_shingle_sets, verified
from ledgerline.llm.staging import (
    balanced_join,
    map_batches,
    find_duplicate_rows,
    materialized_stage,
)
from ledgerline.llm.words import hash_values, mix64
from ledgerline.operators.components import remap_values
from ledgerline.sources.scratch import store

# Maximum number of a document's shingles to permute at once.
SHINGLES_PER_STEP = 4096


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters.

    Two texts match if their sets of `shingle_words`-word shingles have a Jaccard similarity of at
    least `percent`. Both collections have `halves` half-keys of `hashes_per_half` minhashes each.
    """

    shingle_words: int = 5
    percent: int = 75
    halves: int = 16
    hashes_per_half: int = 2

    def miss_chance(self, similarity: float) -> float:
        """Return the probability that two sets share no bucket (4e-6 at the default threshold)."""
        side_miss_prob = (1 - similarity**self.hashes_per_half) ** self.halves
        return 1 - (1 - side_miss_prob) ** 2


def cluster_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    ``component_id`` is the smallest id in the connected component, and ``kept`` flags rows with
    that id. Null texts and texts without words match nothing. Duplicate rows get the same result,
    and ``component_id`` is null only if every id in the component is null. Texts are compared in
    full and other columns are ignored. Empty input returns no rows.
    """
    doc_id, component_id = (
        F.nullif(name, F.lit(NO_ID)) for name in ("doc", "first.doc")
    )
    return _compute_clusters(docs, minhash).select(
        doc_id.alias("doc_id"),
        F.col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        doc_id.eqNullSafe(component_id).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep exactly one row per cluster, the one with the smallest id, preserving all columns."""
    canonical_rows = _compute_clusters(docs, minhash).filter(
        F.struct(*KEY) == F.col("first")
    )
    return deduplicate_by_key(docs, canonical_rows.select(*KEY).distinct())


@materialized_stage
def _compute_clusters(docs: DataFrame, minhash: MinHash) -> DataFrame:
    """Return each row's `KEY`, shingle set ``size`` and its cluster's smallest key as ``first``."""
    schema = f"{KEY_SCHEMA}, size bigint, fingerprint binary, halves array<bigint>"
    signatures = store(
        map_batches(
            keyed_texts(docs), partial(_compute_signatures, minhash=minhash), schema
        )
    )
    nodes = store(
        signatures.filter("size > 0")
        .groupBy("fingerprint")
        .agg(F.min(F.struct(*KEY, "halves")).alias("first"))
        .select("fingerprint", "first.*", F.monotonically_increasing_id().alias("node"))
    )

    hub_pairs = store(_build_hub_pairs(nodes, minhash))
    candidate_nodes = hub_pairs.select(
        F.explode(F.array("a", "b")).alias("node")
    ).distinct()
    candidate_nodes = store(nodes.drop("halves").join(candidate_nodes, "node"))
    shingle_sets = map_batches(
        distinct_texts(docs).join(candidate_nodes, list(KEY)).select("node", "text"),
        partial(_compute_shingle_sets, minhash=minhash),
        "node bigint, shingles array<bigint>",
    )
    members = _assign_components(
        candidate_nodes, hub_pairs, store(shingle_sets), minhash.percent
    )

    canonical_keys = store(
        members.groupBy("group").agg(F.min(F.struct(*KEY)).alias("first"))
    )
    assignments = balanced_join(members, canonical_keys, ["group"]).select(
        "fingerprint", "first"
    )
    clusters = nodes.join(assignments, "fingerprint", "left").select(
        "fingerprint", F.coalesce("first", F.struct(*KEY)).alias("first")
    )
    rows = signatures.drop("halves")
    nonempty_docs = balanced_join(
        rows.filter("size > 0"), store(clusters), ["fingerprint"]
    )
    empty_docs = rows.filter("size = 0").withColumn("first", F.struct(*KEY))
    return nonempty_docs.unionByName(empty_docs).drop("fingerprint")


def _build_hub_pairs(nodes: DataFrame, minhash: MinHash) -> DataFrame:
    """Pair each bucket member ``a`` with the hub ``b``, the member with the most frequent half-keys.

    ``crowded`` is true if any of the pair's buckets has more than two members. A half-key unique to
    one set cannot be part of a shared bucket key, so most documents generate no keys at all.
    """
    shared_halves = find_duplicate_rows(
        nodes.select("node", F.posexplode("halves").alias("slot", "half")), "half"
    )
    is_left = F.col("slot") < minhash.halves
    frequency_score = F.sum(F.round(F.log2("occurrences") * 64).cast("bigint"))
    members = shared_halves.groupBy("node").agg(
        F.collect_list(F.when(is_left, F.col("half"))).alias("lefts"),
        F.collect_list(F.when(~is_left, F.col("half"))).alias("rights"),
        (frequency_score * 2**32 + F.pmod(F.xxhash64("node"), F.lit(2**32))).alias(
            "centrality"
        ),
    )
    entries = (
        store(members.filter("size(lefts) > 0 AND size(rights) > 0"))
        .withColumn("left", F.explode("lefts"))
        .withColumn("right", F.explode("rights"))
        .select("node", "centrality", F.xxhash64("left", "right").alias("key"))
    )
    buckets = entries.groupBy("key").agg(
        F.count("*").alias("members"),
        F.max_by("node", "centrality").alias("b"),
        F.max("centrality").alias("centrality"),
    )
    entries = entries.select(F.col("node").alias("a"), "key")
    return (
        balanced_join(entries, store(buckets.filter("members > 1")), ["key"])
        .filter("a != b")
        .groupBy("a", "b", "centrality")
        .agg((F.max("members") > 2).alias("crowded"))
    )


def _assign_components(
    nodes: DataFrame, hub_pairs: DataFrame, shingle_sets: DataFrame, percent: int
) -> DataFrame:
    """Add a ``group`` column to `nodes` identifying each node's connected component."""
    candidate_pairs = store(
        filter_pairs_by_bitmap(hub_pairs, store(build_bitmaps(shingle_sets)), percent)
    )
    edges = store(verified(candidate_pairs, shingle_sets, percent)).filter("linked")
    node_to_hub = store(
        edges.groupBy(F.col("a").alias("old")).agg(
            F.max_by("b", "centrality").alias("new")
        )
    )
    members = store(
        remap_values(nodes.withColumn("group", F.col("node")), ["group"], node_to_hub)
    )

    large_bucket_pairs = hub_pairs.filter("crowded")
    unresolved_hubs = store(
        large_bucket_pairs.join(edges, ["a", "b"], "left_anti").select("b").distinct()
    )
    to_recheck = balanced_join(large_bucket_pairs, unresolved_hubs, ["b"], "left_semi")
    to_recheck = to_recheck.select(
        F.explode(F.array("a", "b")).alias("node")
    ).distinct()
    to_recheck = store(
        members.select("node", "group")
        .join(to_recheck, "node")
        .join(shingle_sets, "node")
    )
    edge_batches = find_cross_group_edges(to_recheck, percent, tested=hub_pairs)
    edges = reduce(DataFrame.union, edge_batches, edges.select("a", "b"))
    return merge_connected_groups(members, remap_values(edges, ["a", "b"], node_to_hub))


def _compute_signatures(batch: pa.RecordBatch, minhash: MinHash) -> Iterator[dict]:
    num_hashes = 2 * minhash.halves * minhash.hashes_per_half
    permutations = hash_values(b"%d" % seed for seed in range(num_hashes))[
        :, None
    ] | np.uint64(1)
    signatures = np.full((len(batch), num_hashes), np.iinfo(np.uint64).max, np.uint64)
    sizes, fingerprints = [], []
    for signature, shingles in zip(
        signatures, iter_shingle_sets(batch["text"], minhash.shingle_words)
    ):
        sizes.append(len(shingles))
        fingerprints.append(xxhash.xxh3_128_digest(shingles))
        for start in range(0, len(shingles), SHINGLES_PER_STEP):
            permuted = permutations * shingles[start : start + SHINGLES_PER_STEP]
            np.minimum(signature, permuted.min(axis=1), out=signature)
    halves = mix64(signatures).reshape(len(batch), 2 * minhash.halves, -1).sum(axis=2)
    yield {
        **{name: batch[name] for name in KEY},
        "size": sizes,
        "fingerprint": fingerprints,
        "halves": list(halves.view(np.int64)),
    }


def _compute_shingle_sets(batch: pa.RecordBatch, minhash: MinHash) -> Iterator[dict]:
    shingle_sets = iter_shingle_sets(batch["text"], minhash.shingle_words)
    yield {
        "node": batch["node"],
        "shingles": [shingles.view(np.int64) for shingles in shingle_sets],
    }
