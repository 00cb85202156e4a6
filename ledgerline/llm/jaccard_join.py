"""Exact self-join of documents on the Jaccard similarity of their word shingles.

1. Deduplicate identical sets into one node. Prune nodes with too many unique shingles to match any
   other node, first using a third of the shingles, then using the full sets of the remaining nodes.
2. Index each remaining node in one size-bounded shard, with nodes that share its rare shingles.
3. Run T-occurrence searches in each shard using `divide_skip`, both for the shard's own nodes and
   for probes from other shards.

Two similar sets share a shingle that is among the rarest in both (prefix filtering), so only nodes
in the *bucket* of such a shingle need to probe each other's shards. Each bucket first probes with
its most central node, which connects a cluster of near duplicates in linear time. If the bucket
still spans several components, all its nodes outside the largest component probe as well. No edge
between two components is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.components import merge_connected_groups
from ledgerline.llm.corpus import KEY, KEY_SCHEMA, NO_ID, distinct_texts, keyed_texts
from ledgerline.llm.divide_skip import InvertedIndex, find_connected_components
from ledgerline.llm.shingles import iter_shingle_sets
from ledgerline.llm.staging import (
    balanced_join,
    map_batches,
    find_duplicate_rows,
    materialized_stage,
)
from ledgerline.operators.joins import salted_join
from ledgerline.operators.sizing import estimate_task_count, build_hot_key_predicate
from ledgerline.sources.scratch import store, store_with_metrics

# The unique-shingle filter samples the share of a set that may be unique plus this many percent.
FILTER_MARGIN = 12
# A bucket with this many probing nodes is a hot key, so its join is salted across all partitions.
CROWDED_BUCKET = 4096


@dataclass(frozen=True)
class JaccardJoin:
    """Configuration for the Jaccard similarity self-join.

    Two texts match if their sets of `shingle_words`-word shingles have a Jaccard similarity of at
    least `percent`.

    A shard is limited to roughly `shard_sets` sets or `shard_shingles` shingles, and is replicated
    once per `page_visitors` probes. These three settings bound task size and do not affect results.
    """

    shingle_words: int = 5
    percent: int = 80
    shard_sets: int = 256
    shard_shingles: int = 2**18
    page_visitors: int = 1024

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100:
            raise ValueError("percent must be above 0 and at most 100")


def cluster_similar_documents(
    docs: DataFrame, join: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``class_size`` for every row.

    ``component_id`` is the minimum id in the row's connected component, and ``class_size`` is the
    component's row count. Shingles are compared as 64-bit hashes, over full texts of any length.

    Texts that are null or have no words never match. Repeated rows are duplicates of each other,
    ``component_id`` is null only if all ids in the component are null, and other columns are
    ignored. Empty input returns no rows.
    """
    doc_id, component_id = (
        F.nullif(name, F.lit(NO_ID)) for name in ("doc", "first.doc")
    )
    return _compute_clusters(docs, join).select(
        doc_id.alias("doc_id"),
        F.col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        F.col("copies").alias("class_size"),
    )


@materialized_stage
def _compute_clusters(docs: DataFrame, join: JaccardJoin) -> DataFrame:
    """Return each row's `KEY`, set ``size``, cluster key (``first``) and cluster size (``copies``)."""
    schema = f"{KEY_SCHEMA}, size bigint, fingerprint binary, shingles array<bigint>"
    signatures = map_batches(
        keyed_texts(docs), partial(_compute_signatures, join=join), schema
    )
    signatures = store(signatures.withColumn("node", F.monotonically_increasing_id()))
    rows = signatures.drop("shingles", "node")
    nodes = store(
        signatures.filter("size > 0")
        .groupBy("fingerprint", "size")
        .agg(F.min(F.struct(*KEY, "node")).alias("least"), F.count("*").alias("copies"))
        .select("fingerprint", "size", "copies", "least.*")
    )
    duplicates = store(signatures.select("node").join(nodes, "node", "left_anti"))
    candidates = store(
        _filter_candidate_nodes(
            nodes, signatures.join(duplicates, "node", "left_anti"), join.percent
        )
    )

    grouped = nodes.join(
        _assign_components(_build_candidate_sets(docs, candidates, join), join),
        "node",
        "left",
    )
    grouped = store(grouped.withColumn("group", F.coalesce("group", "node")))
    aggregates = [F.min(F.struct(*KEY)).alias("first"), F.sum("copies").alias("copies")]
    clusters = store(grouped.groupBy("group").agg(*aggregates))
    clusters = store(
        balanced_join(grouped.select("fingerprint", "group"), clusters, ["group"])
    )

    non_empty_docs = balanced_join(
        rows.filter("size > 0"), clusters.drop("group"), ["fingerprint"]
    )
    empty_docs = rows.filter("size = 0").withColumns(
        {"first": F.struct(*KEY), "copies": F.lit(1)}
    )
    return non_empty_docs.unionByName(empty_docs).drop("fingerprint")


def _filter_candidate_nodes(
    nodes: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Drop `nodes` with too many unique ``shingles`` in `sets` to reach `percent` similarity."""
    unique_counts = (
        sets.select("node", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.count("*").alias("holders"), F.max("node").alias("node"))
        .filter("holders = 1")
        .groupBy("node")
        .count()
    )
    return (
        nodes.join(unique_counts, "node", "left")
        .filter(f"(size - zeroifnull(count)) * 100 >= size * {percent}")
        .select("node", "size", *KEY)
    )


@materialized_stage
def _build_candidate_sets(
    docs: DataFrame, nodes: DataFrame, join: JaccardJoin
) -> DataFrame:
    """Build the full shingle sets of `nodes` and keep those that pass `_filter_candidate_nodes`."""
    texts = distinct_texts(docs).join(nodes, list(KEY)).select("node", "text")
    schema = "node bigint, shingles array<bigint>"
    sets = store(map_batches(texts, partial(_compute_shingle_sets, join=join), schema))
    return sets.join(
        store(_filter_candidate_nodes(nodes, sets, join.percent)), "node", "left_semi"
    )


def _assign_components(sets: DataFrame, join: JaccardJoin) -> DataFrame:
    """Assign a connected component id (``group``) to each ``node`` that may have a match."""
    postings = store(_postings(sets, join.percent))
    members = store(
        _assign_home_shards(postings, join).withColumn("group", F.col("node"))
    )
    hub_probes = _route_hub_probes(postings.join(members, "node"))
    members = merge_connected_groups(
        members, _searched(sets, members, store(hub_probes), join, at_home=True)
    )
    probes, metrics = store_with_metrics(
        _route_remaining_probes(store(postings.join(members, "node")))
    )
    if metrics["count"]:
        members = merge_connected_groups(
            members, _searched(sets, members, probes, join, at_home=False)
        )
    return members.select("node", "group")


def _postings(sets: DataFrame, percent: int) -> DataFrame:
    """Build a posting for each shingle that could be the rarest a node shares with a similar set.

    ``reach`` is the size of the largest set the node could match using the shingles from that
    position onward. ``crowd`` is the bucket's node count, and ``hub`` is the node in the bucket
    whose shingles are the most frequent.
    """
    size = F.size("shingles").cast("bigint").alias("size")
    shared = find_duplicate_rows(
        sets.select("node", size, F.explode("shingles").alias("shingle")), "shingle"
    )
    rarest_first = F.sort_array(F.collect_list(F.struct("occurrences", "shingle")))[
        "shingle"
    ]
    prefixes = store(
        shared.groupBy("node", "size")
        .agg(
            rarest_first.alias("shingles"),
            F.expr("sum(log2(occurrences)) / size AS centrality"),
        )
        .selectExpr("*", f"size(shingles) - (size * {percent} + 99) DIV 100 AS spare")
        .filter("spare >= 0")
        .selectExpr(
            "node",
            "size",
            "centrality",
            "bigint(size(shingles)) AS shared",
            "posexplode(slice(shingles, 1, int(spare) + 1)) AS (place, shingle)",
        )
        .selectExpr(
            "*", f"(shared - place) * {100 + percent} DIV {percent} - size AS reach"
        )
        .drop("shared", "place")
    )
    buckets = prefixes.groupBy("shingle").agg(
        F.count("*").alias("crowd"),
        F.max_by("node", "centrality").alias("hub"),
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
    )
    return (
        balanced_join(prefixes, store(buckets.filter("crowd > 1")), ["shingle"])
        .filter("reach >= least_size AND size <= most_reach")
        .select("shingle", "node", "size", "reach", "crowd", "hub")
    )


def _assign_home_shards(postings: DataFrame, join: JaccardJoin) -> DataFrame:
    """Assign each node a ``shard`` by hash-partitioning within the hub of its largest bucket."""
    home_hub = F.max(F.struct("crowd", "shingle", "hub"))["hub"].alias("home")
    node_hubs = store(postings.groupBy("node", "size").agg(home_hub))
    load = F.greatest(
        F.count("*") / join.shard_sets, F.sum("size") / join.shard_shingles
    )
    shard_counts = store(node_hubs.groupBy("home").agg(F.ceil(load).alias("shards")))
    shard = F.xxhash64("home", F.pmod(F.xxhash64("node"), "shards"))
    return balanced_join(node_hubs, shard_counts, ["home"]).select(
        "node", shard.alias("shard")
    )


def _route_hub_probes(postings: DataFrame) -> DataFrame:
    """Route each bucket's hub as a probe to every shard that holds a node of the bucket."""
    return postings.select(
        F.col("hub").alias("node"), F.col("shard").alias("host")
    ).distinct()


def _route_remaining_probes(postings: DataFrame) -> DataFrame:
    """Route the probes needed to compare every pair of groups that share a bucket.

    The bucket's largest group sends no probes, and the others probe each other in one direction.
    """
    group_sizes = postings.groupBy("shingle", "group").count()
    buckets = group_sizes.groupBy("shingle").agg(
        F.count("*").alias("groups"),
        F.max(F.struct("count", "group"))["group"].alias("largest"),
    )
    unresolved = store(
        balanced_join(postings, store(buckets.filter("groups > 1")), ["shingle"])
    )
    target_shards = unresolved.groupBy("shingle", F.col("shard").alias("host")).agg(
        F.expr("bool_or(group = largest) AS holds_largest"),
        F.expr("IF(min(group) = max(group), min(group), NULL) AS only_group"),
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
    )
    probes = unresolved.filter("group != largest")
    is_hot_key = build_hot_key_predicate(probes, ["shingle"], CROWDED_BUCKET)
    return (
        salted_join(
            probes, target_shards, ["shingle"], hot=is_hot_key, spread_by=["node"]
        )
        .filter("host > shard OR (host < shard AND holds_largest)")
        .filter(
            "NOT group <=> only_group AND reach >= least_size AND size <= most_reach"
        )
        .select("node", "host")
        .distinct()
    )


def _searched(
    sets: DataFrame,
    members: DataFrame,
    visits: DataFrame,
    join: JaccardJoin,
    *,
    at_home: bool,
) -> DataFrame:
    """Search the shards and return the edges (``a``, ``b``) between matching groups.

    `visits` holds the probes and must already be materialized. If `at_home` is true, the nodes
    within each shard are also compared with each other.
    """
    page_count = F.ceil(F.count("*") / join.page_visitors).alias("pages")
    target_shards = store(visits.groupBy("host").agg(page_count))
    index_rows = members.join(
        target_shards, F.col("shard") == F.col("host")
    ).selectExpr(
        "node",
        "group",
        "host",
        "explode(sequence(0L, pages - 1)) AS page",
        "false AS visits",
    )
    probe_rows = (
        balanced_join(
            balanced_join(visits, target_shards, ["host"]),
            members,
            ["node"],
            like=visits,
        )
        .filter("shard != host")
        .selectExpr(
            "node",
            "group",
            "host",
            "pmod(xxhash64(node), pages) page",
            "true AS visits",
        )
    )
    rows = balanced_join(store(index_rows.unionByName(probe_rows)), sets, ["node"])
    return (
        rows.repartition(estimate_task_count(sets), "host", "page")
        .sortWithinPartitions("host", "page", "visits", "node")
        .mapInArrow(
            partial(_search_shards, percent=join.percent, at_home=at_home),
            "a bigint, b bigint",
        )
    )


def _search_shards(
    batches: Iterator[pa.RecordBatch], percent: int, at_home: bool
) -> Iterator[pa.RecordBatch]:
    for (_, page), rows in groupby(_iter_rows(batches), itemgetter(0, 1)):
        rows_by_role = groupby(rows, itemgetter(2))
        groups, sets = zip(*[row[3:] for row in next(rows_by_role)[1]])
        groups, edges = np.array(groups), set()
        if at_home:
            components = groups[find_connected_components(sets, percent)]
            edges.update(zip(groups, components) if page == 0 else ())
            groups = components
        for _, probe_rows in rows_by_role:
            index = InvertedIndex(sets)
            for *_, group, shingles in probe_rows:
                edges.update(
                    (group, match) for match in groups[index.similar(shingles, percent)]
                )
        endpoints = np.array([*edges], np.int64).reshape(-1, 2)
        yield pa.record_batch({"a": endpoints[:, 0], "b": endpoints[:, 1]})


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        columns = [
            batch[name].to_pylist() for name in ("host", "page", "visits", "group")
        ]
        yield from zip(*columns, batch["shingles"].to_numpy(zero_copy_only=False))


def _compute_signatures(batch: pa.RecordBatch, join: JaccardJoin) -> Iterator[dict]:
    sets = list(iter_shingle_sets(batch["text"], join.shingle_words))
    sample_percent = min(100 - join.percent + FILTER_MARGIN, 100)
    max_hash = np.uint64((2**64 - 1) * sample_percent // 100)
    yield {
        **{name: batch[name] for name in KEY},
        "size": [len(shingles) for shingles in sets],
        "fingerprint": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
        "shingles": [
            shingles[shingles <= max_hash].view(np.int64) for shingles in sets
        ],
    }


def _compute_shingle_sets(batch: pa.RecordBatch, join: JaccardJoin) -> Iterator[dict]:
    sets = iter_shingle_sets(batch["text"], join.shingle_words)
    yield {
        "node": batch["node"],
        "shingles": [shingles.view(np.int64) for shingles in sets],
    }
