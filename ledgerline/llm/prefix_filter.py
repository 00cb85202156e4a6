"""Exact set-similarity join across groups, using prefix filtering to avoid comparing all pairs.

Shingles are sorted by ascending frequency. If two sets are similar, their first shared shingle
appears early in both (Xiao, Wang, Lin and Yu, 2008). Texts that only share boilerplate have too
many rarer shingles before it, so they are never paired. Templated texts have no rare shingles and
do match in the join, but `bitmap_filter` prunes them there, before a pair is shuffled or joined to
its sets.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.bitmap_filter import (
    build_bitmaps,
    filter_pairs_by_bitmap,
    passes_sketch_filter,
)
from ledgerline.llm.components import merge_connected_groups
from ledgerline.llm.shingles import verified
from ledgerline.llm.staging import balanced_join, find_duplicate_rows
from ledgerline.operators.components import remap_values
from ledgerline.operators.joins import salted_join
from ledgerline.operators.sizing import build_hot_key_predicate
from ledgerline.sources.scratch import store, store_with_metrics

# Each round multiplies the number of bucket members eligible as candidates by this factor.
ROUND_GROWTH_FACTOR = 16
# A bucket with this many members outside its largest group is salted across all partitions.
CROWDED_BUCKET = 4096


def find_cross_group_edges(
    sets: DataFrame, percent: int, tested: DataFrame | None = None
) -> Iterator[DataFrame]:
    """Yield DataFrames of node edges (``a``, ``b``) that connect all groups with similar sets.

    `sets` must be materialized and have ``node``, ``group`` and ``shingles``. Within a shingle's
    bucket, the largest group is not compared with itself. Other nodes are compared with the members
    in progressively larger rounds and stop once merged into that group, so a large cluster of near
    duplicates costs only a few comparisons per member.

    No pair is verified twice, or after earlier rounds have connected it. The materialized `tested`
    pairs (``a``, ``b``), in either order, are never verified or returned.
    """
    pending = F.count_if(F.col("group") != F.col("largest"))
    postings, metrics = store_with_metrics(
        _cross_group_postings(sets, percent), unsettled=pending
    )
    if not metrics["unsettled"]:
        return
    bitmaps = store(build_bitmaps(sets))
    rank_start, rank_end = 0, ROUND_GROWTH_FACTOR
    while metrics["unsettled"]:
        pairs = _generate_candidate_pairs(
            postings, bitmaps, rank_start, rank_end, percent
        )
        if tested is not None:
            normalized = tested.selectExpr("greatest(a, b) AS a", "least(a, b) AS b")
            pairs = pairs.join(normalized, ["a", "b"], "left_anti")
        pairs, pair_metrics = store_with_metrics(pairs)
        postings = postings.filter(F.col("members") > rank_end)
        postings, metrics = store_with_metrics(postings, unsettled=pending)
        rank_start = rank_end
        rank_end = rank_end * ROUND_GROWTH_FACTOR
        if not pair_metrics["count"]:
            continue

        pairs = store(
            verified(
                store(filter_pairs_by_bitmap(pairs, bitmaps, percent)), sets, percent
            )
        )
        tested = (
            pairs
            if tested is None
            else tested.select("a", "b").union(pairs.select("a", "b"))
        )
        edges = pairs.filter("linked")
        yield edges.select("a", "b")
        if metrics["unsettled"]:
            postings = remap_values(
                postings, ["group", "largest"], _build_group_mapping(edges)
            )
            postings, metrics = store_with_metrics(postings, unsettled=pending)


def _prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """Return each set's prefix: shingles that could be the first it shares with a similar set.

    ``reach`` is the largest set size that the shingles from that position onward could still match.
    """
    size = F.size("shingles").cast("bigint").alias("size")
    tokens = sets.select("node", "group", size, F.explode("shingles").alias("shingle"))
    by_frequency = F.sort_array(F.collect_list(F.struct("occurrences", "shingle")))
    shared = find_duplicate_rows(tokens, "shingle").groupBy("node", "group", "size")
    shared = shared.agg(
        by_frequency["shingle"].alias("shingles"), F.count("*").alias("shared")
    )
    positions = shared.filter(F.col("shared") * 100 >= F.col("size") * percent).select(
        "node",
        "group",
        "size",
        "shared",
        F.posexplode("shingles").alias("place", "shingle"),
    )
    remaining = F.col("shared") - F.col("place")
    max_match_size = F.floor(remaining * (100 + percent) / percent) - F.col("size")
    prefixes = positions.filter(remaining * 100 >= F.col("size") * percent)
    return prefixes.select(
        "shingle", "node", "group", "size", max_match_size.alias("reach")
    )


def _cross_group_postings(sets: DataFrame, percent: int) -> DataFrame:
    """Return prefix postings in multi-group buckets, each with its candidate rank (``turn``)."""
    prefixes = store(_prefixes(sets, percent))
    bounds = [F.min("size").alias("size"), F.max("reach").alias("reach")]
    by_group = prefixes.groupBy("shingle", "group").agg(
        F.count("*").alias("members"), *bounds
    )
    buckets = by_group.groupBy("shingle").agg(
        F.count("*").alias("groups"),
        F.sum("members").alias("members"),
        F.max(F.struct("members", "group"))["group"].alias("largest"),
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
    )
    postings = balanced_join(prefixes, store(buckets.filter("groups > 1")), ["shingle"])
    rank = F.pmod(F.xxhash64("node"), F.lit(2**40)) / 2**40 * F.col("members")
    return postings.filter("reach >= least_size AND size <= most_reach").select(
        *prefixes.columns, "members", "largest", rank.alias("turn")
    )


def _generate_candidate_pairs(
    postings: DataFrame,
    bitmaps: DataFrame,
    rank_start: int,
    rank_end: int,
    percent: int,
) -> DataFrame:
    """Return one round of distinct, sketch-filtered pairs (``a`` > ``b``) with their ``groups``."""
    is_pending = F.col("group") != F.col("largest")
    is_candidate = (F.col("turn") >= rank_start) & (F.col("turn") < rank_end)
    active = postings.filter(is_pending | is_candidate)
    active = store(active.join(bitmaps.select("node", "sketch"), "node"))
    cols = ("node", "group", "size", "reach", "sketch")
    candidates = active.filter(is_candidate).selectExpr(
        "shingle", *[f"{c} AS b_{c}" for c in cols]
    )
    pending = active.filter(is_pending)

    is_hot_key = build_hot_key_predicate(pending, ["shingle"], CROWDED_BUCKET)
    total_size = F.col("size") + F.col("b_size")
    return (
        salted_join(
            pending, candidates, ["shingle"], hot=is_hot_key, spread_by=["node"]
        )
        .filter("group != b_group AND size <= b_reach AND b_size <= reach")
        .filter(
            passes_sketch_filter(
                F.col("sketch"), F.col("b_sketch"), total_size, percent
            )
        )
        .selectExpr(
            "greatest(node, b_node) AS a",
            "least(node, b_node) AS b",
            "struct(greatest(group, b_group) AS a, least(group, b_group) AS b) AS groups",
        )
        .distinct()
    )


def _build_group_mapping(edges: DataFrame) -> DataFrame:
    """Map each ``old`` group that has an edge to the ``new`` id of its connected component."""
    group_edges = edges.select("groups.*")
    groups = group_edges.select(F.explode(F.array("a", "b")).alias("old")).distinct()
    merged = merge_connected_groups(
        store(groups.withColumn("group", F.col("old"))), group_edges
    )
    return merged.withColumnRenamed("group", "new")
