"""Find pairs of short strings that share a signature, without shuffling one row per signature.

A string can have hundreds of signatures, and the number grows with the entry count. Equal
signatures share a prefix, so each string is shuffled only once per *route*: a hash bucket of the
first few selected characters. The task that processes a route generates the rest of each signature.
Skewed routes are split into tiles of bounded size.
"""

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.joins import Lookup
from ledgerline.runtime import register_module_by_value, get_shuffle_partitions

register_module_by_value(__name__)

# Routing uses at least the first two signature characters and leaves at most five to the task.
MIN_ROUTE_CHARS = 2
MAX_TASK_CHARS = 5
# Prefixes are hashed into routes so that a large alphabet does not produce one tile per string.
MIN_ROUTES = 128
ENTRIES_PER_ROUTE = 500
# Approximate number of signatures per side in a tile, and of pairs compared at a time.
SIGNATURES_PER_TILE = 2_000_000
PAIRS_PER_CHUNK = 250_000
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
ROUTED_SCHEMA = "text string, is_probe boolean, route int, signatures double"
TILE_KEY = ["route", "tile"]


def find_candidate_pairs(
    probes_df: DataFrame,
    entries_df: DataFrame,
    entry_count: int,
    layout: tuple[int, int],
    min_ratio: Fraction,
) -> DataFrame:
    """Return the ``probe`` and ``entry`` pairs that share a signature and could reach `min_ratio`.

    Pairs are pruned by character counts. `entry_count` is the approximate number of entries. A pair
    appears once for each route that finds it, so the result can contain duplicates.
    """
    spark = probes_df.sparkSession
    scheme = _SignatureScheme(
        layout, min_ratio, max(MIN_ROUTES, entry_count // ENTRIES_PER_ROUTE)
    )
    probe_texts_df = probes_df.selectExpr("probe AS text", "true AS is_probe")
    routed_df = probe_texts_df.union(
        entries_df.selectExpr("entry", "false")
    ).mapInArrow(scheme.route, ROUTED_SCHEMA)
    tile_grid = routed_df.groupBy("route").agg(
        F.expr(
            f"ceil(sum(signatures) FILTER (WHERE is_probe) / {SIGNATURES_PER_TILE}) AS pages"
        ),
        F.expr(
            f"ceil(sum(signatures) FILTER (WHERE NOT is_probe) / {SIGNATURES_PER_TILE}) AS blocks"
        ),
    )
    tile_grid = Lookup(tile_grid.filter("pages > 0 AND blocks > 0"), ["route"])
    tiled_df = tile_grid.onto(routed_df, spread_by=["text"], how="inner")
    for axis, is_hashed_side in (("page", "is_probe"), ("block", "NOT is_probe")):
        buckets_sql = f"IF({is_hashed_side}, array(pmod(xxhash64(text), {axis}s)), sequence(0L, {axis}s - 1))"
        tiled_df = tiled_df.withColumn(axis, F.explode(F.expr(buckets_sql)))

    def find_tile_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return scheme.pair(pa.Table.from_batches(batches))

    return (
        tiled_df.selectExpr(
            "route", "page * blocks + block AS tile", "text", "is_probe"
        )
        .repartition(
            max(spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)),
            *TILE_KEY,
        )
        .groupBy(*TILE_KEY)
        .applyInArrow(find_tile_pairs, "probe string, entry string")
    )


class _PackedTexts:
    """Strings packed into one code point array, with the skips that `min_ratio` allows for each."""

    def __init__(self, texts: pa.Array, min_ratio: Fraction) -> None:
        self.texts = texts
        self.codes = np.frombuffer(
            "".join(texts.to_pylist()).encode("utf-32-le"), "<u4"
        )
        self.sizes = pc.utf8_length(texts).to_numpy().astype(np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        max_skip_ratio = 1 - min_ratio / (2 - min_ratio)
        self.slacks = (
            self.sizes * max_skip_ratio.numerator // max_skip_ratio.denominator
        )

    def letters(self) -> np.ndarray:
        """Return a bitmask per string marking which of 32 character buckets occur and repeat."""
        buckets = (
            np.repeat(32 * np.arange(len(self.sizes)), self.sizes) + self.codes % 32
        )
        counts = np.bincount(buckets, minlength=32 * len(self.sizes)).reshape(-1, 32)
        return np.packbits(np.hstack([counts > 0, counts > 1])).view(np.uint64)


class _SignatureScheme:
    """Signature generation, routing and joining for one layout."""

    def __init__(
        self, layout: tuple[int, int], min_ratio: Fraction, num_routes: int
    ) -> None:
        self._head = layout[0]
        self._length = sum(layout)
        self._ratio = min_ratio
        self._routes = num_routes
        self._route_picks = max(MIN_ROUTE_CHARS, self._length - MAX_TASK_CHARS)

    def route(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield one row per string and route, with its estimated signature count on that route."""
        remaining_chars = self._length - self._route_picks
        for batch in filter(len, batches):
            texts = _PackedTexts(batch["text"], self._ratio)
            row_indices, skips, hashes = self._picked(texts)
            suffix_counts = np.array(
                [
                    math.comb(remaining_chars + n, n)
                    for n in range(texts.slacks.max() + 1)
                ]
            )
            row_route_keys = row_indices * self._routes + self._route_of(hashes)
            row_route_keys, inverse_indices = np.unique(
                row_route_keys, return_inverse=True
            )
            signature_counts = np.bincount(
                inverse_indices, suffix_counts[texts.slacks[row_indices] - skips]
            )
            row_indices, routes = np.divmod(row_route_keys, self._routes)
            routed_batch = batch.take(row_indices).append_column(
                "route", pa.array(routes, pa.int32())
            )
            yield routed_batch.append_column("signatures", pa.array(signature_counts))

    def pair(self, tile: pa.Table) -> Iterator[pa.RecordBatch]:
        """Yield the candidate pairs in one tile, processing the probes in chunks."""
        route = tile["route"][0].as_py()
        is_probe = tile["is_probe"]
        sides = [tile["text"].filter(mask) for mask in (is_probe, pc.invert(is_probe))]
        if not all(map(len, sides)):
            return
        probes, entries = (
            _PackedTexts(side.combine_chunks(), self._ratio) for side in sides
        )
        probe_masks = probes.letters()
        entry_masks = entries.letters()
        probe_rows, probe_skips, probe_hashes = self._picked(probes, route)
        entry_rows, entry_skips, entry_hashes = self._picked(entries, route)
        for left_idx, right_idx in _iter_matching_indices(probe_hashes, entry_hashes):
            probe_idx = probe_rows[left_idx]
            entry_idx = entry_rows[right_idx]
            probe_length = probes.sizes[probe_idx]
            entry_length = entries.sizes[entry_idx]
            probe_mask = probe_masks[probe_idx]
            entry_mask = entry_masks[entry_idx]
            max_common_chars = np.minimum(
                probe_length
                - np.maximum(
                    probe_skips[left_idx], np.bitwise_count(probe_mask & ~entry_mask)
                ),
                entry_length
                - np.maximum(
                    entry_skips[right_idx], np.bitwise_count(entry_mask & ~probe_mask)
                ),
            )
            threshold = self._ratio.numerator * (probe_length + entry_length)
            is_candidate = 2 * self._ratio.denominator * max_common_chars >= threshold
            pair_keys = np.unique(
                probe_idx[is_candidate] * len(entries.sizes) + entry_idx[is_candidate]
            )
            probe_idx, entry_idx = np.divmod(pair_keys, len(entries.sizes))
            yield pa.record_batch(
                {
                    "probe": probes.texts.take(probe_idx),
                    "entry": entries.texts.take(entry_idx),
                }
            )

    def _picked(
        self, texts: _PackedTexts, route: int | None = None
    ) -> tuple[np.ndarray, ...]:
        """Return the row indices, skip counts and hashes of the signatures on `route`.

        If `route` is None, return them for all routing prefixes instead. Out-of-range positions
        count as empty characters. Where the head and tail selections can overlap, both may skip the
        same characters.
        """
        row_indices = np.arange(len(texts.sizes))
        skips = skips_before_tail = np.zeros(len(row_indices), np.int64)
        hashes = np.zeros(len(row_indices), np.uint64)
        for n in range(self._route_picks if route is None else self._length):
            if n == self._head:
                can_overlap = (texts.sizes - texts.slacks < self._length)[row_indices]
                skips = skips_before_tail = np.where(can_overlap, 0, skips)
            choice_counts = texts.slacks[row_indices] - skips + 1
            if n == self._route_picks:
                choice_counts[self._route_of(hashes) != route] = 0
            parent_indices, extra_skips = _expand_counts(choice_counts)
            row_indices = row_indices[parent_indices]
            skips = skips[parent_indices] + extra_skips
            lengths = texts.sizes[row_indices]
            positions = n + skips
            if n >= self._head:
                skips_before_tail = skips_before_tail[parent_indices]
                positions = lengths - 1 - (n - self._head) - (skips - skips_before_tail)
            code_points = texts.codes.take(
                texts.starts[row_indices] + positions, mode="clip"
            )
            hashes = (
                hashes[parent_indices]
                + code_points * ((positions >= 0) & (positions < lengths))
            ) * HASH_MULTIPLIER
        return row_indices, skips, hashes

    def _route_of(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(32)).astype(np.int64) % self._routes


def _expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each index repeated by its count, and the zero-based offset of each repetition."""
    indices = np.repeat(np.arange(len(counts)), counts)
    return indices, np.arange(len(indices)) - (np.cumsum(counts) - counts)[indices]


def _iter_matching_indices(
    left: np.ndarray, right: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of all pairs of equal values, in chunks of about `PAIRS_PER_CHUNK`."""
    sort_order = np.argsort(right)
    unique_values, run_starts, run_lengths = np.unique(
        right[sort_order], return_index=True, return_counts=True
    )
    run_indices = np.searchsorted(unique_values, left).clip(max=len(unique_values) - 1)
    match_counts = np.where(
        unique_values[run_indices] == left, run_lengths[run_indices], 0
    )
    split_points = 1 + np.flatnonzero(
        np.diff(np.cumsum(match_counts) // PAIRS_PER_CHUNK)
    )
    for chunk in np.split(np.arange(len(left)), split_points):
        indices, offsets = _expand_counts(match_counts[chunk])
        yield chunk[indices], sort_order[
            run_starts[run_indices[chunk]][indices] + offsets
        ]
