"""Remove all repeated substrings of a given length using merged Burrows-Wheeler transforms (BWTs).

A single BWT over the corpus would need a full shuffle for every refinement pass. Instead, the
corpus is first partitioned so that identical windows are colocated in one task:

1. A window's *anchor* is its minimizer (lowest-hash substring), which identical windows share.
   Consecutive windows with the same anchor form a *piece*. A piece with a unique anchor has no
   repeats.
2. At most two copies of a piece are sent as representatives (numbered by ``witness``), each
   extracted from its own location; a third would be redundant. If an anchor still has too many
   pieces, they are split into narrower bands of windows, which share a longer substring to use as
   the routing key.
3. Each task distributes its pieces across shards, builds a BWT per shard, merges them, and extracts
   the intervals of identical windows. A window is repeated only if its interval contains another.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.bwt import prefix_intervals
from ledgerline.llm.corpus import KEY, KEY_SCHEMA, distinct_texts, keyed_texts
from ledgerline.llm.expressions import let
from ledgerline.llm.removal import merge_ranges_by_document, remove_byte_runs
from ledgerline.llm.staging import (
    balanced_join,
    map_batches,
    find_duplicate_rows,
    materialized_stage,
)
from ledgerline.llm.words import hash_values, pack_bytes, mix64
from ledgerline.operators.joins import Lookup
from ledgerline.runtime import Limit, get_shuffle_partitions
from ledgerline.sources.scratch import store, store_with_metrics

# Maximum number of pieces per routing key.
ROUTE_PIECES = Limit("spark.ledgerline.llm.routePieces", 4096)
# Factor by which the band width shrinks at each split.
BAND_SPLIT = 6
NUM_SHARDS = 4
PIECES_PER_MERGE = 1024
WINDOWS_PER_SCAN = 2**15
POSITION_BITS = np.uint64(24)

PIECE_KEY = ("route", "content")
MATCH_SCHEMA = "route bigint, content bigint, first bigint, last bigint"


def remove_repeated_strings(docs: DataFrame, length: int = 200) -> DataFrame:
    """Return `docs` with ``removed_spans`` and ``kept_bytes``, both in the text's UTF-8 bytes.

    A byte is removed if it is in a substring of `length` bytes (at least 16) that also starts at
    any other position in any document. All occurrences are removed, including overlapping ones, so
    no tie-breaking is needed; duplicate rows count as repeats of each other. Substrings never span
    documents, and a removal may split a multi-byte character. Null text is treated as empty, and
    long texts are never truncated. Empty input returns no rows.
    """
    if length < 16:
        raise ValueError("length must be at least 16")
    return remove_byte_runs(
        docs, _find_repeated_runs(docs, length), "kept_bytes", "binary"
    )


@materialized_stage
def _find_repeated_runs(docs: DataFrame, length: int) -> DataFrame:
    schema = f"{KEY_SCHEMA}, start int, size int, anchor_at int, route bigint, content bigint"
    locations = store(
        map_batches(keyed_texts(docs), partial(_find_pieces, length=length), schema)
    )
    locations = store(find_duplicate_rows(locations, "route").drop("occurrences"))
    matches = _find_repeated_windows(
        store(_extract_representative_pieces(docs, locations)),
        length,
        _num_anchor_positions(length),
    )
    ranges = balanced_join(locations, matches, PIECE_KEY).select(
        *KEY,
        (F.col("start") + F.col("first")).alias("start"),
        (F.col("start") + F.col("last") + length).alias("end"),
    )
    return merge_ranges_by_document(ranges)


def _extract_representative_pieces(docs: DataFrame, locations: DataFrame) -> DataFrame:
    """Extract each piece's ``bytes`` at its first (``witness`` 0) and, if repeated, last location."""
    location = F.struct(*KEY, "start")
    ends = F.slice(
        F.array(F.min(location), F.max(location)), 1, F.expr("IF(count(*) > 1, 2, 1)")
    )
    selected = locations.groupBy(*PIECE_KEY, "size", "anchor_at").agg(
        ends.alias("ends")
    )
    selected = selected.select("*", F.posexplode("ends").alias("witness", "place"))
    spans = F.collect_list(
        F.struct(*PIECE_KEY, "witness", "anchor_at", "place.start", "size")
    )
    spans_by_doc = selected.groupBy("place.doc", "place.version").agg(
        spans.alias("cuts")
    )

    def extract_spans(raw: Column) -> Column:
        return F.transform(
            "cuts",
            lambda s: s.withField("bytes", raw.substr(s["start"] + 1, s["size"])),
        )

    sources = distinct_texts(docs).join(spans_by_doc, list(KEY))
    return sources.select(
        F.inline(let(F.col("text").cast("binary"), extract_spans))
    ).drop("start", "size")


def _find_repeated_windows(pieces: DataFrame, length: int, band: int) -> DataFrame:
    """Find the ``first`` and ``last`` window of each repeated run in the materialized `pieces`."""
    spark = pieces.sparkSession
    counts = pieces.groupBy("route").count()
    hot_keys, metrics = store_with_metrics(
        counts.filter(counts["count"] > ROUTE_PIECES.of(spark))
    )
    if not metrics["count"] or band == 1:
        return store(_find_repeats_by_bwt(pieces, length))

    join_hot_keys = partial(
        Lookup(hot_keys, ["route"]).onto, pieces, spread_by=["content"]
    )
    band = max(band // BAND_SPLIT, 1)
    subpieces = store(_split_into_bands(join_hot_keys(how="left_semi"), length, band))
    representatives = (
        subpieces.groupBy(*PIECE_KEY, "anchor_at", "bytes")
        .agg(F.expr("IF(count(*) > 1, array(0, 1), array(0))").alias("witness"))
        .withColumn("witness", F.explode("witness"))
    )
    matches = _find_repeated_windows(store(representatives), length, band)
    parents = subpieces.filter("witness = 0").select(*PIECE_KEY, "whole", "shift")
    hot_matches = balanced_join(parents, matches, PIECE_KEY).selectExpr(
        "whole.route", "whole.content", "first + shift AS first", "last + shift AS last"
    )
    return store(
        _find_repeats_by_bwt(join_hot_keys(how="left_anti"), length).union(hot_matches)
    )


def _split_into_bands(pieces: DataFrame, length: int, band: int) -> DataFrame:
    """Split pieces into bands of width `band` by the distance from window start to anchor.

    All windows in a band share a substring of ``length - band + 1`` bytes, their new routing key.
    """
    anchor_at = F.col("anchor_at")
    last_window = F.length("bytes") - length
    band_ids = F.sequence(
        F.floor((anchor_at - last_window) / band), F.floor(anchor_at / band)
    )
    key_start = (anchor_at - F.col("number") * band).cast("int")
    offset = F.greatest(key_start - band + 1, F.lit(0))
    subpiece = F.substring(
        "bytes", offset + 1, F.least(key_start, last_window) - offset + length
    )
    return pieces.withColumn("number", F.explode(band_ids)).select(
        F.struct(*PIECE_KEY).alias("whole"),
        offset.alias("shift"),
        F.xxhash64(
            "number", F.substring("bytes", key_start + 1, length - band + 1)
        ).alias("route"),
        F.xxhash64(subpiece).alias("content"),
        "witness",
        (anchor_at - offset).alias("anchor_at"),
        subpiece.alias("bytes"),
    )


def _find_repeats_by_bwt(pieces: DataFrame, length: int) -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_route(batches):
            yield _search_pieces(batch, length)

    repartitioned = pieces.repartition(
        get_shuffle_partitions(pieces.sparkSession), "route"
    )
    return repartitioned.sortWithinPartitions(*PIECE_KEY).mapInArrow(
        search_partition, MATCH_SCHEMA
    )


def _num_anchor_positions(length: int) -> int:
    """Return the number of possible anchor start positions in a window."""
    return length - _anchor_length(length) + 1


def _anchor_length(length: int) -> int:
    """Return a power of two near `length` / 3, keeping chance matches and anchors per text low."""
    return max(8, 1 << (length // 3).bit_length() - 1)


def _find_anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's leftmost minimizer position in `data`, and the hash at each position."""
    hashes = mix64(np.ndarray(len(data) - 7, "<u8", data, strides=1).copy())
    covered = 8
    while covered < _anchor_length(length):
        hashes = mix64(hashes[:-covered]) + hashes[covered:]
        covered *= 2
    minimizers = hashes << POSITION_BITS | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < _num_anchor_positions(length):
        step = min(covered, _num_anchor_positions(length) - covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        covered += step
    return minimizers.view(np.int64) & (2 ** int(POSITION_BITS) - 1), hashes.view(
        np.int64
    )


def _find_pieces(batch: pa.RecordBatch, length: int) -> Iterator[dict]:
    data, offsets = pack_bytes(batch["text"])
    text_bounds = np.sort(np.concatenate([offsets, offsets - length + 1]))
    chunks = []
    for base in range(0, len(data) - length + 1, WINDOWS_PER_SCAN):
        anchors, hashes = _find_anchors(
            data[base : base + WINDOWS_PER_SCAN + length - 1], length
        )
        is_start = np.append(True, anchors[1:] != anchors[:-1])
        lo, hi = np.searchsorted(text_bounds, [base, base + len(anchors)])
        is_start[text_bounds[lo:hi] - base] = True
        rel_starts = np.flatnonzero(is_start)
        sizes = np.diff(rel_starts, append=len(anchors)) + length - 1
        anchors = anchors[rel_starts]
        chunks.append(
            np.stack([base + rel_starts, sizes, anchors - rel_starts, hashes[anchors]])
        )
    if not chunks:
        return
    pieces = np.concatenate(chunks, axis=1)
    text_idx = np.searchsorted(offsets, pieces[0], "right") - 1
    within_text = pieces[0] + pieces[1] <= offsets[text_idx + 1]
    (starts, sizes, anchors, routes), text_idx = (
        pieces[:, within_text],
        text_idx[within_text],
    )
    raw = data.tobytes()
    content_hashes = hash_values(
        raw[i:j] for i, j in zip(starts.tolist(), (starts + sizes).tolist())
    )
    yield {
        **{name: batch[name].take(text_idx) for name in KEY},
        "start": starts - offsets[text_idx],
        "size": sizes,
        "anchor_at": anchors,
        "route": routes,
        "content": content_hashes.view(np.int64),
    }


def _rebatch_by_route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup sorted pieces into batches of about `PIECES_PER_MERGE` without splitting a route."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        routes = buffer["route"].to_numpy()
        while len(routes) > PIECES_PER_MERGE and routes[PIECES_PER_MERGE] != routes[-1]:
            end = np.searchsorted(routes, routes[PIECES_PER_MERGE], "right")
            yield buffer[:end]
            buffer, routes = buffer[end:], routes[end:]
    if buffer:
        yield buffer


def _search_pieces(pieces: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Find runs of repeated windows, as offsets into each piece's first representative.

    Identical windows have the same offset from their anchor, so pieces are aligned on it and read
    as symbols of up to 8 bytes. A window is then a run of whole symbols, which the merged BWT
    groups into intervals, plus one symbol's worth of edge bytes from the symbols before and after.
    """
    width = math.gcd(length, 8)
    depth = length // width - 1
    shards = [
        np.arange(shard, len(pieces), NUM_SHARDS)
        for shard in range(min(NUM_SHARDS, len(pieces)))
    ]
    pieces = pieces.take(np.concatenate(shards))
    words, bounds, starts, ends = _align_pieces(pieces, width)
    alphabet, symbols = np.unique(words, return_inverse=True)
    symbols[bounds[1:] - 1] = len(alphabet) + np.arange(len(pieces))
    shard_bounds = bounds[np.cumsum([0, *map(len, shards)])]
    symbols = symbols.astype(np.min_scalar_type(symbols.max()))
    intervals = prefix_intervals(symbols, shard_bounds, depth)

    piece_idx = np.repeat(np.arange(len(pieces)), np.diff(bounds))
    positions = np.arange(len(words)) * width
    bytes_before = positions - starts[piece_idx]
    bytes_after = ends[piece_idx] - positions
    is_first_copy = pieces["witness"].to_numpy()[piece_idx] == 0
    repeated = np.zeros(len(words) * width, bool)
    for shift in range(width):
        idx = np.flatnonzero((bytes_before >= shift) & (bytes_after >= length - shift))
        tail_mask = words.dtype.type(256 ** (width - shift) - 1)
        edge_bytes = words[idx - 1] & ~tail_mask | words[idx + depth] & tail_mask
        repeated[idx * width - shift] = (
            _has_duplicate(intervals[idx], edge_bytes) & is_first_copy[idx]
        )

    run_starts, run_stops = (
        np.flatnonzero(np.diff(repeated, prepend=False)).reshape(-1, 2).T
    )
    match_idx = piece_idx[run_starts // width]
    runs = {
        "first": run_starts - starts[match_idx],
        "last": run_stops - 1 - starts[match_idx],
    }
    return pa.record_batch(
        {**{name: pieces[name].take(match_idx) for name in PIECE_KEY}, **runs}
    )


def _align_pieces(pieces: pa.RecordBatch, width: int) -> tuple[np.ndarray, ...]:
    """Pack pieces into words of `width` bytes, aligning every anchor to a word boundary.

    Each piece ends with one extra padding word. Also returns the piece boundaries in words, and
    each piece's start and end byte offsets.
    """
    left_pads = -pieces["anchor_at"].to_numpy() % width
    contents = pieces["bytes"].to_numpy(zero_copy_only=False)
    sizes = np.fromiter(map(len, contents), np.int64)
    right_pads = -(left_pads + sizes) % width + width
    padded = zip(left_pads.tolist(), contents, right_pads.tolist())
    buffer = b"".join(
        bytes(left) + content + bytes(right) for left, content, right in padded
    )
    bounds = np.append(0, np.cumsum(left_pads + sizes + right_pads))
    starts = bounds[:-1] + left_pads
    return np.frombuffer(buffer, f"<u{width}"), bounds // width, starts, starts + sizes


def _has_duplicate(intervals: np.ndarray, edge_bytes: np.ndarray) -> np.ndarray:
    """Return a mask of the windows that share their interval and edge bytes with another."""
    _, edge_bytes = np.unique(edge_bytes, return_inverse=True)
    _, groups = np.unique(intervals << 32 | edge_bytes, return_inverse=True)
    return np.bincount(groups)[groups] > 1
