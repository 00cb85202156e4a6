"""A lossless screen for pairs of sets (Sandes, Teodoro and Melo, 2020).

Each shingle flips one bit of its set's bitmap. Shared shingles cancel out, so two bitmaps differ in
no more bits than the sets do in shingles, however much boilerplate they have in common. Widths are
powers of two, and a wide bitmap folds into any narrower one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.staging import balanced_join, map_batches
from ledgerline.llm.words import mix64

# At this width, collisions hide under 4% of the difference between two sets that are 75% alike.
BITS_PER_SHINGLE = 8
# A sketch is the bitmap folded to this many 64-bit words, few enough to travel with a posting.
SKETCH_WORDS = 16

_FOLDED_HAMMING_DISTANCE_SQL = """
    aggregate(sequence(0, width - 1), 0L, (bits, word) -> bits + bit_count(
        aggregate(sequence(word, size(words) - 1, width), 0L, (folded, at) -> folded ^ words[at])))
"""


def build_bitmaps(sets: DataFrame) -> DataFrame:
    """The ``size``, ``bitmap`` and ``sketch`` of the ``shingles`` of each ``node``."""
    schema = "node bigint, size bigint, bitmap array<bigint>, sketch array<bigint>"
    return map_batches(sets.select("node", "shingles"), _build_bitmap_batch, schema)


def passes_sketch_filter(a: Column, b: Column, sizes: Column, percent: int) -> Column:
    """False only if two sets with these sketches and summed `sizes` are not `percent` alike."""
    differing = sum(
        F.bit_count(a[word].bitwiseXOR(b[word])) for word in range(SKETCH_WORDS)
    )
    return _within_hamming_bound(differing, sizes, percent)


def filter_pairs_by_bitmap(
    pairs: DataFrame, bitmaps: DataFrame, percent: int
) -> DataFrame:
    """Those stored `pairs` of nodes ``a`` and ``b`` that their whole bitmaps cannot tell apart."""
    joined = pairs
    for end in "ab":
        own = bitmaps.select("node", "size", "bitmap").toDF(
            end, f"size_{end}", f"bitmap_{end}"
        )
        joined = balanced_join(joined, own, [end], like=pairs)
    measured = joined.selectExpr(
        *pairs.columns,
        "size_a + size_b AS sizes",
        "least(size(bitmap_a), size(bitmap_b)) AS width",
        # A generator's output is computed once, and never inlined into the loop that reads it.
        "explode(array(concat(bitmap_a, bitmap_b))) AS words",
    )
    passes = _within_hamming_bound(
        F.expr(_FOLDED_HAMMING_DISTANCE_SQL), F.col("sizes"), percent
    )
    return measured.filter(passes).select(pairs.columns)


def _within_hamming_bound(differing: Column, sizes: Column, percent: int) -> Column:
    return differing.cast("bigint") * (100 + percent) <= sizes * (100 - percent)


def _build_bitmap_batch(batch: pa.RecordBatch) -> Iterator[dict]:
    bitmaps = [
        _build_bitmap(shingles)
        for shingles in batch["shingles"].to_numpy(zero_copy_only=False)
    ]
    yield {
        "node": batch["node"],
        "size": batch["shingles"].value_lengths().cast(pa.int64()),
        "bitmap": bitmaps,
        "sketch": [
            np.bitwise_xor.reduce(own.reshape(-1, SKETCH_WORDS)) for own in bitmaps
        ],
    }


def _build_bitmap(shingles: np.ndarray) -> np.ndarray:
    bits = max(
        64 * SKETCH_WORDS, 1 << (BITS_PER_SHINGLE * len(shingles) - 1).bit_length()
    )
    places = (mix64(shingles.astype(np.uint64)) % np.uint64(bits)).astype(np.int64)
    words = np.zeros(bits // 64, np.int64)
    np.bitwise_xor.at(words, places // 64, 1 << places % 64)
    return words
