"""Word shingling and exact Jaccard similarity verification."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.staging import balanced_join
from ledgerline.llm.words import (
    make_byte_predicate,
    hash_values,
    split_words,
    hash_windows,
)

_is_word_byte = make_byte_predicate(set(range(256)) - set(b" \t\n\v\f\r"))


def iter_shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit hashes of each text's `width`-word shingles.

    Text is split on ASCII whitespace, and A-Z are lowercased. A text with fewer than `width` words
    forms a single shingle.
    """
    words = split_words(pc.ascii_lower(texts), _is_word_byte)
    word_hashes = hash_values(map(str.encode, words.vocabulary))[words.codes]
    window_hashes = hash_windows(word_hashes, width)
    for start, end in pairwise(words.bounds.tolist()):
        if end - start <= width:
            yield hash_windows(word_hashes[start:end], max(end - start, 1))
        else:
            shingles = np.sort(window_hashes[start : end - width + 1])
            yield shingles[np.append(True, shingles[1:] != shingles[:-1])]


def verified(pairs: DataFrame, shingle_sets: DataFrame, percent: int) -> DataFrame:
    """Add a ``linked`` flag: whether a pair's exact Jaccard similarity is at least `percent`%.

    `pairs` is a materialized table of nodes ``a`` and ``b``. `shingle_sets` holds the full
    ``shingles`` set for each ``node``.
    """
    joined = pairs
    for side in "ab":
        side_sets = shingle_sets.select(
            F.col("node").alias(side), F.col("shingles").alias(f"set_{side}")
        )
        joined = balanced_join(joined, side_sets, [side], like=pairs)
    intersection_size = F.size(F.array_intersect("set_a", "set_b")).cast("bigint")
    total_size = F.size("set_a").cast("bigint") + F.size("set_b")
    is_similar = intersection_size * (100 + percent) >= total_size * percent
    return joined.select(*pairs.columns, is_similar.alias("linked"))
