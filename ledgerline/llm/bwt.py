"""Build per-shard Burrows-Wheeler transforms and merge them by interleave refinement.

The merge follows Holt and McMillan (2014); computing longest common prefix (LCP) lengths during
its passes follows Egidi and Manzini (2017). It uses only the transforms and never compares
suffixes directly.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a shard's suffix array by prefix doubling. The last symbol must be unique."""
    ranks, step = symbols.astype(np.int64), 1
    while True:
        keys = ranks << 32 | np.roll(ranks, -step)
        order = np.argsort(keys)
        ranks[order] = np.cumsum(np.diff(keys[order], prepend=-1) != 0)
        if ranks[order[-1]] == len(symbols):
            return order
        step *= 2


def merge_transforms(
    transforms: Sequence[np.ndarray], depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Interleave up to 256 transforms until their rows are sorted by the first `depth` symbols.

    Returns the shard index of each merged row and its LCP length with the previous row, capped at
    `depth`. Each pass moves every row to the bucket of its preceding symbol, which sorts the rows
    by one more symbol. Adjacent rows in a bucket share a block only if they came from the same one.
    """
    concatenated = np.concatenate(transforms)
    sizes = [len(transform) for transform in transforms]
    interleave = np.repeat(np.arange(len(transforms), dtype=np.uint8), sizes)
    first_column = np.sort(concatenated, kind="stable")
    same_bucket = first_column[1:] == first_column[:-1]

    merged = np.empty_like(concatenated)
    blocks = np.zeros(len(merged), np.int32)
    lcp = np.zeros(len(merged), np.min_scalar_type(depth))
    for _ in range(depth):
        merged[np.argsort(interleave, kind="stable")] = concatenated
        source_rows = np.argsort(merged, kind="stable")
        interleave = interleave.take(source_rows)
        source_blocks = blocks.take(source_rows)
        same_block = same_bucket & (source_blocks[1:] == source_blocks[:-1])
        if not same_block.any():
            break
        lcp[1:] += same_block
        np.cumsum(~same_block, out=blocks[1:])
    return interleave, lcp


def prefix_intervals(
    symbols: np.ndarray, shard_bounds: Sequence[int], depth: int
) -> np.ndarray:
    """Return an interval id per position; ids match exactly when the first `depth` symbols do.

    Each shard must end in a sentinel symbol that occurs nowhere else.
    """
    suffixes, transforms = [], []
    for start, end in pairwise(shard_bounds):
        shard = symbols[start:end]
        order = suffix_array(shard)
        suffixes.append(start + order)
        transforms.append(shard[order - 1])
    interleave, lcp = merge_transforms(transforms, depth)
    intervals = np.empty(len(symbols), np.int64)
    merged_rows = np.argsort(interleave, kind="stable")
    intervals[np.concatenate(suffixes)] = np.cumsum(lcp < depth)[merged_rows]
    return intervals
