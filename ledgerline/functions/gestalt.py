"""Ratcliff/Obershelp (gestalt) string matching, implemented as a UDF as Spark has no built-in."""

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.runtime import register_module_by_value

register_module_by_value(__name__)


def matched_characters(query: Column, candidate: Column, needed: Column) -> Column:
    """Return the number of matching characters in two strings, or null if it is below `needed`."""
    # Mark the UDF nondeterministic so that filtering on its result does not evaluate it twice.
    return F.arrow_udf(_match_batch, "int").asNondeterministic()(
        query, candidate, needed
    )


def _match_batch(queries: pa.Array, entries: pa.Array, needed: pa.Array) -> pa.Array:
    counts = []
    for query, candidate, threshold in zip(
        queries.to_pylist(), entries.to_pylist(), needed.to_pylist()
    ):
        count = (
            _matched(query, candidate)
            if _common_subsequence(query, candidate) >= threshold
            else 0
        )
        counts.append(count if count >= threshold else None)
    return pa.array(counts, pa.int32())


def _matched(query: str, candidate: str) -> int:
    """Count matching characters: the longest common substring plus the matches on either side.

    Ties are broken by the earliest position.
    """
    total, stack = 0, [(query, candidate)]
    while stack:
        a, b = stack.pop()
        start = size = 0
        for i in range(len(a)):
            while i + size < len(a) and a[i : i + size + 1] in b:
                start, size = i, size + 1
        if size:
            total += size
            left, _, right = b.partition(a[start : start + size])
            stack += [(a[:start], left), (a[start + size :], right)]
    return total


def _common_subsequence(a: str, b: str) -> int:
    """Return the length of the longest common subsequence, using a bit-parallel algorithm.

    This is a cheap upper bound on the number of matching characters.
    """
    char_masks: dict[str, int] = {}
    for i, char in enumerate(a):
        char_masks[char] = char_masks.get(char, 0) | 1 << i
    row = full_mask = (1 << len(a)) - 1
    for char in b:
        matches = row & char_masks.get(char, 0)
        row = (row + matches) | (row - matches)
    return len(a) - (row & full_mask).bit_count()
