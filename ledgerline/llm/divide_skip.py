"""T-occurrence search over one shard's posting lists using DivideSkip (Li, Lu and Lu, 2008)."""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush

import numpy as np

# Cost of a binary search probe relative to a heap operation. Probes are cheap as they run in bulk.
PROBE_COST = 0.001
# Number of long lists to probe before first pruning candidates that cannot reach the threshold.
FIRST_PROBES = 32


class InvertedIndex:
    """Map each shingle to a sorted posting list of set ids. The sets must be non-empty."""

    def __init__(self, sets: Sequence[np.ndarray]) -> None:
        self._sizes = np.array([len(shingle_set) for shingle_set in sets])
        shingles = np.concatenate(sets)
        order = np.argsort(shingles, kind="stable")
        self._members = np.repeat(np.arange(len(sets)), self._sizes)[order]
        shingles = shingles[order]
        is_list_start = np.append(True, shingles[1:] != shingles[:-1])
        self._shingles = shingles[is_list_start]
        self._starts = np.append(np.flatnonzero(is_list_start), len(shingles))
        # Encode (list id, set id) as one sorted key so that a single call can search many lists.
        self._postings = (np.cumsum(is_list_start) - 1) * len(sets) + self._members

    def similar(self, query: np.ndarray, percent: int) -> np.ndarray:
        """Return the ids of the sets whose Jaccard similarity to `query` is at least `percent`."""
        min_overlap = -(-percent * (len(query) + self._sizes) // (100 + percent))
        positions = np.searchsorted(self._shingles, query).clip(
            max=len(self._shingles) - 1
        )
        list_ids = positions[self._shingles[positions] == query]
        is_feasible = min_overlap <= np.minimum(self._sizes, len(list_ids))
        if not is_feasible.any():
            return np.empty(0, int)

        lengths = self._starts[list_ids + 1] - self._starts[list_ids]
        threshold = int(min_overlap[is_feasible].min())
        probe_cost = PROBE_COST * math.log2(lengths.max())
        long_count = min(threshold - 1, int(threshold / (probe_cost + 1)))
        short_ids, long_ids = np.split(
            list_ids[np.argsort(lengths)], [len(list_ids) - long_count]
        )
        merged = merge_skip(
            [
                self._members[self._starts[i] : self._starts[i + 1]].tolist()
                for i in short_ids
            ],
            threshold - long_count,
        )
        candidates, counts = np.array([*merged], int).reshape(-1, 2).T
        return self._probed(candidates, min_overlap[candidates] - counts, long_ids)

    def _probed(
        self, candidates: np.ndarray, hits_needed: np.ndarray, list_ids: np.ndarray
    ) -> np.ndarray:
        """Return the `candidates` that occur in at least `hits_needed` of the given lists."""
        batch_size = FIRST_PROBES
        while len(list_ids) and len(candidates):
            keys = list_ids[:batch_size, None] * len(self._sizes) + candidates
            positions = np.searchsorted(self._postings, keys).clip(
                max=len(self._postings) - 1
            )
            hits_needed = hits_needed - (self._postings[positions] == keys).sum(axis=0)
            list_ids = list_ids[batch_size:]
            batch_size = 4 * batch_size
            is_feasible = hits_needed <= len(list_ids)
            candidates = candidates[is_feasible]
            hits_needed = hits_needed[is_feasible]
        return candidates[hits_needed <= 0]


def merge_skip(
    posting_lists: Sequence[list[int]], threshold: int
) -> Iterator[tuple[int, int]]:
    """Yield ``(id, count)`` for each id that occurs in at least `threshold` posting lists.

    The lists must be non-empty and sorted ascending. If the smallest head occurs in too few lists,
    so does every id below the `threshold`-th head, and the preceding lists skip ahead to that head
    by binary search.
    """
    heap = [(postings[0], list_id, 0) for list_id, postings in enumerate(posting_lists)]
    heapify(heap)
    while len(heap) >= threshold:
        min_id, popped = heap[0][0], []
        while heap and (heap[0][0] == min_id or len(popped) < threshold - 1):
            popped.append(heappop(heap))
        if len(popped) >= threshold:
            yield min_id, len(popped)
            target = min_id + 1
        else:
            target = heap[0][0]
        for _, list_id, position in popped:
            position = bisect_left(posting_lists[list_id], target, position)
            if position < len(posting_lists[list_id]):
                heappush(heap, (posting_lists[list_id][position], list_id, position))


def find_connected_components(sets: Sequence[np.ndarray], percent: int) -> np.ndarray:
    """Label each set with the smallest set id in its component of the similarity graph.

    Each component is flood-filled from its first set, and visited sets are dropped from the index.
    A cluster of near duplicates therefore takes one search rather than one per pair.
    """
    labels = np.full(len(sets), -1)
    index, indexed_ids = None, np.empty(0, int)
    for root in range(len(sets)):
        if labels[root] >= 0:
            continue
        labels[root], frontier = root, [root]
        while frontier and len(unvisited := np.flatnonzero(labels < 0)):
            if index is None or 2 * len(unvisited) <= len(indexed_ids):
                index = InvertedIndex([sets[i] for i in unvisited])
                indexed_ids = unvisited
            neighbours = indexed_ids[index.similar(sets[frontier.pop()], percent)]
            neighbours = neighbours[labels[neighbours] < 0]
            labels[neighbours] = root
            frontier.extend(neighbours)
    return labels
