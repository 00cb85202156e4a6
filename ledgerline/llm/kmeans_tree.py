"""A hierarchical k-means tree with best-bin-first traversal (Muja and Lowe, 2014)."""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np

# K-means iterations per split. The tree only sets the search order, so convergence is not required.
SPLIT_PASSES = 10


@dataclass(frozen=True, eq=False)
class KMeansTree:
    """A k-means tree indexed by node id. The root is 0, and a leaf has an empty `children` range.

    A node's `margins` entry estimates how far its best vector lies beyond its centroid in any
    given direction.
    """

    centres: np.ndarray
    margins: np.ndarray
    children: list[range]

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        branching: int,
        leaf_size: int,
        max_nodes: float = math.inf,
    ) -> KMeansTree:
        """Split a non-empty sample until each leaf has at most `leaf_size` distinct vectors.

        The largest leaf is split first, and splitting stops before the tree exceeds `max_nodes`.
        """
        rng = np.random.default_rng(0)
        sample = np.unique(sample, axis=0)
        members, children, heap = (
            [np.arange(len(sample))],
            [range(0)],
            [(-len(sample), 0)],
        )
        while heap:
            _, node = heapq.heappop(heap)
            rows = members[node]
            k = min(
                branching,
                math.ceil(2 * len(rows) / leaf_size),
                max_nodes - len(members),
            )
            if len(rows) <= leaf_size or k < 2:
                break
            labels = _k_means(sample[rows], k, rng)
            clusters = [rows[labels == label] for label in np.unique(labels)]
            if len(clusters) > 1:
                children[node] = range(len(members), len(members) + len(clusters))
                members += clusters
                children += [range(0)] * len(clusters)
                for child in children[node]:
                    heapq.heappush(heap, (-len(members[child]), child))
        centres = np.array([sample[rows].mean(axis=0) for rows in members])
        variances = np.array([sample[rows].var(axis=0).mean() for rows in members])
        sizes = np.array([len(rows) for rows in members])
        return cls(centres, np.sqrt(2 * np.log(sizes) * variances), children)

    def grafted(self, subtrees: Mapping[int, KMeansTree]) -> KMeansTree:
        """Return a copy with the given leaves replaced by subtrees, preserving existing node ids."""
        centres = [self.centres.copy()]
        margins = [self.margins.copy()]
        children = [*self.children]
        for leaf, subtree in sorted(subtrees.items()):
            offset = len(children) - 1
            renumbered = [
                range(ids.start + offset, ids.stop + offset) for ids in subtree.children
            ]
            centres[0][leaf], margins[0][leaf] = subtree.centres[0], subtree.margins[0]
            children[leaf] = renumbered[0]
            centres.append(subtree.centres[1:])
            margins.append(subtree.margins[1:])
            children += renumbered[1:]
        return KMeansTree(np.concatenate(centres), np.concatenate(margins), children)

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by descending to the nearest child at every level."""
        leaves = np.zeros(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, rows = stack.pop()
            leaves[rows] = node
            children = self.children[node]
            if children and len(rows):
                nearest = _nearest_centroids(
                    vectors[rows], self.centres[children.start : children.stop]
                )
                stack += [
                    (child, rows[nearest == i]) for i, child in enumerate(children)
                ]
        return leaves

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield leaves best-first, by their estimated maximum inner product with `query`."""
        norm = np.linalg.norm(query)
        heap = [(0.0, 0)]
        while heap:
            _, node = heapq.heappop(heap)
            children = self.children[node]
            if not children:
                yield node
                continue
            rows = slice(children.start, children.stop)
            scores = self.centres[rows] @ query + norm * self.margins[rows]
            for score, child in zip(scores.tolist(), children):
                heapq.heappush(heap, (-score, child))


def _nearest_centroids(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (vectors @ centres.T - (centres**2).sum(axis=1) / 2).argmax(axis=1)


def _k_means(vectors: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    labels = _nearest_centroids(
        vectors, rng.choice(vectors, min(k, len(vectors)), replace=False)
    )
    for _ in range(SPLIT_PASSES):
        centres = np.array(
            [vectors[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
        labels = _nearest_centroids(vectors, centres)
    return labels
