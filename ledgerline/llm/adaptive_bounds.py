"""Find nearest codebook entries using adaptive distance bounds (Drake and Hamerly, 2012).

Each point stores its nearest entry with an upper bound on the distance, the b next closest with
lower bounds in ascending order, and one lower bound for all other entries. When the entries move,
the bounds are loosened by the distance moved. Only entries whose lower bound no longer exceeds the
upper bound can have become the nearest, so distances are computed only for those, in integers.

Bounds are rounded outwards and pruning requires a strict inequality, so ties are always resolved
by an exact comparison.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Bounds are stored as float32; this margin is several times its rounding error.
ROUNDING_MARGIN = 2.0**-21


def bounds_dtype(num_tracked: int) -> np.dtype:
    """Return the per-point record dtype: ``entries``, nearest first, and their distance bounds.

    ``lower[i]`` applies to ``entries[i + 1]`` and all entries after it, tracked or not.
    """
    shape = (num_tracked + 1,)
    return np.dtype(
        [("entries", "u1", shape), ("upper", "<f4"), ("lower", "<f4", shape)]
    )


@dataclass(frozen=True)
class ClusterAssignment:
    """One assignment pass against integer `codebooks` of shape (subspaces, entries, width).

    `tracked` is b for the bounds this pass produces, and `tracked_before` is b for the previous
    pass. `drift` is the distance each entry has moved since the previous pass.
    """

    codebooks: np.ndarray
    tracked: int
    drift: np.ndarray | None = None
    tracked_before: int = 0

    @classmethod
    def first(cls, codebooks: np.ndarray) -> ClusterAssignment:
        """Create the initial pass, which has no bounds yet and tracks a quarter of the entries."""
        return cls(codebooks, codebooks.shape[1] // 4)

    def next(
        self, codebooks: np.ndarray, depth_counts: np.ndarray, min_fraction: float
    ) -> ClusterAssignment:
        """Create the next pass from the updated `codebooks` and this pass's point count per depth.

        Trailing tracked entries are dropped while their combined usage is below `min_fraction` of
        the points. At least an eighth of the entries remain tracked.
        """
        tracked = self.tracked
        if self.drift is not None:
            min_tracked = codebooks.shape[1] // 8
            min_count = min_fraction * depth_counts.sum()
            while (
                tracked > min_tracked
                and depth_counts[tracked : self.tracked + 1].sum() < min_count
            ):
                tracked -= 1
        drift = _round_up(np.sqrt(((codebooks - self.codebooks) ** 2).sum(axis=2)))
        return ClusterAssignment(codebooks, tracked, drift.astype(float), self.tracked)

    def apply(
        self, points: np.ndarray, subspaces: np.ndarray, prev_bounds: np.ndarray | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's updated bounds and search depth, using its subspace's codebook.

        The depth is the number of alternative entries evaluated, or ``tracked + 1`` if all were.
        """
        if prev_bounds is None:
            bounds = np.zeros(len(points), bounds_dtype(self.tracked))
            depths = np.full(len(points), self.tracked + 1)
        else:
            bounds = self._loosened(prev_bounds, subspaces)
            to_recheck = np.flatnonzero(_count_candidates(bounds))
            sq_distances = self.distances(
                points[to_recheck],
                subspaces[to_recheck],
                bounds["entries"][to_recheck, :1],
            )
            bounds["upper"][to_recheck] = _round_up(np.sqrt(sq_distances[:, 0]))
            depths = _count_candidates(bounds)

        all_entries = np.arange(self.codebooks.shape[1])
        for depth in range(1, self.tracked + 2):
            rows = np.flatnonzero(depths == depth)
            candidates = bounds["entries"][rows, : depth + 1]
            if depth > self.tracked:
                candidates = np.tile(all_entries, (len(rows), 1))
            bounds[rows] = _rank_candidates(
                bounds[rows],
                candidates,
                self.distances(points[rows], subspaces[rows], candidates),
            )
        return bounds, depths

    def distances(
        self, points: np.ndarray, subspaces: np.ndarray, entries: np.ndarray
    ) -> np.ndarray:
        """Compute exact squared distances from each point to each entry in its row of `entries`."""
        sq_distances = np.empty(entries.shape, np.int64)
        for column, entry in enumerate(entries.T):
            diffs = points - self.codebooks[subspaces, entry]
            sq_distances[:, column] = np.einsum("ij,ij->i", diffs, diffs)
        return sq_distances

    def _loosened(self, prev_bounds: np.ndarray, subspaces: np.ndarray) -> np.ndarray:
        drifts = self.drift[subspaces[:, None], prev_bounds["entries"]]
        lower = prev_bounds["lower"] - np.column_stack(
            [drifts[:, 1:], self.drift.max(axis=1)[subspaces]]
        )
        bounds = np.empty(len(prev_bounds), bounds_dtype(self.tracked))
        bounds["entries"] = prev_bounds["entries"][:, : self.tracked + 1]
        bounds["upper"] = _round_up(prev_bounds["upper"] + drifts[:, 0])
        bounds["lower"] = _suffix_minimum(_round_down(lower))[:, : self.tracked + 1]
        return bounds


def _count_candidates(bounds: np.ndarray) -> np.ndarray:
    return (bounds["lower"] <= bounds["upper"][:, None]).sum(axis=1)


def _rank_candidates(
    bounds: np.ndarray, candidates: np.ndarray, sq_distances: np.ndarray
) -> np.ndarray:
    """Write `candidates` to the leading slots of `bounds`, sorted by distance, then entry index."""
    order = np.lexsort((candidates, sq_distances))
    num_slots = bounds["entries"].shape[1]
    entries = np.take_along_axis(candidates, order, axis=1)[:, :num_slots]
    distances = np.sqrt(np.take_along_axis(sq_distances, order, axis=1))[
        :, : num_slots + 1
    ]
    bounds["entries"][:, : entries.shape[1]] = entries
    bounds["upper"] = _round_up(distances[:, 0])
    bounds["lower"][:, : distances.shape[1] - 1] = _round_down(distances[:, 1:])
    bounds["lower"] = _suffix_minimum(bounds["lower"])
    return bounds


def _suffix_minimum(lower: np.ndarray) -> np.ndarray:
    return np.minimum.accumulate(lower[:, ::-1], axis=1)[:, ::-1]


def _round_up(distances: np.ndarray) -> np.ndarray:
    return (distances * (1 + ROUNDING_MARGIN)).astype(np.float32)


def _round_down(distances: np.ndarray) -> np.ndarray:
    return (np.maximum(distances, 0) * (1 - ROUNDING_MARGIN)).astype(np.float32)
