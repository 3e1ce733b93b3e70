"""NumPy kernels for nearest-neighbour search: k-d tree spatial partitioning and distance computation."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_NO_CHILD = -1
_SAMPLE_POINTS_PER_BOUND = 128
_ROUTING_BATCH_SIZE = 2048


def to_feature_matrix(points: pa.Table, features: Sequence[str]) -> np.ndarray:
    return np.column_stack([points[name].to_numpy() for name in features])


def squared_distances(points: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Compute squared Euclidean distances to ``candidates``, which is one shared array or one array per point.

    Differences are squared axis by axis, so the same pair of points always gets exactly the same distance.
    """
    return sum(
        (points[:, None, axis] - candidates[..., axis]) ** 2
        for axis in range(points.shape[1])
    )


@dataclass(frozen=True)
class CellTree:
    """A k-d tree built from a sample. Its leaves are the cells, which partition the entire feature space."""

    sample: np.ndarray
    axis: np.ndarray
    cut: np.ndarray
    lower_child: np.ndarray
    low: np.ndarray
    high: np.ndarray
    middle: np.ndarray

    @classmethod
    def build(cls, sample: np.ndarray, leaf_size: int) -> "CellTree":
        """Build the tree by splitting each node near the median of its highest-variance axis.

        Splitting stops at ``leaf_size`` points or when all points are equal. The sample is stored in tree order.
        """
        sample = sample.copy()
        unbounded = np.full(sample.shape[1], np.inf)
        regions = [(0, len(sample), -unbounded, unbounded)]
        splits = []
        while len(splits) < len(regions):
            start, end, low, high = regions[len(splits)]
            subset = sample[start:end]
            if len(subset) <= leaf_size or (subset == subset[0]).all():
                splits.append((0, 0.0, _NO_CHILD))
                continue
            axis = int(
                np.where(np.ptp(subset, axis=0) > 0, subset.var(axis=0), -1).argmax()
            )
            subset[:] = subset[subset[:, axis].argsort()]
            split_candidates = np.flatnonzero(np.diff(subset[:, axis])) + 1
            split_idx = split_candidates[
                np.abs(split_candidates - len(subset) / 2).argmin()
            ]
            threshold = min(
                (subset[split_idx - 1, axis] + subset[split_idx, axis]) / 2,
                np.nextafter(subset[split_idx, axis], -np.inf),
            )
            axis_mask = np.arange(len(low)) == axis
            splits.append((axis, threshold, len(regions)))
            regions.append(
                (start, start + split_idx, low, np.where(axis_mask, threshold, high))
            )
            regions.append(
                (start + split_idx, end, np.where(axis_mask, threshold, low), high)
            )
        starts, ends, lows, highs = map(np.array, zip(*regions))
        return cls(
            sample, *map(np.array, zip(*splits)), lows, highs, (starts + ends) // 2
        )

    def cell_of(self, points: np.ndarray) -> np.ndarray:
        nodes = np.zeros(len(points), dtype=np.int64)
        while (active_idx := np.flatnonzero(self.lower_child[nodes] != _NO_CHILD)).size:
            parents = nodes[active_idx]
            nodes[active_idx] = self.lower_child[parents] + (
                points[active_idx, self.axis[parents]] > self.cut[parents]
            )
        return nodes

    def reach(self, points: np.ndarray, k: int) -> np.ndarray:
        """Return a squared search radius per point that covers ``k`` sample points, hence its ``k`` nearest neighbours."""
        if len(self.sample) < k:
            return np.full(len(points), np.inf)
        window_size = min(len(self.sample), max(k, _SAMPLE_POINTS_PER_BOUND))
        window_start = np.clip(
            self.middle[self.cell_of(points)] - window_size // 2,
            0,
            len(self.sample) - window_size,
        )
        candidates = self.sample[window_start[:, None] + np.arange(window_size)]
        return np.partition(squared_distances(points, candidates), k - 1, axis=1)[
            :, k - 1
        ]

    def cells_within(
        self, points: np.ndarray, sq_radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the cells within each point's search radius, as parallel arrays of point indices and cell ids."""
        point_idx = np.arange(len(points))
        nodes = np.zeros(len(points), dtype=np.int64)
        matched_idx = [point_idx[:0]]
        matched_cells = [nodes[:0]]
        while point_idx.size:
            coords = points[point_idx]
            min_sq_dist = (
                (coords - np.clip(coords, self.low[nodes], self.high[nodes])) ** 2
            ).sum(axis=1)
            # The tolerance allows for rounding error from summing in a different order than `squared_distances`.
            in_range = min_sq_dist <= sq_radii[point_idx] * (1 + 1e-12)
            is_leaf = self.lower_child[nodes] == _NO_CHILD
            matched_idx.append(point_idx[in_range & is_leaf])
            matched_cells.append(nodes[in_range & is_leaf])
            point_idx = point_idx[in_range & ~is_leaf]
            lower_children = self.lower_child[nodes[in_range & ~is_leaf]]
            point_idx = np.tile(point_idx, 2)
            nodes = np.concatenate([lower_children, lower_children + 1])
        return np.concatenate(matched_idx), np.concatenate(matched_cells)


def assign_subcells(
    points: pa.Table,
    sample: pa.Table,
    features: Sequence[str],
    k: int,
    leaf_size: int,
    replicate_queries: bool,
) -> pa.Table:
    """Assign points to subcells of their cell, adding the subcell id as ``part``.

    With ``replicate_queries``, return one row per query point (``seeks``) and subcell within its search radius
    (``reach``). Otherwise, assign each point to the subcell containing it. The sample points are candidate
    neighbours, so in that case they are also used to tighten the search radius of the query points.
    """
    tree = CellTree.build(to_feature_matrix(sample.sort_by("id"), features), leaf_size)
    coords = to_feature_matrix(points, features)
    sq_radii = points["reach"].to_numpy().copy()
    query_idx = np.flatnonzero(points["seeks"].to_numpy())
    chunks = np.array_split(query_idx, len(query_idx) // _ROUTING_BATCH_SIZE + 1)
    if replicate_queries:
        matches = [
            tree.cells_within(coords[chunk], sq_radii[chunk]) for chunk in chunks
        ]
        row_idx = np.concatenate(
            [chunk[point_idx] for chunk, (point_idx, _) in zip(chunks, matches)]
        )
        return points.take(row_idx).append_column(
            "part", pa.array(np.concatenate([subcells for _, subcells in matches]))
        )
    for chunk in chunks:
        sq_radii[chunk] = np.minimum(sq_radii[chunk], tree.reach(coords[chunk], k))
    updated_points = points.set_column(
        points.column_names.index("reach"), "reach", pa.array(sq_radii)
    )
    return updated_points.append_column("part", pa.array(tree.cell_of(coords)))
