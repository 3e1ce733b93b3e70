"""Compute exact pairwise similarity for the bags in a bounded-size tile and reduce the matches to a spanning forest."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from inkledger.llm.kernels.ragged import segment_ids, concat_ranges, run_offsets

_UNIT_BATCH_SIZE = 512


def _pairwise_intersection_sizes(units: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Count the units shared by each pair of distinct bags by summing products of small incidence matrices."""
    order = np.argsort(units, kind="stable")
    bag_ids = segment_ids(weights)[order]
    bounds = run_offsets(units[order])
    counts = np.diff(bounds)
    shared_units = np.flatnonzero(counts > 1)
    # Units with the same first bag tend to occur in the same other bags, so sorting by it keeps the matrices small.
    shared_units = shared_units[np.argsort(bag_ids[bounds[shared_units]])]
    intersections = np.zeros((len(weights), len(weights)), np.int32)
    for batch in np.array_split(
        shared_units, len(shared_units) // _UNIT_BATCH_SIZE + 1
    ):
        batch_bags, row_idx = np.unique(
            bag_ids[concat_ranges(bounds[batch], counts[batch])], return_inverse=True
        )
        incidence = np.zeros((len(batch_bags), len(batch)), np.float32)
        incidence[row_idx, segment_ids(counts[batch])] = 1
        intersections[np.ix_(batch_bags, batch_bags)] += (
            incidence @ incidence.T
        ).astype(np.int32)
    return intersections


def _min_component_labels(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of an adjacency matrix with the smallest index in its connected component."""
    labels = np.arange(len(adjacency), dtype=np.int32)
    while (
        (
            min_neighbor_labels := np.where(adjacency, labels, labels[:, None]).min(
                axis=1
            )
        )
        < labels
    ).any():
        np.minimum.at(labels, labels.copy(), min_neighbor_labels)
        while (labels[labels] < labels).any():
            labels = labels[labels]
    return labels


def find_spanning_edges(
    tile: pa.Table, min_overlap_ratio: float, tolerance: float
) -> pa.Table:
    """Return an edge from each non-root bag (``node``) to the root of its connected component (``hub``).

    Two bags are adjacent if their intersection is at least ``min_overlap_ratio`` times the sum of their weights,
    minus ``tolerance``.
    """
    nodes = tile["node"].to_numpy()
    weights = pc.list_value_length(tile["units"]).to_numpy()
    intersections = _pairwise_intersection_sizes(
        pc.list_flatten(tile["units"]).to_numpy(), weights
    )
    roots = nodes[
        _min_component_labels(
            intersections - min_overlap_ratio * weights
            >= min_overlap_ratio * weights[:, None] - tolerance
        )
    ]
    return pa.table({"node": nodes, "hub": roots}).filter(nodes != roots)
