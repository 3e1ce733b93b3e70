"""Weighted MinHash signatures for bags (multisets) of word shingles (Ertl, "BagMinHash", 2018).

Each unit of an element's weight has a rate-1 Poisson process, seeded by the element and the unit. Each point is
assigned to a random signature slot, and each slot keeps its earliest point. Two bags agree on a slot exactly when
that point comes from a shared unit, which happens with probability equal to their weighted Jaccard similarity.

Units are the leaves of binary trees in which a node's process is the union of its children's processes. A subtree
is pruned if its first point falls beyond the time horizon, so the cost scales with the signature size and the
number of distinct elements rather than with the weights.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from inkledger.llm.kernels.hashing import GOLDEN_GAMMA, mix, rolling_hashes
from inkledger.llm.kernels.ragged import (
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    run_start_mask,
    segment_sums,
)
from inkledger.llm.kernels.texts import NON_SPACE, Texts

_EMPTY_POINT = np.iinfo(np.uint64).max
_DRAW_BATCH_SIZE = 1 << 15

# With this margin, about 90% of signatures have every slot filled within the initial horizon.
_HORIZON_MARGIN = 2.3


class Bags(NamedTuple):
    """Multisets where bag ``i`` has distinct ``elements[bounds[i]:bounds[i + 1]]`` and positive integer ``weights``."""

    elements: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_shingles(cls, texts: Texts, width: int) -> "Bags":
        """Count the shingles of ``width`` words in each text. A shorter or empty text yields a single shingle."""
        words = texts.lowered().words(NON_SPACE)
        word_counts = np.diff(words.bounds)
        padded = np.insert(
            words.hashes(),
            np.repeat(words.bounds[1:], np.maximum(width - word_counts, 0)),
            0,
        )
        shingle_counts = np.maximum(word_counts - width + 1, 1)
        shingles = rolling_hashes(padded, width)[
            concat_ranges(
                lengths_to_offsets(shingle_counts + width - 1)[:-1], shingle_counts
            )
        ]
        bounds = lengths_to_offsets(shingle_counts)
        for start, end in pairwise(bounds.tolist()):
            shingles[start:end].sort()
        is_run_start = run_start_mask(shingles)
        is_run_start[bounds[:-1]] = True
        run_starts = np.flatnonzero(is_run_start)
        return cls(
            shingles[run_starts],
            np.diff(run_starts, append=len(shingles)),
            np.searchsorted(run_starts, bounds),
        )

    def totals(self) -> np.ndarray:
        return segment_sums(self.weights, self.bounds)

    def units(self) -> np.ndarray:
        """Return a hash for each unit of weight, reducing multiset intersection to set intersection."""
        return np.repeat(self.elements, self.weights) + mix(
            concat_ranges(0, self.weights).view(np.uint64)
        )


class _Processes(NamedTuple):
    """Tree nodes spanning ``width`` units, the first ``held`` of which are in the bag, with first arrival ``time``."""

    bag: np.ndarray
    seed: np.ndarray
    time: np.ndarray
    width: np.ndarray
    held: np.ndarray

    def where(self, mask: np.ndarray) -> "_Processes":
        indices = np.flatnonzero(mask)
        return _Processes(*(column[indices] for column in self))

    @classmethod
    def joined(cls, parts: list["_Processes"]) -> "_Processes":
        return cls(*map(np.concatenate, zip(*parts)))

    def halves(self) -> "_Processes":
        """Split each node in two. A random child inherits the first point; the other adds an exponential delay."""
        width, children = self.width // 2, []
        for side in (0, 1):
            seed = mix(self.seed ^ np.uint64(side + 1))
            delay = np.where(self.seed % 2 == side, 0, _to_exponential(seed) / width)
            children.append(
                _Processes(
                    self.bag, seed, self.time + delay, width, self.held - side * width
                )
            )
        return _Processes.joined(children)


def _to_exponential(draws: np.ndarray) -> np.ndarray:
    return -np.log(
        ((draws >> 32).astype(np.float32) + np.float32(0.5)) * np.float32(2.0**-32)
    )


def _build_root_processes(
    bag_ids: np.ndarray, elements: np.ndarray, weights: np.ndarray
) -> _Processes:
    """Build each element's tree roots: one for the first unit of weight, then one each for the next 2, 4, 8, etc."""
    roots, width = [], 1
    while len(bag_ids):
        seed = mix(elements + np.uint64(width))
        roots.append(
            _Processes(
                bag_ids,
                seed,
                _to_exponential(seed) / np.float64(width),
                np.full(len(bag_ids), width),
                weights,
            )
        )
        remaining = np.flatnonzero(weights > width)
        bag_ids = bag_ids[remaining]
        elements = elements[remaining]
        weights = weights[remaining] - width
        width = 2 * width
    return _Processes.joined(roots)


def _expand_to_leaves(nodes: _Processes, horizons: np.ndarray) -> _Processes:
    """Return the leaves (units of weight) that have a point before their bag's horizon."""
    leaves = []
    while len(nodes.bag):
        is_active = (nodes.held > 0) & (nodes.time < horizons[nodes.bag])
        leaves.append(nodes.where(is_active & (nodes.width == 1)))
        nodes = nodes.where(is_active & (nodes.width > 1)).halves()
    return _Processes.joined(leaves)


def _pack_point(time: np.ndarray, point_id: np.ndarray | int) -> np.ndarray:
    """Pack a time and a 32-bit id into a uint64 that sorts by time."""
    return (
        np.abs(time).astype(np.float32).view(np.uint32).astype(np.uint64) << 32
        | point_id
    )


def _update_earliest_points(
    leaves: _Processes, horizons: np.ndarray, earliest: np.ndarray
) -> None:
    n_slots, (bag_ids, seed, time) = earliest.shape[1], leaves[:3]
    while len(bag_ids):
        steps = np.arange(
            1, np.clip(_DRAW_BATCH_SIZE // len(bag_ids), 1, 64) + 1, dtype=np.uint64
        )[:, None]
        states = seed + steps * GOLDEN_GAMMA
        draws = mix(states)
        delays = _to_exponential(draws)
        point_ids = draws & 0xFFFFFFFF
        next_times = time + np.cumsum(delays, axis=0, dtype=np.float64)
        slots = bag_ids * n_slots + (point_ids * n_slots >> 32).view(np.int64)
        np.minimum.at(
            earliest.ravel(),
            slots.ravel(),
            _pack_point(next_times - delays, point_ids).ravel(),
        )
        active = np.flatnonzero(next_times[-1] < horizons[bag_ids])
        bag_ids = bag_ids[active]
        seed = states[-1, active]
        time = next_times[-1, active]


def signatures(bags: Bags, n_slots: int) -> np.ndarray:
    """Compute a signature of ``n_slots`` values for each bag. Bags must be non-empty.

    Points are drawn up to a time horizon by which all slots are likely to be filled. Bags with unfilled slots are
    retried with the horizon doubled.
    """
    total_weights = bags.totals()
    element_counts = np.diff(bags.bounds)
    horizons = n_slots * (np.log(n_slots) + _HORIZON_MARGIN) / total_weights
    earliest = np.full((len(total_weights), n_slots), _EMPTY_POINT)
    pending = np.arange(len(total_weights))
    while len(pending):
        element_idx = concat_ranges(bags.bounds[pending], element_counts[pending])
        roots = _build_root_processes(
            pending[segment_ids(element_counts[pending])],
            bags.elements[element_idx],
            bags.weights[element_idx],
        )
        _update_earliest_points(_expand_to_leaves(roots, horizons), horizons, earliest)
        pending = pending[
            earliest[pending].max(axis=1) >= _pack_point(horizons[pending], 0)
        ]
        horizons *= 2
    return earliest & 0xFFFFFFFF


def band_keys(signature_matrix: np.ndarray, n_bands: int) -> np.ndarray:
    """Return one LSH key per band of each signature. Different bands share a key only through a hash collision."""
    n_signatures, n_slots = signature_matrix.shape
    slot_hashes = mix(signature_matrix | np.arange(n_slots, dtype=np.uint64) << 32)
    return (
        slot_hashes.reshape(n_signatures, n_bands, n_slots // n_bands)
        .sum(axis=2)
        .view(np.int64)
    )
