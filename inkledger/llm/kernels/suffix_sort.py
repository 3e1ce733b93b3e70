"""Sort suffixes with mergesort, using hash-based comparisons that take logarithmic time.

Polynomial prefix hashes test in constant time whether two suffixes share a prefix of a given length (Karp and Rabin,
1987). A binary search over the length finds their longest common prefix (LCP), and the next symbol decides their order.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from inkledger.llm.kernels.ragged import vectorized_bisect, concat_ranges

_MODULUS = 2**31 - 1

# If a hash collision produces an incorrect order, the sort is retried with the next base.
HASH_BASES = (
    1_103_515_245,
    742_938_285,
    950_706_376,
    1_226_874_159,
    62_089_911,
    1_343_714_438,
)


class SortedSuffixes(NamedTuple):
    """Each suffix's ``rank``, and the LCP array ``common``: by rank, the LCP length with the previous suffix in the group."""

    rank: np.ndarray
    common: np.ndarray

    def classes(self, prefix_length: int) -> np.ndarray:
        """Return equivalence class IDs by rank. Suffixes in a group share an ID if their first ``prefix_length`` symbols match."""
        return np.cumsum(self.common < prefix_length)


class _HashedSuffixes:
    def __init__(self, symbols: np.ndarray, base: int):
        self._symbols = symbols.ravel()
        self._width = symbols.shape[1]
        terms = symbols * np.array(
            [pow(base, power, _MODULUS) for power in range(self._width)], np.uint64
        )
        self._prefixes = np.cumsum(terms, axis=1, out=terms).ravel()

    def extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the LCP length of each pair of suffixes, excluding the last column."""
        left, right, lcp = (
            left * self._width - 1,
            right * self._width - 1,
            np.zeros_like(left),
        )
        for power in reversed(range(self._width.bit_length())):
            candidate = np.minimum(lcp + (1 << power), self._width - 1)
            lcp = np.where(
                self._prefixes[left + candidate] == self._prefixes[right + candidate],
                candidate,
                lcp,
            )
        return lcp

    def precedes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        lcp = self.extension(left, right)
        return (
            self._symbols[left * self._width + lcp]
            < self._symbols[right * self._width + lcp]
        )


def _mergesort(suffixes: _HashedSuffixes, index_in_group: np.ndarray) -> np.ndarray:
    """Sort all groups at once with bottom-up mergesort, inserting each right run into its left run by binary search."""
    order, run_length = np.arange(len(index_in_group)), 1
    while run_length <= index_in_group.max(initial=0):
        in_right_run = index_in_group // run_length % 2 == 1
        right_suffixes, index_in_run = (
            order[in_right_run],
            index_in_group[in_right_run] % run_length,
        )
        left_ends = np.flatnonzero(in_right_run) - index_in_run
        insertion_points = vectorized_bisect(
            left_ends - run_length,
            left_ends,
            lambda active, mid: suffixes.precedes(right_suffixes[active], order[mid]),
        )
        merged = np.full_like(order, -1)
        # The running maximum only matters if a hash collision left the insertion points out of order.
        merged[np.maximum.accumulate(insertion_points) + index_in_run] = right_suffixes
        merged[merged < 0] = order[~in_right_run]
        order, run_length = merged, 2 * run_length
    return order


def sort_suffixes(
    symbols: np.ndarray, group_offsets: np.ndarray, bases: Sequence[int] = HASH_BASES
) -> SortedSuffixes:
    """Sort the rows of ``symbols`` within the groups delimited by ``group_offsets``. Every row must end in at least one zero.

    Adjacent rows in the result are verified symbol by symbol, so it is exact even if hashes collide.
    """
    index_in_group = concat_ranges(0, np.diff(group_offsets))
    non_first_ranks = np.flatnonzero(index_in_group)
    for base in bases:
        order = _mergesort(_HashedSuffixes(symbols, base), index_in_group)
        previous = order[non_first_ranks - 1]
        current = order[non_first_ranks]
        is_mismatch_or_end = (symbols[previous] != symbols[current]) | (
            symbols[current] == 0
        )
        lcp = is_mismatch_or_end.argmax(axis=1)
        if (symbols[previous, lcp] <= symbols[current, lcp]).all():
            lcp_array = np.full(len(order), -1)
            lcp_array[non_first_ranks] = lcp
            return SortedSuffixes(np.argsort(order), lcp_array)
    raise ArithmeticError("hashes collided under every base")
