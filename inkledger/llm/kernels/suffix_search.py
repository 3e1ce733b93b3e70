"""Build a word-level suffix array over a shard of training text and search it for every benchmark suffix."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from inkledger.llm.kernels.ragged import (
    to_list_array,
    vectorized_bisect,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    run_offsets,
)
from inkledger.llm.kernels.texts import ALPHANUMERIC, Texts


def build_suffix_array(tokens: np.ndarray, depth: int) -> np.ndarray:
    """Return the positions of the nonzero tokens, sorted by at least the first ``depth`` tokens of their suffixes.

    A 0 terminates a suffix, and ``tokens`` must end with one. Uses prefix doubling, where each pass re-sorts only
    the suffixes that are still tied (Larsson and Sadakane, "Faster suffix sorting", 2007).
    """
    suffix_array = np.flatnonzero(tokens)
    terminators = np.flatnonzero(tokens == 0)
    suffix_lengths = np.repeat(
        terminators, np.diff(terminators, prepend=-1)
    ) - np.arange(len(tokens))
    ranks = tokens.astype(np.int64)
    tied = np.arange(len(suffix_array))
    prefix_length = 1
    while len(tied) and prefix_length <= depth:
        positions = suffix_array[tied]
        keys = ranks[positions] << 32 | ranks[positions + prefix_length]
        key_order = np.argsort(keys)
        suffix_array[tied] = positions = positions[key_order]
        group_offsets = run_offsets(keys[key_order])
        group_sizes = np.diff(group_offsets)
        ranks[positions] = np.repeat(tied[group_offsets[:-1]] + 1, group_sizes)
        prefix_length *= 2
        tied = tied[
            np.repeat(group_sizes > 1, group_sizes)
            & (suffix_lengths[positions] >= prefix_length)
        ]
    return suffix_array


class _Ranges(NamedTuple):
    """Suffix array ranges ``[low, high)`` that match the first ``length`` words of the benchmark ``suffixes``."""

    length: int
    suffixes: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def where(self, mask: np.ndarray) -> "_Ranges":
        return _Ranges(
            self.length, self.suffixes[mask], self.low[mask], self.high[mask]
        )

    def occurrences(self, suffix_array: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each distinct match position and the index of the first range containing it. Ranges are equal or disjoint."""
        first_indices = np.unique(self.low, return_index=True)[1]
        sizes = (self.high - self.low)[first_indices]
        return suffix_array[concat_ranges(self.low[first_indices], sizes)], np.repeat(
            first_indices, sizes
        )


class BenchmarkIndex:
    """Benchmark items encoded as 1-based word IDs, with each item terminated by a 0."""

    def __init__(self, item_ids: pa.ChunkedArray, texts: Texts, window_size: int):
        words = texts.lowered().words(ALPHANUMERIC)
        self._item_ids = item_ids.combine_chunks()
        self._vocabulary = pc.unique(words.to_arrow())
        self._tokens, offsets = self._encode(texts)
        item_lengths = np.diff(offsets)
        self._item = segment_ids(item_lengths)
        self._offset = concat_ranges(0, item_lengths)
        # Minimum match length, in words, for the suffix at each position.
        self._needed = np.repeat(
            np.minimum(item_lengths - 1, window_size), item_lengths
        )
        self._depth = int(item_lengths.max(initial=0))

    def _encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return word IDs and text offsets. Out-of-vocabulary words can never match, so they are also encoded as 0."""
        words = texts.lowered().words(ALPHANUMERIC)
        word_ids = (
            pc.index_in(words.to_arrow(), self._vocabulary).fill_null(-1).to_numpy() + 1
        )
        return np.insert(word_ids, words.bounds[1:], 0), lengths_to_offsets(
            np.diff(words.bounds) + 1
        )

    def _narrowing(
        self, tokens: np.ndarray, suffix_array: np.ndarray
    ) -> Iterator[_Ranges]:
        """Binary-search all benchmark suffixes at once, extending the prefix by one word per step until none match."""
        suffixes = np.flatnonzero(self._tokens)
        ranges = _Ranges(
            0,
            suffixes,
            np.zeros_like(suffixes),
            np.full_like(suffixes, len(suffix_array)),
        )
        while len(ranges.suffixes):
            targets, shifted = (
                self._tokens[ranges.suffixes + ranges.length],
                tokens[ranges.length :],
            )
            low = vectorized_bisect(
                ranges.low,
                ranges.high,
                lambda active, mid: shifted[suffix_array[mid]] >= targets[active],
            )
            high = vectorized_bisect(
                low,
                ranges.high,
                lambda active, mid: shifted[suffix_array[mid]] > targets[active],
            )
            ranges = _Ranges(ranges.length + 1, ranges.suffixes, low, high).where(
                (targets > 0) & (low < high)
            )
            yield ranges

    def _texts_and_items(
        self, windows: _Ranges, suffix_array: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return a packed ``text << 32 | item`` pair for each text that contains one of an item's ``windows``."""
        positions, range_indices = windows.occurrences(suffix_array)
        range_text_pairs = np.unique(
            windows.low[range_indices] << 32
            | np.searchsorted(offsets, positions, "right") - 1
        )
        lows, items = np.divmod(
            np.unique(windows.low << 32 | self._item[windows.suffixes]), 1 << 32
        )
        starts, ends = np.searchsorted(range_text_pairs, [lows << 32, (lows + 1) << 32])
        return range_text_pairs[concat_ranges(starts, ends - starts)] << 32 | np.repeat(
            items, ends - starts
        )

    def search(self, texts: Texts) -> tuple[np.ndarray, pa.ListArray, pa.ListArray]:
        """Return each text's word count, its maximal matches with their locations, and the IDs of all matched items."""
        tokens, offsets = self._encode(texts)
        suffix_array = build_suffix_array(tokens, self._depth)
        match_lengths, matched_suffixes = np.zeros((2, len(tokens)), np.int64)
        text_item_pairs = np.zeros(0, np.int64)
        for ranges in self._narrowing(tokens, suffix_array):
            hits = ranges.where(self._needed[ranges.suffixes] <= ranges.length)
            positions, range_indices = hits.occurrences(suffix_array)
            match_lengths[positions], matched_suffixes[positions] = (
                hits.length,
                hits.suffixes[range_indices],
            )
            windows = hits.where(self._needed[hits.suffixes] == hits.length)
            if len(windows.suffixes):
                text_item_pairs = np.union1d(
                    text_item_pairs,
                    self._texts_and_items(windows, suffix_array, offsets),
                )
        text_indices, items = np.divmod(text_item_pairs, 1 << 32)
        item_lists = to_list_array(
            self._item_ids.take(items),
            np.searchsorted(text_indices, np.arange(len(offsets))),
        )
        return (
            np.diff(offsets) - 1,
            self._maximal_matches(match_lengths, matched_suffixes, offsets),
            item_lists,
        )

    def is_clean(self, texts: Texts) -> np.ndarray:
        _, matches, _ = self.search(texts)
        return np.diff(matches.offsets) == 0

    def _maximal_matches(
        self,
        match_lengths: np.ndarray,
        matched_suffixes: np.ndarray,
        offsets: np.ndarray,
    ) -> pa.ListArray:
        starts = np.flatnonzero(match_lengths)
        starts = starts[
            np.diff(np.maximum.accumulate(starts + match_lengths[starts]), prepend=0)
            > 0
        ]
        list_offsets = np.searchsorted(starts, offsets)
        suffixes = matched_suffixes[starts]
        relative_starts = starts - np.repeat(offsets[:-1], np.diff(list_offsets))
        fields = {
            "start": relative_starts,
            "end": relative_starts + match_lengths[starts],
            "item_id": self._item_ids.take(self._item[suffixes]),
            "item_start": self._offset[suffixes],
        }
        return to_list_array(
            pa.StructArray.from_arrays(fields.values(), list(fields)), list_offsets
        )
