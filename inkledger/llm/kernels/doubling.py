"""Per-shard kernels for finding duplicate word windows by repeatedly doubling the match length."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from inkledger.llm.kernels.exchange import Shard, flatten_list_column
from inkledger.llm.kernels.hashing import minimizers, mix, rolling_hashes
from inkledger.llm.kernels.ragged import (
    to_list_array,
    lengths_to_offsets,
    spans_to_mask,
    merge_spans,
    to_span_lists,
)
from inkledger.llm.kernels.texts import NON_SPACE, Words, window_starts

# Polynomial hashes modulo 2**64 weaken with length: they collide on Thue-Morse sequences of 1,024 words.
_MAX_POLYNOMIAL_WORDS = 32


def _hash_word_windows(word_hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash every window of ``length`` words. Long windows are hashed recursively from their two halves."""
    if length <= _MAX_POLYNOMIAL_WORDS:
        return rolling_hashes(word_hashes, length)
    shift = length // 2
    half_hashes = _hash_word_windows(word_hashes, length - shift)
    return mix(half_hashes[:-shift]) + half_hashes[shift:]


def _build_repeat_mask(previous_repeats: pa.Table, n_words: int) -> np.ndarray:
    is_repeated = np.zeros(n_words, bool)
    is_repeated[flatten_list_column(previous_repeats, "places")] = True
    return is_repeated


class Level(NamedTuple):
    """A doubling level comparing n-grams of ``length`` words. Lengths grow from ``seed`` to ``window`` and beyond."""

    seed: int
    length: int
    window: int

    @property
    def density(self) -> float:
        """Estimated fraction of word positions this level examines if no candidates are pruned."""
        return min(
            1.0, 2 * (self.length - self.seed + 1) / (self.window - self.seed + 2)
        )

    def doubled(self) -> "Level":
        """Return the next level, doubling the length without skipping the full window length."""
        return self._replace(
            length=(
                self.window
                if self.length < self.window < 2 * self.length
                else 2 * self.length
            )
        )

    def _candidates(
        self,
        word_hashes: np.ndarray,
        bounds: np.ndarray,
        previous_repeats: pa.Table | None,
    ) -> np.ndarray:
        """Return the start positions of the n-grams representing full windows not pruned by the previous level.

        A full window is first represented by its minimizer, the seed n-gram with the smallest hash. The n-gram
        doubles to the right while it fits in the window, and to the left otherwise, so identical windows have
        identical n-grams at every level. Beyond the full window length, a candidate is any n-gram whose halves
        were both repeats at the previous level.
        """
        if self.length > self.window:
            starts = window_starts(bounds, self.length)
            is_repeated = _build_repeat_mask(previous_repeats, len(word_hashes))
            return starts[is_repeated[starts] & is_repeated[starts + self.length // 2]]
        windows = window_starts(bounds, self.window)
        starts = minimizers(
            rolling_hashes(word_hashes, self.seed), self.window - self.seed + 1
        )[windows]
        length = self.seed
        while length < self.length:
            if 2 * length >= self.length:
                keep_mask = _build_repeat_mask(previous_repeats, len(word_hashes))[
                    starts
                ]
                windows = windows[keep_mask]
                starts = starts[keep_mask]
            length = min(2 * length, self.window)
            starts = np.minimum(starts, windows + self.window - length)
        is_candidate = np.zeros(len(word_hashes), bool)
        is_candidate[starts] = True
        return np.flatnonzero(is_candidate)

    def windows(
        self, shard: Shard, previous_repeats: pa.Table | None, ranked: bool
    ) -> dict[str, np.ndarray]:
        """Return the position and hash of each candidate.

        If ``ranked``, also include a 32-bit check hash and the sort keys that determine the first occurrence.
        """
        words = shard.texts.words(NON_SPACE)
        word_hashes = words.hashes()
        positions = self._candidates(word_hashes, words.bounds, previous_repeats)
        entries = {
            "place": positions.astype(np.int32),
            "name": _hash_word_windows(word_hashes, self.length)[positions],
        }
        if not ranked:
            return entries
        candidates_per_text = np.diff(np.searchsorted(positions, words.bounds))
        return entries | {
            "check": (
                _hash_word_windows(mix(word_hashes), self.length)[positions] >> 32
            ).astype(np.uint32),
            "doc_id": np.repeat(
                shard.doc_ids.fill_null(np.iinfo(np.int64).max).to_numpy(),
                candidates_per_text,
            ),
            "fingerprint": np.repeat(shard.fingerprints, candidates_per_text),
        }


def remove_marked_windows(shard: Shard, marks: pa.Table, window: int) -> pa.Table:
    """Remove the words covered by the marked windows from each text in the shard."""
    words = shard.texts.words(NON_SPACE)
    positions = np.sort(flatten_list_column(marks, "places"))
    starts, ends = merge_spans(positions, positions + window, words.bounds)
    keep_mask = ~spans_to_mask(starts, ends, len(words.starts))
    remaining_words = Words(
        words.data,
        words.starts[keep_mask],
        words.ends[keep_mask],
        lengths_to_offsets(keep_mask)[words.bounds],
    )
    cleaned_texts = pc.binary_join(
        to_list_array(
            remaining_words.to_arrow().cast(pa.string()), remaining_words.bounds
        ),
        " ",
    )
    return pa.table(
        {
            "doc_id": shard.doc_ids,
            "n_words": np.diff(words.bounds),
            "n_removed": np.diff(words.bounds - remaining_words.bounds),
            "removed": to_span_lists(starts, ends, words.bounds),
            "text": cleaned_texts,
        }
    )


def longest_marked(shard: Shard, marks: pa.Table) -> pa.Table:
    """Return the maximum ``length`` of the marked windows for each text in the shard."""
    bounds = shard.texts.words(NON_SPACE).bounds
    max_lengths = np.zeros(shard.texts.n_texts, np.int64)
    lengths = np.repeat(
        marks["length"].to_numpy(), pc.list_value_length(marks["places"])
    )
    np.maximum.at(
        max_lengths,
        np.searchsorted(bounds, flatten_list_column(marks, "places"), "right") - 1,
        lengths,
    )
    return pa.table(
        {
            "doc_id": shard.doc_ids,
            "n_words": np.diff(bounds),
            "repeat_length": max_lengths,
        }
    )
