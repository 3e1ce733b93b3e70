"""Find duplicate byte windows using a sparse set of suffixes.

Each window selects an *anchor* (a minimizer position) based only on its content, so identical windows have their
anchors at the same offset. Adjacent windows usually share an anchor; their union is a *piece* of text around it.
Two windows are equal if their pieces match far enough forward and backward from the anchor.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from inkledger.llm.kernels.exchange import Shard, flatten_list_column
from inkledger.llm.kernels.hashing import GOLDEN_GAMMA, minimizers, hash_byte_ranges
from inkledger.llm.kernels.ragged import (
    to_list_array,
    lengths_to_offsets,
    spans_to_mask,
    duplicate_mask,
    merge_spans,
    run_offsets,
    to_span_lists,
)
from inkledger.llm.kernels.suffix_sort import sort_suffixes
from inkledger.llm.kernels.texts import Texts

# Anchors are selected by hashing this many bytes, so this is also the minimum window length.
ANCHOR_BYTES = 8

_WINDOW_BATCH_SIZE = 1 << 16
_PIECE_BATCH_BYTES = 1 << 23


def _to_padded_matrix(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return byte ranges of ``data`` as rows of a matrix with one extra column, and a mask of the valid cells."""
    width = int(lengths.max(initial=0)) + 1
    padded = np.concatenate([data, np.zeros(width, np.uint8)])
    valid_mask = np.arange(width, dtype=np.int32) < lengths[:, None].astype(np.int32)
    return sliding_window_view(padded, width)[starts], valid_mask


def _symbols(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    matrix, valid_mask = _to_padded_matrix(data, starts, lengths)
    return (matrix + np.uint16(1)) * valid_mask


class AnchoredWindows(NamedTuple):
    """Stages of anchor-based duplicate detection for windows of ``length`` bytes."""

    length: int

    @property
    def key_bytes(self) -> int:
        """Key length: bytes from an anchor that lie in all its windows. Only suffixes sharing a key are compared."""
        return max(self.length // 4, ANCHOR_BYTES)

    @property
    def choices(self) -> int:
        """Number of possible anchor offsets within a window."""
        return self.length - self.key_bytes + 1

    def _anchors(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, anchor and end position of each piece."""
        runs = [np.zeros((2, 0), np.int64)]
        n_windows = max(len(texts.data) - self.length + 1, 0)
        for batch_start in range(0, n_windows, _WINDOW_BATCH_SIZE):
            n_hashes = (
                min(_WINDOW_BATCH_SIZE, n_windows - batch_start) + self.choices - 1
            )
            batch_anchors = minimizers(
                np.ndarray(n_hashes, "<u8", texts.data, batch_start, (1,))
                * GOLDEN_GAMMA,
                self.choices,
            )
            batch_run_starts = run_offsets(batch_anchors)[:-1]
            runs.append(
                batch_start
                + np.stack([batch_run_starts, batch_anchors[batch_run_starts]])
            )
        run_starts, anchors = np.concatenate(runs, axis=1)
        anchor_offsets = run_offsets(anchors)
        run_starts = np.append(run_starts, n_windows)[anchor_offsets]
        anchors = anchors[anchor_offsets[:-1]]
        text_idx = np.searchsorted(texts.bounds, anchors, "right") - 1
        starts = np.maximum(run_starts[:-1], texts.bounds[text_idx])
        ends = np.minimum(run_starts[1:] - 1 + self.length, texts.bounds[text_idx + 1])
        has_full_window = ends - starts >= self.length
        return starts[has_full_window], anchors[has_full_window], ends[has_full_window]

    def keys(self, shard: Shard, _: None) -> dict[str, np.ndarray]:
        """Return the shard's anchor positions, each keyed by a hash of the first bytes of its suffix."""
        anchors = self._anchors(shard.texts)[1]
        # Hash in batches to bound memory: in a long run of one character, every byte is an anchor.
        batches = np.array_split(
            anchors, len(anchors) * self.key_bytes // _PIECE_BATCH_BYTES + 1
        )
        hashes = [
            hash_byte_ranges(shard.texts.data, batch, batch + self.key_bytes)
            for batch in batches
        ]
        return {"place": anchors.astype(np.int32), "name": np.concatenate(hashes)}

    def pieces(self, shard: Shard, marks: pa.Table) -> pa.Table:
        """Return the pieces around the marked anchors, grouping duplicates into one row with multiple ``places``."""
        all_pieces = np.stack(self._anchors(shard.texts))
        marked_pieces = all_pieces[
            :, np.isin(all_pieces[1], flatten_list_column(marks, "places"))
        ]
        batches = np.array_split(
            marked_pieces,
            marked_pieces.shape[1] * self.length // _PIECE_BATCH_BYTES + 1,
            axis=1,
        )
        return pa.concat_tables(
            self._distinct_pieces(shard, *batch) for batch in batches
        )

    def _distinct_pieces(
        self, shard: Shard, starts: np.ndarray, anchors: np.ndarray, ends: np.ndarray
    ) -> pa.Table:
        data = shard.texts.data
        matrix, valid_mask = _to_padded_matrix(data, starts, ends - starts)
        encoded = pc.dictionary_encode(
            Texts(matrix[valid_mask], lengths_to_offsets(ends - starts)).to_arrow()
        )
        codes = encoded.indices.to_numpy()
        order = np.argsort(codes)
        group_offsets = run_offsets(codes[order])
        unique_idx = order[group_offsets[:-1]]
        return pa.table(
            {
                "key": hash_byte_ranges(
                    data, anchors[unique_idx], anchors[unique_idx] + self.key_bytes
                ).view(np.int64),
                "lead": (anchors - starts)[unique_idx].astype(np.int32),
                "content": encoded.dictionary.cast(pa.binary()),
                "shard": np.full(len(unique_idx), shard.number),
                "places": to_list_array(starts[order].astype(np.int32), group_offsets),
            }
        )

    def repeated_spans(self, pieces: pa.Table) -> pa.Table:
        """Return the span covered by each piece's duplicate windows, relative to the start of the piece.

        ``pieces`` must include every piece for each key it contains.
        """
        pieces = pieces.sort_by("key")
        group_offsets = run_offsets(pieces["key"].to_numpy())
        left_lengths = pieces["lead"].to_numpy()
        data, bounds = Texts.of(pieces["content"])
        anchors = bounds[:-1] + left_lengths
        right_lengths = np.diff(bounds) - left_lengths
        right_suffixes = sort_suffixes(
            _symbols(data, anchors, right_lengths), group_offsets
        )
        left_suffixes = sort_suffixes(
            _symbols(data[::-1], len(data) - anchors, left_lengths), group_offsets
        )
        n_copies = pc.list_value_length(pieces["places"]).to_numpy()
        # Every window of a piece contains its anchor, so the duplicate windows form one contiguous span around it.
        left_extent = np.where(n_copies > 1, left_lengths, 0)
        right_extent = np.where(n_copies > 1, right_lengths, 0)
        for offset in range(self.choices):
            candidates = np.flatnonzero(
                (left_lengths >= offset) & (right_lengths >= self.length - offset)
            )
            right_classes = right_suffixes.classes(self.length - offset)[
                right_suffixes.rank[candidates]
            ]
            left_classes = left_suffixes.classes(offset)[left_suffixes.rank[candidates]]
            duplicates = candidates[duplicate_mask(right_classes << 32 | left_classes)]
            left_extent[duplicates] = np.maximum(left_extent[duplicates], offset)
            right_extent[duplicates] = np.maximum(
                right_extent[duplicates], self.length - offset
            )
        spans = {
            "shard": pieces["shard"],
            "places": pieces["places"],
            "start": (left_lengths - left_extent).astype(np.int32),
            "end": (left_lengths + right_extent).astype(np.int32),
        }
        return pa.table(spans).filter(right_extent > 0)


def without_spans(shard: Shard, spans: pa.Table) -> pa.Table:
    """Remove the byte spans from the shard's texts, applying each span at every position in its ``places``."""
    data, bounds = shard.texts
    positions = flatten_list_column(spans, "places")
    n_copies = pc.list_value_length(spans["places"]).to_numpy()
    starts, ends = (
        positions + np.repeat(spans[column].to_numpy(), n_copies)
        for column in ("start", "end")
    )
    starts, ends = merge_spans(starts, ends, bounds)
    cumulative_removed = lengths_to_offsets(ends - starts)[
        np.searchsorted(starts, bounds)
    ]
    remaining_texts = Texts(
        data[~spans_to_mask(starts, ends, len(data))], bounds - cumulative_removed
    )
    return pa.table(
        {
            "doc_id": shard.doc_ids,
            "n_bytes": np.diff(bounds),
            "n_removed": np.diff(cumulative_removed),
            "removed": to_span_lists(starts, ends, bounds),
            "kept": remaining_texts.to_arrow().cast(pa.binary()),
        }
    )
