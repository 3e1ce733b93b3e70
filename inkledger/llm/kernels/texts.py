"""Batches of texts stored as one contiguous UTF-8 buffer, with vectorized word splitting."""

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from inkledger.llm.kernels.hashing import hash_byte_ranges
from inkledger.llm.kernels.ragged import iter_batch_ranges, concat_ranges


def build_byte_class_table(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes matching ``pattern`` to 1 and all others to 0."""
    return bytes(
        re.fullmatch(pattern, bytes([byte])) is not None for byte in range(256)
    )


NON_SPACE = build_byte_class_table(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = build_byte_class_table(rb"[0-9A-Za-z\x80-\xFF]")


class Texts(NamedTuple):
    """A batch of texts, where text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """Create a view of a string or binary column, treating nulls as empty texts."""
        array = column.cast(pa.large_binary())
        array = array.fill_null(b"") if array.null_count else array
        array = array.combine_chunks() if isinstance(array, pa.ChunkedArray) else array
        if not len(array):
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        offsets = np.frombuffer(
            array.buffers()[1], np.int64, len(array) + 1, 8 * array.offset
        )
        return cls(
            np.frombuffer(array.buffers()[2] or b"", np.uint8)[
                offsets[0] : offsets[-1]
            ],
            offsets - offsets[0],
        )

    @property
    def n_texts(self) -> int:
        return len(self.bounds) - 1

    def between(self, start: int, end: int) -> "Texts":
        offsets = self.bounds[start : end + 1]
        return Texts(self.data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def to_arrow(self) -> pa.LargeBinaryArray:
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), self.n_texts, buffers)

    def lowered(self) -> "Texts":
        """Return a copy with ASCII letters lowercased."""
        return Texts(np.frombuffer(self.data.tobytes().lower(), np.uint8), self.bounds)

    def words(self, byte_class_table: bytes) -> "Words":
        """Split each text into maximal runs of the bytes selected by a :func:`build_byte_class_table` table."""
        in_word = np.frombuffer(
            b"\0" + self.data.tobytes().translate(byte_class_table) + b"\0", bool
        )
        is_start = in_word[1:] > in_word[:-1]
        is_end = in_word[1:] < in_word[:-1]
        is_start[self.bounds], is_end[self.bounds] = (
            in_word[self.bounds + 1],
            in_word[self.bounds],
        )
        starts = np.flatnonzero(is_start)
        return Words(
            self.data,
            starts,
            np.flatnonzero(is_end),
            np.searchsorted(starts, self.bounds),
        )


class Words(NamedTuple):
    """Word spans, where word ``j`` is ``data[starts[j]:ends[j]]`` and text ``i`` contains words ``bounds[i]:bounds[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        return hash_byte_ranges(self.data, self.starts, self.ends)

    def to_arrow(self) -> pa.LargeBinaryArray:
        edges = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        return Texts(self.data, edges).to_arrow().take(np.arange(0, len(edges) - 1, 2))


def window_starts(offsets: np.ndarray, window_size: int) -> np.ndarray:
    """Return the start of every sliding window of ``window_size`` elements that fits within a single text."""
    return concat_ranges(
        offsets[:-1], np.maximum(np.diff(offsets) - window_size + 1, 0)
    )


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Yield batch slices with at most ``max_bytes`` bytes of ``text``. An oversized text gets its own slice."""
    for batch in batches:
        texts = Texts.of(batch["text"])
        for start, end in iter_batch_ranges(texts.bounds, max_bytes):
            yield batch.slice(start, end - start), texts.between(start, end)
