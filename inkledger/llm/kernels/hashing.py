"""Vectorized hashing of words and windows. All arithmetic is modulo 2**64."""

import numpy as np

from inkledger.llm.kernels.ragged import lengths_to_offsets, concat_ranges

# Constants from the SplitMix64 generator (Steele, Lea and Flood, 2014).
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
_POSITION_MASK = np.uint64(0xFFFFFFFF)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit values."""
    mixed = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def pack_prefix_bytes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Pack the first eight bytes of each range of ``data`` into a uint64, zero-padding shorter ranges."""
    padded = np.concatenate([data, np.zeros(16, np.uint8)])
    uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    return uint64_view[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")


def hash_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a 64-bit hash of the full contents of each byte range."""
    lengths = ends - starts
    hashes = (
        mix(pack_prefix_bytes(data, starts, lengths))
        + lengths.astype(np.uint64) * GOLDEN_GAMMA
    )
    long_idx = np.flatnonzero(lengths > 8)
    if len(long_idx):
        block_counts = (lengths[long_idx] - 1) // 8
        range_idx = np.repeat(long_idx, block_counts)
        block_offsets = 8 * concat_ranges(1, block_counts)
        tail_blocks = pack_prefix_bytes(
            data, starts[range_idx] + block_offsets, lengths[range_idx] - block_offsets
        )
        hashes[long_idx] += np.add.reduceat(
            mix(mix(tail_blocks) + block_offsets.astype(np.uint64)),
            lengths_to_offsets(block_counts)[:-1],
        )
    return mix(hashes)


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute the polynomial hash of every window of ``width`` values by repeatedly doubling the length."""
    if len(values) < width:
        return values[:0]
    hashes, length = values, 1
    for bit in bin(width)[3:]:
        hashes = (
            hashes[:-length] * np.uint64(pow(int(GOLDEN_GAMMA), length, 1 << 64))
            + hashes[length:]
        )
        length *= 2
        if bit == "1":
            hashes = hashes[:-1] * GOLDEN_GAMMA + values[length:]
            length += 1
    return hashes


def minimizers(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the position of the minimum in every window of ``width`` hashes, taking the leftmost on ties.

    Identical windows select the same offset, and adjacent windows usually select the same position (Schleimer,
    Wilkerson and Aiken, "Winnowing", 2003), so about ``2 / width`` of all positions represent every window.
    """
    minima = (hashes & ~_POSITION_MASK) | np.arange(len(hashes), dtype=np.uint64)
    length = 1
    while length < width:
        step = min(length, width - length)
        minima = np.minimum(minima[:-step], minima[step:])
        length = length + step
    return (minima & _POSITION_MASK).view(np.int64)
