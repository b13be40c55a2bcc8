"""Vectorized 64-bit hashing of byte ranges and token windows. All arithmetic is modulo 2**64."""

import numpy as np

from tradebars.llm.arrays import counts_to_offsets, expand_ranges

# Odd multipliers: 2**64 divided by the golden ratio, and the two SplitMix64 finalizer constants.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
MIX_MULTIPLIER_1 = 0xBF58476D1CE4E5B9
MIX_MULTIPLIER_2 = 0x94D049BB133111EB


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixer, so every output bit depends on all input bits."""
    values = values.astype(np.uint64) + GOLDEN_GAMMA
    values ^= values >> 30
    values *= MIX_MULTIPLIER_1
    values ^= values >> 27
    values *= MIX_MULTIPLIER_2
    values ^= values >> 31
    return values


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset, zero-padding past the end."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.ndarray(len(data), "<u8", padded, strides=1)


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash the bytes in each range."""
    lengths = ends - starts
    chunk_counts = (lengths + 7) >> 3
    range_indices, chunk_indices = expand_ranges(chunk_counts)
    byte_offsets = starts[range_indices] + 8 * chunk_indices
    excess_bits = (8 * np.maximum(byte_offsets + 8 - ends[range_indices], 0)).astype(
        np.uint64
    )
    sums = _prefix_sums(
        mix64(
            (sliding_uint64(data)[byte_offsets] << excess_bits) ^ mix64(chunk_indices)
        )
    )
    return mix64(
        np.diff(sums[counts_to_offsets(chunk_counts)]) + lengths.astype(np.uint64)
    )


def rabin_karp(
    token_hashes: np.ndarray,
    starts: np.ndarray,
    width: int | np.ndarray,
    base: int = GOLDEN_GAMMA,
) -> np.ndarray:
    """Compute the polynomial hash of ``width`` token hashes from each start, then apply ``mix64``.

    The rolling hash is vectorized over all windows: each window's hash is the difference of two
    prefix sums, divided by the power of ``base`` at its start.
    """
    sums = _prefix_sums(token_hashes * _powers(base, len(token_hashes)))
    inverse_powers = _powers(pow(base, -1, 2**64), len(token_hashes))
    return mix64((sums[starts + width] - sums[starts]) * inverse_powers[starts])


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    return np.concatenate((np.zeros(1, np.uint64), np.cumsum(values)))
