"""Suffix array construction and longest previous factors for a set of short strings.

The longest previous factor (LPF) of a position is the length of the longest substring that starts
both there and at an earlier position. In suffix order, the best earlier match is the nearest
suffix on either side that has a smaller position (Crochemore and Ilie, 2008).
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from tradebars.llm.arrays import expand_ranges
from tradebars.llm.texts import TextBuffer

# End-of-string sentinel. This byte never appears in valid UTF-8.
TERMINATOR = 0xFF


def longest_previous_factors(
    strings: TextBuffer, min_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the string index, offset and LPF of every suffix of at least ``min_length`` bytes.

    "Previous" means in an earlier string, or at a smaller offset in the same string. Matches never
    cross a string boundary, and those shorter than ``min_length`` are reported as 0.
    """
    sizes = np.diff(strings.bounds)
    string_idx, offset = expand_ranges(np.maximum(sizes - min_length + 1, 0))
    lpf = np.zeros(len(string_idx), np.int64)
    if len(string_idx):
        suffix_array, lcp = _build_suffix_array(strings, string_idx, offset)
        left_lcp = _lcp_with_previous_smaller(suffix_array, lcp, min_length)
        right_lcp = _lcp_with_previous_smaller(
            suffix_array[::-1], lcp[::-1], min_length
        )[::-1]
        lpf[suffix_array] = np.maximum(left_lcp, right_lcp)
    return string_idx, offset, lpf


def _build_suffix_array(
    strings: TextBuffer, string_idx: np.ndarray, offset: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and the longest common prefix (LCP) length of each adjacent pair."""
    sizes = np.diff(strings.bounds)
    width = int(sizes.max()) + 1
    padded = np.full((len(sizes), width + int(offset.max())), TERMINATOR, np.uint8)
    padded[np.arange(padded.shape[1]) < sizes[:, None]] = strings.data
    suffixes = np.ascontiguousarray(
        sliding_window_view(padded, width, axis=1)[string_idx, offset]
    )

    sort_keys = pa.Array.from_buffers(
        pa.binary(width), len(string_idx), [None, pa.py_buffer(suffixes)]
    )
    suffix_array = pc.sort_indices(sort_keys).to_numpy().astype(np.int64)
    suffixes = suffixes[suffix_array]
    lengths = (sizes[string_idx] - offset)[suffix_array]
    mismatches = suffixes[1:] != suffixes[:-1]
    mismatches[:, -1] = True
    return suffix_array, np.minimum(
        mismatches.argmax(axis=1), np.minimum(lengths[1:], lengths[:-1])
    )


def _lcp_with_previous_smaller(
    suffix_array: np.ndarray, lcp: np.ndarray, min_length: int
) -> np.ndarray:
    """Return each suffix's LCP with the nearest preceding suffix that has a smaller position.

    The search is vectorized with pointer jumping: a suffix whose predecessor does not have a smaller
    position takes that predecessor's pointer and the minimum of their two LCP values.
    """
    predecessor = np.arange(len(suffix_array)) - 1
    min_lcp = np.concatenate(([0], lcp))
    active_idx = np.arange(len(suffix_array))
    while len(active_idx):
        active_idx = active_idx[min_lcp[active_idx] >= min_length]
        active_idx = active_idx[
            suffix_array[predecessor[active_idx]] > suffix_array[active_idx]
        ]
        skipped_idx = predecessor[active_idx]
        min_lcp[active_idx] = np.minimum(min_lcp[active_idx], min_lcp[skipped_idx])
        predecessor[active_idx] = predecessor[skipped_idx]
    return np.where(min_lcp >= min_length, min_lcp, 0)
