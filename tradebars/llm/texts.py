"""Represent a block of Arrow strings as one byte array, with words as offset ranges into it.

This avoids creating a Python object per word. Blocks are sized to fit in the CPU cache. A text
above the block size gets its own block, so memory scales with the longest text, not the partition.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tradebars.llm.arrays import counts_to_offsets, expand_ranges, slice_by_weight
from tradebars.llm.hashing import hash_ranges

BLOCK_BYTES = 1 << 18

# Lookup tables mapping each byte to a class. A word is a run of bytes with the same nonzero class.
NON_WHITESPACE_BYTES = bytes(not bytes([b]).isspace() for b in range(256))
ALPHANUMERIC_BYTES = bytes(b > 127 or bytes([b]).isalnum() for b in range(256))
TOKEN_BYTE_CLASSES = bytes(
    a + b for a, b in zip(NON_WHITESPACE_BYTES, ALPHANUMERIC_BYTES)
)


class TextBuffer(NamedTuple):
    """Contiguous UTF-8 texts, where text i is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.bounds) - 1

    def translated(self, table: bytes) -> np.ndarray:
        return np.frombuffer(self.data.tobytes().translate(table), np.uint8)

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, "right") - 1


class WordOffsets(NamedTuple):
    """Byte offsets of the words in a text buffer.

    Word j is ``data[starts[j]:ends[j]]``, and text i contains words ``bounds[i]:bounds[i + 1]``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        return hash_ranges(self.data, self.starts, self.ends)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and first word index of every ``width``-word n-gram in each text."""
        row_indices, word_offsets = expand_ranges(
            np.maximum(self.counts - width + 1, 0)
        )
        return row_indices, self.bounds[row_indices] + word_offsets

    def phrases(self, start_indices: np.ndarray, width: int | np.ndarray) -> pa.Array:
        """Return the ``width`` words starting at each start index, joined by single spaces."""
        widths = np.broadcast_to(width, start_indices.shape)
        phrase_indices, word_offsets = expand_ranges(widths)
        word_indices = start_indices[phrase_indices] + word_offsets
        words = extract_byte_ranges(
            self.data, self.starts[word_indices], self.ends[word_indices]
        )
        word_lists = pa.ListArray.from_arrays(
            pa.array(counts_to_offsets(widths), pa.int32()), words
        )
        return pc.binary_join(word_lists, b" ")


def to_text_buffer(column: pa.Array) -> TextBuffer:
    """Convert a string or binary column to a ``TextBuffer``, treating nulls as empty strings."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return TextBuffer(
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
    )


def blocks(column: pa.Array) -> Iterator[tuple[slice, TextBuffer]]:
    """Split a column into blocks of whole texts, yielding each block's row slice and buffer."""
    data, bounds = to_text_buffer(column)
    for row_slice in slice_by_weight(np.diff(bounds), BLOCK_BYTES):
        offsets = bounds[row_slice.start : row_slice.stop + 1]
        yield row_slice, TextBuffer(
            data[offsets[0] : offsets[-1]], offsets - offsets[0]
        )


def map_text_blocks(
    func: Callable[..., pa.Array], column: pa.Array, *extra_columns: pa.Array
) -> pa.Array:
    """Apply ``func`` to each text block and the matching rows of ``extra_columns``.

    The results are concatenated into an array with one value per row.
    """
    return pa.concat_arrays(
        [
            func(texts, *(col[rows] for col in extra_columns))
            for rows, texts in blocks(column)
        ]
    )


def split_words(
    texts: TextBuffer, class_table: bytes = NON_WHITESPACE_BYTES
) -> WordOffsets:
    byte_classes = texts.translated(class_table)
    is_boundary = np.ones(len(byte_classes) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[texts.bounds] = True
    in_word = byte_classes != 0
    starts = np.flatnonzero(is_boundary[:-1] & in_word)
    ends = np.flatnonzero(is_boundary[1:] & in_word) + 1
    return WordOffsets(texts.data, starts, ends, np.searchsorted(starts, texts.bounds))


def extract_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Copy the given byte ranges into an Arrow binary array."""
    lengths = ends - starts
    offsets = counts_to_offsets(lengths)
    values = data[np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)]
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(starts), buffers).cast(
        pa.binary()
    )
