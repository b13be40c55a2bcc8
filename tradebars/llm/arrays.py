"""Vectorized operations on ranges, groups and lists as flat numpy arrays, for use on executors."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert n range lengths to n + 1 offsets: the start of each range, then the total length."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def expand_ranges(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand range lengths into each element's range index and position within that range."""
    range_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        range_indices,
        np.arange(len(range_indices)) - counts_to_offsets(counts)[range_indices],
    )


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and each row that differs from the previous."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return is_run_start


def run_start_indices(is_run_start: np.ndarray) -> np.ndarray:
    """For each row, return the index of the first row in its run."""
    return np.flatnonzero(is_run_start)[np.cumsum(is_run_start) - 1]


def find_duplicate_indices(values: np.ndarray) -> np.ndarray:
    """Return the indices of all values that occur more than once."""
    order = np.argsort(values)
    is_unique = run_start_mask(values[order])
    is_unique[:-1] &= is_unique[1:]
    return order[~is_unique]


def slice_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices that each total at most ``max_weight`` or contain one element."""
    offsets, start = counts_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_weight, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Compute the minimum of each sliding window of ``width`` values in O(log width) passes."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def merge_ranges(
    row_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent ranges per row, returning them sorted by row and start."""
    row_prefix = row_indices.astype(np.int64) << 32
    start_keys = np.sort(row_prefix + starts)
    end_keys = np.sort(row_prefix + ends)
    is_run_start = np.ones(len(start_keys), bool)
    is_run_start[1:] = start_keys[1:] > end_keys[:-1]
    start_keys = start_keys[is_run_start]
    end_keys = end_keys[np.roll(is_run_start, -1)]
    return start_keys >> 32, start_keys.astype(np.int32), end_keys.astype(np.int32)


def build_list_array(
    row_indices: np.ndarray, values: pa.Array, num_rows: int
) -> pa.ListArray:
    """Group values into one list per row. The values must be sorted by row index."""
    offsets = counts_to_offsets(np.bincount(row_indices, minlength=num_rows))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def build_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def build_span_lists(
    row_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray, num_rows: int
) -> pa.ListArray:
    return build_list_array(
        row_indices,
        build_struct_array(start=starts.astype(np.int32), end=ends.astype(np.int32)),
        num_rows,
    )


def list_parent_indices(column: pa.ListArray) -> np.ndarray:
    """Return the row index of every element in a list column."""
    return np.repeat(
        np.arange(len(column)), column.value_lengths().fill_null(0).to_numpy()
    )


def flatten_spans(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten a column of span lists into arrays of row indices, starts and ends."""
    starts, ends = column.flatten().flatten()
    return list_parent_indices(column), starts.to_numpy(), ends.to_numpy()


def merge_spans(column: pa.Array) -> pa.Array:
    """Merge overlapping or adjacent spans within each row."""
    return build_span_lists(*merge_ranges(*flatten_spans(column)), len(column))


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str, target_rows: int
) -> Iterator[pa.RecordBatch]:
    """Resize batches sorted by ``key`` to about ``target_rows`` rows without splitting a group."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        group_starts = np.flatnonzero(run_start_mask(buffer[key].to_numpy()))
        for group_slice in slice_by_weight(np.diff(group_starts), target_rows):
            yield buffer[
                group_starts[group_slice.start] : group_starts[group_slice.stop]
            ]
        buffer = buffer[group_starts.max(initial=0) :]
    if buffer is not None and len(buffer):
        yield buffer


def find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """For each node from 0 to ``num_nodes`` - 1, find the smallest node in its connected component."""
    root = np.arange(num_nodes)
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        roots_differ = root[left] != root[right]
        left = root[left[roots_differ]]
        right = root[right[roots_differ]]
    return root
