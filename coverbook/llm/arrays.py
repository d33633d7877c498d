"""Vectorized helpers for texts or lists stored as a flat array plus offsets (``bounds``)."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view of ``texts`` and their offsets. Texts must be non-null."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def split_bytes(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a binary array from flat bytes and offsets. Inverse of `flatten_bytes`."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of ``lists`` and their offsets, treating null lists as empty."""
    return lists.flatten().to_numpy(), sizes_to_bounds(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def split_lists(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """Build a list array from flat values and offsets. Inverse of `flatten_lists`."""
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert sizes of contiguous items to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def find_item_indices(positions: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the index of the item that contains each position."""
    return np.searchsorted(bounds, positions, side="right") - 1


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each index ``i`` repeated ``counts[i]`` times, and each repeat's 0-based ordinal."""
    indices = np.repeat(np.arange(len(counts)), counts)
    return indices, np.arange(len(indices)) - sizes_to_bounds(counts)[indices]


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of rows that differ from the previous row. The first row is always True."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def sorted_distinct(batch: pa.RecordBatch, keys: Sequence[str]) -> pa.RecordBatch:
    """Sort the batch by the ``keys`` columns and deduplicate on them."""
    batch = batch.sort_by([(key, "ascending") for key in keys])
    return batch.filter(run_starts(*[batch[key].to_numpy() for key in keys]))


def sliding_windows(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return a strided view with one ``dtype`` value per byte offset where a full value fits."""
    count = max(0, len(data) - np.dtype(dtype).itemsize + 1)
    return np.ndarray(count, dtype, data, strides=(1,))


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Compute the minimum of each window of ``width`` values in O(log width) passes."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def slice_by_size(bounds: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of items totaling at most ``max_size``. An oversized item gets its own slice."""
    start = 0
    while start < len(bounds) - 1:
        stop = max(start + 1, int(find_item_indices(bounds[start] + max_size, bounds)))
        yield slice(start, stop)
        start = stop


class BoundedCounter:
    """Bounded-memory counter of the latest batch's keys and the ``capacity`` most frequent keys."""

    def __init__(self, capacity: int = 1 << 15):
        self._capacity = capacity
        self._keys = self._counts = np.zeros(0, np.int64)

    def add(self, keys: np.ndarray) -> np.ndarray:
        """Count ``keys`` and return a lower bound on each key's count before this call."""
        unique_keys, inverse = np.unique(
            np.concatenate([self._keys, keys]), return_inverse=True
        )
        tracked_indices, added_indices = np.split(inverse, [len(self._keys)])
        prior_counts = np.zeros(len(unique_keys), np.int64)
        prior_counts[tracked_indices] = self._counts
        totals = prior_counts + np.bincount(added_indices, minlength=len(unique_keys))
        keep_mask = totals > prior_counts
        keep_mask[np.argsort(-totals, kind="stable")[: self._capacity]] = True
        self._keys, self._counts = unique_keys[keep_mask], totals[keep_mask]
        return prior_counts[added_indices]
