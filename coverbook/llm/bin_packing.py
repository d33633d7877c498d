"""Bin packing on a histogram of lengths: dominance reduction, then best-fit decreasing.

Bins with the same contents are processed together, so time and memory depend on the capacity rather
than the number of items. A *histogram* is an array of item counts indexed by length.
"""

from bisect import bisect_left, insort
from collections import Counter
from typing import NamedTuple

import numpy as np


class BinPattern(NamedTuple):
    """A count of ``bins`` sharing the same ``contents``, given as (length, items per bin) pairs."""

    contents: tuple[tuple[int, int], ...]
    bins: int


def fix_dominant_sets(
    histogram: np.ndarray, capacity: int
) -> tuple[list[BinPattern], np.ndarray]:
    """Return bins of up to three items from an optimal packing, and the remaining histogram.

    Implements the reduction of Martello and Toth (1990). Set A dominates set B if B can be
    partitioned into subsets that each fit in place of one item of A. A set that dominates every set
    an item could share a bin with is fixed permanently. Removing items only eliminates
    alternatives, so the same set is fixed as many times as the item counts allow.
    """
    histogram, fixed_patterns = histogram.copy(), []
    for length in np.flatnonzero(histogram)[::-1].tolist():
        while histogram[length]:
            dominant_lengths = _find_dominant_lengths(
                histogram, length, capacity - length
            )
            if dominant_lengths is None:
                break
            contents = tuple(Counter([length, *dominant_lengths]).items())
            n_bins = min(int(histogram[size]) // per_bin for size, per_bin in contents)
            for size, per_bin in contents:
                histogram[size] -= n_bins * per_bin
            fixed_patterns.append(BinPattern(contents, n_bins))
    return fixed_patterns, histogram


def _find_dominant_lengths(
    histogram: np.ndarray, length: int, residual: int
) -> list[int] | None:
    """Return lengths that optimally fill a bin's ``residual`` capacity, or None if unproven."""
    lengths = np.arange(residual + 1)
    available_counts = histogram[: residual + 1] - (lengths == length)
    sizes = np.repeat(lengths, np.minimum(available_counts, 3))
    if not len(sizes):
        return []
    largest = int(sizes[-1])
    if largest == residual or len(sizes) == 1 or sizes[:2].sum() > residual:
        return [largest]
    if len(sizes) > 2 and sizes[:3].sum() <= residual:
        return None

    # At most two more items fit. Pair each item with the largest preceding item that fits with it.
    pair_idx = (
        np.minimum(
            np.searchsorted(sizes, residual - sizes, "right"), np.arange(len(sizes))
        )
        - 1
    )
    larger = sizes[pair_idx >= 0]
    smaller = sizes[pair_idx[pair_idx >= 0]]
    undominated = smaller[larger + smaller > largest]
    if not len(undominated):
        return [largest]
    if larger[-1] == largest and smaller[-1] == undominated.max():
        return [largest, int(smaller[-1])]
    return None


def pack_best_fit(histogram: np.ndarray, capacity: int) -> list[BinPattern]:
    """Pack with best-fit decreasing: assign each item, longest first, to the fullest bin it fits."""
    open_bins: list[tuple[int, BinPattern]] = []
    for length in np.flatnonzero(histogram)[::-1].tolist():
        n_remaining = int(histogram[length])
        while n_remaining:
            best_idx = bisect_left(open_bins, (length,))
            new_bins = (capacity, BinPattern((), n_remaining))
            residual, (contents, n_bins) = (
                open_bins.pop(best_idx) if best_idx < len(open_bins) else new_bins
            )
            # The selected bin remains the best fit as long as another item of this length fits.
            per_bin = min(residual // length, n_remaining)
            n_filled = min(n_bins, n_remaining // per_bin)
            insort(
                open_bins,
                (
                    residual - per_bin * length,
                    BinPattern((*contents, (length, per_bin)), n_filled),
                ),
            )
            if contents and n_filled < n_bins:
                insort(open_bins, (residual, BinPattern(contents, n_bins - n_filled)))
            n_remaining -= n_filled * per_bin
    return [pattern for _, pattern in open_bins]
