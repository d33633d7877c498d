"""Blockwise suffix sorting with a difference cover (Kärkkäinen, 2007).

A difference cover modulo v is a set of residues whose differences take every value. So for any two
positions there is a shift below v that moves both into the *sample*, the positions with those
residues. Once the sample suffixes are ranked, two suffixes that share their first v bytes can be
ordered with a single rank comparison, regardless of the length of their common prefix.

The full suffix array is never materialized. Splitter suffixes partition it into buckets that are
sorted one at a time, so sorting needs only the text, the ranks of a seventh of it, and one bucket.
"""

from collections.abc import Iterator

import numpy as np

from coverbook.llm.arrays import run_starts, sliding_windows

# A minimum-size difference cover modulo 64.
COVER_PERIOD = 64
DIFFERENCE_COVER = np.array([0, 1, 2, 5, 14, 16, 34, 42, 59])

BUCKET_SUFFIXES = 1 << 17
_SPLITTER_CANDIDATES = 32

# The shifts that move each residue into the cover, and the smallest common shift for each pair.
_COVERED = np.isin(
    np.add.outer(np.arange(COVER_PERIOD), np.arange(COVER_PERIOD)) % COVER_PERIOD,
    DIFFERENCE_COVER,
)
_SHIFTS = (_COVERED[:, None] & _COVERED[None, :]).argmax(axis=2)
_COVER_INDEX = np.searchsorted(DIFFERENCE_COVER, np.arange(COVER_PERIOD))


class SuffixSorter:
    """Sorts any subset of a text's suffixes, identified by their start positions."""

    def __init__(self, text: np.ndarray):
        self._heads = sliding_windows(
            np.concatenate([text, np.zeros(COVER_PERIOD, np.uint8)]), f"S{COVER_PERIOD}"
        )
        sample = np.add.outer(
            np.arange(0, len(text), COVER_PERIOD), DIFFERENCE_COVER
        ).ravel()
        self._ranks = np.empty(np.count_nonzero(sample < len(text)), np.int64)
        self._rank_sample(sample[: len(self._ranks)])

    def sorted_buckets(
        self, positions: np.ndarray, bucket_size: int = BUCKET_SUFFIXES
    ) -> Iterator[np.ndarray]:
        """Yield the suffix array of distinct ``positions`` in buckets of up to ``bucket_size``."""
        pending = [positions] if len(positions) else []
        while pending:
            bucket = pending.pop()
            if len(bucket) <= bucket_size:
                yield self._sorted(bucket)
                continue
            candidates = self._sorted(
                bucket[:: max(1, len(bucket) // _SPLITTER_CANDIDATES)]
            )
            splitter = candidates[len(candidates) // 2]
            chunks = np.split(bucket, range(bucket_size, len(bucket), bucket_size))
            is_before = np.concatenate(
                [self._precede(chunk, splitter) for chunk in chunks]
            )
            pending += [bucket[~is_before], bucket[is_before]]

    def _rank_sample(self, sample: np.ndarray) -> None:
        """Rank the sample by the first `COVER_PERIOD` bytes, then break ties by prefix doubling."""
        prefixes = self._heads[sample]
        tied = np.argsort(prefixes)
        slots = np.arange(len(sample))
        is_start = run_starts(prefixes[tied])
        step = len(DIFFERENCE_COVER)
        while len(tied):
            self._ranks[tied] = slots[is_start][np.cumsum(is_start) - 1]
            tie_mask = _is_tied(is_start)
            tied, slots = tied[tie_mask], slots[tie_mask]
            keys = (self._ranks[tied] << 32) + self._rank_of(tied + step)
            order = np.argsort(keys)
            tied = tied[order]
            is_start = run_starts(keys[order])
            step *= 2

    def _rank_of(self, indices: np.ndarray) -> np.ndarray:
        """Look up ranks by sample index. Indices past the end get decreasing negative ranks."""
        last = len(self._ranks) - 1
        return np.where(
            indices <= last, self._ranks.take(indices, mode="clip"), last - indices
        )

    def _break_tie(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare suffixes that share their first `COVER_PERIOD` bytes.

        Returns -1 if ``left`` sorts first, 1 if ``right`` does, and 0 if they are the same suffix.
        """
        shifts = _SHIFTS[left % COVER_PERIOD, right % COVER_PERIOD]
        left_ranks, right_ranks = (
            self._rank_of(
                shifted // COVER_PERIOD * len(DIFFERENCE_COVER)
                + _COVER_INDEX[shifted % COVER_PERIOD]
            )
            for shifted in (left + shifts, right + shifts)
        )
        return np.sign(left_ranks - right_ranks)

    def _precede(self, positions: np.ndarray, splitter: np.int64) -> np.ndarray:
        prefixes = self._heads[positions]
        splitter_prefix = self._heads[splitter : splitter + 1]
        is_before = prefixes < splitter_prefix
        tie_mask = prefixes == splitter_prefix
        is_before[tie_mask] = self._break_tie(positions[tie_mask], splitter) < 0
        return is_before

    def _sorted(self, bucket: np.ndarray) -> np.ndarray:
        """Sort by the first `COVER_PERIOD` bytes, then quicksort all ties at once by rank."""
        bucket = bucket[np.argsort(self._heads[bucket])]
        slots = np.arange(len(bucket))
        is_start = run_starts(self._heads[bucket])
        while (tie_mask := _is_tied(is_start)).any():
            slots = slots[tie_mask]
            is_start = is_start[tie_mask]
            tied = bucket[slots]
            run_ids = np.cumsum(is_start) - 1
            starts = np.flatnonzero(is_start)
            pivots = tied[starts + np.diff(starts, append=len(tied)) // 2]
            keys = 3 * run_ids + self._break_tie(tied, pivots[run_ids])
            order = np.argsort(keys, kind="stable")
            bucket[slots], is_start = tied[order], run_starts(keys[order])
        return bucket


def _is_tied(is_start: np.ndarray) -> np.ndarray:
    """Given a mask of run starts, return a mask of the elements in runs longer than one."""
    return ~(is_start & np.roll(is_start, -1))


def find_repeated_prefixes(
    text: np.ndarray,
    positions: np.ndarray,
    length: int,
    bucket_size: int = BUCKET_SUFFIXES,
) -> np.ndarray:
    """Return a mask of the positions whose ``length``-byte prefix also occurs at an earlier one.

    Suffixes with equal prefixes are adjacent in the suffix array. The earliest position in a
    bucket's last run is carried over to the next bucket, where the run may continue.
    """
    prefixes = sliding_windows(text, f"S{length}")
    is_duplicate = np.zeros(len(text), bool)
    carryover = positions[:0]
    for bucket in SuffixSorter(text).sorted_buckets(positions, bucket_size):
        bucket = np.concatenate([carryover, bucket])
        is_start = run_starts(prefixes[bucket])
        earliest = np.minimum.reduceat(bucket, np.flatnonzero(is_start))
        is_duplicate[bucket] = bucket != earliest[np.cumsum(is_start) - 1]
        carryover = earliest[-1:]
    return is_duplicate[positions]
