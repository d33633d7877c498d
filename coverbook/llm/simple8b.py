"""Simple-8b: word-aligned encoding of unsigned integers (Anh and Moffat, 2010).

The top 4 bits of a 64-bit word select how many values its 60-bit payload holds, with the first
value in the lowest bits. Selectors 0 and 1 encode runs of zeros and have an empty payload. A value
that needs more than 60 bits is *escaped*: it is stored as a raw word after the last block and
replaced by a selector 0 word that holds the 1-based index of that raw word.

No word spans two blocks of `BLOCK_VALUES` values, so the block offsets allow any range of blocks to
be decoded independently. Encoding and decoding are vectorised, one selector at a time.
"""

from typing import NamedTuple

import numpy as np

from coverbook.llm.arrays import sizes_to_bounds

# Values per word and bits per value, indexed by selector.
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60], np.uint64)

BLOCK_VALUES = 1024

_PAYLOAD_BITS = np.uint64(60)
_SINGLE = len(COUNTS) - 1


class PackedValues(NamedTuple):
    """Simple-8b encoded values. Block i is ``words[offsets[i] : offsets[i + 1]]``."""

    words: np.ndarray
    offsets: np.ndarray


def encode(values: np.ndarray) -> PackedValues:
    """Encode the values, greedily packing as many as possible into each word."""
    best_selectors = _choose_selectors(values)
    starts = _find_word_starts(best_selectors)
    selectors = best_selectors[starts]
    words = selectors.astype(np.uint64) << _PAYLOAD_BITS
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        value_starts = starts[word_indices]
        payloads = np.zeros(len(word_indices), np.uint64)
        for slot, shift in _slot_offsets(selector):
            payloads |= values[value_starts + slot].astype(np.uint64) << shift
        words[word_indices] |= payloads

    first_values = values[starts].astype(np.uint64)
    escaped = np.flatnonzero(first_values >> _PAYLOAD_BITS)
    words[escaped] = np.arange(1, len(escaped) + 1)
    offsets = np.searchsorted(
        starts, np.arange(0, len(values) + BLOCK_VALUES, BLOCK_VALUES)
    )
    return PackedValues(np.concatenate([words, first_values[escaped]]), offsets)


def decode(
    packed: PackedValues, first_block: int = 0, stop_block: int = -1
) -> np.ndarray:
    """Decode the blocks in ``[first_block, stop_block)``, or all blocks by default."""
    words = packed.words[packed.offsets[first_block] : packed.offsets[stop_block]]
    selectors = (words >> _PAYLOAD_BITS).astype(np.uint8)
    escaped = np.flatnonzero((selectors == 0) & (words != 0))
    selectors[escaped] = _SINGLE
    bounds = sizes_to_bounds(COUNTS[selectors])
    values = np.zeros(bounds[-1], np.uint64)
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        value_starts = bounds[word_indices]
        payloads = words[word_indices]
        mask = (np.uint64(1) << BITS[selector]) - np.uint64(1)
        for slot, shift in _slot_offsets(selector):
            values[value_starts + slot] = (payloads >> shift) & mask

    raw_words = packed.words[packed.offsets[-1] :]
    values[bounds[escaped]] = raw_words[words[escaped] - np.uint64(1)]
    return values


def _slot_offsets(selector: int) -> list[tuple[int, np.uint64]]:
    """Return the index and bit offset of each payload slot. Zero-run selectors have no slots."""
    bits = BITS[selector]
    return [
        (slot, np.uint64(slot) * bits)
        for slot in range(COUNTS[selector] if bits else 0)
    ]


def _choose_selectors(values: np.ndarray) -> np.ndarray:
    """Return the selector that packs the most values into a word starting at each position."""
    selectors = np.full(len(values), _SINGLE, np.uint8)
    block_remaining = np.resize(
        np.arange(BLOCK_VALUES, 0, -1, dtype=np.int16), len(values)
    )
    maxima = values
    for selector in reversed(range(_SINGLE)):
        count = int(COUNTS[selector])
        step = COUNTS[selector] - COUNTS[selector + 1]
        maxima = np.maximum(maxima[:-step], maxima[step:])
        fits = (maxima < 1 << int(BITS[selector])) & (
            block_remaining[: len(maxima)] >= count
        )
        if not fits.any():
            break
        # Values that fit one selector also fit every higher selector.
        selectors[: len(fits)] -= fits
    return selectors


def _find_word_starts(selectors: np.ndarray) -> np.ndarray:
    """Return the index of each word's first value, scanning all blocks at once."""
    is_start = np.zeros(len(selectors) + 1, bool)
    is_start[-1] = True
    positions = np.arange(0, len(selectors), BLOCK_VALUES)
    while len(positions):
        is_start[positions] = True
        positions = positions + COUNTS[selectors[positions]]
        positions = positions[~is_start[positions]]
    return np.flatnonzero(is_start[:-1])
