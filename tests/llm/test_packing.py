"""Tests for bin-packing reduction, best-fit decreasing and sequence packing."""

from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate
from zlib import crc32

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from coverbook.llm import queries
from coverbook.llm.bin_packing import pack_best_fit, fix_dominant_sets
from coverbook.llm.packing import assemble_sequences, pack_documents
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)

CAPACITY = 40


def build_length_histogram(items: list[int], capacity: int = CAPACITY) -> np.ndarray:
    return np.bincount(np.array(items, int), minlength=capacity + 1)


def expand_patterns_to_bins(patterns: list) -> list[list[int]]:
    return [
        sorted(length for length, n_items in contents for _ in range(n_items))
        for contents, n_bins in patterns
        for _ in range(n_bins)
    ]


@cache
def fewest_bins(items: tuple[int, ...], rooms: tuple[int, ...] = ()) -> int:
    if not items:
        return len(rooms)
    choices = [
        (*rooms[:n], free_space - items[0], *rooms[n + 1 :])
        for n, free_space in enumerate((*rooms, CAPACITY))
    ]
    return min(
        fewest_bins(items[1:], tuple(sorted(residuals)))
        for residuals in choices
        if min(residuals) >= 0
    )


@given(st.lists(st.integers(4, 30), max_size=10))
@settings(deadline=None, max_examples=400)
def test_fixing_dominant_sets_preserves_optimal_bin_count(items):
    fixed_patterns, remaining_counts = fix_dominant_sets(
        build_length_histogram(items), CAPACITY
    )
    bins = expand_patterns_to_bins(fixed_patterns)
    remaining = np.repeat(np.arange(CAPACITY + 1), remaining_counts).tolist()
    assert sorted(sum(bins, remaining)) == sorted(items)
    assert all(sum(contents) <= CAPACITY for contents in bins)
    assert len(bins) + fewest_bins(tuple(remaining[::-1])) == fewest_bins(
        tuple(sorted(items)[::-1])
    )


def test_reduction_fixes_singles_pairs_and_triples():
    fixed_patterns, remaining_counts = fix_dominant_sets(
        build_length_histogram([99, 70, 30, 50, 26, 22, 21, 20], 100), 100
    )
    assert expand_patterns_to_bins(fixed_patterns) == [
        [99],
        [30, 70],
        [22, 26, 50],
        [20, 21],
    ]
    assert not remaining_counts.any()


@given(st.lists(st.integers(1, CAPACITY), max_size=12), st.integers(1, 9))
def test_histogram_best_fit_matches_per_item_best_fit(lengths, repeats):
    items, loads = lengths * repeats, []
    for item in sorted(items, reverse=True):
        best_load = max((load for load in loads if load + item <= CAPACITY), default=0)
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + item)
    bins = expand_patterns_to_bins(
        pack_best_fit(build_length_histogram(items), CAPACITY)
    )
    assert sorted(map(sum, bins)) == sorted(loads)
    assert sorted(sum(bins, [])) == sorted(items)


def test_pattern_count_is_bounded_for_billions_of_items():
    histogram = np.random.default_rng(0).integers(10**9, size=2049) * (
        np.arange(2049) > 0
    )
    fixed_patterns, remaining_counts = fix_dominant_sets(histogram, 2048)
    assert len(fixed_patterns + pack_best_fit(remaining_counts, 2048)) < 4 * 2048


def test_edge_cases_are_split_and_packed_contiguously(strained, encoding, plain_ids):
    rows = (
        make_edge_case_rows()
        + [(n, generate_text(n, n % 50)) for n in range(150)]
        + [(7, " a" * 127)]
    )
    packed_df = pack_documents(
        with_clashing_columns(make_documents_df(strained, rows)), encoding, 64
    )
    pieces = packed_df.collect()
    expected = Counter()
    by_sequence = defaultdict(list)
    for doc_id, text, *_ in rows:
        ids = np.array(plain_ids(text), "<u4")
        stops = range((len(ids) - 1) % 64 + 1, len(ids) + 1, 64)
        for piece, (start, stop) in enumerate(zip([0, *stops], stops)):
            expected[
                doc_id, piece, start, stop - start, crc32(ids[start:stop].tobytes())
            ] += 1
    assert (
        Counter((p.doc_id, p.piece, p.start, p.length, p.ids_crc32) for p in pieces)
        == expected
    )

    for piece in sorted(pieces, key=lambda piece: piece.offset):
        by_sequence[piece.sequence_id].append(piece)
    sequences = assemble_sequences(packed_df).collect()
    assert sorted(row.sequence_id for row in sequences) == list(range(len(by_sequence)))
    for sequence in sequences:
        sequence_pieces = by_sequence[sequence.sequence_id]
        assert [piece.offset for piece in sequence_pieces] == [
            0,
            *accumulate(sequence.lengths[:-1]),
        ]
        assert all(crc32(piece.ids) == piece.ids_crc32 for piece in sequence_pieces)
        assert sequence.ids == b"".join(piece.ids for piece in sequence_pieces)
        assert len(sequence.ids) <= 4 * 64


def test_query_sequence_count_is_near_lower_bound(spark, sample_data):
    packed_df = queries.best_fit_packing(spark, str(sample_data / "sf0.01"))
    n_sequences, n_tokens = packed_df.selectExpr(
        "count(DISTINCT sequence_id)", "sum(length)"
    ).first()
    assert n_tokens / 2048 <= n_sequences <= 1.005 * n_tokens / 2048 + 1
