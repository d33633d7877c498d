"""Tests for Gear-hash content-defined chunking and chunk-level deduplication."""

from collections import Counter
from itertools import pairwise

import numpy as np

from coverbook.llm import queries
from coverbook.llm.arrays import sizes_to_bounds
from coverbook.llm.chunk_dedup import (
    GEAR,
    ChunkingConfig,
    _digest_chunks,
    gear_hashes,
    remove_repeated_chunks,
)
from tests.llm.corpora import (
    to_row_multiset,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    make_repeated_passage_rows,
    make_duplicate_slice_batches,
    with_clashing_columns,
)


def get_chunk_boundaries(*texts: bytes) -> list[int]:
    data = np.frombuffer(b"".join(texts), np.uint8)
    return (
        ChunkingConfig()
        .cuts(data, sizes_to_bounds(np.array([len(text) for text in texts])))
        .tolist()
    )


def split_into_chunks(text: bytes) -> list[bytes]:
    return [text[start:stop] for start, stop in pairwise(get_chunk_boundaries(text))]


def brute_force_dedup(rows: list[tuple], min_bytes: int = 128) -> Counter:
    """Return a multiset of (doc_id, deduplicated text), comparing chunk spans by raw bytes."""
    seen, results = set(), {}
    texts = [(row[0], (row[1] or "").encode()) for row in rows]
    for doc_id, text in sorted(
        set(texts), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        boundaries, removed = get_chunk_boundaries(text), np.zeros(len(text), bool)
        for i, start in enumerate(boundaries):
            stop = next(
                (end for end in boundaries[i:] if end >= start + min_bytes), start
            )
            removed[start:stop] |= text[start:stop] in seen
            seen.add(text[start:stop])
        results[doc_id, text] = (
            np.frombuffer(text, np.uint8)[~removed].tobytes().decode()
        )
    return Counter((doc_id, results[doc_id, text]) for doc_id, text in texts)


def test_gear_hashes_match_rolling_recurrence():
    data = generate_text(1, 50).encode()
    rolling_hash = 0
    expected = []
    for byte in data:
        rolling_hash = ((rolling_hash << 1) + int(GEAR[byte])) & 0xFFFF
        expected.append(rolling_hash)
    assert gear_hashes(np.frombuffer(data, np.uint8)).tolist() == expected


def test_insertion_changes_only_nearby_chunks():
    text = generate_text(2, 2000).encode()
    middle = text.index(b" ", 5000)
    before = split_into_chunks(text)
    after = split_into_chunks(text[:middle] + b" inserted" + text[middle:])
    assert len(before) > 400
    assert 1 <= (Counter(before) - Counter(after)).total() <= 4


def test_chunks_are_bounded_valid_utf8_and_independent_of_adjacent_texts():
    texts = [(row[1] or "").encode() for row in make_edge_case_rows()] + [
        "漢".encode() * 500,
        b"a" * 999,
    ]
    for chunk in (chunk for text in texts for chunk in split_into_chunks(text)):
        assert 0 < len(chunk.decode().encode()) <= ChunkingConfig().max_bytes + 3
    joined = b"".join(texts)
    batch_chunks = [
        joined[start:stop] for start, stop in pairwise(get_chunk_boundaries(*texts))
    ]
    assert batch_chunks == [
        chunk for text in texts for chunk in split_into_chunks(text)
    ]


def test_removes_shared_passages_from_all_but_first_document(spark):
    passages = [generate_text(1000 + n, 51) for n in range(40)]
    rows = [
        (
            n,
            f"{generate_text(n, 30 + n % 7)} {passages[n % 40]} {generate_text(500 + n, 30)}",
        )
        for n in range(120)
    ]
    for row in remove_repeated_chunks(make_documents_df(spark, rows)).collect():
        passage_size = len(passages[row.doc_id % 40].encode())
        if row.doc_id < 40:
            assert (row.text, row.spans) == (rows[row.doc_id][1], [])
        else:
            assert passage_size / 2 < row.n_removed <= passage_size + 4


def test_edge_cases_and_hot_key_match_brute_force(strained):
    long_text = generate_text(6, 170_000)
    rows = (
        make_edge_case_rows()
        + [(n, generate_text(3, 60)) for n in range(100)]
        + [(200, "ab" * 900)]
    )
    rows += [
        (201, long_text[:30_000]),
        (202, generate_text(7, 20) + long_text[777:9000]),
    ]
    result_df = remove_repeated_chunks(
        with_clashing_columns(make_documents_df(strained, rows))
    )
    assert to_row_multiset(result_df, "doc_id", "text") == brute_force_dedup(rows)


def test_duplicates_across_slices_match_brute_force(finely_sliced):
    rows = make_repeated_passage_rows()
    result_df = remove_repeated_chunks(
        make_documents_df(finely_sliced, rows, partitions=1)
    )
    assert to_row_multiset(result_df, "doc_id", "text") == brute_force_dedup(rows)


def test_task_emits_hot_digest_at_most_twice():
    digest_counts = Counter()
    for batch in _digest_chunks(
        iter(make_duplicate_slice_batches(50)), 128, ChunkingConfig()
    ):
        digest_counts.update(zip(np.asarray(batch["high"]), np.asarray(batch["low"])))
    assert max(digest_counts.values()) == 2


def test_detects_duplicate_at_end_of_long_text(spark):
    text = generate_text(8, 200_000)
    (row,) = remove_repeated_chunks(
        make_documents_df(spark, [(1, text + text[500:1500])])
    ).collect()
    assert row.text.startswith(text) and 850 < row.n_removed <= len(
        text[500:1500].encode()
    )


def test_query_removes_no_more_than_suffix_array_dedup(spark, sample_data):
    data_dir = str(sample_data / "sf0.001")
    exact = dict(
        queries.suffix_array_dedup(spark, data_dir)
        .select("doc_id", "n_removed")
        .collect()
    )
    actual = dict(
        queries.substring_dedup(spark, data_dir).select("doc_id", "n_removed").collect()
    )
    assert actual.keys() == exact.keys()
    assert all(actual[doc_id] <= removed for doc_id, removed in exact.items())
    assert sum(actual.values()) > 0.7 * sum(exact.values())
