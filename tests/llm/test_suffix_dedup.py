"""Tests for difference-cover suffix sorting and substring deduplication against brute force."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from coverbook.llm import queries
from coverbook.llm.documents import read_documents
from coverbook.llm.suffix_dedup import _find_runs, remove_repeated_strings
from coverbook.llm.suffix_sort import (
    DIFFERENCE_COVER,
    COVER_PERIOD,
    SuffixSorter,
    find_repeated_prefixes,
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

# Repeating short strings from a small alphabet gives common prefixes far longer than COVER_PERIOD.
_STRINGS = st.lists(st.sampled_from([0, 1, 97, 255]), min_size=1, max_size=5).map(bytes)
REPETITIVE_BYTES = st.lists(st.tuples(_STRINGS, st.integers(1, 90)), max_size=5).map(
    lambda parts: b"".join(string * repeats for string, repeats in parts)
)


def brute_force_dedup(rows: list[tuple], length: int) -> list[tuple]:
    """Return (doc_id, byte count, removed byte count, removed spans, retained bytes) per row."""
    seen, results = set(), {}
    texts = [(row[0], (row[1] or "").encode()) for row in rows]
    for doc_id, text in sorted(
        set(texts), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        removed = np.zeros(len(text), bool)
        for start in range(len(text) - length + 1):
            if text[start : start + length] in seen:
                removed[start : start + length] = True
            seen.add(text[start : start + length])
        bounds = np.flatnonzero(np.diff(removed, prepend=False, append=False)).tolist()
        retained = np.frombuffer(text, np.uint8)[~removed].tobytes()
        results[doc_id, text] = (
            int(removed.sum()),
            tuple(zip(bounds[::2], bounds[1::2])),
            retained,
        )
    return [(doc_id, len(text), *results[doc_id, text]) for doc_id, text in texts]


def assert_matches_brute_force(docs, rows: list[tuple], length: int, **options) -> None:
    actual = remove_repeated_strings(docs, length, **options).collect()
    actual = [
        (*row[:3], tuple(map(tuple, row.spans)), bytes(row.kept)) for row in actual
    ]
    assert Counter(actual) == Counter(brute_force_dedup(rows, length))


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % COVER_PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(COVER_PERIOD))


@given(REPETITIVE_BYTES, st.sampled_from([1, 40, 10_000]), st.integers(1, 3))
@settings(deadline=None, max_examples=60)
def test_sorted_buckets_concatenate_to_suffix_array(text, bucket_size, stride):
    positions = np.arange(0, len(text), stride)
    buckets = list(
        SuffixSorter(np.frombuffer(text, np.uint8)).sorted_buckets(
            positions, bucket_size
        )
    )
    assert all(len(bucket) <= bucket_size for bucket in buckets)
    expected = sorted(positions, key=lambda pos: text[pos:])
    assert [pos for bucket in buckets for pos in bucket] == expected


@given(REPETITIVE_BYTES, st.sampled_from([3, 64, 100]))
@settings(deadline=None, max_examples=60)
def test_detects_repeated_prefixes_across_buckets(text, length):
    positions = np.arange(max(0, len(text) - length + 1))
    actual = find_repeated_prefixes(
        np.frombuffer(text, np.uint8), positions, length, bucket_size=16
    )
    assert actual.tolist() == [
        text.index(text[pos : pos + length]) < pos for pos in positions
    ]


def test_removes_min_length_matches_without_spanning_document_boundaries(spark):
    passage = "".join(random.Random(1).choices("abcdefghij", k=300))
    rows = [
        (5, f"[{passage[:100]}]"),
        (1, passage),
        (6, f"({passage[100:199]})"),
        (2, "X" * 20 + passage[:60]),
        (3, passage[60:120] + "Y" * 20),
        (7, "Z" * 100),
        (8, "W" * 101),
    ]
    deduped_df = remove_repeated_strings(make_documents_df(spark, rows, 1))
    removed = dict(deduped_df.select("doc_id", "n_removed").collect())
    assert removed == {1: 0, 2: 0, 3: 0, 5: 100, 6: 0, 7: 0, 8: 100}


@pytest.mark.parametrize("length", [16, 100])
def test_edge_cases_and_periodic_texts_match_brute_force(strained, length):
    rng = random.Random(length)
    source = generate_text(1, 400)
    rows = make_edge_case_rows() + [
        (20, "a" * 3000),
        (21, "ab" * 70),
        (22, "a" * 150),
        (23, source),
    ]
    rows += [
        (30 + period, rng.randbytes(30).hex()[:period] * 4) for period in range(20, 60)
    ]
    for doc_id in range(100, 160):
        start = rng.randrange(len(source))
        rows.append(
            (
                doc_id,
                generate_text(doc_id, 9) + source[start : start + rng.randrange(300)],
            )
        )
    assert_matches_brute_force(
        with_clashing_columns(make_documents_df(strained, rows)), rows, length
    )


def test_duplicates_across_slices_match_brute_force(finely_sliced):
    rows = make_repeated_passage_rows()
    assert_matches_brute_force(
        make_documents_df(finely_sliced, rows, partitions=1), rows, 100
    )


def test_task_emits_hot_anchor_at_most_twice_per_key():
    runs = _find_runs(iter(make_duplicate_slice_batches(50)), 100)
    assert max(Counter(key for batch in runs for key in batch["key"]).values()) == 2


def test_splitting_skewed_anchors_preserves_all_matches(strained):
    rng, line = random.Random(2), generate_text(2, 12)
    contexts = [generate_text(seed, 8) for seed in range(10, 40)]
    rows = [
        (n, f"{rng.choice(contexts)}\n{line}\n{rng.choice(contexts)}")
        for n in range(200)
    ]
    rows += [(n, generate_text(3, 50)) for n in range(200, 300)] + [rows[0]] * 20
    assert_matches_brute_force(
        make_documents_df(strained, rows), rows, 100, bucket_runs=(4, 4)
    )


def test_handles_long_texts_and_buckets_spanning_batches(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    long_text = generate_text(4, 170_000)
    line = generate_text(5, 15)
    rows = [(1, long_text + long_text[65_400:65_700]), (2, long_text[-200:])]
    rows += [
        (n, generate_text(n % 9, 6) + line + generate_text(n % 7, 6))
        for n in range(3, 60)
    ]
    assert_matches_brute_force(make_documents_df(session, rows), rows, 100)


def test_query_matches_brute_force(spark, sample_data):
    data_dir = str(sample_data / "sf0.001")
    expected = brute_force_dedup(
        read_documents(spark, data_dir).select("doc_id", "text").collect(), 100
    )
    assert to_row_multiset(queries.suffix_array_dedup(spark, data_dir)) == Counter(
        (*fields, len(spans), hashlib.sha256(retained).hexdigest())
        for *fields, spans, retained in expected
    )
