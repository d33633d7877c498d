"""Tests for polynomial fingerprints and collision-safe exact deduplication."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from coverbook.llm import plain_sql, queries
from coverbook.llm.documents import read_documents
from coverbook.llm.exact_dedup import (
    FingerprintConfig,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.comparing import connect
from tests.llm.corpora import (
    to_row_multiset,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)


def brute_force_dedup(rows: list[tuple], normalise=bytes.lower) -> Counter:
    groups, results = defaultdict(list), Counter()
    for doc_id, text, *_ in rows:
        groups[normalise((text or "").encode())].append(doc_id)
    for ids in groups.values():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id), reverse=True)
        results.update(
            (doc_id, ids[0], len(ids), rank == 0) for rank, doc_id in enumerate(ids)
        )
    return results


@pytest.mark.parametrize("chunk_bytes", [1, 7, 64])
def test_shifted_chunk_hashes_sum_to_full_text_hash(chunk_bytes):
    data = np.frombuffer(generate_text(1, 60).encode(), np.uint8)
    config = FingerprintConfig(chunk_bytes=chunk_bytes)
    chunk_hashes = [
        config.sums(data[offset : offset + chunk_bytes], offset)
        for offset in range(0, len(data), chunk_bytes)
    ]
    assert (sum(chunk_hashes) % config.prime).tolist() == FingerprintConfig().sums(
        data, 0
    ).tolist()


def test_deduplicates_edge_cases_long_texts_and_hot_key(strained):
    long_text = generate_text(2, 200_000).encode().lower()
    rows = (
        make_edge_case_rows()
        + [(n, "Hot text") for n in range(100, 160)]
        + [(1, "É"), (2, "é")]
    )
    rows += [
        (3, long_text.decode()),
        (4, long_text.upper().decode()),
        (5, long_text[:-1].decode() + "!"),
    ] * 2
    docs = with_clashing_columns(make_documents_df(strained, rows))
    expected = brute_force_dedup(rows)
    assert to_row_multiset(find_exact_duplicates(docs)) == expected

    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert to_row_multiset(deduped_df, "doc_id") == Counter(
        (row[0],) for row in expected.elements() if row[3]
    )


def test_resolves_fingerprint_collisions_by_comparing_bytes(spark):
    rows = [(n, f"a text that ends in {n % 400:03d}") for n in range(500)]
    weak_config = FingerprintConfig(chunk_bytes=8, bases=1, prime=257)
    assert to_row_multiset(
        find_exact_duplicates(make_documents_df(spark, rows), weak_config)
    ) == brute_force_dedup(rows)


def test_supports_case_sensitive_matching(spark):
    rows = [(1, "Text"), (2, "text"), (3, "Text")]
    result_df = find_exact_duplicates(
        make_documents_df(spark, rows), FingerprintConfig(fold_case=False)
    )
    assert to_row_multiset(result_df) == brute_force_dedup(rows, bytes)


def test_query_matches_reference_sql(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    with connect(data_dir, documents=read_documents(spark, data_dir)) as connection:
        expected = Counter(connection.sql(plain_sql.EXACT_DUPLICATES).fetchall())
    assert to_row_multiset(queries.exact_dedup(spark, data_dir)) == expected
