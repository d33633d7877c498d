"""Tests for SimHash fingerprints and multi-index hashing against an all-pairs comparison."""

import random
import re
from collections import Counter

import pytest
import xxhash

from coverbook.llm import queries
from coverbook.llm.documents import read_documents
from coverbook.llm.hamming import link_fingerprints
from coverbook.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    fingerprint,
)
from tests.llm.corpora import (
    to_row_multiset,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)


def compute_reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    )
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = Counter(
        xxhash.xxh64_intdigest(" ".join(shingle), seed=42) for shingle in shingles
    )
    bit_counts = [
        sum(n for value, n in hashes.items() if value >> bit & 1) for bit in range(64)
    ]
    return sum(
        1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(shingles)
    )


def find_connected_components(
    nodes: set[int], edges: list[tuple[int, int]]
) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components |= dict.fromkeys(
                components[a] | components[b], components[a] | components[b]
            )
    return components


def find_pairs_within_distance(
    nodes: set[int], max_distance: int
) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a in nodes
        for b in nodes
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def brute_force_dedup(rows: list[tuple]) -> Counter:
    fingerprints = [(row[0], compute_reference_simhash(row[1])) for row in rows]
    nodes = {value for _, value in fingerprints}
    components = find_connected_components(nodes, find_pairs_within_distance(nodes, 3))

    def get_component_id(value: int) -> int | None:
        member_ids = [
            n
            for n, other in fingerprints
            if other in components[value] and n is not None
        ]
        return min(member_ids, default=None)

    return Counter(
        (doc_id, value, get_component_id(value)) for doc_id, value in fingerprints
    )


@pytest.mark.parametrize(
    "text",
    [
        "",
        "a",
        "A b",
        "a b c",
        "a b c d",
        "É é x\ty",
        "x" + " " * 3_000_000 + "y z",
        "a b " * 600_000,
    ],
    ids=range(8),
)
def test_fingerprint_matches_reference_for_short_and_long_texts(text):
    assert fingerprint(text.encode()) % 2**64 == compute_reference_simhash(text)


@pytest.mark.parametrize(
    ("distance", "cell_entries"), [(0, 256), (3, 256), (3, 3), (4, 20)]
)
def test_index_components_match_all_pairs_comparison(
    side_by_side, strained, distance, cell_entries
):
    def check(distance, cell_entries):
        rng = random.Random(distance)
        nodes = [0, -1, -(2**63), *[rng.getrandbits(64) - 2**63 for _ in range(30)]]
        while len(nodes) < 400:
            bits = rng.sample(range(rng.choice([12, 64])), rng.randint(1, 6))
            flipped = rng.choice(nodes) ^ sum(1 << bit for bit in bits)
            nodes.append((flipped + 2**63) % 2**64 - 2**63)
        nodes = set(nodes)
        fingerprints_df = strained.createDataFrame(
            [(node,) for node in nodes], "fingerprint bigint"
        )
        edges = link_fingerprints(
            fingerprints_df.coalesce(2), distance, cell_entries
        ).collect()
        assert find_connected_components(nodes, edges) == find_connected_components(
            nodes, find_pairs_within_distance(nodes, distance)
        )

    side_by_side(check)


def test_edge_cases_and_near_duplicates_match_brute_force(strained):
    original = generate_text(1, 900)
    rows = make_edge_case_rows() + [
        (n, f"{original} {generate_text(n, 1 + n % 9)}") for n in range(10, 40)
    ]
    rows += [(n, original.upper()) for n in range(40, 60)]
    docs = with_clashing_columns(make_documents_df(strained, rows))
    actual = find_near_duplicates(docs).collect()
    expected = brute_force_dedup(rows)
    assert (
        Counter((r.doc_id, r.fingerprint % 2**64, r.component_id) for r in actual)
        == expected
    )
    assert all(row.doc_id == row.component_id for row in actual if row.kept)

    deduped_df = drop_near_duplicates(docs)
    assert to_row_multiset(deduped_df, "doc_id") == Counter(
        (row.doc_id,) for row in actual if row.kept
    )
    assert deduped_df.columns == docs.columns and set(
        to_row_multiset(deduped_df).values()
    ) == {1}


def test_query_matches_brute_force(spark, sample_data):
    data_dir = str(sample_data / "sf0.001")
    expected = brute_force_dedup(
        read_documents(spark, data_dir).select("doc_id", "text").collect()
    )
    actual = to_row_multiset(
        queries.simhash_near_dedup(spark, data_dir),
        "doc_id",
        "fingerprint",
        "component_id",
    )
    assert actual == Counter(
        (doc_id, f"{value:016x}", component_id)
        for doc_id, value, component_id in expected
    )
