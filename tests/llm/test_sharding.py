"""Tests for hierarchical hash sharding: balance, rebalancing, manifests and output files."""

import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from coverbook.llm import queries
from coverbook.llm.sharding import Shard, ShardTree, build_shard_manifest, write_shards
from tests.llm.corpora import (
    to_row_multiset,
    make_documents_df,
    make_edge_case_rows,
    with_clashing_columns,
)

TREE = ShardTree.regular(2, 3, 4)
NUM_KEYS = 60_000


def count_shard_moves(spark, old_tree: ShardTree, new_tree: ShardTree) -> Counter:
    """Count the keys assigned to each (old shard, new shard) pair."""
    pairs = spark.range(NUM_KEYS).groupBy(
        old_tree.shard_of(col("id")), new_tree.shard_of(col("id"))
    )
    return Counter({(old, new): count for old, new, count in pairs.count().collect()})


def test_shard_sizes_are_proportional_to_weights(spark):
    tree = (
        TREE.reweighted(0, 4.0)
        .reweighted(13, 0.5)
        .grown("region2", "rack0", [1.0, 2.5])
    )
    counts = count_shard_moves(spark, tree, tree)
    total_weight = sum(shard.weight for shard in tree.shards)
    for shard in tree.shards:
        expected = NUM_KEYS * shard.weight / total_weight
        assert abs(counts[shard.number, shard.number] - expected) < 4 * expected**0.5


def test_adding_shard_moves_keys_from_all_shards_only_to_new_shard(spark):
    moves = {
        pair: n
        for pair, n in count_shard_moves(
            spark, TREE, TREE.grown("region0", "rack0")
        ).items()
    }
    moved_by_source = {old: count for (old, new), count in moves.items() if old != new}
    assert {new for old, new in moves if old != new} == {24}
    assert len(moved_by_source) == 24
    assert sum(moved_by_source.values()) == pytest.approx(NUM_KEYS / 25, rel=0.08)


def test_increasing_shard_weight_moves_keys_only_into_enclosing_subtrees(spark):
    moves = [
        pair
        for pair in count_shard_moves(spark, TREE, TREE.reweighted(0, 3.0))
        if pair[0] != pair[1]
    ]
    assert moves
    for old, new in moves:
        # Where the old and new paths first diverge, the key moves to the subtree containing shard 0.
        subtree_size = next(size for size in (12, 4, 1) if old // size != new // size)
        assert new // subtree_size == 0


def test_rejects_invalid_trees():
    for shards in [
        (),
        (Shard(0, "a", "b", weight=0),),
        (Shard(0, "a", "b"), Shard(0, "a", "c")),
    ]:
        with pytest.raises(ValueError):
            ShardTree(shards)


def test_manifest_includes_edge_cases_and_has_contiguous_slots(strained):
    rows = (
        make_edge_case_rows()
        + [(n, f"text {n}") for n in range(300)]
        + [(1, "hot")] * 150
    )
    manifest = build_shard_manifest(
        with_clashing_columns(make_documents_df(strained, rows)), TREE
    ).collect()
    texts = [(row[0], (row[1] or "").encode()) for row in rows]
    assert Counter(row[:3] for row in manifest) == Counter(
        (doc_id, len(text), zlib.crc32(text)) for doc_id, text in texts
    )
    slots_by_shard = defaultdict(list)
    for row in manifest:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert len({(row.doc_id, row.shard) for row in manifest}) == len(
        {row[0] for row in rows}
    )


def test_shard_files_match_manifest_and_preserve_columns(spark, tmp_path):
    docs = with_clashing_columns(make_documents_df(spark, make_edge_case_rows()))
    write_shards(docs, TREE, str(tmp_path / "shards"))
    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    assert to_row_multiset(stored_df, "doc_id", "shard") == to_row_multiset(
        build_shard_manifest(docs, TREE), "doc_id", "shard"
    )
    assert to_row_multiset(stored_df.drop("shard")) == to_row_multiset(
        docs.drop("shard")
    )


def test_query_uses_all_shards_and_moves_rows_only_to_new_shard(spark, sample_data):
    rows = queries.shard_documents(spark, str(sample_data / "sf0.01")).collect()
    assert {row.shard for row in rows} == set(range(24))
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {24}
