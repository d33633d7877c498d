"""Assign documents to shards using hierarchical weighted rendezvous hashing.

A document is routed from region to rack to shard. At each level every child gets a score (a "straw"
in CRUSH terms) of ln(u) / weight, where u is a hash of the document id and the child's name, and
the highest score is selected (Weil et al., "CRUSH", 2006). A child is selected with probability
proportional to its weight, and its score is independent of its siblings. Reweighting therefore
moves documents only into or out of the subtrees whose weight changed.

Adding shards would raise a region's weight and spread the documents it gains across all its shards,
including existing ones. To avoid this, shards added together form a *generation*, and each
generation within a region is scored separately. Scaling out then moves documents only to the new
shards, in proportion to their weight.
"""

import json
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    broadcast,
    crc32,
    from_json,
    length,
    lit,
    ln,
    monotonically_increasing_id,
    struct,
    transform,
)

from coverbook.llm.documents import (
    IDENTITY_COLUMNS,
    nest_row,
    doc_id,
    identity,
    text_bytes,
    unnest_row,
    hash_to_uniform,
)
from coverbook.operators.numbering import number_rows
from coverbook.runtime import materialize

_LEVELS = 3


@dataclass(frozen=True)
class Shard:
    """A leaf of the shard tree, which receives documents in proportion to its ``weight``."""

    number: int
    region: str
    rack: str
    weight: float = 1.0
    generation: int = 0

    def node_name(self, level: int) -> str:
        """Return the name hashed for this shard's region (level 0), rack (1) or leaf (2)."""
        path = (f"{self.region}@{self.generation}", self.rack, str(self.number))
        return "/".join(path[: level + 1])


@dataclass(frozen=True)
class ShardTree:
    """A hierarchy of regions, racks and shards."""

    shards: tuple[Shard, ...]

    def __post_init__(self):
        if not self.shards or any(shard.weight <= 0 for shard in self.shards):
            raise ValueError(
                "A tree needs at least one shard, and all weights must be positive."
            )
        if len({shard.number for shard in self.shards}) < len(self.shards):
            raise ValueError("Shard numbers must be unique.")

    @classmethod
    def regular(
        cls, regions: int, racks_per_region: int, shards_per_rack: int
    ) -> "ShardTree":
        """Build a balanced tree of equally weighted shards, numbered from 0."""
        positions = product(
            range(regions), range(racks_per_region), range(shards_per_rack)
        )
        shards = [
            Shard(number, f"region{region}", f"rack{rack}")
            for number, (region, rack, _) in enumerate(positions)
        ]
        return cls(tuple(shards))

    def grown(
        self, region: str, rack: str, weights: Sequence[float] = (1.0,)
    ) -> "ShardTree":
        """Return a copy with additional shards. No documents move between existing shards."""
        next_number = max(shard.number for shard in self.shards) + 1
        generation = max(shard.generation for shard in self.shards) + 1
        new_shards = [
            Shard(number, region, rack, weight, generation)
            for number, weight in enumerate(weights, next_number)
        ]
        return ShardTree((*self.shards, *new_shards))

    def reweighted(self, number: int, weight: float) -> "ShardTree":
        """Return a copy with one shard reweighted, which also reweights its rack and region."""
        return ShardTree(
            tuple(
                replace(s, weight=weight) if s.number == number else s
                for s in self.shards
            )
        )

    def shard_of(self, key: Column) -> Column:
        """Return the shard number for ``key``. Null is hashed like any other key."""
        schema = "int"
        for _ in range(_LEVELS):
            schema = f"array<struct<name: string, weight: double, below: {schema}>>"
        subtree = from_json(lit(json.dumps(_build_tree_nodes(self.shards, 0))), schema)
        for _ in range(_LEVELS):
            subtree = _select_subtree(key, subtree)
        return subtree


def _build_tree_nodes(shards: Sequence[Shard], level: int) -> list[dict]:
    shards_by_node = defaultdict(list)
    for shard in shards:
        shards_by_node[shard.node_name(level)].append(shard)
    return [
        {
            "name": name,
            "weight": sum(shard.weight for shard in leaves),
            "below": (
                _build_tree_nodes(leaves, level + 1)
                if level + 1 < _LEVELS
                else leaves[0].number
            ),
        }
        for name, leaves in shards_by_node.items()
    ]


def _select_subtree(key: Column, nodes: Column) -> Column:
    def score_node(node: Column) -> Column:
        score = ln(hash_to_uniform(key, node["name"])) / node["weight"]
        return struct(score.alias("straw"), node["below"].alias("below"))

    return array_max(transform(nodes, score_node))["below"]


def build_shard_manifest(docs: DataFrame, tree: ShardTree) -> DataFrame:
    """Return ``doc_id``, the text's ``n_bytes`` and ``text_crc32``, ``shard`` and ``slot`` per row.

    The id is the shard key, so rows with the same id, including null, go to the same shard. Slots
    are contiguous from 0 in id order, nulls first. Ties are broken by text hash, and each duplicate
    row gets its own slot. Null texts are treated as empty. Texts are never shuffled, and row
    numbering is distributed across tasks even within a shard or a duplicated id. Other columns are
    ignored; empty input produces empty output.
    """
    sharded_df = docs.select(
        *identity(),
        length(text_bytes()).cast("long").alias("n_bytes"),
        crc32(text_bytes()).alias("text_crc32"),
        tree.shard_of(doc_id()).alias("shard"),
        monotonically_increasing_id().alias("repeat"),
    )
    numbered_df = number_rows(
        materialize(sharded_df), ["shard", *IDENTITY_COLUMNS, "repeat"], "number"
    )
    # Safe to broadcast: one row per shard.
    shard_offsets = broadcast(
        numbered_df.groupBy("shard").agg(F.min("number").alias("first"))
    )
    return numbered_df.join(shard_offsets, "shard").selectExpr(
        "doc_id", "n_bytes", "text_crc32", "shard", "number - first AS slot"
    )


def write_shards(docs: DataFrame, tree: ShardTree, location: str) -> None:
    """Write all columns in slot order to ``shard=<n>`` Parquet partitions under a new ``location``.

    Any existing ``shard`` column in the input is replaced.
    """
    sharded_df = nest_row(docs, *identity(), tree.shard_of(doc_id()).alias("shard"))
    sorted_df = sharded_df.repartitionByRange(
        "shard", *IDENTITY_COLUMNS
    ).sortWithinPartitions("shard", *IDENTITY_COLUMNS)
    unnest_row(sorted_df, "shard").write.partitionBy("shard").parquet(location)
