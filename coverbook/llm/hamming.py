"""Link 64-bit fingerprints within a Hamming distance using multi-index hashing.

Two fingerprints that differ in at most d bits differ in at most d // 2 bits in one of their two
segments (Norouzi, Punjani and Fleet, 2012). Each fingerprint is indexed in one hash table per
segment and probes every value in the Hamming ball of that radius around its own segment. The
resulting candidates are verified using the full Hamming distance.

An oversized bucket (*cell*) is not joined with its probes. Its fingerprints share that segment, so
the remaining free bits are split in two and indexed recursively with the remaining distance budget.
This bounds the number of comparisons per probe without missing any matches.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, lit

from coverbook.llm.tasks import Columns, map_batches
from coverbook.operators.columns import union_all
from coverbook.operators.joins import broadcast_if_small, semi_join, anti_join
from coverbook.runtime import materialize

CELL_ENTRIES = 256

# Bucket key: the start offset of the free bits, and the values of all other bits.
_CELL_KEY = ("free_from", "fixed")


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int = CELL_ENTRIES
) -> DataFrame:
    """Return edges (``a``, ``b``) that transitively link fingerprints within ``max_distance`` bits.

    Values in the ``fingerprint`` column must be distinct. Each task reduces its matches to spanning
    stars, which preserves connected components without shuffling every pair in a dense cluster.
    """
    if max_distance < 0 or max_bucket_size < 2:
        raise ValueError(
            "The distance can't be negative, and a cell must hold two entries."
        )
    probes = fingerprints.selectExpr(
        "fingerprint", "0 AS free_from", "0L AS fixed", "0 AS flipped"
    )
    edge_dfs = []
    for width in (32, 16, 8, 4, 2, 1):
        probes = _probe_segments(probes, width, max_distance)
        entries = probes.filter("flipped = 0").selectExpr(
            *_CELL_KEY, "fingerprint AS entry"
        )
        bucket_sizes = entries.groupBy(*_CELL_KEY).count()
        hot_buckets = materialize(
            bucket_sizes.filter(col("count") > max_bucket_size).select(*_CELL_KEY)
        )
        if hot_buckets.isEmpty():
            edge_dfs.append(_verify_candidates(probes, entries, max_distance))
            break
        hot_buckets = broadcast_if_small(hot_buckets)
        small_bucket_dfs = [
            anti_join(df, hot_buckets, _CELL_KEY) for df in (probes, entries)
        ]
        edge_dfs.append(_verify_candidates(*small_bucket_dfs, max_distance))
        probes = materialize(semi_join(probes, hot_buckets, _CELL_KEY))
    return map_batches(union_all(edge_dfs), _spanning_stars, "a bigint, b bigint")


def _probe_segments(probes: DataFrame, width: int, max_distance: int) -> DataFrame:
    """Expand each probe to the buckets in the Hamming balls around both halves of its free bits.

    ``flipped`` counts the bits in which a probe differs from its bucket; index entries are probes
    with ``flipped = 0``. For any two entries, only the one with the larger segment needs to probe
    for the other.
    """
    radius = max_distance // 2
    flip_masks = [
        sum(1 << bit for bit in bits)
        for n_flips in range(radius + 1)
        for bits in combinations(range(width), n_flips)
    ]
    segment_expr = (
        f"shiftrightunsigned(fingerprint, free_from + half) & {(1 << width) - 1}L"
    )
    return (
        probes.withColumn("half", explode(lit([0, width])))
        .withColumn("segment", expr(segment_expr))
        .withColumn("flips", explode(lit(np.array(flip_masks, np.int64))))
        .filter(f"flipped + 2 * bit_count(flips) <= {max_distance}")
        .filter("flipped > 0 OR (segment ^ flips) <= segment")
        .selectExpr(
            "fingerprint",
            f"free_from + {width} - half AS free_from",
            "fixed | shiftleft(segment ^ flips, free_from + half) AS fixed",
            "flipped + bit_count(flips) AS flipped",
        )
    )


def _verify_candidates(
    probes: DataFrame, entries: DataFrame, max_distance: int
) -> DataFrame:
    return (
        probes.join(entries, list(_CELL_KEY))
        .filter(f"bit_count(fingerprint ^ entry) <= {max_distance}")
        .filter("flipped > 0 OR fingerprint > entry")
        .selectExpr("fingerprint AS a", "entry AS b")
    )


def _spanning_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Reduce each batch to edges from each node to the minimum node of its connected component."""
    for batch in batches:
        endpoints = np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()])
        nodes, endpoints = np.unique(endpoints, return_inverse=True)
        roots = np.arange(len(nodes))
        while np.any(roots[endpoints[0]] != roots[endpoints[1]]):
            endpoint_roots = roots[endpoints]
            np.minimum.at(roots, endpoint_roots.max(axis=0), endpoint_roots.min(axis=0))
            while np.any(roots[roots] != roots):
                roots = roots[roots]
        is_leaf = nodes != nodes[roots]
        yield {"a": nodes[is_leaf], "b": nodes[roots][is_leaf]}
