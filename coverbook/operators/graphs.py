"""Graph algorithms for paths of any length: forest roots and connected components.

Both run in a logarithmic number of iterations over a shrinking set of rows. Each iteration is
materialized, so losing an executor costs at most one iteration.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from coverbook.operators.columns import union_all
from coverbook.operators.joins import lookup
from coverbook.runtime import materialize

# Pointer jumps per materialized iteration. A path still unresolved after the last iteration would
# be longer than any table, so it must be a cycle.
_JUMPS_PER_ITERATION = 3
_MAX_ITERATIONS = 24


def find_roots(edges: DataFrame) -> DataFrame:
    """Add each node's ``root`` and depth (``steps``) to a forest's (``node``, ``parent``) edges.

    Uses pointer jumping: each node follows the pointer of its farthest known ancestor, so the
    distance covered grows exponentially with each iteration.
    """
    pending = materialize(
        edges.selectExpr(
            "node", "parent", "parent AS root", "1L AS steps", "false AS arrived"
        )
    )
    resolved = []
    for _ in range(_MAX_ITERATIONS):
        jumps = union_all([pending, *resolved]).selectExpr(
            "node AS root", "root AS target", "steps AS length", "arrived AS is_final"
        )
        updated = materialize(
            reduce(_jump_pointers, [jumps] * _JUMPS_PER_ITERATION, pending)
        )
        resolved.append(updated.filter("arrived"))
        pending = updated.filter("NOT arrived")
        if pending.isEmpty():
            return union_all(resolved).drop("arrived")
    raise ValueError("The links contain a cycle.")


def _jump_pointers(nodes: DataFrame, jumps: DataFrame) -> DataFrame:
    return lookup(nodes, jumps, "root").selectExpr(
        "node",
        "parent",
        "coalesce(target, root) AS root",
        "steps + coalesce(length, 0) AS steps",
        "coalesce(is_final, true) AS arrived",
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node``, given undirected (``a``, ``b``) edges.

    A component is labelled by its smallest node, which has no output row itself. Each iteration
    links every node to its smallest neighbour, if smaller than the node, contracts the resulting
    trees to their roots, and repeats on the remaining edges. Every two contractions at least halve
    the number of nodes that still have an edge.
    """
    contractions = []
    edges = _canonicalize_edges(edges)
    while not edges.isEmpty():
        parents = edges.groupBy(col("a").alias("node")).agg(F.min("b").alias("parent"))
        roots = find_roots(parents).selectExpr("node", "root AS component")
        contractions.append(roots)
        edges = _canonicalize_edges(relabel(relabel(edges, "a", roots), "b", roots))
    labels = contractions.pop() if contractions else edges.toDF("node", "component")
    for roots in reversed(contractions):
        labels = materialize(relabel(roots, "component", labels).unionByName(labels))
    return labels


def build_group_edges(members: DataFrame, node_col: str) -> DataFrame:
    """Build edges connecting the nodes that match on all other columns of ``members``.

    Linking each node to its group's smallest node gives the same connectivity as all pairs, with a
    linear number of edges.
    """
    group_cols = [name for name in members.columns if name != node_col]
    multi_node_groups = (
        members.groupBy(*group_cols)
        .agg(F.min(node_col).alias("b"), F.max(node_col).alias("_largest"))
        .filter("b < _largest")
    )
    return lookup(members, multi_node_groups, group_cols, how="inner").select(
        col(node_col).alias("a"), "b"
    )


def relabel(df: DataFrame, node_col: str, labels: DataFrame) -> DataFrame:
    """Replace each node in ``node_col`` with its component, leaving unlabelled nodes unchanged."""
    labelled = lookup(df, labels.toDF(node_col, "_component"), node_col)
    return labelled.withColumn(node_col, coalesce("_component", node_col)).drop(
        "_component"
    )


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, orient edges from larger to smaller node, deduplicate and materialize."""
    oriented = edges.filter("a <> b").selectExpr(
        "greatest(a, b) AS a", "least(a, b) AS b"
    )
    return materialize(oriented.distinct())
