"""Iterative graph algorithms for connected components and hierarchies of any depth.

The number of iterations is logarithmic in the length of the longest path. Each iteration is written
to the shared checkpoint directory, so losing an executor costs at most one iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tierline.operators.skew import (
    Dimension,
    fits_broadcast,
    join_dimension,
    with_group_totals,
)
from tierline.runtime import materialize


def build_shared_value_edges(node_values_df: DataFrame) -> DataFrame:
    """Build ``(node, other)`` edges from ``(node, value)`` rows, connecting all nodes that share a value.

    Each node links only to the minimum node with that value, giving one edge per row instead of all pairs.
    """
    edges_df = with_group_totals(
        node_values_df.distinct(),
        ["value"],
        {"other": (F.min, col("node"))},
        spread_by="node",
    )
    return edges_df.select("node", "other")


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Compute ``(node, component)`` rows from ``(node, other)`` edges, labelling each component by its minimum node.

    The minimum node itself is omitted. Leaves whose only neighbour is smaller, usually most nodes,
    inherit that neighbour's component. The rest go through the large-star and small-star steps of Kiveris
    et al., "Connected Components in MapReduce and Beyond" (2014), which never increase the edge count.
    """
    oriented_df = edges_df.filter("node != other").selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    )
    distinct_edges_df = materialize(oriented_df.distinct())
    leaves_df = materialize(
        _aggregate_neighbours(distinct_edges_df)
        .filter("lowest < node AND degree = 1")
        .drop("degree")
    )
    core_df = materialize(
        join_dimension(
            distinct_edges_df, leaves_df.select("node"), ["node"], "left_anti"
        )
    )
    while (
        not _aggregate_neighbours(core_df)
        .filter("lowest < node AND degree > 1")
        .isEmpty()
    ):
        core_df = materialize(_small_star(_large_star(core_df)).distinct())
    leaf_components_df = join_dimension(
        leaves_df, core_df.selectExpr("node AS lowest", "other"), ["lowest"]
    )
    return core_df.union(
        leaf_components_df.selectExpr("node", "coalesce(other, lowest)")
    ).toDF("node", "component")


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    return edges_df.selectExpr(
        "inline(array(struct(node, other), struct(other AS node, node AS other)))"
    )


def _with_min_neighbour(edges_df: DataFrame) -> DataFrame:
    return with_group_totals(
        edges_df, ["node"], {"lowest": (F.min, col("other"))}, spread_by="other"
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    larger_neighbours_df = _with_min_neighbour(_symmetrize_edges(edges_df)).filter(
        "other > node"
    )
    return larger_neighbours_df.selectExpr(
        "other AS node", "least(node, lowest) AS other"
    ).distinct()


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    return _with_min_neighbour(edges_df).selectExpr(
        "IF(other = lowest, node, other) AS node", "lowest AS other"
    )


def _aggregate_neighbours(edges_df: DataFrame) -> DataFrame:
    return (
        _symmetrize_edges(edges_df)
        .groupBy("node")
        .agg(F.min("other").alias("lowest"), count("*").alias("degree"))
    )


def find_roots(nodes_df: DataFrame) -> DataFrame:
    """Compute ``(node, root, depth)`` from one ``(node, parent)`` row per node.

    A node with a null or unknown parent is a root. ``root`` and ``depth`` are null for nodes in or leading
    into a cycle. Uses pointer jumping: each iteration advances a node to its current ancestor's ancestor.
    """
    nodes_df = materialize(nodes_df)
    children_df = join_dimension(
        nodes_df.dropna(),
        nodes_df.selectExpr("node AS parent"),
        ["parent"],
        "left_semi",
    )
    paths_df = materialize(
        children_df.selectExpr(
            "node", "parent AS ancestor", "1L AS depth", "false AS rooted"
        )
    )
    # The row count is the same in every iteration, so check the broadcast size only once.
    can_broadcast = fits_broadcast(paths_df)
    unresolved_count = paths_df.count()
    previous_count = None
    # While any unresolved node can reach a root, each iteration resolves at least one, so stop if there is no progress.
    while unresolved_count not in (0, previous_count):
        next_hop_df = paths_df.selectExpr(
            "node AS ancestor",
            "ancestor AS next",
            "depth AS further",
            "rooted AS arrived",
        )
        joined_df = Dimension(next_hop_df, ["ancestor"], can_broadcast).join(
            paths_df.filter("NOT rooted")
        )
        advanced_df = joined_df.selectExpr(
            "node",
            "coalesce(next, ancestor)",
            "depth + coalesce(further, 0)",
            "coalesce(arrived, true)",
        )
        paths_df = materialize(paths_df.filter("rooted").union(advanced_df))
        unresolved_count, previous_count = (
            paths_df.filter("NOT rooted").count(),
            unresolved_count,
        )
    return nodes_df.join(paths_df, "node", "left").selectExpr(
        "node",
        "CASE WHEN rooted IS NULL THEN node WHEN rooted THEN ancestor END AS root",
        "CASE WHEN rooted IS NULL THEN 0 WHEN rooted THEN depth END AS depth",
    )


def find_ancestors(nodes_df: DataFrame) -> DataFrame:
    """Compute the distinct ``(node, ancestor)`` pairs, including self-pairs, from one ``(node, parent)`` row per node.

    A path stops at an unknown parent. Each iteration doubles the path length: a node inherits the ancestors
    of its farthest known ancestor. Only the shortest distance is kept, which ensures termination on cycles.
    """
    parent_edges_df = join_dimension(
        nodes_df, nodes_df.selectExpr("node AS parent"), ["parent"], "left_semi"
    ).filter("parent != node")
    self_pairs_df = nodes_df.selectExpr("node", "node AS ancestor", "0L AS steps")
    pairs_df = materialize(
        self_pairs_df.union(parent_edges_df.selectExpr("node", "parent", "1L"))
    )
    path_length = 1
    while not (frontier_df := pairs_df.filter(col("steps") == path_length)).isEmpty():
        inherited_df = frontier_df.selectExpr("node AS heir", "ancestor AS node").join(
            pairs_df, "node"
        )
        extended_df = pairs_df.union(
            inherited_df.select("heir", "ancestor", col("steps") + path_length)
        )
        pairs_df = materialize(
            extended_df.groupBy("node", "ancestor").agg(F.min("steps").alias("steps"))
        )
        path_length *= 2
    return pairs_df.drop("steps")
