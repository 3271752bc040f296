"""Connected components, by local contraction (Łącki, Mirrokni and Włodarczyk, 2018)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, xxhash64

from stagelake.sources.scratch import materialize


def _distinct_edges(edges_df: DataFrame) -> DataFrame:
    pairs_df = edges_df.toDF("a", "b").filter("a != b")
    canonical_df = pairs_df.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return materialize(canonical_df.distinct())


def _assign_parents(edges_df: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the smallest hash within two hops."""
    adjacency_df = edges_df.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
    ranked_nodes = [
        struct(xxhash64(lit(seed), name).alias("rank"), col(name).alias("id"))
        for name in adjacency_df.columns
    ]
    local_min_df = adjacency_df.groupBy("neighbour").agg(
        F.min(least(*ranked_nodes)).alias("choice")
    )
    return materialize(
        adjacency_df.join(local_min_df, "neighbour")
        .groupBy("node")
        .agg(F.min("choice")["id"].alias("parent"))
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component``, identified by the ID of one member node.

    ``edges_df`` has two columns of node IDs. Each iteration contracts nearby nodes until no edges remain.
    A star or clique takes one iteration, and even a long path takes only O(log n). No iteration collects a
    node's neighbours or a whole component in a single task.
    """
    edges_df = _distinct_edges(edges_df)
    parent_mappings = []
    while not edges_df.isEmpty():
        parents_df = _assign_parents(edges_df, seed=len(parent_mappings))
        parent_mappings.append(parents_df)
        contracted_df = edges_df.join(parents_df.toDF("a", "parent_a"), "a").join(
            parents_df.toDF("b", "parent_b"), "b"
        )
        edges_df = _distinct_edges(contracted_df.select("parent_a", "parent_b"))

    labels_df = (parent_mappings.pop() if parent_mappings else edges_df).toDF(
        "node", "component"
    )
    for parents_df in reversed(parent_mappings):
        joined_df = parents_df.join(
            labels_df.toDF("parent", "component"), "parent", "left"
        )
        labels_df = joined_df.select(
            "node", coalesce("component", "parent").alias("component")
        )
    return materialize(labels_df) if parent_mappings else labels_df


def with_component_id(df: DataFrame, node_col: str, edges_df: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's node. An isolated node forms its own component."""
    labels_df = connected_components(edges_df).toDF(node_col, "component")
    return df.join(labels_df, node_col, "left").withColumn(
        "component", coalesce("component", node_col)
    )
