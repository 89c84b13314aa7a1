"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014).

The number of iterations grows only logarithmically with component size, and no step collects a node's
adjacency list: each is a per-node min aggregation followed by a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prepwright.llm.frames import skew_join
from prepwright.sources.scratch import checkpoint_to_parquet


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for every non-root node, where ``root`` is the smallest node in its component.

    ``raw_edges`` has two integer columns. Direction, duplicates, self-loops and edges with a null endpoint are ignored.
    """
    pairs = raw_edges.toDF("one", "other").filter("one != other")
    edges = checkpoint_to_parquet(
        pairs.selectExpr(
            "greatest(one, other) AS node", "least(one, other) AS root"
        ).distinct()
    )
    while not _is_star_forest(edges):
        edges = checkpoint_to_parquet(_small_stars(_large_stars(edges)))
    return edges


def with_component(df: DataFrame, node_col: str, components: DataFrame) -> DataFrame:
    """Add ``component_id``: the root of the node in ``node_col``, defaulting to the node itself."""
    roots = components.toDF(node_col, "component_id")
    return skew_join(df, roots, [node_col], "left").withColumn(
        "component_id", F.coalesce("component_id", node_col)
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_stars(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if it has a smaller one."""
    joined_df = skew_join(
        edges, _min_neighbours(edges).toDF("root", "lowest"), ["root"], "left"
    )
    return joined_df.selectExpr("node", "coalesce(lowest, root) AS root")


def _small_stars(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    joined_df = skew_join(edges, _min_neighbours(edges), ["node"])
    return joined_df.selectExpr(
        "IF(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node either is a root or points to exactly one root."""
    endpoints = edges.selectExpr("posexplode(array(node, root)) AS (is_root, id)")
    role_counts = endpoints.groupBy("id").agg(
        F.expr("sum(1 - is_root) + max(is_root) AS n_roles")
    )
    return role_counts.filter("n_roles > 1").count() == 0
