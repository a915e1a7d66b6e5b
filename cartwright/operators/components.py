"""Connected components by hooking and shortcutting.

The algorithm belongs to the family described by Liu and Tarjan, "Simple Concurrent Labeling
Algorithms for Connected Components" (2019). Shortcutting halves every path, so the number of
iterations grows with the logarithm of a component's size rather than with its diameter, and the
number of edges never increases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwright.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with its ``component``.

    A component is identified by its smallest node. That node is omitted from the result, as are
    isolated nodes.
    """
    src_col, dst_col = edges.columns
    parent_edges = edges.filter(F.col(src_col) != F.col(dst_col)).select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("parent"),
    )
    parent_edges = materialize(parent_edges.distinct())
    while True:
        min_parents = _find_min_parents(parent_edges)
        if min_parents.filter(~F.col("is_leaf")).isEmpty():
            return parent_edges.toDF("node", "component")
        parent_edges = _compress_paths(parent_edges, min_parents.drop("is_leaf"))


def _find_min_parents(edges: DataFrame) -> DataFrame:
    """Return each node's ``lowest`` parent and ``is_leaf``, true if that is its only edge.

    Once all are leaves, every component is a star, so no extra iteration is needed to confirm
    convergence.
    """
    endpoints = edges.union(edges.select("parent", F.lit(None)))
    is_leaf = (F.count("*") == 1).alias("is_leaf")
    nodes = endpoints.groupBy("node").agg(F.min("parent").alias("lowest"), is_leaf)
    # Materialize first: Spark splits a skewed parent only in a join of two plain inputs.
    return materialize(nodes.filter(F.isnotnull("lowest")))


def _compress_paths(edges: DataFrame, min_parents: DataFrame) -> DataFrame:
    """Run one hook-and-shortcut iteration over edges that point from a node to a smaller one.

    A node keeps only its lowest parent; its other parents are hooked to that one instead. Every
    edge is then redirected to its parent's lowest parent.
    """
    is_other_parent = F.col("parent") != F.col("lowest")
    hooked = edges.join(min_parents, "node").select(
        F.when(is_other_parent, F.col("parent")).otherwise(F.col("node")).alias("node"),
        F.col("lowest").alias("parent"),
    )
    return materialize(
        hooked.join(min_parents.toDF("parent", "grandparent"), "parent", "left")
        .select("node", F.coalesce("grandparent", "parent").alias("parent"))
        .distinct()
    )
