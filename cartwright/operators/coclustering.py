"""Cluster buyers with similar purchases by label propagation on the bipartite buyer-item graph.

This is the alternating scheme of Barber, "Modularity and community detection in bipartite
networks" (2007). Each step is one join and one count over the purchases. Buyers and items are
never compared pairwise, so the work stays linear however popular an item is.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwright.operators.frames import prevent_broadcast
from cartwright.operators.ordered import top_n
from cartwright.sources.scratch import materialize


def cluster_buyers(purchases: DataFrame, groups: int, passes: int) -> DataFrame:
    """Assign each buyer in distinct ``(buyer, item)`` rows a ``group`` from 1 to ``groups``.

    Groups are seeded with the most widely bought items. Buyers still unlabeled after the last pass
    are omitted.
    """
    buyer_col, item_col = purchases.columns
    popularity = purchases.groupBy(item_col).agg(F.count("*").alias("links"))
    seeds = top_n(popularity, [F.desc("links"), item_col], groups)
    seeds = materialize(seeds.withColumnRenamed("pos", "group"))
    labels = (
        _propagate_labels(seeds, purchases, item_col, buyer_col)
        if passes > 0
        else seeds
    )
    for source_col, target_col in [(buyer_col, item_col), (item_col, buyer_col)] * (
        passes - 1
    ):
        labels = _propagate_labels(
            labels, prevent_broadcast(purchases), source_col, target_col
        )
    return labels.drop("links")


def _propagate_labels(
    labels: DataFrame, purchases: DataFrame, source_col: str, target_col: str
) -> DataFrame:
    """Assign each target node to the group where its edge count most exceeds the expected count."""
    # One row per group is collected, and the window holds at most that many rows per node.
    group_degrees = dict(labels.groupBy("group").agg(F.sum("links")).collect())
    degree_lookup = F.lit(
        [
            group_degrees.get(group, 0)
            for group in range(max(group_degrees, default=0) + 1)
        ]
    )
    node_degree = F.sum("votes").over(Window.partitionBy(target_col))
    expected_votes = node_degree * (
        degree_lookup[F.col("group")] / sum(group_degrees.values())
    )
    return materialize(
        purchases.join(labels, source_col)
        .groupBy(target_col, "group")
        .agg(F.count("*").alias("votes"))
        .withColumn(
            "choice",
            F.struct((F.col("votes") - expected_votes).alias("excess"), "group"),
        )
        .groupBy(target_col)
        .agg(F.max("choice")["group"].alias("group"), F.sum("votes").alias("links"))
    )
