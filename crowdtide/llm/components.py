"""Distributed connected components for graphs too large for one machine, based on Kiveris et al. (2014)."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(
    pairs: DataFrame, checkpoint: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the smallest node in its component. Roots are omitted.

    Each iteration rewires edges towards smaller nodes until all components are stars, which takes a logarithmic number
    of iterations. An iteration is a min with map-side aggregation and two joins that adaptive query execution can
    split, so a high-degree node's edges never end up in one task. ``checkpoint`` truncates lineage between iterations.
    """
    ordered = pairs.select(
        F.greatest(*pairs.columns).alias("node"), F.least(*pairs.columns).alias("root")
    )
    edges = checkpoint(ordered.filter("node != root").distinct())
    while True:
        parents = checkpoint(edges.groupBy("node").agg(F.min("root").alias("parent")))
        joined = edges.join(parents, "node").join(
            parents.toDF("root", "grandparent"), "root", "left"
        )
        dst = F.coalesce("grandparent", "root")
        # Keep each node's edge to its smallest neighbour and reassign its other edges to that neighbour.
        src = F.when(F.col("root") == F.col("parent"), F.col("node")).otherwise(
            F.col("parent")
        )
        changed = (F.col("root") != F.col("parent")) | F.col("grandparent").isNotNull()
        rewired = joined.select(F.greatest(src, dst), F.least(src, dst), changed).toDF(
            "node", "root", "moved"
        )
        checkpointed = checkpoint(
            rewired.groupBy("node", "root").agg(F.bool_or("moved").alias("moved"))
        )
        edges = checkpointed.filter("node != root").drop("moved")
        if checkpointed.filter("moved").isEmpty():
            return edges
