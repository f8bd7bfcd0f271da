"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from .stored import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every vertex in ``edges (a, b)``, as ``(vertex, component)``.

    Each round points every vertex at its smallest neighbour and contracts the edges along those
    pointers, until none is left. Edges shrink at every round, so later rounds are cheap, and a
    vertex with very many edges is only ever aggregated or joined, never gathered.
    """
    edges = stored(edges.select("a", "b").where("a <> b").distinct(), "component-edges")
    labels = None
    while not edges.isEmpty():
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy(F.col("a").alias("vertex")).agg(F.min("b").alias("near"))
        smallest = stored(smallest.select("vertex", F.least("vertex", "near").alias("component")), "component-pointers")
        if labels is None:
            labels = smallest
        else:
            step = smallest.select(F.col("vertex").alias("component"), F.col("component").alias("next"))
            labels = labels.join(step, "component", "left")
            labels = stored(labels.select("vertex", F.coalesce("next", "component").alias("component")), "component-labels")
        to_a = smallest.select(F.col("vertex").alias("a"), F.col("component").alias("to_a"))
        to_b = smallest.select(F.col("vertex").alias("b"), F.col("component").alias("to_b"))
        edges = edges.join(to_a, "a").join(to_b, "b").where("to_a <> to_b")
        edges = stored(edges.select(F.col("to_a").alias("a"), F.col("to_b").alias("b")).distinct(), "component-edges")
    if labels is None:
        return edges.select(F.col("a").alias("vertex"), F.col("b").alias("component"))
    return labels
