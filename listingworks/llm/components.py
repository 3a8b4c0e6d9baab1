"""Connected components using only aggregations and joins, so a single component can contain most of the nodes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    when,
)

from listingworks.scratch import pin, materialize_with_metric


def connected_components(edges: DataFrame) -> DataFrame:
    """Reduce edges between ``doc_id`` and ``other`` to one edge from each node to the smallest id in its component.

    The root node itself has no output row. In each iteration, a node takes its smallest neighbour as its parent,
    redirects that edge to its grandparent, and moves its other edges to the parent (cf. Liu and Tarjan, "Simple
    Concurrent Labeling Algorithms for Connected Components", 2019). Each iteration halves the length of long paths.
    """
    node = col("doc_id")
    neighbour = col("other")
    parent = col("parent")
    edges, num_changed = materialize_with_metric(
        _orient_edges(edges, node, neighbour, lit(True)), count("*")
    )
    while num_changed:
        # Checkpoint because adaptive query execution only splits a skewed key in a join between plain tables.
        parents = pin(edges.groupBy("doc_id").agg(F.min("other").alias("parent")))
        joined = edges.join(parents, "doc_id").join(
            parents.toDF("other", "onward"), "other", "left"
        )
        src = when(neighbour == parent, node).otherwise(parent)
        dst = coalesce("onward", neighbour)
        next_edges = _orient_edges(
            joined, src, dst, (neighbour != parent) | (dst != neighbour)
        )
        edges, num_changed = materialize_with_metric(next_edges, count_if("moved"))
    return edges.select("doc_id", "other")


def _orient_edges(
    edges: DataFrame, src: Column, dst: Column, changed: Column
) -> DataFrame:
    """Orient edges from the larger id to the smaller, dropping self-loops and duplicates."""
    endpoints = greatest(src, dst).alias("doc_id"), least(src, dst).alias("other")
    return (
        edges.filter(src != dst).groupBy(*endpoints).agg(F.max(changed).alias("moved"))
    )
