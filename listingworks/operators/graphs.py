"""Iterative graph algorithms. Each pass is checkpointed to truncate lineage, so a lost executor costs only one pass."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    greatest,
    inline,
    least,
    struct,
    when,
)

from listingworks.scratch import materialize_with_metric


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the minimum node in its connected component. Root nodes are omitted.

    ``edges`` has the columns ``node`` and ``other``. The algorithm alternates small-star and large-star steps (Kiveris
    et al., "Connected Components in MapReduce and Beyond", 2014), so a chain converges in O(log n) iterations.
    A single task processes all of a node's neighbours, which suits many components of bounded size.
    """
    node, neighbour = col("node"), col("other")
    stars = edges.filter(node != neighbour).select(
        *_edge(greatest(node, neighbour), least(node, neighbour))
    )
    unconverged = True
    while unconverged:
        stars, unconverged = materialize_with_metric(
            _large_star(_small_star(stars)), count_if("unsettled")
        )
    return stars.select("node", neighbour.alias("root"))


def resolve_pointer_chains(pointers: DataFrame) -> DataFrame:
    """Resolve each ``node``'s ``target`` to the end of its chain by pointer jumping (path doubling).

    Every target must be a node, and every chain must end in a node that points to itself.
    """
    pointers, pending_count = materialize_with_metric(
        pointers, count_if(col("node") != col("target"))
    )
    while pending_count:
        next_hops = pointers.select(
            col("node").alias("target"), col("target").alias("next")
        )
        updated_pointers = pointers.join(next_hops, "target").select(
            "node",
            (col("next") != col("target")).alias("moved"),
            col("next").alias("target"),
        )
        pointers, pending_count = materialize_with_metric(
            updated_pointers, count_if("moved")
        )
    return pointers.select("node", "target")


def _edge(node: Column, neighbour: Column) -> list[Column]:
    return [node.alias("node"), neighbour.alias("other")]


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to their minimum. Edges are directed from larger to smaller."""
    node = col("node")
    neighbour = col("other")
    min_node = col("lowest")
    annotated = edges.withColumn(
        "lowest", F.min(neighbour).over(Window.partitionBy(node))
    )
    return annotated.select(
        *_edge(when(neighbour == min_node, node).otherwise(neighbour), min_node)
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its neighbourhood minimum, and flag nodes not yet forming a star."""
    node = col("node")
    neighbour = col("other")
    min_node = col("lowest")
    undirected = edges.select(
        inline(array(struct(*_edge(node, neighbour)), struct(*_edge(neighbour, node))))
    )
    window = Window.partitionBy(node)
    annotated = (
        undirected.repartition(node)
        .distinct()
        .withColumns(
            {
                "lowest": least(node, F.min(neighbour).over(window)),
                "degree": count("*").over(window),
            }
        )
        .withColumn("unsettled", (min_node < node) & (col("degree") > 1))
    )
    # An unconverged node may have no larger neighbour to propagate its flag, so also keep its edge to the minimum.
    retained_edges = annotated.filter(
        (neighbour > node) | (col("unsettled") & (neighbour == min_node))
    )
    return retained_edges.select(
        *_edge(greatest(node, neighbour), min_node), "unsettled"
    )
