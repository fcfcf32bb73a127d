"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). It
takes O(log^2 n) steps even on a long chain, and the number of edges never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, greatest, least, lit, when

from vacancylake.operators import Materializer
from vacancylake.operators.groups import with_group_totals


def connected_components(edges: DataFrame, materialize: Materializer) -> DataFrame:
    """Label each node with the smallest node in its `component`, given undirected (`node`, `neighbour`) edges.

    The smallest node of each component is omitted. `materialize` checkpoints the edges after each
    step, which truncates the lineage and limits recomputation after executor loss to one step.
    """
    oriented_edges = edges.select(
        greatest("node", "neighbour").alias("node"),
        least("node", "neighbour").alias("neighbour"),
    )
    edges = materialize(_deduplicate_edges(oriented_edges))
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges.withColumnRenamed("neighbour", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to the smallest node in its neighbourhood."""
    symmetric_edges = edges.union(edges.select("neighbour", "node"))
    larger_neighbours = _with_smallest_neighbour(symmetric_edges).filter(
        col("neighbour") > col("node")
    )
    return _deduplicate_edges(
        larger_neighbours.select(
            col("neighbour").alias("node"), least("node", "smallest").alias("neighbour")
        )
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    edges_with_min = _with_smallest_neighbour(edges)
    source_node = when(col("neighbour") == col("smallest"), col("node")).otherwise(
        col("neighbour")
    )
    return _deduplicate_edges(
        edges_with_min.select(
            source_node.alias("node"), col("smallest").alias("neighbour")
        )
    )


def _with_smallest_neighbour(edges: DataFrame) -> DataFrame:
    return with_group_totals(
        edges, ["node"], "neighbour", smallest=(F.min("neighbour"), F.min)
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return edges.filter(col("node") != col("neighbour")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.select("node", lit(True).alias("points")).union(
        edges.select("neighbour", lit(False))
    )
    degrees = endpoints.groupBy("node").agg(
        bool_or("points").alias("points"), count("*").alias("degree")
    )
    return degrees.filter(col("points") & (col("degree") > 1)).isEmpty()
