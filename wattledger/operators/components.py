"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of iterations
grows with the logarithm of a component's size rather than its diameter, and the edge count never increases.
Adjacency lists are never collected: each node's minimum neighbour is aggregated and joined back.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from wattledger.operators.joins import skew_safe_join
from wattledger.sources.scratch import Saved


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return `(node, root)` rows, where `root` is the smallest node in the node's component.

    Roots have no row of their own. Every iteration is checkpointed to shared storage, so losing an
    executor recomputes at most the current iteration.
    """
    oriented_edges = edges.select(
        greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias("root")
    )
    graph = Saved(_deduplicate_and_drop_self_loops(oriented_edges))
    while not _is_star_forest(graph.rows):
        previous = graph
        graph = Saved(_small_star(_large_star(graph.rows)))
        previous.release()
    return graph.rows


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if it is smaller still."""
    min_neighbours = edges.groupBy(col("node").alias("root")).agg(
        F.min("root").alias("lowest")
    )
    joined = skew_safe_join(edges, min_neighbours, ["root"])
    return joined.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    new_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    joined = skew_safe_join(edges, min_neighbours, ["node"], "inner")
    return _deduplicate_and_drop_self_loops(
        joined.select(new_node.alias("node"), col("lowest").alias("root"))
    )


def _deduplicate_and_drop_self_loops(edges: DataFrame) -> DataFrame:
    return edges.filter(col("node") != col("root")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("is_upper", "id"))
    degrees = endpoints.groupBy("id").agg(
        F.max("is_upper").alias("is_upper"), count("*").alias("degree")
    )
    return degrees.filter("is_upper = 1 AND degree > 1").isEmpty()
