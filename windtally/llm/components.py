"""Distributed connected components for graphs too large for a single machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windtally.runtime.scratch import broadcast_if_small, materialize


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the smallest node in its component.

    Roots themselves have no row. Large-star and small-star steps (Kiveris et al., 2014) alternate
    until the graph is a star forest, in a number of iterations roughly logarithmic in the longest
    path. Neighbours are only aggregated to their minimum, never collected, so high-degree nodes
    are safe.
    """
    pairs = pairs.toDF("a", "b").filter("a != b")
    edges = pairs.select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    )
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def relabel(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with the root of its component."""
    roots = broadcast_if_small(components.toDF(column, "root"))
    joined = df.join(roots, column, "left")
    return joined.withColumn(column, F.coalesce("root", column)).drop("root")


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node with an outgoing edge has no other edge."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (node, points)")
    nodes = endpoints.groupBy("node").agg(
        F.expr("any(points) AND count(*) > 1 AS unsettled")
    )
    return nodes.filter("unsettled").isEmpty()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = edges.join(_min_neighbours(edges).toDF("root", "lowest"), "root", "left")
    return joined.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    joined = edges.join(_min_neighbours(edges), "node")
    new_edges = joined.select(F.explode(F.array("node", "root")), "lowest").toDF(
        "node", "root"
    )
    return new_edges.filter("node != root").distinct()
