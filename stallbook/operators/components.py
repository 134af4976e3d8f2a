"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count
never grows, and in practice the algorithm converges in a logarithmic number of iterations
regardless of path length. Each step is an aggregation and a join, so no task holds all of a
node's edges.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.operators.keyed import join_aggregated
from stallbook.sources.scratch import Checkpoints


def with_component(
    df: DataFrame, node_col: str, edge_list: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col``, the smallest node in the connected component of each row's ``node_col``.

    ``edge_list`` has two columns, the endpoints of an undirected edge. An isolated node is its
    own component.
    """
    checkpoints = Checkpoints()
    edges = checkpoints.advance(
        edge_list.toDF("a", "b")
        .filter(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = checkpoints.advance(_small_star(_large_star(edges)))
    labelled = join_aggregated(df, edges.toDF(node_col, output_col), [node_col], "left")
    return labelled.withColumn(output_col, F.coalesce(output_col, node_col))


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    edges_with_min = join_aggregated(edges, min_neighbours, ["low"], "left")
    return edges_with_min.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    edges_with_min = join_aggregated(edges, _min_neighbours(edges), ["high"])
    return edges_with_min.select(
        new_high.alias("high"), F.col("lowest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a star centre or a leaf with one edge to a centre."""
    endpoints = edges.unpivot([], ["high", "low"], "end", "node")
    nodes = endpoints.groupBy("node").agg(
        (F.bool_or(F.col("end") == "high") & (F.count("*") > 1)).alias("unsettled")
    )
    return nodes.filter("unsettled").isEmpty()
