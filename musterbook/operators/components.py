"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
edges never grows, long chains collapse in a logarithmic number of iterations, and a node's
neighbours are only ever aggregated to their minimum, never collected into a list.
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

from musterbook.operators.joins import skew_join
from musterbook.workspace import stage


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Label each ``node`` with the smallest node in its ``component``. That smallest node is omitted."""
    oriented_edges = edges.filter(col(src_col) != col(dst_col)).select(
        greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias("low")
    )
    graph = stage(oriented_edges.distinct())
    while not _is_star_forest(graph):
        graph = stage(_small_star(_large_star(graph)))
    return graph.toDF("node", "component")


def _min_neighbour(graph: DataFrame) -> DataFrame:
    return graph.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(graph: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbour(graph).withColumnRenamed("high", "low")
    return skew_join(graph, min_neighbours, ["low"]).select(
        "high", coalesce("least", "low").alias("low")
    )


def _small_star(graph: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return (
        skew_join(graph, _min_neighbour(graph), ["high"])
        .select(new_high.alias("high"), col("least").alias("low"))
        .distinct()
    )


def _is_star_forest(graph: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = graph.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("degree")
    )
    return degrees.filter((col("is_high") == 1) & (col("degree") > 1)).isEmpty()
