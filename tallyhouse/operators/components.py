"""Connected components of an undirected graph.

Edges are rewired by alternating large-star and small-star steps until each component is a star
around its smallest node (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014).
The number of edges never grows, and no task ever holds all the neighbours of a node.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, greatest, least, when

from tallyhouse.columns import to_column
from tallyhouse.plans.scratch import materialize, release
from tallyhouse.plans.skew import lookup_join


def connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each non-isolated `node` with its `component`, the smallest node reachable from it."""
    endpoints = to_column(src_col), to_column(dst_col)
    edges = df.select(
        least(*endpoints).alias("low"), greatest(*endpoints).alias("high")
    )
    edges = materialize(edges.filter(col("low") != col("high")).distinct(), "links")
    while True:
        nodes = materialize(_neighbourhoods(edges), "nodes")
        if nodes.filter(~col("in_star")).count() == 0:
            release(edges)
            return nodes.select("node", col("smallest").alias("component"))
        previous_edges = edges
        large_star_edges = materialize(_large_star(edges, nodes), "links")
        edges = materialize(_small_star(large_star_edges).distinct(), "links")
        release(previous_edges, nodes, large_star_edges)


def _neighbourhoods(edges: DataFrame) -> DataFrame:
    """Find the `smallest` of each `node` and its neighbours, and flag star centres and leaves."""
    endpoints = edges.select(explode(array("low", "high")).alias("node"), "low")
    in_star = (F.min("low") == col("node")) | (count("*") == 1)
    return endpoints.groupBy("node").agg(
        F.min("low").alias("smallest"), in_star.alias("in_star")
    )


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = lookup_join(
        edges, nodes.select(col("node").alias("low"), "smallest"), "low"
    )
    return joined.select(col("smallest").alias("low"), "high")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its smallest neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    new_high = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    joined = lookup_join(edges, min_neighbours, "high")
    return joined.select(col("smallest").alias("low"), new_high.alias("high"))
