"""Find connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count
never increases, and a chain of length n converges in roughly log(n) steps.
"""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    posexplode,
    when,
)

from marketbars.operators.skew import salted_join
from marketbars.session import checkpoint


def roots(links: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to its `root`, the smallest node in its component.

    Root nodes have no row of their own in the result.
    """
    endpoints = links.columns
    edges = links.select(
        greatest(*endpoints).alias("node"), least(*endpoints).alias("root")
    )
    edges = checkpoint(edges.filter(col("node") != col("root")).distinct())
    for step in cycle((_large_star, _small_star)):
        has_converged, most_edges = _get_graph_stats(edges)
        if has_converged:
            return edges
        edges = checkpoint(step(edges, most_edges))


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame, most_edges: int) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = _min_root_per_node(edges).withColumnRenamed("node", "root")
    joined = salted_join(edges, min_neighbours, ["root"], ["node"], "left", most_edges)
    return joined.select("node", coalesce("least", "root").alias("root")).distinct()


def _small_star(edges: DataFrame, most_edges: int) -> DataFrame:
    """Reconnect each node and its other smaller neighbours to its minimum neighbour."""
    joined = salted_join(
        edges, _min_root_per_node(edges), ["node"], ["root"], largest_key=most_edges
    )
    node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return joined.select(node.alias("node"), col("least").alias("root")).distinct()


def _get_graph_stats(edges: DataFrame) -> tuple[bool, int]:
    """Return whether every component is a star around its root, and the maximum node degree."""
    endpoints = edges.select(posexplode(array("node", "root")).alias("side", "node"))
    node_stats = endpoints.groupBy("node").agg(
        bool_or(col("side") == 0).alias("has_root"), count("*").alias("edges")
    )
    num_unconverged = count_if(col("has_root") & (col("edges") > 1))
    return tuple(node_stats.agg(num_unconverged == 0, F.max("edges")).first())
