"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step needs only each node's smallest neighbour, which is aggregated map-side, and a join whose
skewed keys Spark can split. As a result, no task holds a whole component or all edges of one node.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import join_lookup
from tallyhouse.storage.scratch import materialize


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each non-isolated ``node`` with its ``component``, identified by the smallest reachable node.

    Edges are undirected. Duplicate edges, self-loops and edges with a null endpoint are ignored. Each
    iteration is materialized to scratch storage; even a chain of n nodes takes only about log2(n) iterations.
    """
    normalized_edges = edges.select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    current_edges = normalized_edges.where("high > low")
    while True:
        current_edges = materialize(current_edges.distinct(), "components")
        symmetric_edges = current_edges.selectExpr(
            "stack(2, high, low, low, high) AS (node, neighbour)"
        )
        nodes = symmetric_edges.groupBy("node").agg(
            F.least("node", F.min("neighbour")).alias("component"),
            F.count("*").alias("degree"),
        )
        if nodes.where("component < node AND degree > 1").isEmpty():
            return nodes.drop("degree")
        current_edges = _small_star(_large_star(current_edges, nodes))


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = nodes.selectExpr("node AS low", "component")
    return join_lookup(edges, min_neighbours, ["low"], "inner").selectExpr(
        "high", "component AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    joined = join_lookup(edges, min_neighbours, ["high"], "inner")
    return joined.selectExpr("if(low = lowest, high, low) AS high", "lowest AS low")
