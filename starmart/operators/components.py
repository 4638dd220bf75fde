"""Connected components by alternating large-star and small-star steps.

Follows Kiveris, Lattanzi, Mirrokni, Rastogi and Vassilvitskii, "Connected Components in MapReduce
and Beyond" (2014). The edge count never increases, and a chain of n nodes takes about log n iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from starmart.operators.joins import skew_join
from starmart.storage.scratch import IterationStateStore


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the smallest node in its ``component``, given undirected ``src``-``dst`` edges.

    The smallest node of each component is omitted, as are nodes that have only self-loops.
    """
    # Orient every edge from the larger node to the smaller one.
    directed_edges = edges.filter("src != dst").selectExpr(
        "greatest(src, dst) AS src", "least(src, dst) AS dst"
    )
    state_store = IterationStateStore()
    directed_edges = state_store.advance(directed_edges.distinct())
    while not _is_star_forest(directed_edges):
        directed_edges = state_store.advance(
            _small_star(state_store.advance(_large_star(directed_edges)))
        )
    return directed_edges.toDF("node", "component")


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("src").agg(F.min("dst").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("src", "dst")
    joined = skew_join(edges, min_neighbours, ["dst"], "left")
    return joined.select("src", coalesce("smallest", "dst").alias("dst")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = skew_join(edges, _find_min_neighbours(edges), ["src"])
    return joined.selectExpr(
        "IF(dst = smallest, src, dst) AS src", "smallest AS dst"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.selectExpr("stack(2, src, true, dst, false) AS (node, is_source)")
    return (
        endpoints.groupBy("node")
        .agg(expr("any(is_source) AND count(*) > 1 AS open"))
        .filter("open")
        .isEmpty()
    )
