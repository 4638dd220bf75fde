"""Weighted PageRank by power iteration."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, when

from starmart.operators.graphs import assign_node_ids, resident_edges
from starmart.storage.scratch import IterationStateStore, materialize


def pagerank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Return each ``node`` and its ``score`` after exactly ``iterations`` steps from a uniform distribution.

    ``edges`` has columns ``src``, ``dst`` and ``weight``. Every node must appear as a ``src``, with a null ``dst`` if
    necessary. Dangling nodes (those with no outgoing edges) distribute their score uniformly, and scores sum to 1.

    Each score is the sum of incoming contributions and a base score common to all nodes. Since the total is 1, the
    base score follows from the remaining mass, so a single sum accounts for both teleportation and dangling nodes.
    """
    edges = materialize(edges)
    out_weight = F.sum(when(isnotnull("dst"), col("weight"))).alias("leaving")
    node_weights = edges.groupBy(col("src").alias("node")).agg(out_weight)
    nodes, indexed_edges = assign_node_ids(node_weights, edges.filter(isnotnull("dst")))
    transitions = indexed_edges.select(
        "src", "dst", (damping * col("weight") / col("src_leaving")).alias("share")
    )
    node_count = nodes.count()
    if not node_count:
        return nodes.select("node", lit(0.0).alias("score"))

    # Add zero-weight self-loops so that every node has a row in each iteration.
    transitions = transitions.unionByName(
        nodes.selectExpr("id AS src", "id AS dst", "0D AS share")
    )
    scores = nodes.select(col("id").alias("src"), lit(1 / node_count).alias("score"))
    state_store = IterationStateStore()
    # The initial scores are constant and take no storage, so allow for growth in later iterations.
    with resident_edges(transitions, scores, growth=3) as graph:
        for _ in range(iterations):
            messages = graph.with_source(scores).selectExpr(
                "dst AS src", "share * score AS score"
            )
            contributions = state_store.advance(
                messages.groupBy("src").agg(F.sum("score").alias("score"))
            )
            base_score = (1 - contributions.agg(F.sum("score")).first()[0]) / node_count
            scores = contributions.withColumn("score", col("score") + base_score)
    return nodes.join(scores.withColumnRenamed("src", "id"), "id").select(
        "node", "score"
    )
