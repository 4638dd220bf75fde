"""Louvain community detection (greedy multilevel modularity optimisation).

Follows Blondel, Guillaume, Lambiotte and Lefebvre, "Fast unfolding of communities in large networks" (2008),
but moves nodes in parallel. Only a hash-selected subset may move in each iteration, to keep neighbours from
oscillating. An iteration that still lowers modularity is rolled back, and fewer nodes move from then on.
There is no limit on the number of iterations or levels: both continue until convergence.
"""

import math
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, max_by, pmod, struct, when, xxhash64

from starmart.operators.frames import union_all
from starmart.operators.graphs import Edges, symmetrize_edges, resident_edges
from starmart.operators.joins import skew_join
from starmart.storage.scratch import IterationStateStore, materialize, stashed

_MOVING_PERCENT = 75
# A level has converged once the expected modularity gain of the next iteration is below this threshold.
_MIN_GAIN = 0.005


def find_communities(undirected_edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its weighted ``degree`` and ``community``, labelled by its smallest member.

    ``undirected_edges`` lists each edge once, as ``src``, ``dst`` and ``weight``. A node only ever joins a
    neighbour's community, so no community spans multiple connected components.
    """
    edge_store = IterationStateStore()
    membership_store = IterationStateStore()
    edges = edge_store.advance(symmetrize_edges(undirected_edges))
    members = assignments = _optimise_level(edges)
    while not assignments.groupBy("community").count().filter("count > 1").isEmpty():
        # Contract each community into one node of the next level; its internal edges become a self-loop.
        contracted = _map_nodes_to_communities(
            _map_nodes_to_communities(edges, assignments, "src"), assignments, "dst"
        )
        edges = edge_store.advance(
            contracted.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))
        )
        assignments = _optimise_level(edges)
        members = membership_store.advance(
            _map_nodes_to_communities(members, assignments, "community")
        )
    labels = members.groupBy("community").agg(F.min("node").alias("name"))
    return skew_join(members, labels, ["community"]).selectExpr(
        "node", "degree", "name AS community"
    )


def _map_nodes_to_communities(
    df: DataFrame, assignments: DataFrame, column: str
) -> DataFrame:
    """Replace the nodes in ``column`` with their communities."""
    labels = assignments.select(
        col("node").alias(column), col("community").alias("_label")
    )
    return (
        skew_join(df, labels, [column]).withColumn(column, col("_label")).drop("_label")
    )


def _optimise_level(edges: DataFrame) -> DataFrame:
    """Run the local moving phase from singleton communities, returning ``node``, ``degree`` and ``community``."""
    degrees = materialize(edges.groupBy("dst").agg(F.sum("weight").alias("degree")))
    node_count, total_degree = degrees.agg(F.count("*"), F.sum("degree")).first()
    assignments = degrees.selectExpr("dst AS node", "degree", "dst AS community")
    if not node_count:
        return assignments
    best_choices = None
    best_quality = -math.inf
    potential_gain = 0.0
    moving_percent = _MOVING_PERCENT
    state_store = IterationStateStore()
    with resident_edges(
        skew_join(edges.filter("src != dst"), degrees, ["dst"]), assignments
    ) as graph:
        for iteration in count():
            volumes = assignments.groupBy("community").agg(
                F.sum("degree").alias("volume")
            )
            with (
                stashed(skew_join(assignments, volumes, ["community"])) as nodes,
                stashed(_find_best_communities(graph, nodes, total_degree)) as choices,
            ):
                # Up to a constant, the nodes' gains in their current communities sum to the modularity.
                quality, potential_quality = choices.agg(
                    F.sum("home.gain"), F.sum("best.gain")
                ).first()
                if quality < best_quality:
                    moving_percent /= 2
                else:
                    best_choices, best_quality, potential_gain = (
                        state_store.advance(choices),
                        quality,
                        potential_quality - quality,
                    )
            if potential_gain * moving_percent / 100 < _MIN_GAIN * total_degree:
                return best_choices.select("node", "degree", "home.community")
            may_move = pmod(xxhash64("node", lit(iteration)), lit(100)) < moving_percent
            next_community = when(may_move, col("best.community")).otherwise(
                col("home.community")
            )
            assignments = best_choices.select(
                "node", "degree", next_community.alias("community")
            )


def _find_best_communities(
    graph: Edges, nodes: DataFrame, total_degree: int
) -> DataFrame:
    """Return each node's current community (``home``) and the ``best`` of that and its neighbours', with their gains.

    Edges already include the target's degree and nodes their community's volume, so edges are shuffled only once.
    """
    messages = graph.with_source(nodes.selectExpr("node AS src", "community", "volume"))
    current_communities = nodes.withColumns({"weight": lit(0), "is_home": lit(True)})
    candidates = (
        union_all([messages.withColumnRenamed("dst", "node"), current_communities])
        .groupBy("node", "degree", "community", "volume")
        .agg(F.sum("weight").alias("weight"), (F.count("is_home") > 0).alias("is_home"))
    )
    gain = expr(
        f"weight - degree / {total_degree} * (volume - IF(is_home, degree, 0)) AS gain"
    )
    candidate = struct(gain, "is_home", "community")
    return candidates.groupBy("node", "degree").agg(
        max_by(candidate, "is_home").alias("home"), F.max(candidate).alias("best")
    )
