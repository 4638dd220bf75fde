"""Learns track embeddings, such that tracks played close together have high cosine similarity.

MLlib's Word2Vec replicates all vectors on every executor, which does not scale with the catalogue. Here they stay
in a DataFrame: each vector is randomly initialised and iteratively combined with its neighbours, as in Chen, Sultan,
Tian, Chen and Skiena, "Fast and Accurate Network Embeddings via Very Sparse Random Projection" (2019).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    collect_list,
    expr,
    greatest,
    inline_outer,
    least,
    lit,
    log,
    pmod,
    struct,
    xxhash64,
)

from starmart.analytics.sessions import count_indexed_transitions, assign_track_ids
from starmart.operators.graphs import Edges, symmetrize_edges, resident_edges
from starmart.operators.ranking import top_k
from starmart.plans.plays import TRACK_KEY, filter_play_events
from starmart.storage.scratch import IterationStateStore, materialize

# Gives a track's own vector about the same weight as a neighbour with a single transition.
_SELF_LOOP_WEIGHT = 5
# Limits the aggregation buffers for one block of tracks to about 100 MB.
_SUMS_PER_BLOCK = 12_000_000
# State growth factor: the initial signs are stored in one bit each, but later become full floats.
_FLOAT_BITS = 32


def build_track_embeddings(
    events: DataFrame, dimensions: int = 32, steps: int = 6
) -> DataFrame:
    """Return each played track's ``play_count`` and unit ``vector``, so dot products are cosine similarities."""
    tracks, edges = _build_association_graph(events)
    vector_cols = [f"x{index}" for index in range(dimensions)]
    sign_exprs = (
        f"IF(xxhash64({index}, seed) < 0, -1F, 1F) AS {col}"
        for index, col in enumerate(vector_cols)
    )
    state_store = IterationStateStore()
    vectors = state_store.advance(
        tracks.withColumn("seed", xxhash64(*TRACK_KEY)).selectExpr(
            "id AS src", *sign_exprs
        )
    )
    num_blocks = max(
        events.sparkSession.sparkContext.defaultParallelism,
        tracks.count() * dimensions // _SUMS_PER_BLOCK,
    )
    with resident_edges(
        _group_edges_by_block(edges, num_blocks), vectors, growth=_FLOAT_BITS
    ) as graph:
        for _ in range(steps):
            vectors = state_store.advance(
                _normalise_vectors(
                    _aggregate_neighbours(graph, vectors, vector_cols, num_blocks),
                    vector_cols,
                )
            )
    embeddings = vectors.select(
        F.col("src").alias("id"), array(*vector_cols).alias("vector")
    )
    return tracks.join(embeddings, "id").select(*TRACK_KEY, "play_count", "vector")


def find_nearest_tracks(
    vectors: DataFrame, artist: str, song: str, k: int = 10
) -> DataFrame:
    """Return the top ``k`` other tracks by cosine ``similarity`` to the given track, or no rows if it is unknown."""
    is_query_track = (F.col("artist") == artist) & (F.col("song") == song)
    candidates = vectors.filter(~is_query_track).withColumn(
        "given", vectors.filter(is_query_track).select("vector").scalar()
    )
    cosine = expr(
        "aggregate(zip_with(vector, given, (a, b) -> a * b), 0D, (total, x) -> total + x)"
    )
    return top_k(
        candidates.select(*TRACK_KEY, cosine.alias("similarity")).dropna(),
        "similarity",
        k,
    )


def _build_association_graph(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return tracks with ids, and symmetric edges between tracks adjacent more often than popularity predicts.

    Edge weight is the transition count times the pointwise mutual information, so popular tracks do not dominate.
    """
    tracks = assign_track_ids(filter_play_events(events, *TRACK_KEY))
    transitions = (
        count_indexed_transitions(events, tracks, ["id", "play_count"])
        .filter("src != dst")
        .selectExpr(
            "src.id AS src",
            "dst.id AS dst",
            "src.play_count AS src_plays",
            "dst.play_count AS dst_plays",
            "weight",
        )
    )
    total_plays = tracks.agg(F.sum("play_count")).scalar()
    expected = 2 * F.col("src_plays") / total_plays * F.col("dst_plays")
    observed = F.sum("weight")
    edges = transitions.groupBy(least("src", "dst"), greatest("src", "dst")).agg(
        observed * log(observed / F.max(expected))
    )
    self_loops = tracks.selectExpr(
        "id AS src", "id AS dst", f"double({_SELF_LOOP_WEIGHT}) AS weight"
    )
    return tracks, symmetrize_edges(
        edges.toDF("src", "dst", "weight").filter("weight > 0")
    ).unionByName(self_loops)


def _group_edges_by_block(edges: DataFrame, num_blocks: int) -> DataFrame:
    """Group edges into one adjacency list, ``targets``, per source and destination ``block``."""
    block = pmod(F.hash("dst"), lit(num_blocks)).alias("block")
    return (
        edges.repartition("src", block)
        .groupBy("src", block)
        .agg(collect_list(struct("dst", "weight")).alias("targets"))
    )


def _aggregate_neighbours(
    graph: Edges, vectors: DataFrame, vector_cols: list[str], num_blocks: int
) -> DataFrame:
    """Compute the weighted sum of neighbour vectors for each track.

    Each single-precision vector is shuffled once per block that needs it. The double-precision sums need no shuffle.
    """
    embeddings = vectors.select("src", array(*vector_cols).alias("vector"))
    messages = (
        graph.with_source(embeddings)
        .select("block", "targets", "vector")
        .repartitionById(num_blocks, "block")
    )
    sum_exprs = (
        expr(f"sum(weight * vector[{index}]) AS {col}")
        for index, col in enumerate(vector_cols)
    )
    aggregated = (
        messages.select("block", inline_outer("targets"), "vector")
        .groupBy("block", "dst")
        .agg(*sum_exprs)
    )
    return aggregated.select(F.col("dst").alias("src"), *vector_cols)


def _normalise_vectors(vectors: DataFrame, vector_cols: list[str]) -> DataFrame:
    norm_expr = f"greatest(sqrt({' + '.join(f'{col} * {col}' for col in vector_cols)}), 1E-30) AS length"
    return vectors.selectExpr("*", norm_expr).selectExpr(
        "src", *(f"float({col} / length) AS {col}" for col in vector_cols)
    )
