"""Recommends unplayed tracks using a short random walk: user, played artist, artist community, track.

Artist communities (``scene``) are learned from all transitions between plays. They aggregate sparse track-level data
and keep the model's width fixed regardless of an artist's degree. They also avoid a cross join of users and tracks.
Each track belongs to three candidate pools (``shelf``), sorted by descending play count: its artist's, its
community's and the global pool. A user's top tracks are always among the first unplayed ones of a few pools. The
global pool is a low-weight fallback, so a user gets fewer results only when no unplayed tracks remain.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    create_map,
    desc,
    every,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    sort_array,
    struct,
)

from starmart.analytics.sessions import assign_track_ids, count_transitions
from starmart.operators.communities import find_communities
from starmart.operators.frames import filter_non_null, union_all
from starmart.operators.joins import HotKeys, skew_join
from starmart.operators.numbering import number_rows
from starmart.operators.ranking import top_k_per_group
from starmart.plans.plays import TRACK_KEY, filter_play_events
from starmart.storage.scratch import materialize

# Probabilities are stored as integer millionths so that sums, and therefore ties, are deterministic.
_PROBABILITY_SCALE = 1_000_000
_POOL_WEIGHTS = {"artist": 100_000, "scene": 900_000, "all": 1}
_SLOTS_PER_ROW = 256
# Salt buckets per user: candidates are ranked in this many tasks, each of which emits only its local top k.
_LANES = 8

_POOL_STAT_COLUMNS = ["first_slot", "last_slot", "shelf_plays"]


def recommend(events: DataFrame, k: int = 10) -> DataFrame:
    """Return each user's top ``k`` tracks by ``score``, among tracks that only other users have played."""
    history = materialize(
        filter_play_events(events, *TRACK_KEY)
        .groupBy("user_id", *TRACK_KEY)
        .agg(count("*").alias("plays"))
    )
    tracks = assign_track_ids(filter_play_events(events, *TRACK_KEY))
    track_lookup = tracks.select("id", *TRACK_KEY)
    pools = _build_candidate_pools(tracks, _cluster_artists(events))
    played_tracks = skew_join(history.drop("plays"), track_lookup, TRACK_KEY).select(
        "user_id", "id"
    )
    candidates = _generate_candidates(
        materialize(
            _compute_user_affinities(history, _compute_pool_probabilities(pools))
        ),
        pools,
        k,
    )
    top_tracks = materialize(
        top_k_per_group(
            _exclude_played_tracks(candidates, played_tracks),
            ["user_id"],
            "score",
            ["id"],
            k,
        )
    )
    return skew_join(top_tracks, track_lookup, ["id"]).select(
        "user_id", "position", *TRACK_KEY, "score"
    )


def _cluster_artists(events: DataFrame) -> DataFrame:
    """Assign a community (``scene``) to each ``artist`` with a transition to or from another artist."""
    transitions = filter_non_null(count_transitions(events, ["artist"]), "dst").filter(
        "src != dst"
    )
    edges = transitions.groupBy(
        least("src.artist", "dst.artist"), greatest("src.artist", "dst.artist")
    ).sum("weight")
    return find_communities(edges.toDF("src", "dst", "weight")).selectExpr(
        "node AS artist", "community AS scene"
    )


def _build_candidate_pools(tracks: DataFrame, communities: DataFrame) -> DataFrame:
    """Assign each track ``id`` to its three pools, with consecutive ``slot`` numbers within each pool."""
    pool_expr = "stack(3, 'artist', artist, 'scene', coalesce(scene, artist), 'all', '') AS (kind, name)"
    pools = materialize(
        skew_join(tracks.drop("song"), communities, ["artist"], "left")
    ).selectExpr("*", pool_expr)
    pools = pools.selectExpr(
        "id", "artist", "play_count AS plays", "struct(kind, name) AS shelf"
    )
    return materialize(number_rows(pools, "slot", ["shelf", desc("plays"), "id"]))


def _compute_pool_probabilities(pools: DataFrame) -> DataFrame:
    """Compute the scaled transition probability (``chance``) from an ``artist`` to each pool containing its tracks."""
    weight_map = create_map(
        *(lit(value) for entry in _POOL_WEIGHTS.items() for value in entry)
    )
    probabilities = (
        pools.select("artist", "shelf")
        .distinct()
        .withColumn("chance", weight_map[col("shelf.kind")])
    )
    pool_stats = pools.groupBy("shelf").agg(
        F.min("slot"), F.max("slot"), F.sum("plays")
    )
    return materialize(
        skew_join(
            probabilities, pool_stats.toDF("shelf", *_POOL_STAT_COLUMNS), ["shelf"]
        )
    )


def _compute_user_affinities(
    history: DataFrame, pool_probabilities: DataFrame
) -> DataFrame:
    """For each user and pool, compute the ``weight`` per play and the number of tracks already played (``heard``)."""
    by_artist = history.groupBy("user_id", "artist").agg(
        F.sum("plays").alias("plays"), count("*").alias("tracks")
    )
    return (
        skew_join(
            by_artist, pool_probabilities, ["artist"], hot=HotKeys(history, ["artist"])
        )
        .groupBy("user_id", *_POOL_STAT_COLUMNS)
        .agg(
            (
                F.sum(col("plays") * col("chance"))
                / _PROBABILITY_SCALE
                / col("shelf_plays")
            ).alias("weight"),
            F.sum("tracks").alias("heard"),
        )
    )


def _generate_candidates(affinities: DataFrame, pools: DataFrame, k: int) -> DataFrame:
    """Return the ``id`` and ``score`` of candidates guaranteed to include each user's top ``k`` unplayed tracks.

    If a user has played ``n`` tracks in a pool, its first ``n + k`` tracks are candidates.
    """
    # Join slots in chunks and explode them afterwards. The chunks of a long slot range go to different tasks.
    chunks = pools.groupBy(
        expr(f"slot DIV {_SLOTS_PER_ROW} * {_SLOTS_PER_ROW}").alias("start")
    ).agg(sort_array(collect_list(struct("slot", "id", "plays"))).alias("tracks"))
    chunk_starts_expr = f"explode(sequence(first_slot - first_slot % {_SLOTS_PER_ROW}, stop, {_SLOTS_PER_ROW})) AS start"
    slot_ranges = (
        affinities.selectExpr(
            "*", f"least(last_slot, first_slot + heard + {k} - 1) AS stop"
        )
        .selectExpr("*", chunk_starts_expr)
        .selectExpr(
            "user_id",
            "weight",
            "start",
            "int(greatest(first_slot - start, 0)) AS skipped",
            f"int(least(stop - start + 1, {_SLOTS_PER_ROW})) AS reach",
        )
    )
    return (
        skew_join(slot_ranges, chunks, ["start"])
        .selectExpr(
            "user_id", "weight", "inline(slice(tracks, skipped + 1, reach - skipped))"
        )
        .selectExpr("user_id", "id", "weight * plays AS score")
    )


def _exclude_played_tracks(
    candidates: DataFrame, played_tracks: DataFrame
) -> DataFrame:
    """Drop tracks the user has already played and keep the highest ``score`` per remaining candidate."""
    # Adjacent ids share a salt bucket, which co-locates an artist's tracks and improves shuffle compression.
    salted = union_all([candidates, played_tracks]).withColumn(
        "lane", pmod(F.hash(expr("id DIV 64")), lit(_LANES))
    )
    grouped = salted.repartition("user_id", "lane").groupBy("user_id", "lane", "id")
    flagged = grouped.agg(
        F.max("score").alias("score"), every(isnotnull("score")).alias("unheard")
    )
    return flagged.filter("unheard").select("user_id", "id", "score")
