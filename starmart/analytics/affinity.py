"""Co-occurrence and similarity analysis for artists, songs and listeners."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from starmart.operators.communities import find_communities
from starmart.operators.cooccurrence import (
    find_frequent_pairs,
    find_frequent_triples,
    find_nearest_items,
)
from starmart.operators.set_similarity import find_similar_sets
from starmart.plans.plays import SESSION_KEY, TRACK_KEY, filter_play_events
from starmart.plans.star import Star
from starmart.storage.scratch import materialize


def find_similar_artists(
    events: DataFrame, k: int = 5, min_sessions: int = 2
) -> DataFrame:
    """Return the top ``k`` related artists for each artist, ranked by Jaccard ``similarity`` of their session sets."""
    return find_nearest_items(_get_session_artists(events), k, min_sessions).selectExpr(
        "item AS artist",
        "position",
        "other AS related_artist",
        "shared AS shared_sessions",
        "similarity",
    )


def find_artist_communities(events: DataFrame, min_sessions: int = 2) -> DataFrame:
    """Detect communities of artists linked by shared sessions, labelling each with its smallest member."""
    pairs = find_frequent_pairs(_get_session_artists(events), min_sessions)
    edges = pairs.selectExpr("item_a AS src", "item_b AS dst", "shared AS weight")
    return find_communities(edges).withColumnRenamed("node", "artist")


def find_frequent_song_sets(
    star: Star, min_sessions: int = 5, support_denominator: int = 1_000
) -> DataFrame:
    """Find song pairs and triples in at least ``min_sessions`` sessions with support >= ``1 / support_denominator``."""
    basket_items = materialize(
        star.facts()
        .select(struct(*SESSION_KEY).alias("basket"), col("song_id").alias("item"))
        .distinct()
    )
    total_sessions = basket_items.select("basket").distinct().count()
    min_count = max(min_sessions, math.ceil(total_sessions / support_denominator))
    pairs = materialize(
        find_frequent_pairs(basket_items, min_count).select(
            "item_a", "item_b", "shared"
        )
    )
    return (
        find_frequent_triples(basket_items, pairs, min_count)
        .unionByName(pairs, allowMissingColumns=True)
        .toDF("song_a", "song_b", "song_c", "session_count")
        .withColumn("support", col("session_count") / total_sessions)
    )


def find_similar_listeners(
    events: DataFrame, min_similarity: float = 0.5, min_tracks: int = 5
) -> DataFrame:
    """Return all user pairs whose sets of played tracks have a Jaccard similarity of at least ``min_similarity``."""
    user_tracks = filter_play_events(events, *TRACK_KEY).select(
        col("user_id").alias("owner"), struct(*TRACK_KEY).alias("item")
    )
    pairs = find_similar_sets(user_tracks.distinct(), min_similarity, min_tracks)
    return pairs.toDF("user_a", "user_b", "shared_tracks", "similarity")


def _get_session_artists(events: DataFrame) -> DataFrame:
    plays = filter_play_events(events, "session_id", "artist")
    return materialize(
        plays.select(
            struct(*SESSION_KEY).alias("basket"), col("artist").alias("item")
        ).distinct()
    )
