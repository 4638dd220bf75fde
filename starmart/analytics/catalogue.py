"""Catalogue composition and play coverage."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lit,
    when,
)

from starmart.functions.columns import floor_to_multiple, sum_or_zero
from starmart.operators.components import connected_components
from starmart.operators.frames import filter_non_null
from starmart.operators.joins import skew_join
from starmart.plans.dimensions import VALID_COORDINATES_SQL
from starmart.plans.plays import count_facts
from starmart.plans.star import Star
from starmart.storage.scratch import materialize
from starmart.warehouse.tables import DIM_SONGS

UNKNOWN_DECADE = -1


def search_titles(star: Star, patterns: Sequence[str]) -> DataFrame:
    """Return songs whose title matches each ``LIKE`` pattern, with play counts. All patterns share one scan."""
    matched_patterns = array_compact(
        array(*(when(col("title").like(pattern), pattern) for pattern in patterns))
    )
    matches = (
        star.table(DIM_SONGS)
        .select(explode(matched_patterns).alias("pattern"), "song_id", "title")
        .distinct()
    )
    matches_with_counts = matches.join(
        star.play_counts("song_id"), "song_id", "left"
    ).fillna({"play_count": 0})
    return matches_with_counts.select("pattern", "song_id", "title", "play_count")


def aggregate_by_release_decade(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Count songs, played songs and plays per decade, using each song's latest known release year."""
    decade = coalesce(
        floor_to_multiple(F.max(when(col("year") > 0, col("year"))), 10),
        lit(UNKNOWN_DECADE),
    )
    return (
        filter_non_null(songs, "song_id")
        .groupBy("song_id")
        .agg(decade.alias("decade"))
        .join(count_facts(events, songs, by_record=["song_id"]), "song_id", "left")
        .groupBy("decade")
        .agg(
            count("*").alias("song_count"),
            count("play_count").alias("played_songs"),
            sum_or_zero("play_count").alias("play_count"),
        )
    )


def aggregate_by_artist_location(
    events: DataFrame, songs: DataFrame, cell_degrees: int = 10
) -> DataFrame:
    """Count plays, artists and listeners per grid cell, using the artist coordinates on the matched song record."""
    cell_cols = {
        f"cell_{axis}": floor_to_multiple(f"artist_{axis}", cell_degrees)
        for axis in ("latitude", "longitude")
    }
    geolocated_songs = songs.filter(VALID_COORDINATES_SQL).withColumns(cell_cols)
    return (
        count_facts(
            events,
            geolocated_songs,
            by_play=["user_id"],
            by_record=[*cell_cols, "artist_id"],
        )
        .groupBy(*cell_cols)
        .agg(
            F.sum("play_count").alias("play_count"),
            count_distinct("artist_id").alias("artists"),
            count_distinct("user_id").alias("listeners"),
        )
    )


def resolve_artist_identities(songs: DataFrame) -> DataFrame:
    """Cluster artist IDs that share a name, directly or transitively, labelling each cluster with its minimum ID.

    Each ID is linked only to the minimum ID for each of its names. This yields the same connected components as
    linking all pairs, but needs only one edge per row, even for a common name like "Various Artists".
    """
    artists = materialize(
        filter_non_null(songs, "artist_id")
        .select("artist_id", "artist_name")
        .distinct()
    )
    named_artists = artists.filter(col("artist_name") != "")
    min_ids = named_artists.groupBy("artist_name").agg(F.min("artist_id").alias("dst"))
    edges = skew_join(named_artists, min_ids, ["artist_name"]).select(
        col("artist_id").alias("src"), "dst"
    )
    components = connected_components(edges).withColumnRenamed("node", "artist_id")
    clusters = materialize(
        artists.select("artist_id")
        .distinct()
        .join(components, "artist_id", "left")
        .select("artist_id", coalesce("component", "artist_id").alias("cluster_id"))
    )
    cluster_sizes = clusters.groupBy("cluster_id").agg(count("*").alias("cluster_size"))
    return skew_join(clusters, cluster_sizes, ["cluster_id"]).select(
        "artist_id", "cluster_id", "cluster_size"
    )
