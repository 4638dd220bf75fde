"""Diagnostics for plays that the catalogue join drops or duplicates.

Plays are aggregated by track before joining the catalogue, so popular songs do not skew the joins.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, expr, isnull, lit, when

from starmart.functions.columns import sum_or_zero
from starmart.functions.text import normalise_text
from starmart.functions.times import to_date
from starmart.operators.edit_distance import edit_distance_join
from starmart.operators.frames import filter_non_null
from starmart.operators.joins import skew_join
from starmart.operators.ranking import first_per_key
from starmart.plans.plays import (
    TRACK_KEY,
    select_catalogue_tracks,
    is_play_page,
    filter_play_events,
)
from starmart.storage.scratch import materialize

_MATCH_OUTCOMES = ["other_page", "no_user", "unmatched", "matched_once", "matched_many"]


def reconcile_events(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Count each day's events by outcome: filtered out, unmatched, matched once or matched multiple times.

    ``pair_count`` is the number of rows that the catalogue join produces.
    """
    filter_reason = when(~is_play_page().eqNullSafe(True), "other_page").when(
        isnull("user_id"), "no_user"
    )
    event_counts = events.groupBy(
        to_date("ts").alias("event_date"), filter_reason.alias("fate"), *TRACK_KEY
    ).count()
    record_counts = (
        select_catalogue_tracks(songs)
        .groupBy(*TRACK_KEY)
        .agg(F.count("*").alias("records"))
    )
    match_count = when(isnull("fate"), col("records"))
    match_status = (
        when(match_count > 1, "matched_many")
        .when(match_count == 1, "matched_once")
        .otherwise("unmatched")
    )
    outcome = coalesce("fate", match_status)
    count = col("count")
    return (
        event_counts.join(record_counts, TRACK_KEY, "left")
        .groupBy("event_date")
        .agg(
            F.sum(count).alias("event_count"),
            *(
                sum_or_zero(when(outcome == name, count)).alias(name)
                for name in _MATCH_OUTCOMES
            ),
            sum_or_zero(count * match_count).alias("pair_count"),
        )
    )


def find_ambiguous_tracks(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Return tracks with multiple catalogue records and the ``surplus_rows`` they add through join fan-out."""
    record_counts = (
        select_catalogue_tracks(songs)
        .groupBy(*TRACK_KEY)
        .agg(
            F.count("*").alias("record_count"),
            count_distinct("song_id").alias("song_id_count"),
        )
    )
    ambiguous = record_counts.filter(col("record_count") > 1).join(
        _count_plays_by_track(events), TRACK_KEY, "left"
    )
    return ambiguous.fillna({"play_count": 0}).selectExpr(
        "song AS title",
        "artist AS artist_name",
        "record_count",
        "song_id_count",
        "play_count",
        "play_count * (record_count - 1) AS surplus_rows",
    )


def find_unmatched_tracks(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Return played tracks missing from the catalogue, with play and listener counts and the likely ``cause``.

    The cause is ``spelling`` if the track matches after normalising case and spaces, ``unknown_title`` if only
    the normalised artist matches, and ``unknown_artist`` otherwise.
    """
    unmatched = _filter_uncatalogued(
        _count_plays_by_track(events, count_distinct("user_id").alias("listeners")),
        songs,
    )
    unmatched = materialize(
        unmatched.withColumns(
            {"_artist": normalise_text("artist"), "_song": normalise_text("song")}
        )
    )
    normalised = songs.select(
        normalise_text("artist_name").alias("_artist"),
        normalise_text("title").alias("_song"),
    )
    known_tracks = (
        normalised.dropna().distinct().withColumn("_by_track", lit("spelling"))
    )
    known_artists = (
        normalised.select("_artist")
        .distinct()
        .withColumn("_by_artist", lit("unknown_title"))
    )
    joined = skew_join(unmatched, known_artists, ["_artist"], "left").join(
        known_tracks, ["_artist", "_song"], "left"
    )
    cause = coalesce("_by_track", "_by_artist", lit("unknown_artist"))
    return joined.select(*TRACK_KEY, "play_count", "listeners", cause.alias("cause"))


def suggest_songs(
    events: DataFrame, songs: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Fuzzy-match each uncatalogued track with a misspelt title or artist name to the closest catalogue song.

    Matching is case-insensitive. One field must match exactly and the other must be within ``max_distance``
    edits. Ties are broken by the smallest song id.
    """
    unmatched = materialize(_filter_uncatalogued(_count_plays_by_track(events), songs))
    catalogue = (
        filter_non_null(select_catalogue_tracks(songs), "song_id")
        .groupBy(*TRACK_KEY)
        .agg(F.min("song_id").alias("song_id"))
    )
    candidates = edit_distance_join(
        unmatched.select("*", _explode_fuzzy_match_keys("query")),
        catalogue.select("song_id", _explode_fuzzy_match_keys("entry")),
        ["misspelt", "right_text"],
        max_distance,
    )
    return first_per_key(
        candidates.select(*TRACK_KEY, "song_id", "distance", "play_count"),
        TRACK_KEY,
        ["distance", "song_id"],
    )


def _explode_fuzzy_match_keys(fuzzy_col: str) -> Column:
    match_keys = expr(
        "stack(2, 'song', lower(artist), lower(song), 'artist', lower(song), lower(artist))"
    )
    return match_keys.alias("misspelt", "right_text", fuzzy_col)


def _count_plays_by_track(events: DataFrame, *aggregates: Column) -> DataFrame:
    return (
        filter_play_events(events, *TRACK_KEY)
        .groupBy(*TRACK_KEY)
        .agg(F.count("*").alias("play_count"), *aggregates)
    )


def _filter_uncatalogued(tracks: DataFrame, songs: DataFrame) -> DataFrame:
    # Avoid an anti-join: Spark would push it below the aggregation, onto the raw, skewed plays.
    catalogued = (
        select_catalogue_tracks(songs)
        .select(*TRACK_KEY)
        .distinct()
        .withColumn("_catalogued", lit(True))
    )
    return (
        tracks.join(catalogued, TRACK_KEY, "left")
        .filter(isnull("_catalogued"))
        .drop("_catalogued")
    )
