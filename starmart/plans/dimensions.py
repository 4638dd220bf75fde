"""Builders for the four dimension tables, plus variants deduplicated to exactly one row per key.

The standard dimensions drop only exact duplicates. A user seen as both free and paid, or an artist id with two
names, keeps multiple rows, so joins fan out and count a play once per row. Use the deduplicated variants to
avoid this.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length

from starmart.functions.times import calendar_fields, to_timestamp
from starmart.operators.frames import filter_non_null
from starmart.operators.ranking import first_per_key, mode_per_key
from starmart.plans.plays import filter_play_events
from starmart.warehouse.rules import filter_valid_rows
from starmart.warehouse.tables import DIM_ARTISTS, DIM_SONGS, DIM_USERS

VALID_COORDINATES_SQL = (
    "artist_latitude BETWEEN -90 AND 90 AND artist_longitude BETWEEN -180 AND 180"
)

_COORDINATE_ALIASES = {"artist_latitude": "latitude", "artist_longitude": "longitude"}


def build_user_rows(events: DataFrame) -> DataFrame:
    """Return distinct combinations of user attributes from all plays, including those with no catalogue match."""
    return filter_play_events(events).select(*DIM_USERS.columns).distinct()


def build_song_rows(songs: DataFrame) -> DataFrame:
    """Return catalogue records with a non-null song id, keeping duplicates."""
    return filter_non_null(songs, "song_id").select(*DIM_SONGS.columns)


def build_artist_rows(songs: DataFrame) -> DataFrame:
    """Return distinct combinations of artist id, name, location and coordinates."""
    return (
        filter_non_null(songs, "artist_id")
        .withColumnsRenamed(_COORDINATE_ALIASES)
        .select(*DIM_ARTISTS.columns)
        .distinct()
    )


def build_time_rows(events: DataFrame) -> DataFrame:
    """Return distinct event timestamps across all pages, with their calendar fields."""
    timestamps = (
        filter_non_null(events, "ts")
        .select(to_timestamp("ts").alias("start_time"))
        .distinct()
    )
    return timestamps.withColumns(calendar_fields("start_time"))


def latest_users(events: DataFrame) -> DataFrame:
    """Return one row per user from their latest play with valid attributes, with its timestamp as ``last_ts``.

    Null timestamps are treated as oldest, and ties are broken by the smallest attribute values.
    """
    candidates = filter_valid_rows(
        filter_play_events(events).select(
            *DIM_USERS.columns, col("ts").alias("last_ts")
        ),
        DIM_USERS,
    )
    return first_per_key(
        candidates, ["user_id"], [-col("last_ts").cast("long"), *DIM_USERS.columns[1:]]
    )


def build_canonical_songs(songs: DataFrame) -> DataFrame:
    """Return one valid record per song id, preferring the latest year and then the smallest remaining values."""
    valid_songs = filter_valid_rows(build_song_rows(songs), DIM_SONGS)
    return first_per_key(
        valid_songs,
        ["song_id"],
        [-col("year").cast("long"), "title", "artist_id", "duration"],
    )


def build_canonical_artists(songs: DataFrame) -> DataFrame:
    """Return one row per artist id, with its most frequent name, valid location and valid coordinates."""
    records = filter_non_null(songs, "artist_id", "artist_name")
    valid_locations = records.filter(octet_length("artist_location").between(1, 255))
    valid_coordinates = records.filter(VALID_COORDINATES_SQL).withColumnsRenamed(
        _COORDINATE_ALIASES
    )
    names = mode_per_key(records, ["artist_id"], ["artist_name"]).withColumnRenamed(
        "variants", "name_count"
    )
    locations = mode_per_key(valid_locations, ["artist_id"], ["artist_location"]).drop(
        "variants"
    )
    coordinates = mode_per_key(
        valid_coordinates, ["artist_id"], ["latitude", "longitude"]
    ).drop("variants")
    return names.join(locations, "artist_id", "left").join(
        coordinates, "artist_id", "left"
    )
