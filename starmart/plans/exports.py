"""Export tables for consumers outside the warehouse."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    count,
    desc_nulls_last,
    struct,
)

from starmart.analytics.estimates import build_daily_listener_sketches
from starmart.functions.times import calendar_fields
from starmart.operators.frames import get_shuffle_partitions
from starmart.operators.joins import HotKeys, skew_join
from starmart.operators.numbering import number_rows
from starmart.operators.ranking import first_per_key
from starmart.plans.dimensions import latest_users
from starmart.plans.plays import match_plays, filter_play_events
from starmart.plans.star import StagedStar
from starmart.storage.scratch import materialize
from starmart.warehouse.rules import filter_valid_rows
from starmart.warehouse.store import Warehouse
from starmart.warehouse.tables import (
    CLEAN_EVENTS,
    DAILY_LISTENER_SKETCHES,
    DIM_ARTISTS,
    DIM_SONGS,
    FACT_SONGPLAYS,
    SONGPLAYS_WIDE,
    STAGING_EVENTS,
    STAGING_SONGS,
    Table,
)

# Spark pads part file numbers to five digits, so beyond this many files lexicographic and numeric order differ.
_MAX_ORDERED_FILES = 100_000


def publish(
    warehouse: Warehouse, table: Table, read_table: Callable[[Table], DataFrame]
) -> None:
    """Build a table from the staging tables returned by ``read_table``, overwriting any previous version."""
    builders = {
        SONGPLAYS_WIDE: lambda: denormalize_songplays(
            StagedStar(read_table(STAGING_EVENTS), read_table(STAGING_SONGS))
        ),
        CLEAN_EVENTS: lambda: deduplicate_events(read_table(STAGING_EVENTS)),
        DAILY_LISTENER_SKETCHES: lambda: build_daily_listener_sketches(
            read_table(STAGING_EVENTS)
        ),
    }
    with warehouse.replacing(table) as draft:
        draft.append(table, builders[table]())


def export_user_history(events: DataFrame, output_path: str) -> None:
    """Write all plays to the new directory ``output_path``, sorted by user and then newest first.

    Each play gets a 1-based ``position``. Reading the Parquet files in name order preserves the sort order.
    """
    history = filter_play_events(events).select(
        "user_id", "ts", "song", "artist", "level"
    )
    sort_order = [
        asc("user_id"),
        desc_nulls_last("ts"),
        *map(asc_nulls_last, ["song", "artist", "level"]),
    ]
    num_files = min(get_shuffle_partitions(events.sparkSession), _MAX_ORDERED_FILES)
    number_rows(
        history, "position", sort_order, start=1, partitions=num_files
    ).write.parquet(output_path)


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Return the earliest occurrence of each event, with its occurrence count in ``copies``.

    A retry repeats a session item with a different timestamp or status, so events with a session and item are
    deduplicated on those columns and the user. The rest are deduplicated on all columns.
    """
    dedup_key = ["session_id", "item_in_session", "user_id"]
    has_session_item = (
        col("session_id").isNotNull() & col("item_in_session").isNotNull()
    )
    sort_order = [
        "ts",
        *(name for name in STAGING_EVENTS.columns if name not in ("ts", *dedup_key)),
    ]
    copy_count = count("*").alias("copies")
    deduped_by_key = first_per_key(
        events.filter(has_session_item), dedup_key, sort_order, copy_count
    )
    deduped_by_content = (
        events.filter(~has_session_item)
        .groupBy(*STAGING_EVENTS.columns)
        .agg(copy_count)
    )
    return deduped_by_content.unionByName(deduped_by_key)


def denormalize_songplays(star: StagedStar) -> DataFrame:
    """Return exactly one row per fact, enriched with user, song, artist and calendar attributes.

    User attributes come from the user's latest play, and song and artist attributes from the dimension row that
    sorts first; they are null if there is no such row. Song and artist attributes are joined to the catalogue
    before matching, so the plays go through two joins instead of four.
    """
    songs = first_per_key(star.table(DIM_SONGS), ["song_id"], ["title", "duration"])
    songs = songs.select("song_id", struct("title", "duration").alias("about_song"))
    artists = (
        star.table(DIM_ARTISTS)
        .groupBy("artist_id")
        .agg(F.min("artist_name").alias("credited_name"))
    )
    users = latest_users(star.events).select(
        "user_id", "gender", col("level").alias("current_level")
    )

    catalogue = star.songs.select("title", "artist_name", "song_id", "artist_id")
    for join_key, lookup in (("song_id", songs), ("artist_id", artists)):
        catalogue = skew_join(
            catalogue, lookup, [join_key], "left", HotKeys(star.songs, [join_key])
        )
    matched = match_plays(
        star.events, materialize(catalogue), from_record=["about_song", "credited_name"]
    )
    facts = filter_valid_rows(matched, FACT_SONGPLAYS).drop("location", "user_agent")
    calendar = calendar_fields("start_time")
    return skew_join(
        facts, users, ["user_id"], "left", HotKeys(star.events, ["user_id"])
    ).select(
        *(
            "start_time",
            "user_id",
            "level",
            "song_id",
            "artist_id",
            "session_id",
            "gender",
            "current_level",
        ),
        "about_song.*",
        col("credited_name").alias("artist_name"),
        *(calendar[name].alias(name) for name in ("hour", "week", "weekday")),
    )
