"""Identifies play events and joins them to the song catalogue.

Events have no song id, only the title and artist name sent by the player. That pair, called a *track*, is the
join key. It matches every catalogue record with exactly the same values, so duplicate records fan out a play
and a play missing from the catalogue has no match.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit

from starmart.functions.columns import ColumnOrName
from starmart.functions.times import to_timestamp
from starmart.operators.codebook import DictionaryEncoder
from starmart.operators.frames import filter_non_null
from starmart.operators.joins import HotKeys, KeyBloomFilter, fits_broadcast, skew_join
from starmart.warehouse.rules import filter_valid_rows
from starmart.warehouse.tables import FACT_SONGPLAYS

PLAY_PAGE = "NextSong"
TRACK_KEY = ["artist", "song"]
SESSION_KEY = ["user_id", "session_id"]

_FACT_EVENT_COLUMNS = ["user_id", "level", "session_id", "location", "user_agent"]
_FACT_CATALOGUE_COLUMNS = ["song_id", "artist_id"]
# Ratio of in-memory size to Parquet size for plays, whose low-cardinality locations and user agents compress well.
_PLAY_EXPANSION_FACTOR = 16


def is_play_page() -> Column:
    """Return whether the event is a song play, or null if its page is null."""
    return col("page") == PLAY_PAGE


def filter_play_events(events: DataFrame, *required_columns: str) -> DataFrame:
    """Return the play events whose ``user_id`` and ``required_columns`` are not null."""
    return filter_non_null(events.filter(is_play_page()), "user_id", *required_columns)


def select_catalogue_tracks(songs: DataFrame) -> DataFrame:
    """Return the catalogue records with a non-null join key, with the key columns renamed to match the events."""
    return filter_non_null(
        songs.withColumnsRenamed({"artist_name": "artist", "title": "song"}), *TRACK_KEY
    )


def match_plays(
    events: DataFrame,
    songs: DataFrame,
    from_event: Sequence[str] = (),
    from_record: Sequence[str] = (),
) -> DataFrame:
    """Return one row per play and matching catalogue record, with unvalidated fact columns and requested extras."""
    plays = _with_start_time(
        filter_play_events(events, *TRACK_KEY).select(
            *TRACK_KEY, "ts", *_FACT_EVENT_COLUMNS, *from_event
        )
    )
    catalogue = select_catalogue_tracks(songs).select(
        *TRACK_KEY, *_FACT_CATALOGUE_COLUMNS, *from_record
    )
    if fits_broadcast(catalogue):
        matched = skew_join(plays, catalogue, TRACK_KEY)
    elif fits_broadcast(plays, _PLAY_EXPANSION_FACTOR):
        # Broadcast a small batch of plays to avoid shuffling the whole catalogue.
        matched = broadcast(plays).join(catalogue, TRACK_KEY)
    else:
        # Reduce shuffle size: drop plays that cannot match, and dictionary-encode the longest strings in the rest.
        encoder = DictionaryEncoder(plays, FACT_SONGPLAYS.repetitive_columns)
        candidates = encoder.pack(
            KeyBloomFilter(catalogue.select(*TRACK_KEY)).passed(plays)
        )
        matched = encoder.unpack(
            skew_join(candidates, catalogue, TRACK_KEY, hot=HotKeys(plays, TRACK_KEY))
        )
    return matched.select(
        *(field.name for field in FACT_SONGPLAYS.supplied_fields),
        *from_event,
        *from_record
    )


def match_plays_by_length(
    events: DataFrame, songs: DataFrame, tolerance: float
) -> DataFrame:
    """Return matches whose ``length_gap`` between play length and song duration is under ``tolerance`` seconds."""
    matched = match_plays(
        events, songs, from_event=["length"], from_record=["duration"]
    )
    length_gap = F.abs(col("length") - col("duration").cast("double"))
    return matched.filter(length_gap < tolerance).withColumn("length_gap", length_gap)


def count_facts(
    events: DataFrame,
    songs: DataFrame,
    by_play: Sequence[ColumnOrName] = (),
    by_record: Sequence[str] = (),
) -> DataFrame:
    """Compute the fact table's ``play_count`` per group without building the fact rows.

    ``by_play`` may use the fact's event columns and ``by_record`` any catalogue column. Both sides are
    pre-aggregated by track and their counts multiplied, so neither a popular song nor a heavily duplicated record
    inflates the join.
    """
    valid_plays = filter_valid_rows(
        filter_play_events(events, "ts", *TRACK_KEY), FACT_SONGPLAYS
    )
    plays = _with_start_time(valid_plays).select(*TRACK_KEY, *by_play)
    valid_records = filter_valid_rows(select_catalogue_tracks(songs), FACT_SONGPLAYS)
    record_counts = valid_records.groupBy(*TRACK_KEY, *by_record).agg(
        count("*").alias("_records")
    )

    # Grouping by user or session still leaves many rows for a popular song; other groupings leave few.
    is_skewed = any(name in SESSION_KEY for name in plays.columns)
    if not by_record and (is_skewed or fits_broadcast(record_counts)):
        # Each play matches at most one row, so pre-aggregating would only add a shuffle.
        play_counts = plays.withColumn("count", lit(1))
    else:
        play_counts = plays.groupBy(*plays.columns).count()
    if is_skewed:
        matched = skew_join(
            play_counts,
            record_counts,
            TRACK_KEY,
            hot=HotKeys(filter_play_events(events), TRACK_KEY),
        )
    else:
        matched = play_counts.join(record_counts, TRACK_KEY)
    group_columns = [*plays.columns[len(TRACK_KEY) :], *by_record]
    return matched.groupBy(*group_columns).agg(
        F.sum(col("count") * col("_records")).alias("play_count")
    )


def _with_start_time(events: DataFrame) -> DataFrame:
    return events.withColumn("start_time", to_timestamp("ts")).drop("ts")
