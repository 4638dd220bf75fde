"""Data quality queries: staging profiles and catalogue match diagnostics."""

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.frames import prepend_literal_columns, union_all
from starmart.quality.matching import (
    find_ambiguous_tracks,
    reconcile_events,
    suggest_songs,
    find_unmatched_tracks,
)
from starmart.quality.profiles import profile_columns, measure_key_skew
from starmart.queries.common import (
    read_staged_events,
    read_staged_songs,
    build_staged_star,
)
from starmart.queries.shared_sql import PLAYS_CTE, STAR_CTES
from starmart.sources.dataset import Dataset
from starmart.warehouse.tables import DIM_SONGS, FACT_SONGPLAYS, STAGING_TABLES

_FACT_KEYS = ("user_id", "song_id", "artist_id", "session_id")
_SONG_KEYS = ("song_id", "artist_id", "title")


def staging_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every staging column to check nulls and widths before loading the star schema."""
    dataset = Dataset(spark, data_dir)
    return union_all(
        prepend_literal_columns(
            profile_columns(dataset.table(table.name)), table_name=table.name
        )
        for table in STAGING_TABLES
    )


STAGING_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table.name}' AS table_name, '{field.name}' AS column_name, count(*) AS row_count,
           count(*) - count(v) AS null_count, count(DISTINCT v) AS distinct_count,
           if({field.type == "string"}, count(*) FILTER (v::VARCHAR = ''), NULL) AS empty_count,
           if({field.type == "string"}, max(strlen(v::VARCHAR)), NULL)::INT AS max_bytes
    FROM (SELECT {field.name} AS v FROM {table.name})"""
    for table in STAGING_TABLES
    for field in table.fields
)


def distribution_key_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the cardinality and skew of candidate distribution keys for the fact table and song dimension."""
    star = build_staged_star(spark, data_dir)
    songs = star.table(DIM_SONGS)
    skew_stats = [
        (FACT_SONGPLAYS, key, measure_key_skew(star.play_counts(key), "play_count"))
        for key in _FACT_KEYS
    ]
    skew_stats += [
        (DIM_SONGS, key, measure_key_skew(songs.groupBy(key).count(), "count"))
        for key in _SONG_KEYS
    ]
    return union_all(
        prepend_literal_columns(skew, table_name=table.name, column_name=key)
        for table, key, skew in skew_stats
    )


DISTRIBUTION_KEY_SKEW_SQL = f"WITH {STAR_CTES}" + " UNION ALL ".join(
    f"""
    SELECT '{table_name}' AS table_name, '{key}' AS column_name, coalesce(sum(n), 0)::BIGINT AS row_count,
           count(*) AS distinct_values, coalesce(max(n), 0) AS largest_group, max(n) * count(*) / sum(n) AS skew
    FROM (SELECT count(*) AS n FROM {cte_name} GROUP BY {key})"""
    for table_name, cte_name, keys in [
        ("fact_songplays", "facts", _FACT_KEYS),
        ("dim_songs", "songs", _SONG_KEYS),
    ]
    for key in keys
)


def play_match_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged events per day by catalogue match outcome: filtered out, unmatched, single or multiple matches."""
    return reconcile_events(
        read_staged_events(spark, data_dir), read_staged_songs(spark, data_dir)
    )


PLAY_MATCH_RECONCILIATION_SQL = """
SELECT epoch_ms(ts::BIGINT)::DATE AS event_date, count(*) AS event_count,
       count(*) FILTER (page IS DISTINCT FROM 'NextSong') AS other_page,
       count(*) FILTER (page = 'NextSong' AND user_id IS NULL) AS no_user,
       count(*) FILTER (hits = 0) AS unmatched, count(*) FILTER (hits = 1) AS matched_once,
       count(*) FILTER (hits > 1) AS matched_many, coalesce(sum(hits), 0)::BIGINT AS pair_count
FROM (
    SELECT *, CASE WHEN page = 'NextSong' AND user_id IS NOT NULL
                   THEN (SELECT count(*) FROM staging_songs WHERE title = song AND artist_name = artist) END AS hits
    FROM staging_events
)
GROUP BY ALL"""


def unmatched_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return played songs that have no catalogue match, with play and listener counts and the likely cause."""
    return find_unmatched_tracks(
        read_staged_events(spark, data_dir), read_staged_songs(spark, data_dir)
    )


_LOST_TRACKS_CTES = f"""{PLAYS_CTE},
lost AS (
    SELECT artist, song, count(*) AS play_count, count(DISTINCT user_id) AS listeners
    FROM plays ANTI JOIN staging_songs ON title = song AND artist_name = artist
    WHERE artist IS NOT NULL AND song IS NOT NULL
    GROUP BY ALL
)"""


def _normalize_text_sql(column: str) -> str:
    return f"regexp_replace(trim(lower({column}), ' '), ' +', ' ', 'g')"


UNMATCHED_SONGS_SQL = f"""
WITH {_LOST_TRACKS_CTES},
known AS (SELECT {_normalize_text_sql("artist_name")} AS a, {_normalize_text_sql("title")} AS t FROM staging_songs)
SELECT *, CASE WHEN EXISTS (FROM known WHERE a = {_normalize_text_sql("artist")} AND t = {_normalize_text_sql("song")}) THEN 'spelling'
               WHEN EXISTS (FROM known WHERE a = {_normalize_text_sql("artist")}) THEN 'unknown_title'
               ELSE 'unknown_artist' END AS cause
FROM lost"""


def ambiguous_catalog_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find title and artist name pairs with multiple catalogue records, and how much each inflates play counts."""
    return find_ambiguous_tracks(
        read_staged_events(spark, data_dir), read_staged_songs(spark, data_dir)
    )


AMBIGUOUS_CATALOG_ENTRIES_SQL = f"""
WITH {PLAYS_CTE}
SELECT *, play_count * (record_count - 1) AS surplus_rows
FROM (
    SELECT title, artist_name, count(*) AS record_count, count(DISTINCT song_id) AS song_id_count,
           (SELECT count(*) FROM plays WHERE song = title AND artist = artist_name) AS play_count
    FROM staging_songs WHERE title IS NOT NULL AND artist_name IS NOT NULL
    GROUP BY title, artist_name HAVING count(*) > 1
)"""


def fuzzy_song_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most likely catalogue song for unmatched plays with a typo in the title or artist name."""
    return suggest_songs(
        read_staged_events(spark, data_dir), read_staged_songs(spark, data_dir)
    )
