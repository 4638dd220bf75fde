"""The individual transformations behind the star schema build and the reports, as standalone queries.

Use them to inspect intermediate rows when a count looks wrong, or as starting points for new queries.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, asc_nulls_last, count, desc_nulls_last, trim

from starmart.functions import times
from starmart.operators import ranking
from starmart.operators.frames import filter_non_null
from starmart.operators.numbering import sort_across_partitions
from starmart.plans.plays import (
    SESSION_KEY,
    TRACK_KEY,
    is_play_page,
    match_plays,
    filter_play_events,
)
from starmart.queries.common import (
    read_staged_events,
    read_staged_songs,
    build_staged_star,
)
from starmart.queries.shared_sql import PLAYS_CTE, STAR_CTES
from starmart.warehouse.tables import DIM_ARTISTS, DIM_SONGS, DIM_TIMES, DIM_USERS

_EVENT_SUMMARY = ["ts", *SESSION_KEY, "page", *TRACK_KEY]
_EVENT_SUMMARY_SQL = f"SELECT {', '.join(_EVENT_SUMMARY)} FROM staging_events"
_EVENT_TIMES_SQL = "(SELECT ts, epoch_ms(ts::BIGINT) AS start_time FROM staging_events)"


def project_alias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the artist columns of each catalogue record, aliased to match the artist dimension."""
    return read_staged_songs(spark, data_dir).selectExpr(
        "artist_id",
        "artist_name",
        "artist_location",
        "artist_latitude AS latitude",
        "artist_longitude AS longitude",
    )


PROJECT_ALIAS_SQL = """
SELECT artist_id, artist_name, artist_location, artist_latitude AS latitude, artist_longitude AS longitude
FROM staging_songs"""


def filter_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``NextSong`` events, including those with a null user id."""
    return (
        read_staged_events(spark, data_dir)
        .filter(is_play_page())
        .select(*_EVENT_SUMMARY)
    )


FILTER_EQUALS_SQL = f"{_EVENT_SUMMARY_SQL} WHERE page = 'NextSong'"


def filter_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events with a non-null user id and timestamp, regardless of page."""
    return filter_non_null(read_staged_events(spark, data_dir), "user_id", "ts").select(
        *_EVENT_SUMMARY
    )


FILTER_NOT_NULL_SQL = (
    f"{_EVENT_SUMMARY_SQL} WHERE user_id IS NOT NULL AND ts IS NOT NULL"
)


def filter_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return plays: ``NextSong`` events with a non-null user id."""
    return filter_play_events(read_staged_events(spark, data_dir)).select(
        *_EVENT_SUMMARY
    )


FILTER_PLAYS_SQL = f"{FILTER_EQUALS_SQL} AND user_id IS NOT NULL"


def join_events_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join plays to the catalogue without applying the fact table's validation rules."""
    return match_plays(
        read_staged_events(spark, data_dir), read_staged_songs(spark, data_dir)
    )


JOIN_EVENTS_CATALOG_SQL = f"WITH {STAR_CTES} FROM fact_candidates"


def join_fact_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join facts to all matching song dimension rows on ``song_id``."""
    star = build_staged_star(spark, data_dir)
    return star.facts_with(
        DIM_SONGS, ["start_time", "user_id", "song_id"], ["title", "year", "duration"]
    )


JOIN_FACT_SONGS_SQL = f"""
WITH {STAR_CTES} SELECT start_time, user_id, song_id, title, year, duration FROM facts JOIN songs USING (song_id)"""


def join_fact_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join facts to all matching user dimension rows on ``user_id``."""
    star = build_staged_star(spark, data_dir)
    return star.facts_with(
        DIM_USERS,
        ["start_time", "song_id", "user_id"],
        ["first_name", "last_name", "gender"],
    )


JOIN_FACT_USERS_SQL = f"""
WITH {STAR_CTES}
SELECT start_time, song_id, user_id, first_name, last_name, gender FROM facts JOIN users USING (user_id)"""


def join_fact_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join facts to all matching artist dimension rows on ``artist_id``."""
    star = build_staged_star(spark, data_dir)
    return star.facts_with(
        DIM_ARTISTS,
        ["start_time", "user_id", "artist_id"],
        ["artist_name", "artist_location"],
    )


JOIN_FACT_ARTISTS_SQL = f"""
WITH {STAR_CTES}
SELECT start_time, user_id, artist_id, artist_name, artist_location FROM facts JOIN artists USING (artist_id)"""


def join_fact_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join facts to the time dimension on ``start_time`` to add calendar fields."""
    star = build_staged_star(spark, data_dir)
    return star.facts_with(
        DIM_TIMES, ["start_time", "user_id", "song_id"], ["hour", "week", "weekday"]
    )


JOIN_FACT_TIMES_SQL = f"""
WITH {STAR_CTES} SELECT start_time, user_id, song_id, hour, week, weekday FROM facts JOIN times USING (start_time)"""


def count_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fact rows by artist id."""
    return build_staged_star(spark, data_dir).play_counts("artist_id")


COUNT_BY_KEY_SQL = (
    f"WITH {STAR_CTES} SELECT artist_id, count(*) AS play_count FROM facts GROUP BY ALL"
)


def count_by_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fact rows by user and subscription level."""
    return build_staged_star(spark, data_dir).play_counts("user_id", "level")


COUNT_BY_KEYS_SQL = f"WITH {STAR_CTES} SELECT user_id, level, count(*) AS play_count FROM facts GROUP BY ALL"


def count_by_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fact rows by week, truncating ``start_time`` to Monday."""
    return build_staged_star(spark, data_dir).play_counts(
        week_start=times.week_start("start_time")
    )


COUNT_BY_EXPRESSION_SQL = f"""
WITH {STAR_CTES}
SELECT date_trunc('week', start_time)::DATE AS week_start, count(*) AS play_count FROM facts GROUP BY ALL"""


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct combinations of user, level and location, treating nulls as equal."""
    return (
        read_staged_events(spark, data_dir)
        .select("user_id", "level", "location")
        .distinct()
    )


DISTINCT_ROWS_SQL = "SELECT DISTINCT user_id, level, location FROM staging_events"


def top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten sessions by fact row count."""
    return ranking.top_k(
        build_staged_star(spark, data_dir).play_counts(*SESSION_KEY), "play_count", 10
    )


TOP_K_SQL = f"""
WITH {STAR_CTES}
SELECT user_id, session_id, count(*) AS play_count FROM facts
GROUP BY ALL ORDER BY play_count DESC, user_id, session_id LIMIT 10"""


def sort_ascending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the catalogue by title and song id, nulls last."""
    songs = read_staged_songs(spark, data_dir).select("title", "song_id")
    return sort_across_partitions(
        songs, [asc_nulls_last("title"), asc_nulls_last("song_id")]
    )


SORT_ASCENDING_SQL = "SELECT title, song_id FROM staging_songs ORDER BY title, song_id"


def sort_mixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return play timestamps sorted by user id ascending, then timestamp descending."""
    play_times = filter_play_events(read_staged_events(spark, data_dir)).select(
        "user_id", "ts"
    )
    return sort_across_partitions(play_times, [asc("user_id"), desc_nulls_last("ts")])


SORT_MIXED_SQL = f"WITH {PLAYS_CTE} SELECT user_id, ts FROM plays ORDER BY user_id, ts DESC NULLS LAST"


def epoch_ms_to_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's epoch milliseconds and the corresponding UTC timestamp."""
    return read_staged_events(spark, data_dir).select(
        "ts", times.to_timestamp("ts").alias("start_time")
    )


EPOCH_MS_TO_TIMESTAMP_SQL = f"FROM {_EVENT_TIMES_SQL}"


def _with_calendar_field(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    field = times.calendar_fields("start_time")[name]
    return epoch_ms_to_timestamp(spark, data_dir).select(
        "start_time", field.alias(name)
    )


def extract_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each event's hour (0 to 23)."""
    return _with_calendar_field(spark, data_dir, "hour")


def extract_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each event's day of the month."""
    return _with_calendar_field(spark, data_dir, "day")


def extract_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each event's ISO week number."""
    return _with_calendar_field(spark, data_dir, "week")


def extract_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each event's month (1 to 12)."""
    return _with_calendar_field(spark, data_dir, "month")


def extract_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each event's calendar year, which can differ from its ISO week year around New Year."""
    return _with_calendar_field(spark, data_dir, "year")


def extract_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each event's day of the week (0 is Sunday)."""
    return _with_calendar_field(spark, data_dir, "weekday")


EXTRACT_HOUR_SQL = (
    f"SELECT start_time, hour(start_time)::INT AS hour FROM {_EVENT_TIMES_SQL}"
)
EXTRACT_DAY_SQL = (
    f"SELECT start_time, day(start_time)::INT AS day FROM {_EVENT_TIMES_SQL}"
)
EXTRACT_WEEK_SQL = (
    f"SELECT start_time, week(start_time)::INT AS week FROM {_EVENT_TIMES_SQL}"
)
EXTRACT_MONTH_SQL = (
    f"SELECT start_time, month(start_time)::INT AS month FROM {_EVENT_TIMES_SQL}"
)
EXTRACT_YEAR_SQL = (
    f"SELECT start_time, year(start_time)::INT AS year FROM {_EVENT_TIMES_SQL}"
)
EXTRACT_WEEKDAY_SQL = (
    f"SELECT start_time, dayofweek(start_time)::INT AS weekday FROM {_EVENT_TIMES_SQL}"
)


def weekday_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's day of the week with its full English name."""
    return extract_weekday(spark, data_dir).withColumn(
        "weekday_name", times.weekday_name("weekday")
    )


WEEKDAY_NAME_SQL = (
    f"SELECT *, dayname(start_time) AS weekday_name FROM ({EXTRACT_WEEKDAY_SQL})"
)


def trim_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by raw and trimmed page to find space-padded values that exact-match filters miss."""
    events_by_page = read_staged_events(spark, data_dir).groupBy(
        "page", trim("page").alias("trimmed_page")
    )
    return events_by_page.agg(count("*").alias("event_count"))


TRIM_STRING_SQL = """
SELECT page, trim(page, ' ') AS trimmed_page, count(*) AS event_count FROM staging_events GROUP BY ALL"""
