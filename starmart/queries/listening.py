"""Play analytics by song, time and location."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from starmart.analytics import catalogue, charts, timeline
from starmart.queries.common import (
    read_staged_events,
    read_staged_songs,
    build_staged_star,
)
from starmart.queries.shared_sql import PLAYS_CTE, STAR_CTES

TITLE_PATTERNS = ("Night%", "%(Live)", "%River%Of%", "Track __")


def song_title_search(
    spark: SparkSession, data_dir: str, patterns: Sequence[str] = TITLE_PATTERNS
) -> DataFrame:
    """Return the songs whose title matches each ``LIKE`` pattern, with their play counts."""
    return catalogue.search_titles(build_staged_star(spark, data_dir), patterns)


SONG_TITLE_SEARCH_SQL = f"""
WITH {STAR_CTES}
SELECT DISTINCT pattern, song_id, title, (SELECT count(*) FROM facts WHERE song_id = songs.song_id) AS play_count
FROM songs JOIN (SELECT unnest({list(TITLE_PATTERNS)}) AS pattern) ON title LIKE pattern"""


def plays_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up play, listener and song counts by day, month and year, with a grand total."""
    return timeline.build_calendar_rollup(build_staged_star(spark, data_dir))


PLAYS_CALENDAR_ROLLUP_SQL = f"""
WITH {STAR_CTES}
SELECT CASE grouping(year, month, day) WHEN 0 THEN 'day' WHEN 1 THEN 'month' WHEN 3 THEN 'year' ELSE 'all' END
           AS grain,
       year, month, day, count(*) AS play_count, count(DISTINCT user_id) AS listeners,
       count(DISTINCT song_id) AS songs
FROM facts JOIN times USING (start_time)
GROUP BY ROLLUP (year, month, day) HAVING count(*) > 0"""


def hourly_plays_in_range(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2020, 2, 24),
    end: datetime = datetime(2020, 3, 9),
) -> DataFrame:
    """Return gap-filled hourly play counts for a time range, with a rolling 24-hour total."""
    return timeline.build_hourly_series(build_staged_star(spark, data_dir), start, end)


HOURLY_PLAYS_IN_RANGE_SQL = f"""
WITH {STAR_CTES},
hourly AS (SELECT date_trunc('hour', start_time) AS h, count(*) AS n FROM facts GROUP BY ALL)
SELECT hour_start, coalesce(sum(n) FILTER (h = hour_start), 0)::BIGINT AS play_count,
       coalesce(sum(n), 0)::BIGINT AS plays_24h
FROM range(TIMESTAMP '2020-02-24', TIMESTAMP '2020-03-09', INTERVAL 1 HOUR) hours(hour_start)
LEFT JOIN hourly ON h BETWEEN hour_start - INTERVAL 23 HOURS AND hour_start
GROUP BY ALL"""


def plays_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of plays by weekday and hour for each subscription level."""
    return timeline.compute_weekly_seasonality(build_staged_star(spark, data_dir))


PLAYS_BY_WEEKDAY_HOUR_SQL = f"""
WITH {STAR_CTES}
SELECT level, weekday, hour, count(*) AS play_count, count(*) / sum(count(*)) OVER (PARTITION BY level) AS share
FROM facts JOIN times USING (start_time) GROUP BY level, weekday, hour"""


def peak_concurrent_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent plays per day, for capacity planning."""
    return timeline.compute_daily_peak_concurrency(read_staged_events(spark, data_dir))


PEAK_CONCURRENT_PLAYS_SQL = f"""
WITH {PLAYS_CTE},
spans AS (FROM plays WHERE ts IS NOT NULL AND length BETWEEN 1 AND 86400),
changes AS (
    SELECT start_time AS t, 1 AS change FROM spans
    UNION ALL SELECT start_time + to_seconds(floor(length)), -1 FROM spans
)
SELECT t::DATE AS play_date, max(running)::BIGINT AS peak_plays, first(t ORDER BY running DESC, t) AS peak_time
FROM (SELECT *, sum(change) OVER (ORDER BY t) AS running FROM changes)
WHERE change = 1 GROUP BY ALL"""


def weekly_song_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten songs per week, with each song's position in the previous week."""
    return charts.build_weekly_chart(build_staged_star(spark, data_dir))


WEEKLY_SONG_CHART_SQL = f"""
WITH {STAR_CTES},
weeks AS (
    SELECT date_trunc('week', start_time)::DATE AS week_start, song_id, count(*) AS play_count FROM facts GROUP BY ALL
),
ranked AS (
    SELECT week_start, (row_number() OVER (PARTITION BY week_start ORDER BY play_count DESC, song_id))::INT
               AS position, song_id, play_count
    FROM weeks
)
SELECT this.*, earlier.position AS previous_position
FROM ranked this LEFT JOIN ranked earlier ON earlier.song_id = this.song_id AND earlier.week_start = this.week_start - 7
WHERE this.position <= 10"""


def top_artists_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most played artists per location, with the lift of local over global play share."""
    return charts.get_top_artists_by_location(build_staged_star(spark, data_dir))


TOP_ARTISTS_BY_LOCATION_SQL = f"""
WITH {STAR_CTES}
SELECT location, (row_number() OVER (PARTITION BY location ORDER BY n DESC, artist_id))::INT AS position,
       artist_id, n AS play_count, n / sum(n) OVER (PARTITION BY location) AS share,
       share / (sum(n) OVER (PARTITION BY artist_id) / sum(n) OVER ()) AS lift
FROM (SELECT location, artist_id, count(*) AS n FROM facts GROUP BY ALL)
QUALIFY position <= 3"""


def plays_by_release_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count catalogue songs, played songs and plays by release decade; -1 denotes an unknown decade."""
    return catalogue.aggregate_by_release_decade(
        read_staged_events(spark, data_dir), read_staged_songs(spark, data_dir)
    )


PLAYS_BY_RELEASE_DECADE_SQL = f"""
WITH {STAR_CTES}
SELECT decade, count(DISTINCT song_id) AS song_count, count(DISTINCT facts.song_id) AS played_songs,
       count(facts.song_id) AS play_count
FROM (
    SELECT song_id, coalesce(max(year) FILTER (year > 0) // 10 * 10, -1) AS decade
    FROM staging_songs WHERE song_id IS NOT NULL GROUP BY ALL
)
LEFT JOIN facts USING (song_id)
GROUP BY ALL"""


def plays_by_artist_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate plays by artist location on a ten-degree latitude/longitude grid."""
    return catalogue.aggregate_by_artist_location(
        read_staged_events(spark, data_dir), read_staged_songs(spark, data_dir)
    )


PLAYS_BY_ARTIST_ORIGIN_SQL = f"""
WITH {PLAYS_CTE}
SELECT (floor(artist_latitude / 10) * 10)::INT AS cell_latitude,
       (floor(artist_longitude / 10) * 10)::INT AS cell_longitude,
       count(*) AS play_count, count(DISTINCT artist_id) AS artists, count(DISTINCT user_id) AS listeners
FROM plays JOIN staging_songs ON title = song AND artist_name = artist
WHERE COLUMNS(['ts', 'level', 'session_id', 'song_id', 'artist_id']) IS NOT NULL
  AND strlen(location) <= 255 AND strlen(user_agent) <= 255
  AND abs(artist_latitude) <= 90 AND abs(artist_longitude) <= 180
GROUP BY ALL"""
