"""The five standard listening reports."""

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.frames import literal_frame
from starmart.plans import reports
from starmart.queries.common import create_populated_warehouse, build_staged_star
from starmart.queries.shared_sql import STAR_CTES
from starmart.warehouse.tables import STAR_TABLES


def top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most played song titles."""
    return reports.top_songs(build_staged_star(spark, data_dir))


TOP_SONGS_SQL = f"""
WITH {STAR_CTES}
SELECT title, count(*) AS play_count FROM facts JOIN songs USING (song_id)
GROUP BY ALL ORDER BY play_count DESC, title LIMIT 10"""


def top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most active users."""
    return reports.top_users(build_staged_star(spark, data_dir))


TOP_USERS_SQL = f"""
WITH {STAR_CTES}
SELECT user_id, first_name, last_name, count(*) AS play_count FROM facts JOIN users USING (user_id)
GROUP BY ALL ORDER BY play_count DESC, user_id, first_name, last_name LIMIT 10"""


def top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most played artist names."""
    return reports.top_artists(build_staged_star(spark, data_dir))


TOP_ARTISTS_SQL = f"""
WITH {STAR_CTES}
SELECT artist_name, count(*) AS play_count FROM facts JOIN artists USING (artist_id)
GROUP BY ALL ORDER BY play_count DESC, artist_name LIMIT 10"""


def top_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten listener locations with the most plays."""
    return reports.top_locations(build_staged_star(spark, data_dir))


TOP_LOCATIONS_SQL = f"""
WITH {STAR_CTES}
SELECT location, count(*) AS play_count FROM facts GROUP BY ALL ORDER BY play_count DESC, location LIMIT 10"""


def plays_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays for each day of the week, starting with Sunday."""
    return reports.plays_by_weekday(build_staged_star(spark, data_dir))


PLAYS_BY_WEEKDAY_SQL = f"""
WITH {STAR_CTES}
SELECT weekday, dayname(start_time) AS weekday_name, count(*) AS play_count
FROM facts JOIN times USING (start_time)
GROUP BY ALL ORDER BY weekday"""


def run_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the star schema once, run all five reports against it, and return their rows in a common schema."""
    results = reports.run_reports(
        create_populated_warehouse(spark, data_dir, *STAR_TABLES)
    )
    return literal_frame(
        spark,
        [row for report in results for row in report.listing()],
        reports.LISTING_SCHEMA,
    )


RUN_REPORTS_SQL = f"""
WITH listing(report, position, item_id, label, play_count) AS (
    SELECT 'top_users', row_number() OVER (ORDER BY play_count DESC, user_id, first_name, last_name), user_id,
           first_name || ' ' || last_name, play_count
    FROM ({TOP_USERS_SQL})
    UNION ALL
    SELECT 'top_songs', row_number() OVER (ORDER BY play_count DESC, title), NULL, * FROM ({TOP_SONGS_SQL})
    UNION ALL
    SELECT 'top_artists', row_number() OVER (ORDER BY play_count DESC, artist_name), NULL, *
    FROM ({TOP_ARTISTS_SQL})
    UNION ALL
    SELECT 'top_locations', row_number() OVER (ORDER BY play_count DESC, location), NULL, *
    FROM ({TOP_LOCATIONS_SQL})
    UNION ALL
    SELECT 'plays_by_weekday', row_number() OVER (ORDER BY weekday), * FROM ({PLAYS_BY_WEEKDAY_SQL})
)
SELECT * REPLACE (position::INT AS position) FROM listing"""
