"""Star schema builds: individual tables, full ETL runs, reruns and crash recovery."""

from contextlib import suppress

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit

from starmart.operators.frames import prepend_literal_columns, union_all
from starmart.plans import etl
from starmart.plans.dimensions import build_canonical_artists, latest_users
from starmart.plans.exports import export_user_history
from starmart.plans.plays import match_plays_by_length
from starmart.plans.star import StagedStar
from starmart.quality.keys import compute_id_stats
from starmart.queries.common import (
    create_populated_warehouse,
    publish_and_read,
    restore_sources,
    create_scratch_warehouse,
    read_staged_events,
    read_staged_songs,
    build_staged_star,
    compute_table_stats,
)
from starmart.queries.shared_sql import (
    DELIVERY_CTES,
    EVENT_COLUMNS,
    PLAYS_CTE,
    STAR_CTES,
    latest_users_sql,
    build_star_ctes,
)
from starmart.storage.batches import Batch, BatchFolder
from starmart.storage.paths import SharedPath
from starmart.storage.scratch import create_scratch_folder
from starmart.warehouse.store import Warehouse
from starmart.warehouse.tables import (
    CLEAN_EVENTS,
    DIM_ARTISTS,
    DIM_SONGS,
    DIM_TIMES,
    DIM_USERS,
    FACT_SONGPLAYS,
    LOAD_ERRORS,
    QUARANTINED_ROWS,
    SONGPLAYS_WIDE,
    STAGING_EVENTS,
    STAGING_SONGS,
    STAGING_TABLES,
    STAR_TABLES,
    TABLES,
    Table,
)

# The column used for each table's distinct key count in the load stats.
_BUSINESS_KEYS = {
    STAGING_EVENTS: "user_id",
    STAGING_SONGS: "song_id",
    FACT_SONGPLAYS: "user_id",
    DIM_USERS: "user_id",
    DIM_SONGS: "song_id",
    DIM_ARTISTS: "artist_id",
    DIM_TIMES: "start_time",
}


def fact_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the fact table: one row per play and catalogue record matched on title and artist name."""
    return create_populated_warehouse(spark, data_dir, FACT_SONGPLAYS).read(
        FACT_SONGPLAYS
    )


FACT_SONGPLAYS_WITHOUT_KEY_SQL = f"WITH {STAR_CTES} FROM facts"


def dim_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the user dimension: every distinct combination of user attributes seen in a play."""
    return create_populated_warehouse(spark, data_dir, DIM_USERS).read(DIM_USERS)


DIM_USERS_SQL = f"WITH {STAR_CTES} FROM users"


def dim_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the song dimension: every valid catalogue record that has a song id."""
    return create_populated_warehouse(spark, data_dir, DIM_SONGS).read(DIM_SONGS)


DIM_SONGS_SQL = f"WITH {STAR_CTES} FROM songs"


def dim_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the artist dimension: every distinct artist id, name, location and coordinates."""
    return create_populated_warehouse(spark, data_dir, DIM_ARTISTS).read(DIM_ARTISTS)


DIM_ARTISTS_SQL = f"WITH {STAR_CTES} FROM artists"


def dim_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the time dimension: every distinct event time with its calendar fields."""
    return create_populated_warehouse(spark, data_dir, DIM_TIMES).read(DIM_TIMES)


DIM_TIMES_SQL = f"WITH {STAR_CTES} SELECT row_number() OVER (ORDER BY start_time) - 1 AS time_id, * FROM times"


def dim_users_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a user dimension with one row per user, using the attributes from their latest play."""
    return latest_users(read_staged_events(spark, data_dir)).drop("last_ts")


DIM_USERS_LATEST_SQL = (
    f"SELECT * EXCLUDE last_ts FROM ({latest_users_sql('staging_events')})"
)


def dim_artists_canonical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an artist dimension with one row per artist id, to avoid fan-out when joining to plays."""
    return build_canonical_artists(read_staged_songs(spark, data_dir))


DIM_ARTISTS_CANONICAL_SQL = """
WITH records AS (
    SELECT artist_id, artist_name,
           if(strlen(artist_location) BETWEEN 1 AND 255, artist_location, NULL) AS place,
           if(abs(artist_latitude) <= 90 AND abs(artist_longitude) <= 180,
              [artist_latitude, artist_longitude], NULL) AS home
    FROM staging_songs WHERE artist_id IS NOT NULL AND artist_name IS NOT NULL
),
counted AS (
    SELECT *, count(*) OVER (PARTITION BY artist_id, artist_name) AS name_uses,
           count(place) OVER (PARTITION BY artist_id, place) AS place_uses,
           count(home) OVER (PARTITION BY artist_id, home) AS home_uses
    FROM records
)
SELECT artist_id, first(artist_name ORDER BY name_uses DESC, artist_name) AS artist_name,
       count(DISTINCT artist_name) AS name_count, first(place ORDER BY place_uses DESC, place) AS artist_location,
       first(home[1] ORDER BY home_uses DESC, home) AS latitude,
       first(home[2] ORDER BY home_uses DESC, home) AS longitude
FROM counted GROUP BY artist_id"""


def join_duration_tolerance(
    spark: SparkSession, data_dir: str, tolerance: float = 2.0
) -> DataFrame:
    """Join plays to the catalogue where the play length is within ``tolerance`` seconds of the song's duration."""
    matches = match_plays_by_length(
        read_staged_events(spark, data_dir),
        read_staged_songs(spark, data_dir),
        tolerance,
    )
    return matches.select(
        "start_time", "user_id", "session_id", "song_id", "artist_id", "length_gap"
    )


JOIN_DURATION_TOLERANCE_SQL = f"""
WITH {PLAYS_CTE}
SELECT start_time, user_id, session_id, song_id, artist_id, abs(length - duration::DOUBLE) AS length_gap
FROM plays JOIN staging_songs ON title = song AND artist_name = artist
WHERE length_gap < 2"""


def _count_rejected(warehouse: Warehouse, table: Table) -> Column:
    """Count the rejected raw records for a staging table, or the quarantined rows for a star schema table."""
    table_filter = col("table_name") == table.name
    if table in STAGING_TABLES:
        rejects = (
            warehouse.read(LOAD_ERRORS)
            .filter(table_filter)
            .select("file_path", "line_no")
            .distinct()
        )
    else:
        rejects = warehouse.read(QUARANTINED_ROWS).filter(table_filter)
    return rejects.agg(count("*")).scalar().alias("rejected_count")


def _compute_load_stats(warehouse: Warehouse, table: Table, key: str) -> DataFrame:
    stats = compute_table_stats(
        warehouse, table, count_distinct(key).alias("distinct_keys")
    )
    return stats.select(
        "table_name", "row_count", _count_rejected(warehouse, table), "distinct_keys"
    )


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the five star schema tables from staging, and report row, reject and distinct key counts per table."""
    warehouse = create_populated_warehouse(spark, data_dir, *STAR_TABLES)
    return union_all(
        _compute_load_stats(warehouse, table, table.primary_key)
        for table in STAR_TABLES
    )


_DIMENSION_FIGURES = """
SELECT 'dim_times' AS table_name, count(*) AS row_count, 0 AS rejected_count, count(*) AS distinct_keys FROM times
UNION ALL
SELECT 'dim_users', count(*), (SELECT count(*) FROM user_candidates) - count(*), count(DISTINCT user_id)
FROM users
UNION ALL
SELECT 'dim_songs', count(*), (SELECT count(*) FROM song_candidates) - count(*), count(DISTINCT song_id)
FROM songs
UNION ALL
SELECT 'dim_artists', count(*), (SELECT count(*) FROM artist_candidates) - count(*), count(DISTINCT artist_id)
FROM artists"""

BUILD_STAR_SCHEMA_SQL = f"""
WITH {STAR_CTES} {_DIMENSION_FIGURES}
UNION ALL
SELECT 'fact_songplays', count(*), (SELECT count(*) FROM fact_candidates) - count(*), count(*) FROM facts"""


def run_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full ETL on the raw source files, and report row, reject and distinct key counts per table."""
    warehouse = create_scratch_warehouse(spark)
    etl.run_etl(warehouse, restore_sources(spark, data_dir), max_errors=None)
    return union_all(
        _compute_load_stats(warehouse, table, key)
        for table, key in _BUSINESS_KEYS.items()
    )


RUN_ETL_SQL = f"""
WITH {DELIVERY_CTES}, {build_star_ctes("delivered_events", "delivered_songs")} {_DIMENSION_FIGURES}
UNION ALL
SELECT 'fact_songplays', count(*), (SELECT count(*) FROM fact_candidates) - count(*), count(DISTINCT user_id)
FROM facts
UNION ALL
SELECT 'staging_events', count(*), (SELECT count(*) FROM parsed_events) - count(*), count(DISTINCT user_id)
FROM delivered_events
UNION ALL
SELECT 'staging_songs', count(*), (SELECT count(*) FROM parsed_songs) - count(*), count(DISTINCT song_id)
FROM delivered_songs"""


def rerun_etl_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the same rows and build the star schema twice without a reset, and report table stats after each run."""
    staged_star = build_staged_star(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    warehouse.create_all()
    stats = []
    for run_no in (1, 2):
        run = etl.RunAttempt(warehouse)
        run.fill_all(staged_star, STAGING_TABLES)
        run.fill_all(StagedStar.of(warehouse))
        for table in TABLES:
            if table.surrogate_key:
                counts = prepend_literal_columns(
                    compute_id_stats(warehouse.read(table), table.primary_key),
                    table_name=table.name,
                )
            else:
                null_id_stats = (
                    lit(None).cast("long").alias(name)
                    for name in ("distinct_ids", "max_id")
                )
                counts = compute_table_stats(warehouse, table, *null_id_stats)
            stats.append(prepend_literal_columns(counts, run_no=run_no))
    return union_all(stats)


RERUN_ETL_APPEND_SQL = f"""
WITH {STAR_CTES},
first_run(table_name, size, growth, keyed) AS (
    SELECT 'staging_events', count(*), 2, false FROM staging_events
    UNION ALL SELECT 'staging_songs', count(*), 2, false FROM staging_songs
    UNION ALL SELECT 'fact_songplays', count(*), 5, true FROM facts
    UNION ALL SELECT 'dim_users', count(*), 2, false FROM users
    UNION ALL SELECT 'dim_songs', count(*), 3, false FROM songs
    UNION ALL SELECT 'dim_artists', count(*), 2, false FROM artists
    UNION ALL SELECT 'dim_times', count(*), 2, true FROM times
)
SELECT run_no, table_name, size * if(run_no = 1, 1, growth) AS row_count,
       if(keyed, row_count, NULL) AS distinct_ids, if(keyed AND size > 0, row_count - 1, NULL) AS max_id
FROM (SELECT *, unnest([1, 2]) AS run_no FROM first_run)"""


class _SimulatedCrash(BaseException):
    """Simulates a killed process by aborting an attempt without cleanup."""


class _CrashingBatchFolder(BatchFolder):
    def publish(self, pending: SharedPath, name: str) -> Batch:
        raise _SimulatedCrash


class _CrashingWarehouse(Warehouse):
    """Crashes after the user dimension's files are written, just before they are committed."""

    def folder(self, table: Table) -> BatchFolder:
        folder = super().folder(table)
        return _CrashingBatchFolder(folder.root) if table is DIM_USERS else folder


def resume_etl_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a crash in the fourth ETL step, restart twice, and report which attempt completed each step."""
    sources = restore_sources(spark, data_dir)
    location = create_scratch_warehouse(spark).root
    with suppress(_SimulatedCrash):
        etl.run_etl(
            _CrashingWarehouse(spark, location),
            sources,
            "drill",
            max_errors=None,
            concurrent=False,
        )
    etl.run_etl(Warehouse(spark, location), sources, "drill", max_errors=None)
    run = etl.run_etl(Warehouse(spark, location), sources, "drill", max_errors=None)
    return union_all(
        compute_table_stats(run.warehouse, table).select(
            lit(step_no).alias("step_no"),
            "table_name",
            lit(run.finished(table).note()["attempt"]).alias("attempt"),
            "row_count",
        )
        for step_no, table in enumerate(TABLES, start=1)
    )


RESUME_ETL_AFTER_STOP_SQL = f"""
SELECT list_position({[table.name for table in TABLES]}, table_name) AS step_no, table_name,
       if(step_no <= 3, 1, 2) AS attempt, row_count
FROM ({RUN_ETL_SQL})"""


def songplays_wide(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write and return a denormalized table of plays with user, song, artist and calendar attributes."""
    return publish_and_read(spark, data_dir, SONGPLAYS_WIDE, warehouse)


SONGPLAYS_WIDE_SQL = f"""
WITH {STAR_CTES}
SELECT start_time, user_id, facts.level, song_id, artist_id, session_id, gender, latest.level AS current_level,
       title, duration, artist_name, hour, week, weekday
FROM facts
JOIN times USING (start_time)
LEFT JOIN ({latest_users_sql("staging_events")}) latest USING (user_id)
LEFT JOIN (SELECT DISTINCT ON (song_id) song_id, title, duration FROM songs ORDER BY title, duration)
    USING (song_id)
LEFT JOIN (SELECT artist_id, min(artist_name) AS artist_name FROM artists GROUP BY ALL) USING (artist_id)"""


def user_history_sorted(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return all plays sorted by user, newest first, with file names that preserve the sort order."""
    output = output or str(create_scratch_folder(spark, "export") / "user_history")
    export_user_history(read_staged_events(spark, data_dir), output)
    return spark.read.parquet(output)


USER_HISTORY_SORTED_SQL = f"""
WITH {PLAYS_CTE}
SELECT row_number() OVER (ORDER BY user_id, ts DESC NULLS LAST, song, artist, level) AS position,
       user_id, ts, song, artist, level
FROM plays"""


def dedupe_events(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write and return the staged events, deduplicated to remove redeliveries and retries."""
    return publish_and_read(spark, data_dir, CLEAN_EVENTS, warehouse)


DEDUPE_EVENTS_SQL = f"""
SELECT *, count(*) OVER same_event AS copies
FROM staging_events e
WINDOW same_event AS (
    PARTITION BY session_id, item_in_session, user_id, if(session_id IS NULL OR item_in_session IS NULL, e, NULL)
)
QUALIFY row_number() OVER (same_event ORDER BY ts, {EVENT_COLUMNS}) = 1"""
