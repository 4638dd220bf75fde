"""Creating, dropping, appending to and inspecting warehouse tables."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from starmart.operators.concurrency import map_concurrently
from starmart.operators.frames import (
    filter_non_null,
    prepend_literal_columns,
    literal_frame,
    union_all,
)
from starmart.operators.numbering import number_rows
from starmart.plans.etl import RunAttempt
from starmart.plans.plays import SESSION_KEY
from starmart.quality.keys import audit_keys
from starmart.quality.stored_layout import measure_layout
from starmart.queries.common import (
    create_populated_warehouse,
    create_scratch_warehouse,
    read_staged_events,
    build_staged_star,
)
from starmart.queries.shared_sql import STAR_CTES
from starmart.warehouse.rules import (
    ConstraintViolationError,
    get_post_staging_constraints,
)
from starmart.warehouse.store import OnViolation, Warehouse
from starmart.warehouse.tables import (
    DIM_ARTISTS,
    DIM_SONGS,
    DIM_USERS,
    FACT_SONGPLAYS,
    STAGING_TABLES,
    TABLES,
    Field,
    Table,
)

_COLUMN_LISTS_CTE = """
column_lists(table_name, names) AS (
    SELECT 'staging_events', list(column_name) FROM (DESCRIBE staging_events)
    UNION ALL SELECT 'staging_songs', list(column_name) FROM (DESCRIBE staging_songs)
    UNION ALL VALUES
        ('fact_songplays', ['songplay_id', 'start_time', 'user_id', 'level', 'song_id', 'artist_id',
                            'session_id', 'location', 'user_agent']),
        ('dim_users', ['user_id', 'first_name', 'last_name', 'gender', 'level']),
        ('dim_songs', ['song_id', 'title', 'artist_id', 'year', 'duration']),
        ('dim_artists', ['artist_id', 'artist_name', 'artist_location', 'latitude', 'longitude']),
        ('dim_times', ['time_id', 'start_time', 'hour', 'day', 'week', 'month', 'year', 'weekday'])
)"""


def _describe_tables(warehouse: Warehouse) -> DataFrame:
    def describe_table(table: Table) -> DataFrame:
        columns = warehouse.columns(table)
        row_count_df = warehouse.read(table).agg(count("*").alias("row_count"))
        return prepend_literal_columns(
            row_count_df,
            table_name=table.name,
            column_count=len(columns),
            first_column=columns[0],
        )

    return union_all(map(describe_table, TABLES))


def reset_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset a warehouse containing only the two staging tables, and describe the seven resulting empty tables."""
    warehouse = create_populated_warehouse(spark, data_dir, *STAGING_TABLES)
    warehouse.reset()
    return _describe_tables(warehouse)


RESET_WAREHOUSE_SQL = f"""
WITH {_COLUMN_LISTS_CTE}
SELECT table_name, len(names)::INT AS column_count, names[1] AS first_column, 0::BIGINT AS row_count
FROM column_lists"""


def create_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the missing tables, leaving the two populated staging tables intact, and describe all tables."""
    warehouse = create_populated_warehouse(spark, data_dir, *STAGING_TABLES)
    warehouse.create_all()
    return _describe_tables(warehouse)


CREATE_TABLES_SQL = f"""
WITH {_COLUMN_LISTS_CTE}
SELECT table_name, len(names)::INT AS column_count, names[1] AS first_column,
       CASE table_name WHEN 'staging_events' THEN (SELECT count(*) FROM staging_events)
                       WHEN 'staging_songs' THEN (SELECT count(*) FROM staging_songs) ELSE 0 END AS row_count
FROM column_lists"""


def drop_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop all seven tables when only the staging tables exist, and report the dropped row count per table."""
    warehouse = create_populated_warehouse(spark, data_dir, *STAGING_TABLES)
    stats_before_drop = [
        (table.name, warehouse.exists(table), warehouse.read(table).count())
        for table in TABLES
    ]
    warehouse.drop_all()
    rows = [
        (*stats, warehouse.exists(table))
        for stats, table in zip(stats_before_drop, TABLES, strict=True)
    ]
    return literal_frame(
        spark,
        rows,
        "table_name string, existed boolean, dropped_rows bigint, remains boolean",
    )


DROP_TABLES_SQL = f"""
SELECT table_name, table_name LIKE 'staging%' AS existed, row_count AS dropped_rows, false AS remains
FROM ({CREATE_TABLES_SQL})"""


def table_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns of all seven tables with their ordinal positions, for comparison with a path spec.

    The staging tables are created empty from the schemas of the dataset's files; no rows are read or written.
    """
    warehouse = create_scratch_warehouse(spark)
    for table in STAGING_TABLES:
        source_dtypes = spark.read.parquet(f"{data_dir}/{table.name}.parquet").dtypes
        warehouse.create(
            replace(table, fields=tuple(Field(*column) for column in source_dtypes))
        )
    warehouse.create_all()
    return warehouse.column_listing(TABLES)


TABLE_COLUMNS_SQL = f"""
WITH {_COLUMN_LISTS_CTE}
SELECT table_name, generate_subscripts(names, 1)::INT AS ordinal_position, unnest(names) AS column_name
FROM column_lists"""


def insert_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the song dimension in two runs. Appends never overwrite or upsert, so each row is stored twice."""
    warehouse = create_populated_warehouse(spark, data_dir, DIM_SONGS)
    RunAttempt(warehouse).fill(DIM_SONGS, build_staged_star(spark, data_dir))
    return warehouse.read(DIM_SONGS)


INSERT_APPEND_SQL = f"WITH {STAR_CTES} FROM songs UNION ALL FROM songs"


def identity_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each logged-in session a gap-free, zero-based surrogate key, ordered by session start time."""
    events = filter_non_null(read_staged_events(spark, data_dir), *SESSION_KEY, "ts")
    sessions = events.groupBy(*SESSION_KEY).agg(
        F.min(col("ts").cast("long")).alias("first_ts")
    )
    return number_rows(sessions, "session_key", ["first_ts", *SESSION_KEY])


IDENTITY_KEY_SQL = """
SELECT row_number() OVER (ORDER BY min(ts), user_id, session_id) - 1 AS session_key, user_id, session_id,
       min(ts)::BIGINT AS first_ts
FROM staging_events WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND ts IS NOT NULL
GROUP BY user_id, session_id"""


def enforce_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt strict writes of four star schema tables, and report violations per post-staging constraint."""
    staged_star = build_staged_star(spark, data_dir)
    run = RunAttempt(create_scratch_warehouse(spark))

    def try_write(table: Table) -> list[tuple]:
        violation_counts = {}
        try:
            run.fill(table, staged_star, OnViolation.REFUSE)
        except ConstraintViolationError as error:
            violation_counts = error.counts
        write_succeeded = run.finished(table) is not None
        # Table builds never emit a null primary key, so omit that constraint from the report.
        rules = [
            rule
            for rule in get_post_staging_constraints(table)
            if rule.column != table.primary_key
        ]
        return [
            (
                table.name,
                rule.column,
                rule.kind,
                violation_counts.get(rule, 0),
                write_succeeded,
            )
            for rule in rules
        ]

    reports = map_concurrently(
        spark, try_write, [FACT_SONGPLAYS, DIM_USERS, DIM_SONGS, DIM_ARTISTS]
    )
    schema = "table_name string, column_name string, rule string, violations bigint, write_allowed boolean"
    return literal_frame(spark, [row for report in reports for row in report], schema)


ENFORCE_COLUMNS_SQL = f"""
WITH {STAR_CTES},
counts AS (
    SELECT 'fact_songplays' AS table_name, 'not_null' AS rule, count(*) - count(COLUMNS(*)) FROM fact_candidates
    UNION ALL BY NAME
    SELECT 'dim_users' AS table_name, 'not_null' AS rule, count(*) - count(COLUMNS(* EXCLUDE user_id))
    FROM user_candidates
    UNION ALL BY NAME
    SELECT 'dim_songs' AS table_name, 'not_null' AS rule, count(*) - count(COLUMNS(* EXCLUDE (song_id, year)))
    FROM song_candidates
    UNION ALL BY NAME
    SELECT 'dim_artists' AS table_name, 'not_null' AS rule, count(*) - count(artist_name) AS artist_name
    FROM artist_candidates
    UNION ALL BY NAME
    SELECT 'fact_songplays' AS table_name, 'width' AS rule, count(*) FILTER (strlen(location) > 255) AS location,
           count(*) FILTER (strlen(user_agent) > 255) AS user_agent
    FROM fact_candidates
    UNION ALL BY NAME
    SELECT 'dim_users' AS table_name, 'width' AS rule, count(*) FILTER (strlen(gender) > 1) AS gender
    FROM user_candidates
    UNION ALL BY NAME
    SELECT 'dim_artists' AS table_name, 'width' AS rule,
           count(*) FILTER (strlen(artist_location) > 255) AS artist_location
    FROM artist_candidates
)
SELECT table_name, column_name, rule, violations,
       sum(violations) OVER (PARTITION BY table_name) = 0 AS write_allowed
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (table_name, rule)) INTO NAME column_name VALUE violations)"""


def key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report violations of the five primary key and three foreign key constraints."""
    return audit_keys(build_staged_star(spark, data_dir))


KEY_AUDIT_SQL = f"""
WITH {STAR_CTES},
findings(table_name, column_name, kind, bad_values, bad_rows) AS (
    VALUES ('fact_songplays', 'songplay_id', 'primary', 0, 0), ('dim_times', 'time_id', 'primary', 0, 0)
    UNION ALL SELECT 'dim_users', 'user_id', 'primary', count(*), sum(n)
    FROM (SELECT count(*) AS n FROM users GROUP BY user_id HAVING n > 1)
    UNION ALL SELECT 'dim_songs', 'song_id', 'primary', count(*), sum(n)
    FROM (SELECT count(*) AS n FROM songs GROUP BY song_id HAVING n > 1)
    UNION ALL SELECT 'dim_artists', 'artist_id', 'primary', count(*), sum(n)
    FROM (SELECT count(*) AS n FROM artists GROUP BY artist_id HAVING n > 1)
    UNION ALL SELECT 'fact_songplays', 'user_id', 'foreign', count(DISTINCT user_id), count(*)
    FROM facts ANTI JOIN users USING (user_id)
    UNION ALL SELECT 'fact_songplays', 'song_id', 'foreign', count(DISTINCT song_id), count(*)
    FROM facts ANTI JOIN songs USING (song_id)
    UNION ALL SELECT 'fact_songplays', 'artist_id', 'foreign', count(DISTINCT artist_id), count(*)
    FROM facts ANTI JOIN artists USING (artist_id)
)
SELECT * REPLACE (coalesce(bad_rows, 0)::BIGINT AS bad_rows) FROM findings"""


def table_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all seven tables with their declared layout, and measure the layout of the resulting files."""
    warehouse = create_populated_warehouse(spark, data_dir, *TABLES)
    return union_all(measure_layout(warehouse, table) for table in TABLES)
