"""Warehouse maintenance queries: compaction, purges, rebuilds and SQL inserts."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit, pmod

from starmart.operators.concurrency import map_concurrently
from starmart.operators.frames import prepend_literal_columns, literal_frame, union_all
from starmart.plans import maintenance, reports
from starmart.plans.etl import rebuild_star
from starmart.plans.star import StarOptions, StoredStar
from starmart.quality.stored_layout import measure_layout
from starmart.queries.common import (
    create_populated_warehouse,
    create_scratch_warehouse,
    build_staged_star,
    compute_table_stats,
)
from starmart.queries.shared_sql import STAR_CTES, build_star_ctes
from starmart.storage.scratch import stashed, writing_unsorted
from starmart.warehouse.store import OnViolation
from starmart.warehouse.tables import (
    DIM_SONGS,
    DIM_USERS,
    FACT_SONGPLAYS,
    STAGING_EVENTS,
    TABLES,
    Table,
)


def compact_table(spark: SparkSession, data_dir: str, appends: int = 12) -> DataFrame:
    """Write three tables in many small appends, compact them, and report per-append row counts and file layout."""
    staged_star = build_staged_star(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    split_columns = {
        STAGING_EVENTS: "session_id",
        FACT_SONGPLAYS: "session_id",
        DIM_SONGS: "year",
    }

    def assign_append_no(table: Table) -> Column:
        return coalesce(pmod(split_columns[table], lit(appends)), lit(0)).cast("int")

    def load_and_compact(table: Table) -> DataFrame:
        # Partition by append number so that partition pruning skips the other appends' files.
        with stashed(
            staged_star.table(table).withColumn("part", assign_append_no(table)),
            ["part"],
        ) as df:
            for append_no in range(appends):
                warehouse.append(
                    table,
                    df.filter(col("part") == append_no),
                    f"part-{append_no}",
                    OnViolation.TRUST,
                )
        files_before = len(warehouse.read(table).inputFiles())
        maintenance.compact(warehouse, table)

        layout = measure_layout(warehouse, table).first()
        stats = {name: layout[name] for name in ("unsorted_files", "split_keys")}
        stats |= {"files_before": files_before, "files_after": layout.file_count}
        key = col(table.primary_key) if table.surrogate_key else lit(None).cast("long")
        by_append = warehouse.read(table).groupBy(
            assign_append_no(table).alias("append_no")
        )
        counts = by_append.agg(
            count("*").alias("row_count"),
            F.min(key).alias("min_id"),
            F.max(key).alias("max_id"),
        )
        stat_columns = {name: lit(value).cast("long") for name, value in stats.items()}
        return prepend_literal_columns(counts, table_name=table.name).withColumns(
            stat_columns
        )

    with writing_unsorted(spark, appends):
        return union_all(map_concurrently(spark, load_and_compact, list(split_columns)))


ROWS_PER_APPEND_SQL = f"""
WITH {STAR_CTES},
dealt(table_name, number) AS (
    SELECT 'staging_events', session_id FROM staging_events
    UNION ALL SELECT 'fact_songplays', session_id FROM facts
    UNION ALL SELECT 'dim_songs', year FROM songs
),
counted AS (
    SELECT table_name, coalesce((number % 12 + 12) % 12, 0)::INT AS append_no, count(*) AS row_count
    FROM dealt GROUP BY ALL
),
keyed AS (
    SELECT *, if(table_name = 'fact_songplays', sum(row_count) OVER so_far, NULL)::BIGINT AS next_id
    FROM counted WINDOW so_far AS (PARTITION BY table_name ORDER BY append_no)
)
SELECT table_name, append_no, row_count, next_id - row_count AS min_id, next_id - 1 AS max_id,
       if(table_name = 'staging_events', NULL, 0)::BIGINT AS unsorted_files,
       if(table_name = 'dim_songs', 0, NULL)::BIGINT AS split_keys
FROM keyed"""


def purge_inactive_users(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2020, 2, 24)
) -> DataFrame:
    """Delete users last seen before ``cutoff`` from a populated warehouse, and report removed and remaining counts."""
    warehouse = create_populated_warehouse(spark, data_dir, *TABLES)
    removed = maintenance.purge_inactive_users(warehouse, cutoff)
    user_count = count_distinct("user_id").alias("user_count")
    remaining = union_all(
        compute_table_stats(warehouse, table, user_count)
        for table in (STAGING_EVENTS, FACT_SONGPLAYS, DIM_USERS)
    )
    return removed.join(remaining, "table_name")


PURGE_INACTIVE_USERS_SQL = f"""
WITH {STAR_CTES},
inactive AS (
    SELECT user_id, true AS goes FROM staging_events GROUP BY user_id HAVING epoch_ms(max(ts)::BIGINT) < '2020-02-24'
),
personal(table_name, user_id) AS (
    SELECT 'staging_events', user_id FROM staging_events
    UNION ALL SELECT 'fact_songplays', user_id FROM facts
    UNION ALL SELECT 'dim_users', user_id FROM users
),
judged AS (SELECT table_name, user_id, coalesce(goes, false) AS goes FROM personal LEFT JOIN inactive USING (user_id))
SELECT table_name, count(*) FILTER (goes) AS removed_rows, count(DISTINCT user_id) FILTER (goes) AS removed_users,
       count(*) FILTER (NOT goes) AS row_count, count(DISTINCT user_id) FILTER (NOT goes) AS user_count
FROM (SELECT unnest(['staging_events', 'fact_songplays', 'dim_users']) AS table_name)
LEFT JOIN judged USING (table_name) GROUP BY table_name"""


def rebuild_star_with_options(
    spark: SparkSession,
    data_dir: str,
    options: StarOptions = StarOptions(duration_tolerance=2.0, latest_users=True),
) -> DataFrame:
    """Rebuild a stored star schema with stricter options, and list the five reports with new and previous counts."""
    warehouse = create_populated_warehouse(spark, data_dir, *TABLES)
    snapshot = StoredStar(warehouse).as_of_now()
    rebuild_star(warehouse, options)
    listing = []
    for report in reports.run_reports(warehouse):
        old_counts = reports.get_report_counts(snapshot, report)
        listing += [
            (*entry, old_counts[row[:-1]])
            for entry, row in zip(report.listing(), report.rows, strict=True)
        ]
    return literal_frame(
        spark, listing, f"{reports.LISTING_SCHEMA}, previous_count bigint"
    )


_REPORT_GROUPS = """
SELECT report, item_id, words, count(*) AS play_count FROM (
    SELECT 'top_users' AS report, user_id AS item_id, [first_name, last_name] AS words
    FROM facts JOIN users USING (user_id)
    UNION ALL SELECT 'top_songs', NULL, [title] FROM facts JOIN songs USING (song_id)
    UNION ALL SELECT 'top_artists', NULL, [artist_name] FROM facts JOIN artists USING (artist_id)
    UNION ALL SELECT 'top_locations', NULL, [location] FROM facts
    UNION ALL SELECT 'plays_by_weekday', dayofweek(start_time), [dayname(start_time)] FROM facts
) GROUP BY ALL"""

REBUILD_STAR_WITH_OPTIONS_SQL = f"""
WITH earlier AS (WITH {STAR_CTES} {_REPORT_GROUPS}), rebuilt AS (WITH {build_star_ctes(strict=True)} {_REPORT_GROUPS})
SELECT r.report,
       (row_number() OVER (
           PARTITION BY r.report ORDER BY if(r.report = 'plays_by_weekday', 0, -r.play_count), r.item_id, r.words
       ))::INT AS position,
       r.item_id, array_to_string(r.words, ' ') AS label, r.play_count, e.play_count AS previous_count
FROM rebuilt r JOIN earlier e ON r.report = e.report AND r.words = e.words AND r.item_id IS NOT DISTINCT FROM e.item_id
QUALIFY position <= 10"""

_GUEST_USER = "SELECT -1, 'Guest', 'Guest', 'U', 'free'"

_GUEST_PLAYS = """
SELECT timestampadd(MILLISECOND, bigint(ts), TIMESTAMP_NTZ '1970-01-01'), -1, level, song_id, artist_id, session_id,
       coalesce(location, 'unknown'), coalesce(user_agent, 'unknown')
FROM staging_events JOIN staging_songs ON title = song AND artist_name = artist
WHERE page = 'NextSong' AND user_id IS NULL"""

_FACTS_PER_WEEKDAY = """
SELECT weekday, sum(facts) AS sql_count, sum(if(known, new_facts, 0)) AS inserted_count
FROM (
    SELECT dayofweek(start_time) - 1 AS weekday, user_id, count(*) AS facts,
           count_if(songplay_id >= {first_new_id}) AS new_facts
    FROM fact_songplays GROUP BY ALL
)
LEFT JOIN (SELECT DISTINCT user_id, true AS known FROM dim_users) USING (user_id)
GROUP BY weekday"""


def run_sql_inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert a guest user and guest plays via SQL, and show that both the weekday report and SQL include them."""
    warehouse = create_populated_warehouse(spark, data_dir, *TABLES)
    first_new_id = warehouse.read(FACT_SONGPLAYS).count()
    warehouse.insert(DIM_USERS, _GUEST_USER)
    warehouse.insert(FACT_SONGPLAYS, _GUEST_PLAYS)
    sql_counts = warehouse.sql(_FACTS_PER_WEEKDAY.format(first_new_id=first_new_id))
    return (
        reports.plays_by_weekday(StoredStar(warehouse))
        .drop("weekday_name")
        .join(sql_counts, "weekday", "left")
    )


RUN_SQL_INSERTS_SQL = f"""
WITH guests AS (
    SELECT * REPLACE (
        -1 AS user_id, coalesce(location, 'unknown') AS location, coalesce(user_agent, 'unknown') AS user_agent
    ) FROM staging_events WHERE user_id IS NULL
),
all_facts AS (
    (WITH {STAR_CTES} SELECT start_time, false AS inserted FROM facts)
    UNION ALL (WITH {build_star_ctes(events="guests")} SELECT start_time, true FROM facts)
)
SELECT dayofweek(start_time)::INT AS weekday, count(*) AS play_count, count(*) AS sql_count,
       count(*) FILTER (inserted) AS inserted_count
FROM all_facts GROUP BY ALL"""
