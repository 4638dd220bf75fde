"""Streaming queries. Each replays a full table in several batches, restarting the job between batches."""

from pyspark.sql import DataFrame, SparkSession

from starmart.queries.common import (
    create_scratch_warehouse,
    read_staged_events,
    read_staged_songs,
)
from starmart.queries.shared_sql import DELIVERY_CTES, PLAYS_CTE, build_star_ctes
from starmart.sources.dataset import Dataset
from starmart.sources.files import relative_path
from starmart.storage.scratch import create_scratch_folder
from starmart.streaming.counts import HourlyPlaysJob, TrendingTracksJob
from starmart.streaming.ingest import FactIngestJob, LogIngestJob
from starmart.streaming.listeners import SessionizationJob, UserStateJob
from starmart.streaming.replay import replay_logs, replay_table
from starmart.warehouse.tables import FACT_SONGPLAYS


def stream_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest incoming log files into staging, each line exactly once, and report load stats per file."""
    dataset = Dataset(spark, data_dir)
    landing_dir = create_scratch_folder(spark, "logs")
    job = LogIngestJob(create_scratch_warehouse(spark), dataset.event_spec())
    replay_logs(job, dataset.log_records(), landing_dir)
    return job.file_report().withColumn("file_path", relative_path(landing_dir))


STREAM_LOG_INGEST_SQL = f"""
WITH {DELIVERY_CTES}
SELECT file_path, count(*) FILTER (good) AS loaded_count, count(*) FILTER (NOT good) AS rejected_count,
       count(DISTINCT user_id) FILTER (good) AS user_count, min(ts) FILTER (good) AS min_ts,
       max(ts) FILTER (good) AS max_ts
FROM (SELECT *, len(errors) = 0 AS good FROM parsed_events)
GROUP BY ALL"""


def stream_fact_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load and return the fact table from an event stream, deduplicating redelivered events."""
    job = FactIngestJob(
        create_scratch_warehouse(spark), read_staged_songs(spark, data_dir)
    )
    replay_table(job, read_staged_events(spark, data_dir))
    return job.warehouse.read(FACT_SONGPLAYS).drop(FACT_SONGPLAYS.primary_key)


STREAM_FACT_SONGPLAYS_SQL = f"""
WITH distinct_events AS (SELECT DISTINCT * FROM staging_events), {build_star_ctes(events="distinct_events")} FROM facts"""


def stream_hourly_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly play and listener counts per subscription level, and return them."""
    job = HourlyPlaysJob(create_scratch_warehouse(spark))
    replay_table(
        job,
        read_staged_events(spark, data_dir).select("page", "user_id", "ts", "level"),
    )
    return job.result.read()


STREAM_HOURLY_PLAYS_SQL = f"""
WITH {PLAYS_CTE}
SELECT date_trunc('hour', start_time) AS hour_start, coalesce(level, 'unknown') AS level, count(*) AS play_count,
       count(DISTINCT user_id) AS listeners
FROM plays WHERE ts IS NOT NULL GROUP BY ALL"""


def stream_user_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each user's current subscription level and activity, and return them."""
    job = UserStateJob(create_scratch_warehouse(spark))
    replay_table(
        job,
        read_staged_events(spark, data_dir).select("page", "user_id", "ts", "level"),
    )
    return job.result.read()


STREAM_USER_STATE_SQL = """
SELECT user_id, last(level ORDER BY ts, level) AS level, epoch_ms(min(ts)::BIGINT) AS first_seen,
       epoch_ms(max(ts)::BIGINT) AS last_seen, count(*) FILTER (page = 'NextSong') AS play_count
FROM staging_events WHERE user_id IS NOT NULL AND level IS NOT NULL AND ts IS NOT NULL
GROUP BY user_id"""


def stream_listening_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's plays with a 30-minute inactivity gap, and return the sessions."""
    job = SessionizationJob(create_scratch_warehouse(spark))
    replay_table(
        job, read_staged_events(spark, data_dir).select("page", "user_id", "ts")
    )
    return job.sessions()


STREAM_LISTENING_SESSIONS_SQL = f"""
WITH {PLAYS_CTE},
marked AS (
    SELECT user_id, start_time, coalesce(ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) > 1800000, true) AS opens
    FROM plays WHERE ts IS NOT NULL
)
SELECT user_id, min(start_time) AS start_time, max(start_time) AS end_time, count(*) AS play_count
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY user_id ORDER BY start_time) AS visit FROM marked)
GROUP BY user_id, visit"""


def stream_trending_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the ten most played tracks over sliding 24-hour windows, and return every window's ranking."""
    job = TrendingTracksJob(create_scratch_warehouse(spark))
    replay_table(
        job,
        read_staged_events(spark, data_dir).select(
            "page", "user_id", "ts", "artist", "song"
        ),
    )
    return job.result.read()


STREAM_TRENDING_SONGS_SQL = f"""
WITH {PLAYS_CTE},
windowed AS (
    SELECT time_bucket(INTERVAL 6 HOURS, start_time) - to_hours(unnest([0, 6, 12, 18])) AS window_start, artist, song
    FROM plays WHERE ts IS NOT NULL AND artist IS NOT NULL AND song IS NOT NULL
)
SELECT window_start, (row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, artist, song))::INT
           AS position, artist, song, count(*) AS play_count
FROM windowed GROUP BY window_start, artist, song QUALIFY position <= 10"""
