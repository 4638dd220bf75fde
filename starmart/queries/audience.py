"""Analytics on listeners and their sessions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starmart.analytics import audience
from starmart.analytics.sessions import summarise_sessions
from starmart.plans.plays import is_play_page
from starmart.queries.common import read_staged_events
from starmart.queries.shared_sql import PLAYS_CTE


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each logged-in session: time range, play count, entry and exit pages, and missing event count."""
    return summarise_sessions(read_staged_events(spark, data_dir))


SESSION_SUMMARY_SQL = """
SELECT user_id, session_id, epoch_ms(min(ts)::BIGINT) AS start_time, epoch_ms(max(ts)::BIGINT) AS end_time,
       count(*) AS event_count, count(*) FILTER (page = 'NextSong') AS play_count,
       first(page ORDER BY ts, item_in_session NULLS LAST, page) AS entry_page,
       first(page ORDER BY ts DESC, item_in_session DESC NULLS FIRST, page DESC) AS exit_page,
       coalesce(max(item_in_session)::BIGINT - min(item_in_session) + 1 - count(DISTINCT item_in_session), 0)
           AS missing_items
FROM staging_events WHERE COLUMNS(['user_id', 'session_id', 'page', 'ts']) IS NOT NULL
GROUP BY user_id, session_id"""


def active_users_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily, rolling 7-day and rolling 28-day active listeners for each day."""
    return audience.count_active_users(read_staged_events(spark, data_dir))


ACTIVE_USERS_ROLLING_SQL = f"""
WITH {PLAYS_CTE},
days AS (
    SELECT DISTINCT user_id, start_time::DATE AS d, (min(start_time) OVER (PARTITION BY user_id))::DATE AS first_day
    FROM plays WHERE ts IS NOT NULL
)
SELECT play_date, count(DISTINCT user_id) FILTER (d = play_date) AS users_1d,
       count(DISTINCT user_id) FILTER (d > play_date - 7) AS users_7d, count(DISTINCT user_id) AS users_28d,
       count(DISTINCT user_id) FILTER (first_day = play_date) AS new_users
FROM (SELECT DISTINCT d AS play_date FROM days) JOIN days ON d BETWEEN play_date - 27 AND play_date
GROUP BY ALL"""


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly listener retention for each sign-up week cohort."""
    return audience.compute_cohort_retention(read_staged_events(spark, data_dir))


COHORT_RETENTION_SQL = f"""
WITH {PLAYS_CTE},
cohorts AS (
    SELECT user_id, date_trunc('week', epoch_ms(min(registration)::BIGINT))::DATE AS cohort_week,
           count(*) OVER (PARTITION BY cohort_week) AS cohort_size
    FROM staging_events WHERE user_id IS NOT NULL AND registration IS NOT NULL GROUP BY user_id
)
SELECT cohort_week, ((start_time::DATE - cohort_week) // 7)::INT AS week_no, cohort_size,
       count(DISTINCT user_id) AS active_users, active_users / cohort_size AS retention
FROM plays JOIN cohorts USING (user_id) WHERE start_time >= cohort_week
GROUP BY cohort_week, week_no, cohort_size"""


def upgrade_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the conversion funnel from a free play through the upgrade pages to a paid play."""
    steps = {
        "free_play": is_play_page() & (col("level") == "free"),
        "saw_offer": col("page") == "Upgrade",
        "submitted": col("page") == "Submit Upgrade",
        "paid_play": is_play_page() & (col("level") == "paid"),
    }
    return audience.compute_funnel(read_staged_events(spark, data_dir), steps)


UPGRADE_FUNNEL_SQL = """
WITH visits AS (
    SELECT min(ts) FILTER (page = 'NextSong' AND level = 'free') AS t1, list(ts) FILTER (page = 'Upgrade') AS offers,
           list(ts) FILTER (page = 'Submit Upgrade') AS orders,
           list(ts) FILTER (page = 'NextSong' AND level = 'paid') AS paid_plays
    FROM staging_events WHERE user_id IS NOT NULL GROUP BY user_id
),
offered AS (SELECT *, list_min([t FOR t IN offers IF t > t1]) AS t2 FROM visits),
ordered AS (SELECT *, list_min([t FOR t IN orders IF t > t2]) AS t3 FROM offered),
reached AS (SELECT *, list_min([t FOR t IN paid_plays IF t > t3]) AS t4 FROM ordered)
SELECT 1 AS step_no, 'free_play' AS step, count(t1) AS user_count, NULL::DOUBLE AS mean_seconds FROM reached
UNION ALL SELECT 2, 'saw_offer', count(t2), avg(t2 - t1) / 1000 FROM reached
UNION ALL SELECT 3, 'submitted', count(t3), avg(t3 - t2) / 1000 FROM reached
UNION ALL SELECT 4, 'paid_play', count(t4), avg(t4 - t3) / 1000 FROM reached"""


def user_listening_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a listening profile for each user: play volume, distinct tracks, longest streak and top artist."""
    return audience.build_listener_profiles(read_staged_events(spark, data_dir))


USER_LISTENING_PROFILE_SQL = f"""
WITH {PLAYS_CTE},
marked AS (
    SELECT *, start_time::DATE AS d, count(artist) OVER (PARTITION BY user_id, artist) AS artist_plays,
           d - (dense_rank() OVER (PARTITION BY user_id ORDER BY d))::INT AS streak
    FROM plays WHERE ts IS NOT NULL
)
SELECT user_id, count(*) AS play_count,
       coalesce(sum(length) FILTER (isfinite(length) AND length > 0), 0) AS total_seconds,
       count(DISTINCT (artist, song)) FILTER (artist IS NOT NULL AND song IS NOT NULL) AS track_count,
       count(DISTINCT d)::INT AS active_days, max(streak_days)::INT AS longest_streak,
       first(artist ORDER BY artist_plays DESC, artist) AS top_artist
FROM (SELECT *, count(DISTINCT d) OVER (PARTITION BY user_id, streak) AS streak_days FROM marked)
GROUP BY user_id"""


def audience_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays and listeners by subscription level, gender and client platform, with all subtotals."""
    return audience.compute_audience_breakdown(read_staged_events(spark, data_dir))


AUDIENCE_CUBE_SQL = f"""
WITH {PLAYS_CTE},
traits AS (SELECT user_id, level, gender, regexp_extract(user_agent, '[(]([^;)]*)', 1) AS platform FROM plays)
SELECT level, gender, platform, count(*) AS play_count, count(DISTINCT user_id) AS listeners
FROM (SELECT user_id, coalesce(nullif(COLUMNS(* EXCLUDE user_id), ''), 'unknown') FROM traits)
GROUP BY CUBE (level, gender, platform) HAVING count(*) > 0"""


def user_level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each user's subscription level history as SCD Type 2 validity periods for point-in-time joins."""
    return audience.build_level_history(read_staged_events(spark, data_dir))


USER_LEVEL_HISTORY_SQL = """
WITH states AS (
    SELECT user_id, epoch_ms(ts::BIGINT) AS t, max(level) AS level
    FROM staging_events WHERE user_id IS NOT NULL AND level IS NOT NULL AND ts IS NOT NULL GROUP BY user_id, ts
),
changes AS (FROM states QUALIFY level IS DISTINCT FROM lag(level) OVER (PARTITION BY user_id ORDER BY t))
SELECT user_id, (row_number() OVER in_time)::INT AS version, level, t AS valid_from,
       lead(t) OVER in_time AS valid_to, valid_to IS NULL AS is_current
FROM changes WINDOW in_time AS (PARTITION BY user_id ORDER BY t)"""


def plays_with_level_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each play to the subscription period valid at play time and flag mismatches with the logged level."""
    return audience.join_plays_to_level_history(read_staged_events(spark, data_dir))


PLAYS_WITH_LEVEL_IN_FORCE_SQL = f"""
WITH {PLAYS_CTE},
tied AS (
    SELECT p.user_id, start_time, session_id, artist, song, p.level AS logged_level, version,
           h.level AS level_in_force, valid_from, valid_to, coalesce(p.level <> h.level, false) AS disagrees
    FROM plays p LEFT JOIN ({USER_LEVEL_HISTORY_SQL}) h
      ON p.user_id = h.user_id AND valid_from <= start_time AND start_time < coalesce(valid_to, 'infinity')
    WHERE start_time IS NOT NULL
)
SELECT *, count(*) FILTER (disagrees) OVER (PARTITION BY user_id, version) AS period_disagreements FROM tied"""
