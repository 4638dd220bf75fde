"""Audience analytics: user activity, retention and subscription history.

Events can be heavily skewed towards a single user. They are therefore aggregated before any window function is
applied, so a window partitioned by user only processes daily or hourly rows.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    datediff,
    explode,
    expr,
    isnull,
    lead,
    least,
    lit,
    row_number,
    sequence,
    struct,
    unix_date,
    when,
)

from starmart.functions.columns import is_positive_and_finite, sum_or_zero
from starmart.functions.text import client_platform, or_unknown
from starmart.functions.times import (
    HOUR_MS,
    SECOND_MS,
    time_slot,
    to_date,
    to_timestamp,
    week_start,
)
from starmart.operators.frames import (
    filter_non_null,
    prepend_literal_columns,
    union_all,
)
from starmart.operators.joins import HotKeys, skew_join
from starmart.operators.ranking import mode_per_key
from starmart.operators.sequences import (
    forward_fill,
    with_next,
    with_row_number,
    with_previous,
)
from starmart.plans.plays import TRACK_KEY, filter_play_events
from starmart.storage.scratch import checkpoint_reliably, materialize


def count_active_users(
    events: DataFrame, window_sizes: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Count new users and exact distinct users in each trailing window of days, for every date with a play.

    Each active date starts an interval that ends by the user's next active date. A user's intervals never
    overlap, so summing them gives distinct counts.
    """
    max_window_size = max(window_sizes)
    user_days = (
        filter_play_events(events, "ts")
        .select("user_id", to_date("ts").alias("active_date"))
        .distinct()
    )
    user_window = Window.partitionBy("user_id").orderBy("active_date")
    interval_days = least(
        datediff(lead("active_date").over(user_window), "active_date"),
        lit(max_window_size),
    )
    intervals = (
        user_days.withColumns(
            {"stretch": interval_days, "is_first": row_number().over(user_window) == 1}
        )
        .groupBy("active_date", "stretch", "is_first")
        .count()
        .withColumn("age", explode(sequence(lit(0), col("stretch") - 1)))
    )

    def count_users_if(condition: Column) -> Column:
        return sum_or_zero(when(condition, col("count")))

    days_since_active = col("age")
    totals = intervals.groupBy(
        date_add("active_date", days_since_active).alias("play_date")
    ).agg(
        F.min(days_since_active).alias("quiet_days"),
        *(
            count_users_if(days_since_active < days).alias(f"users_{days}d")
            for days in window_sizes
        ),
        count_users_if((days_since_active == 0) & col("is_first")).alias("new_users"),
    )
    return totals.filter(col("quiet_days") == 0).drop("quiet_days")


def compute_cohort_retention(events: DataFrame) -> DataFrame:
    """Compute weekly listener retention for each sign-up cohort, starting from the registration week."""
    cohort_week = week_start(to_date(F.min("registration"))).alias("cohort_week")
    cohorts = (
        filter_non_null(events, "user_id", "registration")
        .groupBy("user_id")
        .agg(cohort_week)
    )
    cohort_sizes = cohorts.groupBy("cohort_week").agg(count("*").alias("cohort_size"))
    user_weeks = (
        filter_play_events(events, "ts")
        .select("user_id", week_start(to_date("ts")).alias("week"))
        .distinct()
    )
    return (
        user_weeks.join(cohorts, "user_id")
        .filter(col("week") >= col("cohort_week"))
        .groupBy(
            "cohort_week",
            (datediff("week", "cohort_week") / 7).cast("int").alias("week_no"),
        )
        .agg(count("*").alias("active_users"))
        .join(cohort_sizes, "cohort_week")
        .selectExpr(
            "cohort_week",
            "week_no",
            "cohort_size",
            "active_users",
            "active_users / cohort_size AS retention",
        )
    )


def compute_funnel(events: DataFrame, steps: Mapping[str, Column]) -> DataFrame:
    """Return the user count at each of the ordered funnel ``steps`` and the mean seconds since the previous step.

    A user reaches a step at their earliest matching event strictly after reaching the previous step.
    """
    valid_events = filter_non_null(events, "user_id", "ts")
    hot_users = HotKeys(valid_events, ["user_id"])
    step_metrics, converted_users = [], None
    for step_no, (name, condition) in enumerate(steps.items(), start=1):
        step_events = valid_events.filter(condition).select(
            "user_id", col("ts").cast("long")
        )
        if converted_users is None:
            step_events = step_events.withColumn("since", lit(None).cast("long"))
        else:
            previous_step = converted_users.select(
                "user_id", col("reached_at").alias("since")
            )
            step_events = skew_join(
                step_events, previous_step, ["user_id"], hot=hot_users
            ).filter("ts > since")
        elapsed_ms = F.min(col("ts") - col("since")).alias("waited")
        converted_users = materialize(
            step_events.groupBy("user_id").agg(
                F.min("ts").alias("reached_at"), elapsed_ms
            )
        )
        totals = converted_users.agg(
            count("*").alias("user_count"),
            (avg("waited") / SECOND_MS).alias("mean_seconds"),
        )
        step_metrics.append(prepend_literal_columns(totals, step_no=step_no, step=name))
    return union_all(step_metrics)


def build_listener_profiles(events: DataFrame) -> DataFrame:
    """Build one row per listener with play totals, distinct tracks, longest daily streak and most played artist."""
    plays = filter_play_events(events, "ts")
    valid_seconds = when(is_positive_and_finite("length"), col("length"))
    user_days = plays.groupBy("user_id", to_date("ts").alias("date")).agg(
        count("*").alias("plays"), sum_or_zero(valid_seconds).alias("seconds")
    )
    # Gaps and islands: date minus row number is constant across consecutive dates.
    streak_id = unix_date("date") - row_number().over(
        Window.partitionBy("user_id").orderBy("date")
    )
    user_totals = (
        user_days.withColumn("streak", streak_id)
        .groupBy("user_id", "streak")
        .agg(
            F.sum("plays").alias("plays"),
            F.sum("seconds").alias("seconds"),
            count("*").alias("days"),
        )
        .groupBy("user_id")
        .agg(
            F.sum("plays").alias("play_count"),
            F.sum("seconds").alias("total_seconds"),
            F.sum("days").cast("int").alias("active_days"),
            F.max("days").cast("int").alias("longest_streak"),
        )
    )
    track_counts = plays.groupBy("user_id").agg(
        count_distinct(*TRACK_KEY).alias("track_count")
    )
    top_artists = mode_per_key(
        filter_non_null(plays, "artist"), ["user_id"], ["artist"]
    )
    return (
        user_totals.join(track_counts, "user_id")
        .join(top_artists.withColumnRenamed("artist", "top_artist"), "user_id", "left")
        .select(
            "user_id",
            "play_count",
            "total_seconds",
            "track_count",
            "active_days",
            "longest_streak",
            "top_artist",
        )
    )


def compute_audience_breakdown(events: DataFrame) -> DataFrame:
    """Count plays and distinct listeners over a cube of level, gender and platform. Nulls mark rolled-up dimensions."""
    dimensions = {
        "level": or_unknown("level"),
        "gender": or_unknown("gender"),
        "platform": or_unknown(client_platform("user_agent")),
    }
    # Pre-aggregate by user so that user-agent matching and the cube's 8x row expansion do not run on every play.
    return (
        filter_play_events(events)
        .groupBy("user_id", "level", "gender", "user_agent")
        .count()
        .withColumns(dimensions)
        .cube(*dimensions)
        .agg(
            F.sum("count").alias("play_count"),
            count_distinct("user_id").alias("listeners"),
        )
    )


def build_level_history(events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each user's subscription level, with no gaps or overlaps between periods.

    If a user has several levels at the same timestamp, the maximum is used.
    """
    user_key = ["user_id"]
    time_cols = ["ts"]
    hour_bucket = time_slot("ts", HOUR_MS)
    levels = filter_non_null(events, "user_id", "level", "ts").withColumn(
        "ts", col("ts").cast("long")
    )
    levels = levels.groupBy(*user_key, *time_cols).agg(F.max("level").alias("level"))
    lagged = with_previous(levels, user_key, time_cols, hour_bucket, ["level"])
    changes = checkpoint_reliably(
        lagged.filter(~col("level").eqNullSafe(col("previous.level"))).drop("previous")
    )
    periods = with_next(
        with_row_number(changes, user_key, time_cols, hour_bucket, "version"),
        user_key,
        time_cols,
        hour_bucket,
        time_cols,
    )
    return periods.select(
        "user_id",
        col("version").cast("int"),
        "level",
        to_timestamp("ts").alias("valid_from"),
        to_timestamp("next.ts").alias("valid_to"),
        isnull("next").alias("is_current"),
    )


def join_plays_to_level_history(events: DataFrame) -> DataFrame:
    """As-of join timestamped plays to ``build_level_history`` periods, flagging level mismatches in ``disagrees``.

    To avoid joining each play to all of its user's periods, plays are counted per timestamp and unioned with the
    period starts, and each period is forward-filled until the next one begins.
    """
    join_keys = ["user_id", "start_time"]
    plays = filter_play_events(events, "ts").select(
        "user_id",
        to_timestamp("ts").alias("start_time"),
        "session_id",
        *TRACK_KEY,
        col("level").alias("logged_level"),
    )
    period = struct(
        "version", col("level").alias("level_in_force"), "valid_from", "valid_to"
    ).alias("period")
    period_starts = build_level_history(events).select(
        "user_id", col("valid_from").alias("start_time"), period
    )
    counts = plays.groupBy(*join_keys, "logged_level").count()
    # Period starts have a null count and nulls sort first, so they precede plays with the same timestamp.
    order_cols = ["start_time", "count", "logged_level"]
    hour_bucket = expr("struct(date(start_time), hour(start_time))")
    timeline = forward_fill(
        materialize(union_all([counts, period_starts])),
        ["user_id"],
        order_cols,
        hour_bucket,
        "period",
    )
    timeline = materialize(filter_non_null(timeline, "count", "period")).withColumn(
        "version", col("period.version")
    )

    is_mismatch = coalesce(
        col("logged_level") != col("period.level_in_force"), lit(False)
    )
    mismatch_counts = (
        timeline.filter(is_mismatch)
        .groupBy("user_id", "version")
        .agg(F.sum("count").alias("total"))
    )
    period_lookup = skew_join(
        timeline.select(*join_keys, "version", "period"),
        mismatch_counts,
        ["user_id", "version"],
        "left",
    )
    return skew_join(plays, period_lookup.distinct(), join_keys, "left").select(
        *plays.columns,
        "period.*",
        is_mismatch.alias("disagrees"),
        coalesce("total", lit(0)).alias("period_disagreements"),
    )
