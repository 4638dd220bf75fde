"""Time series analysis of listening activity."""

import math
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    explode,
    floor,
    hour,
    isnotnull,
    lit,
    max_by,
    sequence,
    struct,
    when,
)

from starmart.functions.times import (
    DAY_MS,
    HOUR_MS,
    MINUTE_MS,
    SECOND_MS,
    calendar_fields,
    epoch_hour,
    epoch_ms,
    time_slot,
    to_date,
    to_timestamp,
    weekday,
)
from starmart.operators.frames import union_all
from starmart.plans.plays import filter_play_events
from starmart.plans.star import Star

_GRAINS = ["year", "month", "day"]
_SWEEP_SLOT_MS = 10 * MINUTE_MS


def build_calendar_rollup(star: Star) -> DataFrame:
    """Count plays, distinct listeners and distinct songs per day, month and year, with a grand total.

    Plays are pre-aggregated to user-days and song-days, so the rollup does not multiply the fact rows.
    """
    date = col("start_time").cast("date")
    user_days = star.play_counts("user_id", date=date)
    song_days = star.play_counts("song_id", date=date).drop("play_count")
    calendar_cols = calendar_fields("date")
    totals = (
        union_all([user_days, song_days])
        .withColumns({grain: calendar_cols[grain] for grain in _GRAINS})
        .rollup(*_GRAINS)
        .agg(
            F.sum("play_count").alias("play_count"),
            count_distinct("user_id").alias("listeners"),
            count_distinct("song_id").alias("songs"),
        )
    )
    finest_grain = coalesce(
        *(when(isnotnull(grain), grain) for grain in reversed(_GRAINS)), lit("all")
    )
    return totals.select(finest_grain.alias("grain"), "*")


def generate_hour_range(
    spark: SparkSession, start: datetime, end: datetime
) -> DataFrame:
    """Generate one row per epoch ``hour`` that begins in ``[start, end)``."""
    start_hour, end_hour = (
        math.ceil(epoch_ms(bound) / HOUR_MS) for bound in (start, end)
    )
    return spark.range(start_hour, end_hour, numPartitions=1).toDF("hour")


def build_hourly_series(star: Star, start: datetime, end: datetime) -> DataFrame:
    """Return the play count and trailing 24-hour total for every hour in the range, filling gaps with zero."""
    filtered_star = star.between(start - timedelta(hours=24), end + timedelta(hours=1))
    counts = filtered_star.play_counts(hour=epoch_hour("start_time"))
    # Explode each hourly count into the 24 rolling totals it contributes to, avoiding an unpartitioned window.
    exploded_counts = counts.select(
        "*", explode(sequence(lit(0), lit(23))).alias("age")
    )
    totals = exploded_counts.groupBy((col("hour") + col("age")).alias("hour")).agg(
        F.sum(when(col("age") == 0, col("play_count"))).alias("play_count"),
        F.sum("play_count").alias("plays_24h"),
    )
    series = (
        generate_hour_range(counts.sparkSession, start, end)
        .join(totals, "hour", "left")
        .fillna(0)
    )
    return series.select(
        to_timestamp(col("hour") * HOUR_MS).alias("hour_start"),
        "play_count",
        "plays_24h",
    )


def compute_weekly_seasonality(star: Star) -> DataFrame:
    """Count plays per subscription level, weekday and hour, with their ``share`` of the level's total plays."""
    counts = star.play_counts(
        "level", weekday=weekday("start_time"), hour=hour("start_time")
    )
    return counts.withColumn(
        "share",
        col("play_count") / F.sum("play_count").over(Window.partitionBy("level")),
    )


def compute_daily_peak_concurrency(events: DataFrame) -> DataFrame:
    """Return each day's peak number of concurrent plays and the earliest play start time at that peak.

    Play lengths are truncated to whole seconds; lengths under a second or over a day are ignored. A sweep line
    computes the running count within ten-minute slots, then offsets each slot by the net change of the day's
    earlier slots, so no window partition holds more than one slot's timestamps.
    """
    start_ms = col("ts").cast("long")
    intervals = (
        filter_play_events(events, "ts")
        .filter(col("length").between(1, DAY_MS // SECOND_MS))
        .select(
            start_ms.alias("began"),
            (start_ms + floor("length") * SECOND_MS).alias("ended"),
        )
        .withColumn("midnight", (time_slot("began", DAY_MS) + 1) * DAY_MS)
    )
    # Emit an extra +1 at midnight for plays that cross it, so each day can be computed independently.
    deltas = intervals.selectExpr(
        "stack(3, began, 1, true, ended, -1, false, IF(ended >= midnight, midnight, NULL), 1, false)"
        " AS (instant, change, is_start)"
    )
    net_deltas = (
        deltas.filter(isnotnull("instant"))
        .groupBy("instant")
        .agg(F.sum("change").alias("change"), F.max("is_start").alias("is_start"))
        .withColumn("slot", time_slot("instant", _SWEEP_SLOT_MS))
    )
    running_count = F.sum("change").over(Window.partitionBy("slot").orderBy("instant"))
    peak_candidate = when(
        col("is_start"),
        struct(running_count.alias("level"), (-col("instant")).alias("earliness")),
    )
    slots = (
        net_deltas.withColumn("candidate", peak_candidate)
        .groupBy("slot")
        .agg(F.sum("change").alias("net"), F.max("candidate").alias("best"))
        .withColumn("play_date", to_date(col("slot") * _SWEEP_SLOT_MS))
    )
    slot_offset = F.sum("net").over(
        Window.partitionBy("play_date").orderBy("slot")
    ) - col("net")
    return (
        slots.select(
            "play_date",
            (slot_offset + col("best.level")).alias("level"),
            "best.earliness",
        )
        .filter(isnotnull("level"))
        .groupBy("play_date")
        .agg(
            F.max("level").alias("peak_plays"),
            to_timestamp(-max_by("earliness", struct("level", "earliness"))).alias(
                "peak_time"
            ),
        )
    )
