"""Forecasts hourly play counts from daily and weekly seasonality."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, floor, least, lit, try_divide

from starmart.analytics.timeline import generate_hour_range
from starmart.functions.times import HOUR_MS, epoch_ms, time_slot, to_timestamp
from starmart.plans.plays import filter_play_events
from starmart.storage.scratch import materialize

_WEEK_HOURS = 7 * 24


def hourly_forecast(
    events: DataFrame, cutoff: datetime, days: int = 14, half_life_weeks: float = 4
) -> DataFrame:
    """Return the ``forecast`` and actual ``play_count`` for each hour from ``cutoff``, fitting only on earlier data.

    The forecast is the hour-of-day mean times the ratio of the day-of-week mean to the overall mean. Weights
    decay exponentially by week, and hours without plays after the first play are filled with zero.
    """
    spark = events.sparkSession
    cutoff_hour = epoch_ms(cutoff) // HOUR_MS
    hourly = filter_play_events(events, "ts").groupBy(
        time_slot("ts", HOUR_MS).alias("hour")
    )
    counts = materialize(hourly.agg(count("*").alias("play_count")))

    def add_counts_and_seasonality(hours: DataFrame) -> DataFrame:
        seasonal_cols = {
            "hour_of_day": col("hour") % 24,
            "day_of_week": floor(col("hour") / 24) % 7,
        }
        return hours.join(counts, "hour", "left").fillna(0).withColumns(seasonal_cols)

    first_hour = counts.agg(least(F.min("hour"), lit(cutoff_hour))).first()[0]
    history = add_counts_and_seasonality(
        spark.range(first_hour, cutoff_hour, numPartitions=1).toDF("hour")
    )
    weight = F.pow(
        0.5, floor((cutoff_hour - 1 - col("hour")) / _WEEK_HOURS) / half_life_weeks
    )
    weighted_mean = try_divide(F.sum(weight * col("play_count")), F.sum(weight))
    overall_mean = history.agg(weighted_mean).scalar()
    weekday_factor = coalesce(try_divide("day_mean", overall_mean), lit(1.0))
    return (
        add_counts_and_seasonality(
            generate_hour_range(spark, cutoff, cutoff + timedelta(days=days))
        )
        .join(
            history.groupBy("hour_of_day").agg(weighted_mean.alias("hour_mean")),
            "hour_of_day",
            "left",
        )
        .join(
            history.groupBy("day_of_week").agg(weighted_mean.alias("day_mean")),
            "day_of_week",
            "left",
        )
        .select(
            to_timestamp(col("hour") * HOUR_MS).alias("hour_start"),
            "play_count",
            (coalesce("hour_mean", overall_mean, lit(0.0)) * weekday_factor).alias(
                "forecast"
            ),
        )
    )
