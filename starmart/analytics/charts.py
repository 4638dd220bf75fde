"""Top-k rankings by week and location."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_add, struct

from starmart.functions.times import week_start
from starmart.operators.joins import skew_join
from starmart.operators.ranking import top_k_per_group
from starmart.plans.star import Star
from starmart.storage.scratch import materialize


def build_weekly_chart(star: Star, k: int = 10) -> DataFrame:
    """Return each week's ``k`` most played songs with their previous week's position, even if outside the top ``k``.

    To avoid ranking every song, the previous position is computed only for chart entries, as one plus the number
    of songs that ranked higher.
    """
    counts = materialize(
        star.play_counts("song_id", week_start=week_start("start_time"))
    )
    chart = top_k_per_group(counts, ["week_start"], "play_count", ["song_id"], k)
    # Shift each song's sort key forward one week to join it to the next chart. Smaller keys rank higher.
    sort_key = struct((-col("play_count")).alias("deficit"), "song_id")
    previous_week = counts.select(
        date_add("week_start", 7).alias("week_start"),
        "song_id",
        sort_key.alias("standing"),
    )
    entries = materialize(chart.join(previous_week, ["week_start", "song_id"], "left"))
    previous_sort_keys = previous_week.select(
        "week_start", col("standing").alias("rival")
    )
    previous_positions = (
        skew_join(
            previous_sort_keys,
            entries.select("week_start", "position", "standing"),
            ["week_start"],
        )
        .filter(col("rival") <= col("standing"))
        .groupBy("week_start", "position")
        .agg(count("*").cast("int").alias("previous_position"))
    )
    return entries.drop("standing").join(
        previous_positions, ["week_start", "position"], "left"
    )


def get_top_artists_by_location(star: Star, k: int = 3) -> DataFrame:
    """Return the ``k`` most played artists in each location.

    ``share`` is the artist's fraction of the location's plays; ``lift`` is ``share`` divided by their overall share.
    """
    counts = materialize(star.play_counts("location", "artist_id"))
    total_plays = F.sum("play_count")
    share = col("play_count") / col("location_plays")
    overall_share = col("artist_plays") / counts.agg(total_plays).scalar()
    return (
        top_k_per_group(counts, ["location"], "play_count", ["artist_id"], k)
        .join(
            counts.groupBy("location").agg(total_plays.alias("location_plays")),
            "location",
        )
        .join(
            counts.groupBy("artist_id").agg(total_plays.alias("artist_plays")),
            "artist_id",
        )
        .withColumns({"share": share, "lift": share / overall_share})
        .select("location", "position", "artist_id", "play_count", "share", "lift")
    )
