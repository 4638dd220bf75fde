"""Approximate aggregations using mergeable sketches, whose size is bounded regardless of user or play count."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    from_json,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    spark_partition_id,
    struct,
    to_json,
)

from starmart.functions.columns import is_positive_and_finite
from starmart.functions.times import to_date
from starmart.plans.plays import TRACK_KEY, filter_play_events

# 2^14 HyperLogLog registers: a standard error of 0.8% in at most 16 KB.
_HLL_LOG_REGISTERS = 14
# Percentile rank error is at most 0.1%.
_PERCENTILE_ACCURACY = 1_000
# Frequent-item count error is below 0.04% of total plays.
_TRACKED_ITEMS = 10_000
_MERGE_GROUPS = 256


def estimate_artist_listeners(events: DataFrame) -> DataFrame:
    """Return the exact play count and approximate distinct listener count for each artist."""
    approx_listeners = hll_sketch_estimate(
        hll_sketch_agg("user_id", _HLL_LOG_REGISTERS)
    )
    return (
        filter_play_events(events, "artist")
        .groupBy("artist")
        .agg(count("*").alias("play_count"), approx_listeners.alias("listeners"))
    )


def build_daily_listener_sketches(events: DataFrame) -> DataFrame:
    """Build one compact row per day for storage, with the play count and a HyperLogLog ``sketch`` of listeners."""
    sketch = hll_sketch_agg("user_id", _HLL_LOG_REGISTERS).alias("sketch")
    return (
        filter_play_events(events, "ts")
        .groupBy(to_date("ts").alias("play_date"))
        .agg(count("*").alias("play_count"), sketch)
    )


def estimate_listeners_by_period(sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches into play counts and approximate distinct listeners per day, week, month and year."""
    coarser_grains_sql = ", ".join(
        f"'{grain}', trunc(play_date, '{grain}')" for grain in ("week", "month", "year")
    )
    periods = sketches.selectExpr(
        "*",
        f"stack(4, 'day', play_date, {coarser_grains_sql}) AS (grain, period_start)",
    )
    return periods.groupBy("grain", "period_start").agg(
        F.sum("play_count").alias("play_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("listeners"),
    )


def estimate_length_percentiles(
    events: DataFrame, percentiles: Sequence[int] = (5, 25, 50, 75, 95, 99)
) -> DataFrame:
    """Estimate percentiles of play length per day and subscription level."""
    lengths = percentile_approx(
        "length", [percentile / 100 for percentile in percentiles], _PERCENTILE_ACCURACY
    )
    return (
        filter_play_events(events, "ts", "level")
        .filter(is_positive_and_finite("length"))
        .groupBy(to_date("ts").alias("play_date"), "level")
        .agg(count("*").alias("play_count"), lengths.alias("lengths"))
        .select(
            "*",
            explode(map_from_arrays(lit(list(percentiles)), "lengths")).alias(
                "percent", "length"
            ),
        )
        .select("play_date", "level", "percent", "play_count", "length")
    )


def find_heavy_hitter_tracks(
    events: DataFrame, min_share: float = 0.005, error_margin: float = 0.0005
) -> DataFrame:
    """Find all tracks with at least ``min_share`` of total plays in a single pass, without counting every track.

    Estimation error is well within ``error_margin``, so the threshold is set that far below ``min_share``.
    Sketches are merged in two stages so that no single task has to merge every partition's sketch.
    """
    sketches = (
        filter_play_events(events, *TRACK_KEY)
        .select(
            (spark_partition_id() % _MERGE_GROUPS).alias("part"),
            to_json(struct(*TRACK_KEY)).alias("track"),
        )
        .groupBy("part")
        .agg(
            expr(f"approx_top_k_accumulate(track, {_TRACKED_ITEMS}) AS sketch"),
            count("*").alias("plays"),
        )
    )
    # Group by a constant so that empty input yields no rows; a global aggregate over zero sketches would fail.
    merged = sketches.groupBy(lit(True)).agg(
        expr(f"approx_top_k_combine(sketch, {_TRACKED_ITEMS}) AS sketch"),
        F.sum("plays").alias("total_plays"),
    )
    threshold = min_share - error_margin
    max_candidates = math.ceil(1 / (threshold - error_margin))
    return (
        merged.selectExpr(
            f"inline(approx_top_k_estimate(sketch, {max_candidates}))", "total_plays"
        )
        .filter(col("count") >= threshold * col("total_plays"))
        .withColumn("track", from_json("item", "artist string, song string"))
        .select("track.*", col("count").alias("play_count"), "total_plays")
    )
