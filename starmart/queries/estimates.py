"""Approximate aggregations based on data sketches."""

from pyspark.sql import DataFrame, SparkSession

from starmart.analytics import estimates
from starmart.queries.common import publish_and_read, read_staged_events
from starmart.warehouse.tables import DAILY_LISTENER_SKETCHES


def approx_artist_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the play count and approximate distinct listener count for each artist."""
    return estimates.estimate_artist_listeners(read_staged_events(spark, data_dir))


def approx_listener_rollup(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Store one sketch per day and estimate distinct listeners per period using only those sketches."""
    return estimates.estimate_listeners_by_period(
        publish_and_read(spark, data_dir, DAILY_LISTENER_SKETCHES, warehouse)
    )


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of played song length by day and subscription level."""
    return estimates.estimate_length_percentiles(read_staged_events(spark, data_dir))


def approx_heavy_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter tracks that skew the catalogue join."""
    return estimates.find_heavy_hitter_tracks(read_staged_events(spark, data_dir))
