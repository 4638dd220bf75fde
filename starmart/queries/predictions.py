"""Models trained on the staged data. Models with a cutoff train only on events before it."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring

from starmart.functions.times import epoch_ms
from starmart.models.embeddings import build_track_embeddings
from starmart.models.forecast import hourly_forecast
from starmart.models.propensity import churn_scores, predict_upgrades
from starmart.models.recommender import recommend
from starmart.models.release_years import estimate_years
from starmart.models.segments import segment_by_time_of_day
from starmart.queries.common import read_staged_events, read_staged_songs

CUTOFF = datetime(2020, 3, 9)
UPGRADE_CUTOFF = datetime(2020, 2, 24)


def recommend_songs(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Recommend ten tracks to each user that they have not played."""
    return recommend(
        read_staged_events(spark, data_dir).filter(col("ts") < epoch_ms(cutoff))
    )


def predict_churn(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = CUTOFF,
    example_weeks: int = 4,
) -> DataFrame:
    """Predict which listeners will have no plays in the next two weeks, using ``example_weeks`` examples per user."""
    return churn_scores(
        read_staged_events(spark, data_dir), cutoff, example_weeks=example_weeks
    )


def predict_upgrade(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = UPGRADE_CUTOFF,
    example_weeks: int = 4,
) -> DataFrame:
    """Predict which free users will upgrade in the next four weeks, using ``example_weeks`` examples per user."""
    return predict_upgrades(
        read_staged_events(spark, data_dir), cutoff, example_weeks=example_weeks
    )


def listener_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users into four segments by the time of day at which they listen."""
    return segment_by_time_of_day(read_staged_events(spark, data_dir))


def forecast_hourly_plays(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Forecast hourly play counts for the next two weeks."""
    return hourly_forecast(read_staged_events(spark, data_dir), cutoff)


def estimate_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each song's release year, holding out known years of ids ending in 0, 1 or 2 for validation."""
    return estimate_years(
        read_staged_songs(spark, data_dir),
        hold_out=substring("song_id", -1, 1).isin("0", "1", "2"),
    )


def song_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train track embeddings on session play sequences, for song similarity search."""
    return build_track_embeddings(read_staged_events(spark, data_dir))
