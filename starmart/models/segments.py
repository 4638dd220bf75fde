"""Segments users by the time of day at which they listen."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count, count_if, lit

from starmart.functions.times import DAY_MS, time_slot
from starmart.operators.concurrency import map_concurrently
from starmart.plans.plays import filter_play_events
from starmart.storage.scratch import materialize

# One column per six-hour bucket of the UTC day, starting at midnight.
_SHARE_COLUMNS = ["night_share", "morning_share", "afternoon_share", "evening_share"]


def segment_by_time_of_day(
    events: DataFrame, k: int = 4, num_runs: int = 4
) -> DataFrame:
    """Return each user's share of plays per six-hour bucket and their zero-based k-means ``segment``.

    K-means can converge to a poor local optimum, so the lowest-cost model from ``num_runs`` seeds is used.
    """
    bucket = time_slot("ts", DAY_MS // len(_SHARE_COLUMNS)) % len(_SHARE_COLUMNS)
    shares = (
        (count_if(bucket == index) / count("*")).alias(name)
        for index, name in enumerate(_SHARE_COLUMNS)
    )
    users = materialize(
        filter_play_events(events, "ts").groupBy("user_id").agg(*shares)
    )
    if users.isEmpty():
        return users.withColumn("segment", lit(0))
    user_features = users.withColumn(
        "features", array_to_vector(array(*_SHARE_COLUMNS))
    )

    def fit(seed: int) -> KMeansModel:
        return KMeans(k=k, seed=seed, maxIter=100, predictionCol="segment").fit(
            user_features
        )

    models = map_concurrently(events.sparkSession, fit, range(num_runs))
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(user_features)
        .drop("features")
    )
