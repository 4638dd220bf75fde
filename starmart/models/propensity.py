"""Propensity models that predict user behaviour after a cutoff from activity before it.

Training examples are point-in-time user snapshots taken on several earlier dates and labelled with the subsequent
outcome, all before the cutoff. A logistic regression is fitted on them and scores users as of the cutoff.

``example_weeks`` is the number of weekly training snapshots, which bounds the labelled rows per user. Features
still use the user's full history up to each snapshot date.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    log1p,
    max_by,
    struct,
    when,
)

from starmart.functions.times import DAY_MS, epoch_ms, time_slot
from starmart.operators.frames import filter_non_null
from starmart.plans.plays import is_play_page
from starmart.storage.scratch import materialize

_MIN_EXAMPLES_PER_CLASS = 10
_REGULARISATION = 0.02


@dataclass(frozen=True)
class _PredictionTask:
    """The eligible ``population`` and the ``outcome`` within ``horizon_days``, as SQL predicates on a snapshot."""

    horizon_days: int
    population: str
    outcome: str


def churn_scores(
    events: DataFrame, cutoff: datetime, horizon_days: int = 14, example_weeks: int = 4
) -> DataFrame:
    """Return the probability and label of churn (no plays in the horizon) for users with a play before ``cutoff``."""
    scored = _predict(
        events,
        cutoff,
        _PredictionTask(horizon_days, "prior_plays > 0", "later_plays = 0"),
        example_weeks,
    )
    return scored.select(
        "user_id", "prior_plays", col("outcome").alias("churned"), "score"
    )


def predict_upgrades(
    events: DataFrame, cutoff: datetime, horizon_days: int = 28, example_weeks: int = 4
) -> DataFrame:
    """Return the probability and label of an upgrade within the horizon for users last seen on the free tier."""
    task = _PredictionTask(horizon_days, "level = 'free'", "later_upgrades > 0")
    scored = _predict(filter_non_null(events, "level"), cutoff, task, example_weeks)
    return scored.select("user_id", col("outcome").alias("upgraded"), "score")


def _predict(
    events: DataFrame, cutoff: datetime, task: _PredictionTask, example_weeks: int
) -> DataFrame:
    training_days = [-task.horizon_days - 7 * week for week in range(example_weeks)]
    snapshots = _build_snapshots(
        _aggregate_daily_activity(events, cutoff),
        [0, *training_days],
        task.horizon_days,
    )
    snapshots = materialize(
        snapshots.filter(task.population).withColumn("outcome", expr(task.outcome))
    )
    snapshots = snapshots.withColumns(
        {"features": array_to_vector("features"), "label": expr("double(outcome)")}
    )
    training_set = snapshots.filter("as_of < 0")
    scoring_set = snapshots.filter("as_of = 0")

    num_examples, num_positive = training_set.agg(
        count("*"), count_if("outcome")
    ).first()
    if min(num_positive, num_examples - num_positive) < _MIN_EXAMPLES_PER_CLASS:
        return scoring_set.withColumn(
            "score", lit((num_positive + 1) / (num_examples + 2))
        )
    model = LogisticRegression(regParam=_REGULARISATION, maxIter=30).fit(training_set)
    return model.transform(scoring_set).withColumn(
        "score", F.round(vector_to_array("probability")[1], 6)
    )


def _aggregate_daily_activity(events: DataFrame, cutoff: datetime) -> DataFrame:
    """Aggregate activity by user, ``day`` and ``level``, where day 0 starts at the cutoff."""
    day = time_slot(col("ts").cast("long") - epoch_ms(cutoff), DAY_MS).alias("day")
    return (
        filter_non_null(events, "user_id", "ts")
        .groupBy("user_id", day, "level")
        .agg(
            count_if(is_play_page()).alias("plays"),
            count_if(col("page") == "Upgrade").alias("offers"),
            count_if(col("page") == "Submit Upgrade").alias("upgrades"),
            F.max(col("ts").cast("long")).alias("last_ts"),
        )
    )


def _build_snapshots(
    daily_activity: DataFrame, as_of_days: list[int], horizon_days: int
) -> DataFrame:
    """Build one row per user and as-of day, with ``features`` from earlier days only and counts within the horizon."""
    age_days = col("as_of") - col("day")

    def before_snapshot(value: Column) -> Column:
        return when(age_days > 0, value)

    def sum_with_decay(value: Column, half_life_days: int) -> Column:
        return F.sum(before_snapshot(value * F.pow(0.5, age_days / half_life_days)))

    def sum_over_horizon(name: str) -> Column:
        return F.sum(when(age_days <= 0, col(name)).otherwise(0)).alias(f"later_{name}")

    plays, offers = col("plays"), col("offers")
    feature_exprs = [
        F.min(before_snapshot(age_days)),
        F.max(before_snapshot(age_days)),
        sum_with_decay(lit(1), 5),
        sum_with_decay(lit(1), 20),
        sum_with_decay(plays, 10),
        sum_with_decay(offers, 20),
        100 * F.sum(before_snapshot(offers)) / (F.sum(before_snapshot(plays)) + 20),
    ]
    return (
        daily_activity.withColumn("as_of", explode(lit(as_of_days)))
        .filter(age_days > -horizon_days)
        .groupBy("user_id", "as_of")
        .agg(
            array(*map(log1p, feature_exprs)).alias("features"),
            F.sum(before_snapshot(plays)).alias("prior_plays"),
            max_by("level", before_snapshot(struct("last_ts", "level"))).alias("level"),
            sum_over_horizon("plays"),
            sum_over_horizon("upgrades"),
        )
    )
