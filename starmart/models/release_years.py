"""Imputes missing release years in the catalogue from the artist's other songs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, isnotnull, lit, when

from starmart.operators.frames import filter_non_null
from starmart.operators.joins import HotKeys, skew_join
from starmart.storage.scratch import materialize

# Pseudo-count, in songs, given to the previous level's estimate when smoothing a group mean.
_PRIOR_WEIGHT = 0.3


def estimate_years(songs: DataFrame, hold_out: Column) -> DataFrame:
    """Return one row per song id with its ``known_year``, if any, and an ``estimated_year``.

    The estimate uses hierarchical smoothing: the catalogue mean is updated with the mean per artist name and then
    per artist id. Songs whose ``song_id`` satisfies ``hold_out`` are excluded from training, so they can be used
    for evaluation.
    """
    per_song = (
        filter_non_null(songs, "song_id")
        .groupBy("song_id")
        .agg(
            F.max(when(col("year") > 0, col("year"))).alias("known_year"),
            F.min("artist_name").alias("artist_name"),
            F.min("artist_id").alias("artist_id"),
        )
    )
    per_song = materialize(
        per_song.withColumn("held_out", isnotnull("known_year") & hold_out)
    )
    training_set = filter_non_null(per_song, "known_year").filter(~col("held_out"))
    mean_year = training_set.agg(avg("known_year")).first()[0]

    estimates = per_song.withColumn("estimated_year", lit(mean_year).cast("double"))
    smoothed_year = (col("year_sum") + _PRIOR_WEIGHT * col("estimated_year")) / (
        col("years") + _PRIOR_WEIGHT
    )
    for key in ("artist_name", "artist_id"):
        year_stats = training_set.groupBy(key).agg(
            F.sum("known_year").alias("year_sum"), count("*").alias("years")
        )
        estimates = (
            skew_join(estimates, year_stats, [key], "left", HotKeys(per_song, [key]))
            .withColumn("estimated_year", coalesce(smoothed_year, "estimated_year"))
            .drop("year_sum", "years")
        )
    return estimates.select("song_id", "known_year", "held_out", "estimated_year")
