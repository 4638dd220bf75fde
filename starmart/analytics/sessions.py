"""Session summaries and track transition analysis."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    max_by,
    min_by,
    struct,
)

from starmart.functions.columns import nulls_last_key
from starmart.functions.times import HOUR_MS, time_slot, to_timestamp
from starmart.operators.frames import filter_non_null
from starmart.operators.joins import skew_join
from starmart.operators.numbering import number_rows
from starmart.operators.pagerank import pagerank
from starmart.operators.sequences import with_next
from starmart.plans.plays import (
    SESSION_KEY,
    TRACK_KEY,
    is_play_page,
    filter_play_events,
)
from starmart.storage.scratch import materialize


def summarise_sessions(events: DataFrame) -> DataFrame:
    """Summarise each logged-in session: time range, event and play counts, entry and exit pages, and missing items."""
    item_number = col("item_in_session").cast("long")
    sort_key = nulls_last_key("ts", "item_in_session", "page")
    missing_count = (
        F.max(item_number) - F.min(item_number) + 1 - count_distinct(item_number)
    )
    return (
        filter_non_null(events, *SESSION_KEY, "page", "ts")
        .withColumn("ts", col("ts").cast("long"))
        .groupBy(*SESSION_KEY)
        .agg(
            to_timestamp(F.min("ts")).alias("start_time"),
            to_timestamp(F.max("ts")).alias("end_time"),
            count("*").alias("event_count"),
            count_if(is_play_page()).alias("play_count"),
            min_by("page", sort_key).alias("entry_page"),
            max_by("page", sort_key).alias("exit_page"),
            coalesce(missing_count, lit(0)).alias("missing_items"),
        )
    )


def count_transitions(
    events: DataFrame, group_cols: Sequence[str] = TRACK_KEY
) -> DataFrame:
    """Count how often a play of ``dst`` directly follows a play of ``src`` within a session, as ``weight``.

    Both are structs of ``group_cols``, and ``dst`` is null for a session's last play. Plays are deduplicated,
    and timestamp ties are broken by track key.
    """
    return _aggregate_transitions(_get_session_plays(events), TRACK_KEY, group_cols)


def assign_track_ids(plays: DataFrame) -> DataFrame:
    """Return each track in ``plays`` with its ``play_count`` and an ``id`` assigned in ``TRACK_KEY`` order."""
    counts = materialize(plays.groupBy(*TRACK_KEY).agg(count("*").alias("play_count")))
    return materialize(number_rows(counts, "id", TRACK_KEY))


def count_indexed_transitions(
    events: DataFrame, tracks: DataFrame, group_cols: Sequence[str] = ("id",)
) -> DataFrame:
    """Like ``count_transitions``, but group by ``assign_track_ids`` columns, dropping string keys after one join."""
    indexed_plays = skew_join(
        _get_session_plays(events),
        tracks.select(*dict.fromkeys([*TRACK_KEY, "id", *group_cols])),
        TRACK_KEY,
    )
    return _aggregate_transitions(indexed_plays.drop(*TRACK_KEY), ["id"], group_cols)


def _get_session_plays(events: DataFrame) -> DataFrame:
    return filter_play_events(events, "session_id", "ts", *TRACK_KEY).select(
        *SESSION_KEY, col("ts").cast("long"), *TRACK_KEY
    )


def _aggregate_transitions(
    plays: DataFrame, track_cols: Sequence[str], group_cols: Sequence[str]
) -> DataFrame:
    # Duplicates share a session and hour, so one shuffle covers both deduplication and the window.
    deduplicated = (
        plays.withColumn("_hour", time_slot("ts", HOUR_MS))
        .repartition(*SESSION_KEY, "_hour")
        .distinct()
    )
    transitions = with_next(
        deduplicated, SESSION_KEY, ["ts", *track_cols], col("_hour"), group_cols
    )
    return transitions.groupBy(
        struct(*group_cols).alias("src"), col("next").alias("dst")
    ).agg(count("*").alias("weight"))


def compute_transition_probabilities(events: DataFrame) -> DataFrame:
    """Return each track-to-track transition with its count and its probability given the source track."""
    transitions = materialize(filter_non_null(count_transitions(events), "dst"))
    outgoing_totals = transitions.groupBy("src").agg(F.sum("weight").alias("leaving"))
    return skew_join(transitions, outgoing_totals, ["src"]).selectExpr(
        "src.artist AS from_artist",
        "src.song AS from_song",
        "dst.artist AS to_artist",
        "dst.song AS to_song",
        "weight AS transition_count",
        "weight / leaving AS probability",
    )


def compute_track_pagerank(
    events: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank of every played track in the transition graph."""
    tracks = assign_track_ids(_get_session_plays(events))
    edges = count_indexed_transitions(events, tracks).selectExpr(
        "src.id AS src", "dst.id AS dst", "weight"
    )
    scores = pagerank(edges, iterations, damping).withColumnRenamed("node", "id")
    return tracks.join(scores, "id").select(*TRACK_KEY, "score")
