"""A summary table by date and artist, refreshed incrementally for the dates affected by each batch."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct

from starmart.functions.times import to_date
from starmart.plans.periods import TouchedDays
from starmart.plans.plays import filter_play_events
from starmart.storage.scratch import stashed
from starmart.storage.updatable import DatePartitionedTable
from starmart.warehouse.store import Warehouse
from starmart.warehouse.tables import STAGING_EVENTS


def get_daily_artist_plays_table(warehouse: Warehouse) -> DatePartitionedTable:
    """Return the summary table of plays and listeners per date and artist."""
    schema = "play_date date, artist string, play_count bigint, listeners bigint"
    return DatePartitionedTable(
        warehouse.root / "daily_artist_plays", schema, "play_date"
    )


def aggregate_daily_artist_plays(events: DataFrame) -> DataFrame:
    """Count plays and distinct listeners per date and artist. Duplicate events count once."""
    distinct_plays = _select_summary_plays(events).distinct()
    return distinct_plays.groupBy(to_date("ts").alias("play_date"), "artist").agg(
        count("*").alias("play_count"), count_distinct("user_id").alias("listeners")
    )


def refresh_daily_artist_plays(
    summary: DatePartitionedTable,
    staged_events: DataFrame,
    incoming_events: DataFrame,
    batch: str,
) -> None:
    """Recompute the date partitions with plays in ``incoming_events``, including old dates with late-arriving events.

    Distinct counts are not additive, so those partitions are rebuilt from their events. All others are unchanged.
    """
    with stashed(_select_summary_plays(incoming_events)) as incoming_plays:
        staged_plays = _select_summary_plays(staged_events).filter(
            TouchedDays.of(incoming_plays, "ts").cover("ts")
        )
        summary.replace_dates(
            aggregate_daily_artist_plays(staged_plays.unionByName(incoming_plays)),
            batch,
        )


def _select_summary_plays(events: DataFrame) -> DataFrame:
    return filter_play_events(events, "artist", "ts").select(*STAGING_EVENTS.columns)
