"""Streaming play counts.

Each micro-batch appends its partial counts. Aggregates for the affected periods are then recomputed from only
those days' counts and upserted, so the cost of a micro-batch does not grow with the stream's history.
"""

import json
from abc import abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    explode,
    from_json,
    lit,
    sequence,
)

from starmart.functions.times import DAY_MS, HOUR_MS, time_slot, to_timestamp
from starmart.operators.ranking import top_k_per_group
from starmart.plans.periods import TouchedDays
from starmart.plans.plays import TRACK_KEY, filter_play_events
from starmart.storage.batches import BatchFolder
from starmart.storage.paths import SharedPath
from starmart.storage.scratch import stashed
from starmart.storage.updatable import KeyedTable
from starmart.streaming.jobs import StreamJob
from starmart.warehouse.store import Warehouse


class DailyCounts:
    """Partial counts indexed by the day of their ``slot_start``.

    Each batch's metadata maps every day to the batches holding its counts. Once a day spans ``max_parts`` batches, the
    next batch that affects it compacts them into a sum, which caps the number of directories read per day.
    """

    def __init__(self, path: SharedPath, schema: str, max_parts: int = 16):
        self._folder = BatchFolder(path)
        self._schema = f"{schema}, batch_no int"
        self._max_parts = max_parts

    def add(self, counts_df: DataFrame, batch: str) -> TouchedDays:
        """Commit ``counts_df`` unless the batch is already committed, and return the affected days."""
        if committed_batch := self._folder.find(batch):
            return TouchedDays(tuple(committed_batch.note()["days"]))
        parts, batch_number = self._parts(), self._folder.next_number()
        with stashed(counts_df) as df:
            touched = TouchedDays.of(df, "slot_start")
            to_compact = {
                day: parts.pop(day)
                for day in touched.days
                if len(parts.get(day, ())) >= self._max_parts
            }
            if to_compact:
                group_keys = df.drop("count").columns
                df = (
                    df.unionByName(self._read(to_compact))
                    .groupBy(*group_keys)
                    .agg(F.sum("count").alias("count"))
                )
            parts |= {day: [*parts.get(day, ()), batch_number] for day in touched.days}
            writer = (
                df.withColumn("batch_no", lit(batch_number))
                .sortWithinPartitions("slot_start")
                .write
            )
            self._folder.commit(batch, writer, {"days": touched.days, "parts": parts})
        return touched

    def read(self, days: TouchedDays) -> DataFrame:
        """Return the partial counts for the given days."""
        parts = {
            day: numbers for day, numbers in self._parts().items() if day in days.days
        }
        return self._read(parts)

    def _parts(self) -> dict[int, list[int]]:
        latest = self._folder.batches()[-1:]
        return {
            int(day): numbers
            for batch in latest
            for day, numbers in batch.note()["parts"].items()
        }

    def _read(self, parts: Mapping[int, list[int]]) -> DataFrame:
        to_read = {number for numbers in parts.values() for number in numbers}
        df = self._folder.read(
            self._schema,
            [batch for batch in self._folder.batches() if batch.number in to_read],
        )
        # A batch read for one day may also hold another day's counts that have since been compacted.
        min_batch_json = lit(
            json.dumps({day: numbers[0] for day, numbers in parts.items()})
        )
        min_batch_no = from_json(min_batch_json, "map<string, int>")[
            time_slot("slot_start", DAY_MS).cast("string")
        ]
        day_filter = TouchedDays(tuple(sorted(parts))).cover("slot_start")
        return df.filter(day_filter & (col("batch_no") >= min_batch_no)).drop(
            "batch_no"
        )


class _SlotCountJob(StreamJob):
    """Counts prepared rows by ``slot_start`` and all other columns, and upserts aggregates of those counts."""

    count_schema: str
    result_schema: str
    result_keys: list[str]

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self._counts = DailyCounts(self.folder / "counts", self.count_schema)
        self.result = KeyedTable(
            self.folder / "result", self.result_schema, self.result_keys
        )

    def apply(self, batch_df: DataFrame, batch: str) -> None:
        days = self._counts.add(batch_df.groupBy(*batch_df.columns).count(), batch)
        self.result.upsert(self.figures(self._counts, days), batch)

    @abstractmethod
    def figures(self, counts: DailyCounts, days: TouchedDays) -> DataFrame:
        """Recompute the aggregates that plays on ``days`` may have changed."""


class HourlyPlaysJob(_SlotCountJob):
    """Counts plays and exact distinct listeners per clock hour and subscription level."""

    name = "hourly_plays"
    count_schema = "slot_start bigint, level string, user_id bigint, count bigint"
    result_schema = (
        "hour_start timestamp_ntz, level string, play_count bigint, listeners bigint"
    )
    result_keys = ["hour_start", "level"]

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        hour_start = (time_slot("ts", HOUR_MS) * HOUR_MS).alias("slot_start")
        return filter_play_events(stream_df, "ts").select(
            hour_start, coalesce("level", lit("unknown")).alias("level"), "user_id"
        )

    def figures(self, counts: DailyCounts, days: TouchedDays) -> DataFrame:
        return (
            counts.read(days)
            .groupBy(to_timestamp("slot_start").alias("hour_start"), "level")
            .agg(
                F.sum("count").alias("play_count"),
                count_distinct("user_id").alias("listeners"),
            )
        )


class TrendingTracksJob(_SlotCountJob):
    """Ranks the ten most played tracks in 24-hour windows that slide every six hours.

    Counts only increase, so a window's ranking never shrinks and can be maintained with upserts alone.
    """

    name = "trending_tracks"
    count_schema = "slot_start bigint, artist string, song string, count bigint"
    result_schema = "window_start timestamp_ntz, position int, artist string, song string, play_count bigint"
    result_keys = ["window_start", "position"]

    chart_size = 10
    slide_ms = 6 * HOUR_MS
    window_ms = 24 * HOUR_MS

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        slot_start = (time_slot("ts", self.slide_ms) * self.slide_ms).alias(
            "slot_start"
        )
        return filter_play_events(stream_df, "ts", *TRACK_KEY).select(
            slot_start, *TRACK_KEY
        )

    def figures(self, counts: DailyCounts, days: TouchedDays) -> DataFrame:
        # A day's plays fall in windows starting that day or the day before, and windows extend into the next day.
        starts = sequence(
            col("slot_start") - self.window_ms + self.slide_ms,
            "slot_start",
            lit(self.slide_ms),
        )
        totals_df = (
            counts.read(days.widened(before=1, after=1))
            .withColumn("start", explode(starts))
            .filter(days.widened(before=1).cover("start"))
            .groupBy(to_timestamp("start").alias("window_start"), *TRACK_KEY)
            .agg(F.sum("count").alias("play_count"))
        )
        return top_k_per_group(
            totals_df, ["window_start"], "play_count", TRACK_KEY, self.chart_size
        )
