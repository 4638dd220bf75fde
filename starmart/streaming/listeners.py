"""Streaming jobs that maintain per-user state and listening sessions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    max_by,
    struct,
    when,
)

from starmart.functions.times import MINUTE_MS, time_slot, to_timestamp
from starmart.operators.frames import filter_non_null
from starmart.plans.plays import is_play_page, filter_play_events
from starmart.storage.scratch import stashed
from starmart.storage.updatable import KeyedTable
from starmart.streaming.jobs import StreamJob
from starmart.warehouse.store import Warehouse


class UserStateJob(StreamJob):
    """Tracks each user's current subscription level, first and last seen times, and play count.

    Spark's state store holds one small row per user and emits only the rows updated by a micro-batch. The level
    comes from the latest event by event time, so an older, late-arriving event never overwrites it.
    """

    name = "user_state"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        schema = "user_id bigint, level string, first_seen timestamp_ntz, last_seen timestamp_ntz, play_count bigint"
        self.result = KeyedTable(self.folder / "result", schema, ["user_id"])

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        events_df = filter_non_null(stream_df, "user_id", "level", "ts").withColumn(
            "seen", to_timestamp("ts")
        )
        return events_df.groupBy("user_id").agg(
            max_by("level", struct("seen", "level")).alias("level"),
            F.min("seen").alias("first_seen"),
            F.max("seen").alias("last_seen"),
            count_if(is_play_page()).alias("play_count"),
        )

    def apply(self, batch_df: DataFrame, batch: str) -> None:
        if self.result.has_batch(batch):
            # A replayed micro-batch must still be fully evaluated, or Spark does not commit its state.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.result.upsert(batch_df, batch)


class SessionizationJob(StreamJob):
    """Groups each user's plays into sessions that end after more than ``gap_ms`` of inactivity.

    Each micro-batch is merged with its users' stored sessions, so a late play can extend a session or merge
    two. Plays are pre-aggregated into one interval per user and ``gap_ms`` time bucket, which always falls within
    one session. The per-user window therefore processes a few dozen rows per day, however active the user is.
    """

    name = "listening_sessions"

    def __init__(self, warehouse: Warehouse, gap_ms: int = 30 * MINUTE_MS):
        super().__init__(warehouse)
        self.gap_ms = gap_ms
        schema = "user_id bigint, first_ts bigint, last_ts bigint, play_count bigint"
        self._sessions = KeyedTable(
            self.folder / "sessions", schema, ["user_id", "first_ts"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return filter_play_events(stream_df, "ts").select(
            "user_id", col("ts").cast("long")
        )

    def apply(self, batch_df: DataFrame, batch: str) -> None:
        slots_df = batch_df.groupBy(
            "user_id", time_slot("ts", self.gap_ms).alias("slot")
        ).agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            count("*").alias("play_count"),
        )
        with stashed(slots_df.drop("slot")) as new_df:
            min_ts = new_df.agg(F.min("first_ts")).first()[0]
            if min_ts is None:
                return
            # A session's end time never decreases, so this predicate is safe to push down to all stored versions.
            recent_df = self._sessions.read(col("last_ts") >= min_ts - self.gap_ms)
            stored_df = recent_df.join(new_df.select("user_id").distinct(), "user_id")
            intervals_df = new_df.withColumn("is_new", lit(True)).unionByName(
                stored_df.withColumn("is_new", lit(False))
            )
            self._sessions.upsert(
                self._changes(intervals_df), batch, delete_where=col("absorbed")
            )

    def _changes(self, intervals_df: DataFrame) -> DataFrame:
        """Return new and updated sessions, plus stored sessions merged into an earlier one (flagged ``absorbed``)."""
        user_window = Window.partitionBy("user_id").orderBy("first_ts", "is_new")
        previous_end_ts = F.max("last_ts").over(
            user_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_session_start = coalesce(
            col("first_ts") - previous_end_ts > self.gap_ms, lit(True)
        )
        session_start = F.max(when(col("opens"), col("first_ts"))).over(user_window)
        session_window = Window.partitionBy("user_id", "session_start")
        return (
            intervals_df.withColumn("opens", is_session_start)
            .withColumn("session_start", session_start)
            .withColumns(
                {
                    "last_ts": F.max("last_ts").over(session_window),
                    "play_count": F.sum("play_count").over(session_window),
                    "changed": F.max("is_new").over(session_window),
                    "absorbed": ~col("is_new")
                    & (col("first_ts") > col("session_start")),
                }
            )
            .filter("changed AND (opens OR absorbed)")
        )

    def sessions(self) -> DataFrame:
        """Return all sessions, including those still open."""
        return self._sessions.read().select(
            "user_id",
            to_timestamp("first_ts").alias("start_time"),
            to_timestamp("last_ts").alias("end_time"),
            "play_count",
        )
