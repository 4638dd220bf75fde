"""Streaming jobs that ingest data into the warehouse tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnotnull

from starmart.operators.joins import skew_join
from starmart.plans.increments import append_new_events
from starmart.plans.loading import (
    STREAMING_RUN_NO,
    append_load_errors,
    parse_and_materialize,
    mark_files_processed,
    utc_now,
)
from starmart.sources.path_spec import PathSpec
from starmart.sources.records import filter_accepted
from starmart.storage.paths import SharedPath
from starmart.storage.scratch import materialize
from starmart.streaming.jobs import StreamJob
from starmart.warehouse.store import OnViolation, Warehouse
from starmart.warehouse.tables import (
    PROCESSED_FILES,
    LOAD_ERRORS,
    STAGING_EVENTS,
    STAGING_EVENTS_WITH_PATH,
)


class _StagingIngestJob(StreamJob):
    @property
    def progress(self) -> SharedPath:
        """The checkpoint location. It is in the staging events ledger, so it survives compaction but not a reset."""
        return self.warehouse.ledger(STAGING_EVENTS) / f"progress_{self.name}"


class LogIngestJob(_StagingIngestJob):
    """Loads a stream of log lines into staging. Invalid lines go to the load errors table without failing the job.

    Files already processed by another loader are skipped, and files staged by this stream are marked as processed.
    """

    name = "log_ingest"

    def __init__(self, warehouse: Warehouse, spec: PathSpec):
        super().__init__(warehouse)
        self.spec = spec

    def apply(self, batch_df: DataFrame, batch: str) -> None:
        started_at = utc_now()
        with parse_and_materialize(batch_df, self.spec) as parsed_df:
            unprocessed_df = self._unhandled(
                parsed_df, stream_id=batch.rpartition("-")[0]
            )
            append_load_errors(
                self.warehouse, unprocessed_df, self.spec.table, started_at, batch
            )
            mark_files_processed(
                self.warehouse, unprocessed_df, batch, STREAMING_RUN_NO
            )
            self.warehouse.append(
                STAGING_EVENTS_WITH_PATH,
                filter_accepted(unprocessed_df),
                batch,
                OnViolation.TRUST,
            )

    def _unhandled(self, df: DataFrame, stream_id: str) -> DataFrame:
        """Drop rows from files processed by other loaders. The checkpoint already tracks this stream's own files."""
        processed_files = self.warehouse.folder(PROCESSED_FILES)
        other_batches = [
            batch
            for batch in processed_files.batches()
            if not batch.name.startswith(stream_id)
        ]
        processed_df = processed_files.read(
            PROCESSED_FILES.schema, other_batches
        ).select("file_path")
        duplicates_df = processed_df.intersect(df.select("file_path").distinct())
        return (
            df
            if duplicates_df.isEmpty()
            else skew_join(df, materialize(duplicates_df), ["file_path"], "left_anti")
        )

    def file_report(self) -> DataFrame:
        """Return the loaded row, rejected line and distinct user counts and the event time range per source file."""
        errors_df = self.warehouse.read(LOAD_ERRORS).filter(
            col("table_name") == self.spec.table.name
        )
        rejected_counts_df = errors_df.groupBy("file_path").agg(
            count_distinct("line_no").alias("rejected_count")
        )
        staged_df = self.warehouse.read(STAGING_EVENTS_WITH_PATH).filter(
            isnotnull("file_path")
        )
        load_stats_df = staged_df.groupBy("file_path").agg(
            count("*").alias("loaded_count"),
            count_distinct("user_id").alias("user_count"),
            F.min("ts").alias("min_ts"),
            F.max("ts").alias("max_ts"),
        )
        count_columns = ["loaded_count", "rejected_count", "user_count"]
        report_df = load_stats_df.join(rejected_counts_df, "file_path", "full").fillna(
            0, count_columns
        )
        return report_df.select("file_path", *count_columns, "min_ts", "max_ts")


class FactIngestJob(_StagingIngestJob):
    """Incrementally loads the play fact table and the time and user dimensions from a stream of typed events.

    Redelivered events are deduplicated against the staging events table, which this job also appends to.
    """

    name = "live_facts"

    def __init__(self, warehouse: Warehouse, songs: DataFrame):
        super().__init__(warehouse)
        self.songs = songs

    def apply(self, batch_df: DataFrame, batch: str) -> None:
        append_new_events(self.warehouse, batch_df, self.songs, batch)
