"""Incremental log loading: each file is loaded atomically and at most once."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, count_if, lit, when

from starmart.operators.joins import skew_join
from starmart.plans.loading import (
    FAILED,
    LOADED,
    append_load_errors,
    parse_and_materialize,
    utc_now,
)
from starmart.sources.files import list_files, read_lines_from_files
from starmart.sources.path_spec import PathSpec
from starmart.sources.records import REJECTED, filter_accepted
from starmart.storage.batches import batch_name
from starmart.storage.scratch import checkpoint_reliably
from starmart.warehouse.store import OnViolation, Warehouse
from starmart.warehouse.tables import PROCESSED_FILES, STAGING_EVENTS_WITH_PATH

# Other loaders share the processed files table and recover their own interrupted batches.
_BATCH_PREFIX = "new-files-"


def load_new_log_files(
    warehouse: Warehouse, prefix: str, spec: PathSpec, files_per_batch: int = 100_000
) -> int:
    """Load the files under ``prefix`` that no loader has processed yet, and return the file count.

    A file with any rejected line fails: its errors are recorded and none of its rows are loaded. Processed files
    are listed but never opened. New files are loaded in batches of ``files_per_batch`` until none remain.

    A batch is recorded in the processed files table before its rows are staged. If a run is interrupted between
    the two writes, the next run detects the incomplete batch and reloads exactly those files.
    """
    recorded_batches = [
        batch
        for batch in warehouse.folder(PROCESSED_FILES).batches()
        if batch.name.startswith(_BATCH_PREFIX)
    ]
    run_no = warehouse.count_start("load-new-log-files")
    listing = list_files(warehouse.spark, prefix)
    source_files = checkpoint_reliably(
        listing.groupBy("file_path").agg(collect_list("stored_path").alias("segments"))
    )
    processed_count = 0
    if recorded_batches and not warehouse.folder(STAGING_EVENTS_WITH_PATH).find(
        last_batch := recorded_batches[-1].name
    ):
        retry_files = source_files.join(
            warehouse.read(PROCESSED_FILES, last_batch), "file_path", "left_semi"
        )
        processed_count += _load_batch(warehouse, retry_files, spec, run_no, last_batch)
    while True:
        pending_files = source_files.join(
            warehouse.read(PROCESSED_FILES), "file_path", "left_anti"
        )
        file_count = _load_batch(
            warehouse,
            checkpoint_reliably(pending_files.limit(files_per_batch)),
            spec,
            run_no,
            _BATCH_PREFIX + batch_name(),
        )
        processed_count += file_count
        if file_count < files_per_batch:
            return processed_count


def _load_batch(
    warehouse: Warehouse, files: DataFrame, spec: PathSpec, run_no: int, batch: str
) -> int:
    segments_per_file = [row.segments for row in files.select("segments").collect()]
    if not segments_per_file:
        return 0
    started_at = utc_now()
    lines = read_lines_from_files(
        warehouse.spark, [path for paths in segments_per_file for path in paths]
    )
    with parse_and_materialize(lines, spec) as parsed:
        rejected_counts = parsed.groupBy("file_path").agg(
            count_if(col("outcome") == REJECTED).alias("rejected_count")
        )
        file_statuses = files.join(rejected_counts, "file_path", "left").fillna(
            {"rejected_count": 0}
        )
        status = when(col("rejected_count") > 0, FAILED).otherwise(LOADED)
        file_statuses = file_statuses.withColumns(
            {"run_no": lit(run_no), "status": status}
        )
        warehouse.append(PROCESSED_FILES, file_statuses, batch)
        append_load_errors(warehouse, parsed, spec.table, started_at, batch)
        failed_files = (
            warehouse.read(PROCESSED_FILES, batch)
            .filter(col("status") == FAILED)
            .select("file_path")
        )
        valid_rows = skew_join(
            filter_accepted(parsed), failed_files, ["file_path"], "left_anti"
        )
        warehouse.append(STAGING_EVENTS_WITH_PATH, valid_rows, batch, OnViolation.TRUST)
    return len(segments_per_file)
