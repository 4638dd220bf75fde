"""Loads raw JSON records into a staging table and stores rejected records as load errors."""

from collections.abc import Mapping
from contextlib import AbstractContextManager
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, inline, lit

from starmart.functions.times import timestamp_literal
from starmart.sources.files import with_line_numbers, with_read_order
from starmart.sources.path_spec import PathSpec
from starmart.sources.records import (
    REJECTED,
    filter_accepted,
    parse_records,
    filter_rejected,
)
from starmart.storage.batches import batch_name
from starmart.storage.scratch import stashed
from starmart.warehouse.store import OnViolation, Warehouse
from starmart.warehouse.tables import (
    PROCESSED_FILES,
    LOAD_ERRORS,
    STAGING_EVENTS,
    Table,
)

LOADED = "loaded"
FAILED = "failed"
SKIPPED = "skipped"

# Sentinel run numbers for files processed outside the incremental file loader, whose run numbers start at 1.
FULL_LOAD_RUN_NO = 0
STREAMING_RUN_NO = -1


@dataclass(frozen=True)
class LoadResult:
    """The final status of a load and its rejected record count."""

    table: Table
    status: str
    rejected_count: int = 0


def load(
    warehouse: Warehouse,
    records: DataFrame,
    spec: PathSpec,
    max_errors: int | None = 0,
    batch: str | None = None,
    metadata: Mapping[str, Any] | None = None,
) -> LoadResult:
    """Atomically append the records that conform to ``spec`` to its table.

    If more than ``max_errors`` records are rejected, the load fails and appends nothing; None disables the limit.
    Rejected records are written to the load errors table in either case.
    """
    started_at, batch = utc_now(), batch_name(batch)
    with parse_and_materialize(records, spec) as parsed:
        rejected_count = filter_rejected(parsed).count()
        if max_errors is not None and rejected_count > max_errors:
            append_load_errors(warehouse, parsed, spec.table, started_at)
            return LoadResult(spec.table, FAILED, rejected_count)
        audit_writes = (
            [lambda: append_load_errors(warehouse, parsed, spec.table, started_at)]
            if rejected_count
            else []
        )
        if spec.table is STAGING_EVENTS:
            audit_writes.append(
                lambda: mark_files_processed(warehouse, parsed, batch, FULL_LOAD_RUN_NO)
            )
        metadata = {**(metadata or {}), "rejected_count": rejected_count}
        warehouse.append(
            spec.table,
            filter_accepted(parsed),
            batch,
            OnViolation.TRUST,
            metadata,
            alongside=audit_writes,
        )
    return LoadResult(spec.table, LOADED, rejected_count)


def parse_and_materialize(
    records: DataFrame, spec: PathSpec
) -> AbstractContextManager[DataFrame]:
    """Parse the records and materialize them as a temporary Parquet table.

    Reading and parsing dominate the cost of a load, so they run only once. Rows, errors and counts all come from
    this snapshot and stay consistent even if the source files change during the load.
    """
    return stashed(parse_records(with_read_order(records), spec))


def append_load_errors(
    warehouse: Warehouse,
    parsed: DataFrame,
    table: Table,
    started_at: datetime,
    batch: str | None = None,
) -> None:
    """Append one load error per invalid column, or a single error for a record that is not a JSON object."""
    errors = with_line_numbers(filter_rejected(parsed), parsed).select(
        lit(warehouse.folder(LOAD_ERRORS).next_number()).alias("load_id"),
        timestamp_literal(started_at).alias("starttime"),
        lit(table.name).alias("table_name"),
        "file_path",
        "line_no",
        "raw_record",
        inline("errors"),
    )
    warehouse.append(LOAD_ERRORS, errors, batch)


def mark_files_processed(
    warehouse: Warehouse, parsed: DataFrame, batch: str, run_no: int
) -> None:
    """Mark the log files in ``parsed`` as processed so that incremental loaders skip them.

    This must complete just before their rows are committed under the same ``batch``.
    """
    files = parsed.groupBy("file_path").agg(
        count_if(col("outcome") == REJECTED).alias("rejected_count")
    )
    warehouse.append(
        PROCESSED_FILES,
        files.withColumns({"run_no": lit(run_no), "status": lit(LOADED)}),
        batch,
    )


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching how the warehouse stores timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)
