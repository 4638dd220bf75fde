"""End-to-end ETL pipeline: raw JSON to staging, then staging to the star schema.

A run has seven steps, one per table, and each commits independently under the run id. To resume an interrupted
run, rerun it with the same id; committed steps are skipped. A new run id appends all the data again and builds
the star tables from *all* of staging, so reset the warehouse first for a clean reload.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from starmart.functions.times import calendar_fields
from starmart.operators.concurrency import map_concurrently
from starmart.plans.loading import FAILED, LOADED, SKIPPED, LoadResult, load
from starmart.plans.star import StagedStar, StarOptions
from starmart.sources.files import read_documents, read_lines, require_source
from starmart.sources.path_spec import SONG_SPEC, PathSpec
from starmart.storage.batches import Batch, batch_name
from starmart.warehouse.store import OnViolation, Warehouse
from starmart.warehouse.tables import (
    DIM_TIMES,
    QUARANTINED_ROWS,
    STAGING_TABLES,
    STAR_TABLES,
    Table,
)

logger = logging.getLogger(__name__)

# Staging rows are validated on load, and a non-null timestamp always has its calendar fields.
_VALID_BY_CONSTRUCTION = (*STAGING_TABLES, DIM_TIMES)


@dataclass(frozen=True)
class Sources:
    """Raw JSON source locations: logs with one event per line, and a catalogue with one song per file."""

    log_prefix: str
    song_prefix: str
    event_spec: PathSpec


class LoadFailedError(Exception):
    """Raised when a source has more rejected records than allowed."""

    def __init__(self, result: LoadResult):
        super().__init__(
            f"{result.rejected_count} records for {result.table.name} were rejected; see load_errors"
        )
        self.result = result


class RunAttempt:
    """A single attempt of an ETL run. The attempt counter is stored in the warehouse, so it survives restarts."""

    def __init__(self, warehouse: Warehouse, run_id: str | None = None):
        self.warehouse = warehouse
        self.id = batch_name(run_id)
        self.attempt = warehouse.count_start(f"run-{self.id}")
        logger.info("run %s, attempt %d", self.id, self.attempt)

    def finished(self, table: Table) -> Batch | None:
        """Return the batch committed to ``table`` by any attempt of this run, or None."""
        return self.warehouse.folder(table).find(self.id)

    def load_staging(
        self, sources: Sources, max_errors: int | None = 0
    ) -> list[LoadResult]:
        """Load the logs and then the songs into staging. If a load fails, the next one is skipped."""
        steps = [
            (read_lines, sources.log_prefix, sources.event_spec),
            (read_documents, sources.song_prefix, SONG_SPEC),
        ]
        results: list[LoadResult] = []
        for read, prefix, spec in steps:
            if any(result.status == FAILED for result in results):
                result = LoadResult(spec.table, SKIPPED)
            elif batch := self.finished(spec.table):
                result = LoadResult(
                    spec.table, LOADED, batch.note().get("rejected_count", 0)
                )
            else:
                require_source(self.warehouse.spark, prefix)
                records = read(self.warehouse.spark, prefix)
                result = load(
                    self.warehouse,
                    records,
                    spec,
                    max_errors,
                    self.id,
                    {"attempt": self.attempt},
                )
            logger.info(
                "%s: %s, %d records rejected",
                spec.table.name,
                result.status,
                result.rejected_count,
            )
            results.append(result)
        return results

    def fill(
        self,
        table: Table,
        staged: StagedStar,
        on_violation: OnViolation = OnViolation.SET_ASIDE,
    ) -> None:
        """Append the candidate rows from ``staged`` to ``table``, unless this run has already committed them."""
        if self.finished(table):
            return
        policy = OnViolation.TRUST if table in _VALID_BY_CONSTRUCTION else on_violation
        derived_columns = calendar_fields("start_time") if table is DIM_TIMES else None
        self.warehouse.append(
            table,
            staged.candidates(table),
            self.id,
            policy,
            {"attempt": self.attempt},
            derived_columns,
        )
        logger.info("%s: filled", table.name)

    def fill_all(
        self,
        staged: StagedStar,
        tables: Sequence[Table] = STAR_TABLES,
        on_violation: OnViolation = OnViolation.SET_ASIDE,
        concurrent: bool = True,
    ) -> None:
        """Populate ``tables``. Each depends only on staging, so they are built concurrently by default."""
        if concurrent:
            map_concurrently(
                self.warehouse.spark,
                lambda table: self.fill(table, staged, on_violation),
                tables,
            )
        else:
            for table in tables:
                self.fill(table, staged, on_violation)


def run_etl(
    warehouse: Warehouse,
    sources: Sources,
    run_id: str | None = None,
    max_errors: int | None = 0,
    on_violation: OnViolation = OnViolation.SET_ASIDE,
    concurrent: bool = True,
    options: StarOptions = StarOptions(),
) -> RunAttempt:
    """Stage both sources and load the star schema. Raises ``LoadFailedError`` if a source exceeds ``max_errors``."""
    warehouse.create_all()
    run = RunAttempt(warehouse, run_id)
    for result in run.load_staging(sources, max_errors):
        if result.status == FAILED:
            raise LoadFailedError(result)
    options.record(warehouse)
    run.fill_all(
        StagedStar.of(warehouse, options), STAR_TABLES, on_violation, concurrent
    )
    return run


def rebuild_star(
    warehouse: Warehouse,
    options: StarOptions = StarOptions(),
    on_violation: OnViolation = OnViolation.SET_ASIDE,
) -> None:
    """Rebuild the star tables from staging. The existing tables stay readable until all five are rebuilt."""
    for table in STAGING_TABLES:
        warehouse.require(table)
    with warehouse.replacing(*STAR_TABLES, QUARANTINED_ROWS) as temp_warehouse:
        RunAttempt(temp_warehouse).fill_all(
            StagedStar.of(warehouse, options), STAR_TABLES, on_violation
        )
    options.record(warehouse)
    warehouse.create_all()
