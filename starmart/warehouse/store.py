"""Warehouse storage: a directory of Parquet tables, registered as a database in the session catalog."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from enum import StrEnum
from functools import cached_property
from itertools import count
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.concurrency import Job
from starmart.operators.frames import literal_frame
from starmart.operators.numbering import number_by_time, with_tie_breaker
from starmart.storage.batches import BatchFolder, batch_name
from starmart.storage.paths import SharedPath
from starmart.storage.scratch import stashed
from starmart.warehouse.layout import arrange, estimate_sorted_file_count
from starmart.warehouse.rules import (
    enforce,
    invalid_rows,
    get_constraints,
    split_by_rules,
    with_invalid_row_column,
)
from starmart.warehouse.statements import align_to_table_columns, run_select
from starmart.warehouse.tables import (
    ALL_TABLES,
    DERIVED_TABLES,
    DIMENSIONS,
    FACT_SONGPLAYS,
    PROCESSED_FILES,
    QUARANTINED_ROWS,
    STAGING_TABLES,
    PENDING_PLAYS,
    Table,
)

_DROPPED_MARKER = "_DROPPED"
_VERSION_PREFIX = "version-"


class OnViolation(StrEnum):
    """How an append handles rows that violate a not-null or width constraint. Values are never truncated."""

    REFUSE = "refuse"  # raise ConstraintViolationError and leave the table unchanged
    SET_ASIDE = "set-aside"  # quarantine the invalid rows and append the rest
    TRUST = "trust"  # skip validation; the caller has already validated the rows


class MissingTableError(LookupError):
    """Raised when a table has not been created or populated, which often means the location is wrong."""


class Warehouse:
    """Creates, drops, reads, appends to and replaces the tables under ``location``.

    The directories are the source of truth, so a warehouse can be reopened with or without a metastore. The
    catalog ``database``, whose default name is derived from the location, lets other tools read the same tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | SharedPath,
        database: str | None = None,
    ):
        self.spark = spark
        self.root = SharedPath(spark, str(location)).absolute()
        self._database_name = (
            database
            or f"starmart_{hashlib.sha256(str(self.root).encode()).hexdigest()[:12]}"
        )
        if not self._database_name.isidentifier():
            raise ValueError(f"not a database name: {database!r}")

    @cached_property
    def database(self) -> str:
        """The name of the catalog database, which is created on first use."""
        name = self._database_name
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {_quote_path(self.root)}"
        )
        registered_path = SharedPath(
            self.spark, unquote(self.spark.catalog.getDatabase(name).locationUri)
        ).absolute()
        if registered_path != self.root:
            raise ValueError(
                f"database {name} belongs to {registered_path}, not to {self.root}"
            )
        return name

    def create(self, table: Table, if_not_exists: bool = True) -> None:
        """Create an empty table with its schema. If its directory already exists, register the existing data."""
        path = self._path(table)
        if path.exists() and not if_not_exists:
            raise FileExistsError(f"table {table.name} exists already at {path}")
        # A managed table requires a new directory at the catalog's default location; otherwise it is external.
        location_clause = (
            f"LOCATION {_quote_path(path)}"
            if path.exists() or path != self.root / table.name
            else ""
        )
        path.make_folder()
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.database}.{table.name} ({table.schema}) "
            f"USING parquet OPTIONS (recursiveFileLookup 'true') {location_clause}"
        )

    def drop(self, table: Table) -> None:
        """Drop a table if it exists.

        The catalog deletes a managed table's files. An unmanaged directory, e.g. after a restart without
        a metastore, is marked as dropped and never read again, but its files are retained.
        """
        path = self._path(table)
        existed = path.exists()
        if existed:
            self.count_start(f"drop-{table.name}")
        self.spark.sql(f"DROP TABLE IF EXISTS {self.database}.{table.name}")
        # A replacement needs a marker even if its files are gone, or the previous directory would become current.
        if existed and (path.exists() or path != self.root / table.name):
            (path / _DROPPED_MARKER).write_new_text("")

    def create_all(self) -> None:
        """Create any missing staging, dimension and fact tables, in that order."""
        for table in (*STAGING_TABLES, *DIMENSIONS, FACT_SONGPLAYS):
            self.create(table)

    def drop_all(self) -> None:
        """Drop the fact, dimension and staging tables, then their dependent tables. Load errors are retained."""
        dependent_tables = (
            *DERIVED_TABLES,
            QUARANTINED_ROWS,
            PROCESSED_FILES,
            PENDING_PLAYS,
        )
        for table in (FACT_SONGPLAYS, *DIMENSIONS, *STAGING_TABLES, *dependent_tables):
            self.drop(table)

    def reset(self) -> None:
        """Drop and recreate the staging, dimension and fact tables, so the next load starts from scratch."""
        self.drop_all()
        self.create_all()

    def exists(self, table: Table) -> bool:
        return self._path(table).exists()

    def require(self, table: Table) -> None:
        """Raise ``MissingTableError`` if the table does not exist."""
        if not self.exists(table):
            raise MissingTableError(f"there is no table {table.name} at {self.root}")

    def sql(self, query: str) -> DataFrame:
        """Run a Spark SQL query that references existing tables by their unqualified names.

        The query sees exactly the rows that ``read`` returns. Write statements are rejected; see ``insert``.
        """
        return run_select(
            self.spark,
            query,
            {t.name: self.read(t) for t in ALL_TABLES if self.exists(t)},
        )

    def insert(
        self,
        table: Table,
        query: str,
        columns: Sequence[str] | None = None,
        batch: str | None = None,
        on_violation: OnViolation = OnViolation.SET_ASIDE,
    ) -> None:
        """Append the result of a SQL query, mapping it to ``columns`` by position. Other columns are null.

        ``columns`` defaults to all of the table's columns except the surrogate key.
        """
        self.require(table)
        self.append(
            table,
            align_to_table_columns(self.sql(query), table, columns),
            batch,
            on_violation,
        )

    def columns(self, table: Table) -> list[str]:
        """Return an existing table's column names from the catalog, in order."""
        self.require(table)
        self.create(table)
        return self.spark.table(f"{self.database}.{table.name}").columns

    def column_listing(self, tables: Iterable[Table]) -> DataFrame:
        """List the columns of existing tables with their 1-based ordinal positions."""
        rows = [
            (table.name, *column)
            for table in tables
            for column in enumerate(self.columns(table), start=1)
        ]
        return literal_frame(
            self.spark,
            rows,
            "table_name string, ordinal_position int, column_name string",
        )

    def count_start(self, job_name: str) -> int:
        """Increment and return the persistent start counter for ``job_name``."""
        starts_dir = self.root / "_starts" / batch_name(job_name)
        start_count = len(starts_dir.names()) + 1
        (starts_dir / str(start_count)).write_new_text("")
        return start_count

    def folder(self, table: Table) -> BatchFolder:
        """Return the ``BatchFolder`` holding the table's committed batches."""
        return BatchFolder(self._path(table), self.ledger(table) / "rewritten")

    def ledger(self, table: Table) -> SharedPath:
        """Return the table's ingestion metadata directory, which carries over a replacement but not a drop."""
        drop_count = len((self.root / "_starts" / f"drop-{table.name}").names())
        return self.root / "_ledgers" / f"{table.name}.{drop_count}"

    def read(self, table: Table, batch: str | None = None) -> DataFrame:
        """Return all committed rows, or only those of the named batch. A missing table reads as empty."""
        folder = self.folder(table)
        return folder.read(
            table.schema, [b for b in folder.batches() if batch in (None, b.name)]
        )

    def append(
        self,
        table: Table,
        df: DataFrame,
        batch: str | None = None,
        on_violation: OnViolation = OnViolation.REFUSE,
        note: Mapping[str, Any] | None = None,
        derived_columns: Mapping[str, Column] | None = None,
        alongside: Sequence[Job] = (),
    ) -> None:
        """Validate, partition and atomically append ``df``. Columns are matched by name.

        Existing rows are never rewritten, and surrogate keys continue after the stored maximum. An already
        committed ``batch`` is skipped, which makes reruns idempotent. ``note`` is stored as batch metadata.
        ``derived_columns`` are computed from the other columns and added last, so they are never shuffled.
        The ``alongside`` jobs run concurrently with the write and must succeed before it is committed.
        """
        folder, batch, derived_columns = (
            self.folder(table),
            batch_name(batch),
            dict(derived_columns or {}),
        )
        if folder.find(batch):
            return
        side_jobs = list(alongside)

        def commit(partitioned_df: DataFrame) -> None:
            writer = (
                partitioned_df.withColumns(derived_columns).select(*table.columns).write
            )
            folder.commit(
                batch,
                writer.option("maxRecordsPerFile", 0) if table.dist_key else writer,
                note,
                side_jobs,
            )
            self._refresh_catalog(table)

        casts = (
            f"CAST({field.name} AS {field.type}) AS {field.name}"
            for field in table.supplied_fields
        )
        df = df.withColumns(derived_columns).selectExpr(*casts)
        should_validate = on_violation is not OnViolation.TRUST and bool(
            get_constraints(table)
        )
        df = (with_invalid_row_column(df, table) if should_validate else df).drop(
            *derived_columns
        )
        if not should_validate and not table.surrogate_key:
            commit(arrange(df, table))
            return
        # Materialize the input once, so validation and counts scan only single columns before any sorting.
        with stashed(
            with_tie_breaker(df) if table.surrogate_key else df
        ) as materialized_df:
            valid_df = materialized_df
            if should_validate:
                valid_df, invalid_df = split_by_rules(materialized_df, table)
                if on_violation is OnViolation.REFUSE:
                    enforce(invalid_df, table)
                else:
                    side_jobs.append(lambda: self._set_aside(table, invalid_df, batch))
            if table.surrogate_key:
                num_files = estimate_sorted_file_count(materialized_df)
                start_key = self._next_key(table)
                commit(
                    number_by_time(
                        valid_df,
                        table.primary_key,
                        table.sort_key,
                        num_files,
                        start_key,
                        table.repetitive_columns,
                    )
                )
            else:
                commit(arrange(valid_df, table))

    @contextmanager
    def replacing(self, *tables: Table) -> Iterator[Warehouse]:
        """Yield a temporary warehouse to populate, then atomically swap in its ``tables`` on exit.

        The swap is a single rename, so until it succeeds readers see the old tables. Previously committed batch
        names remain committed. The old directories are marked as dropped, not deleted.
        """
        temp_dir = self.root.own_folder("_draft")
        try:
            for table in tables:
                (temp_dir / table.name).make_folder()
            yield Warehouse(self.spark, temp_dir)
            replaced_folders = [
                self.folder(table) for table in tables if self.exists(table)
            ]
            for folder in replaced_folders:
                folder.remember_names()
            latest_version = max(
                (int(name.removeprefix(_VERSION_PREFIX)) for name in self._versions()),
                default=0,
            )
            temp_dir.rename_to(self.root / f"{_VERSION_PREFIX}{latest_version + 1:06d}")
        except Exception:
            temp_dir.remove()
            raise
        for folder in replaced_folders:
            (folder.root / _DROPPED_MARKER).write_new_text("")
        for table in filter(self._is_in_catalog, tables):
            self.spark.sql(
                f"ALTER TABLE {self.database}.{table.name} SET LOCATION {_quote_path(self._path(table))}"
            )
            self._refresh_catalog(table)

    def retired_folders(self) -> list[SharedPath]:
        """Return the data directories of dropped or replaced tables. They are never read again and can be deleted."""
        current_paths = {table.name: self._path(table) for table in ALL_TABLES}
        base_dirs = [self.root, *(self.root / name for name in self._versions())]
        table_dirs = [
            (name.partition(".")[0], base_dir / name)
            for base_dir in base_dirs
            for name in base_dir.names()
        ]
        stale_paths = [
            path
            for name, path in table_dirs
            if name in current_paths and path != current_paths[name]
        ]
        return [path for path in stale_paths if BatchFolder(path).batches()]

    def _set_aside(self, table: Table, invalid_df: DataFrame, batch: str) -> None:
        self.append(
            QUARANTINED_ROWS, invalid_rows(invalid_df, table), f"{batch}-{table.name}"
        )

    def _next_key(self, table: Table) -> int:
        """Return the next surrogate key. The current maximum is always in the latest non-empty batch."""
        folder = self.folder(table)
        for batch in reversed(folder.batches()):
            max_key = (
                folder.read(table.schema, [batch])
                .agg(F.max(table.primary_key))
                .first()[0]
            )
            if max_key is not None:
                return max_key + 1
        return 0

    def _versions(self) -> list[str]:
        return [name for name in self.root.names() if name.startswith(_VERSION_PREFIX)]

    def _path(self, table: Table) -> SharedPath:
        """Resolve the table's directory in its latest version, or else the root, skipping dropped directories."""
        for base in (
            *(self.root / name for name in reversed(self._versions())),
            self.root,
        ):
            parts = (name.partition(".") for name in base.names())
            indexes = [
                int(index or 0)
                for name, _, index in parts
                if name == table.name and (index or "0").isdecimal()
            ]
            if indexes:
                break
        paths = (
            base / (f"{table.name}.{index}" if index else table.name)
            for index in count(max(indexes, default=0))
        )
        return next(path for path in paths if not (path / _DROPPED_MARKER).exists())

    def _is_in_catalog(self, table: Table) -> bool:
        return self.spark.catalog.tableExists(f"{self._database_name}.{table.name}")

    def _refresh_catalog(self, table: Table) -> None:
        if self._is_in_catalog(table):
            self.spark.catalog.refreshTable(f"{self._database_name}.{table.name}")


def _quote_path(path: SharedPath) -> str:
    return "'" + str(path).replace("\\", "\\\\").replace("'", "\\'") + "'"
