"""Query interface to the star schema, whether it is stored in a warehouse or derived from staging on demand."""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count

from starmart.functions.times import epoch_ms, timestamp_literal
from starmart.operators.frames import is_file_scan
from starmart.operators.joins import fits_broadcast, skew_join
from starmart.operators.numbering import number_checkpointed_rows
from starmart.plans.dimensions import (
    build_artist_rows,
    latest_users,
    build_song_rows,
    build_time_rows,
    build_user_rows,
)
from starmart.plans.plays import count_facts, match_plays, match_plays_by_length
from starmart.storage.paths import SharedPath
from starmart.storage.scratch import checkpoint_reliably, materialize
from starmart.warehouse.rules import filter_valid_rows
from starmart.warehouse.store import Warehouse
from starmart.warehouse.tables import (
    DIM_ARTISTS,
    DIM_SONGS,
    DIM_TIMES,
    DIM_USERS,
    FACT_SONGPLAYS,
    STAGING_EVENTS,
    STAGING_SONGS,
    STAR_TABLES,
    Table,
)


class Star(ABC):
    """The songplays fact table and its four dimensions."""

    @abstractmethod
    def table(self, table: Table) -> DataFrame:
        """Return one of the five tables without its surrogate key, which is expensive and rarely needed."""

    @abstractmethod
    def keys(self, table: Table) -> DataFrame:
        """Return the primary key of each row in the table."""

    @abstractmethod
    def between(self, start: datetime, end: datetime) -> Star:
        """Return this star schema filtered to plays from ``start`` (inclusive) to ``end`` (exclusive)."""

    def facts(self) -> DataFrame:
        """Return one row per play and matching catalogue record."""
        return self.table(FACT_SONGPLAYS)

    def play_counts(self, *columns: str, **periods: Column) -> DataFrame:
        """Return ``play_count`` grouped by fact ``columns`` and named expressions over ``start_time``."""
        return (
            self.facts()
            .groupBy(*columns, *_alias_columns(periods))
            .agg(count("*").alias("play_count"))
        )

    def facts_with(
        self, dimension: Table, fact_columns: Sequence[str], attributes: Sequence[str]
    ) -> DataFrame:
        """Return one row per fact and matching dimension row, for ad hoc queries.

        The dimension is broadcast if it is small enough, as is expected of one with distribution ``ALL``.
        Otherwise a shuffle join is used, with hot keys split to mitigate skew.
        """
        join_key = "start_time" if dimension is DIM_TIMES else dimension.primary_key
        facts = self.facts().select(*dict.fromkeys([join_key, *fact_columns]))
        dim_rows = self.table(dimension).select(join_key, *attributes)
        if not fits_broadcast(dim_rows) and not is_file_scan(facts):
            # Hot key detection also reads the facts, so materialize them to avoid recomputing the catalogue join.
            facts = materialize(facts)
        return skew_join(facts, dim_rows, [join_key]).select(*fact_columns, *attributes)


@dataclass(frozen=True)
class StoredStar(Star):
    """A star schema backed by warehouse tables."""

    warehouse: Warehouse
    fact_filters: tuple[Column, ...] = ()
    fixed_rows: Mapping[Table, DataFrame] | None = None

    def as_of_now(self) -> StoredStar:
        """Return a snapshot of the star schema that is unaffected by later appends or overwrites."""
        return replace(
            self, fixed_rows={table: self._rows(table) for table in STAR_TABLES}
        )

    def table(self, table: Table) -> DataFrame:
        return self._rows(table).select(
            *(field.name for field in table.supplied_fields)
        )

    def keys(self, table: Table) -> DataFrame:
        return self._rows(table).select(table.primary_key)

    def between(self, start: datetime, end: datetime) -> StoredStar:
        play_time = col("start_time")
        range_filters = (
            play_time >= timestamp_literal(start),
            play_time < timestamp_literal(end),
        )
        return replace(self, fact_filters=self.fact_filters + range_filters)

    def _rows(self, table: Table) -> DataFrame:
        self.warehouse.require(table)
        df = self.fixed_rows[table] if self.fixed_rows else self.warehouse.read(table)
        for condition in self.fact_filters if table is FACT_SONGPLAYS else ():
            df = df.filter(condition)
        return df


@dataclass(frozen=True)
class StarOptions:
    """Options for a stricter star schema build, both disabled by default.

    With ``duration_tolerance``, a play matches only songs whose duration differs from its length by less than that
    many seconds. With ``latest_users``, each user has a single row, taken from their latest play.
    """

    duration_tolerance: float | None = None
    latest_users: bool = False

    @classmethod
    def of(cls, warehouse: Warehouse) -> StarOptions:
        """Load the options of the latest build. They persist across compactions and purges, but not a reset."""
        history_dir = _options_history_path(warehouse)
        # A writer that was killed may have left an empty file.
        records = filter(
            None,
            (
                (history_dir / name).read_text()
                for name in reversed(history_dir.names())
            ),
        )
        return cls(**json.loads(next(records, "{}")))

    def record(self, warehouse: Warehouse) -> None:
        """Persist these options so that they apply to later batches."""
        if self != StarOptions.of(warehouse):
            history_dir = _options_history_path(warehouse)
            (history_dir / f"{len(history_dir.names()):06d}.json").write_new_text(
                json.dumps(asdict(self))
            )


@dataclass(frozen=True)
class StagedStar(Star):
    """A star schema derived on demand from staging data, excluding rows that violate table constraints."""

    events: DataFrame
    songs: DataFrame
    options: StarOptions = StarOptions()

    @classmethod
    def of(
        cls, warehouse: Warehouse, options: StarOptions = StarOptions()
    ) -> StagedStar:
        """Create a star schema from the current contents of the warehouse's staging tables."""
        return cls(
            warehouse.read(STAGING_EVENTS), warehouse.read(STAGING_SONGS), options
        )

    def candidates(self, table: Table) -> DataFrame:
        """Return a table's rows before constraint validation and without a surrogate key."""
        builders = {
            STAGING_EVENTS: lambda: self.events,
            STAGING_SONGS: lambda: self.songs,
            FACT_SONGPLAYS: self._matches,
            DIM_USERS: self._users,
            DIM_SONGS: lambda: build_song_rows(self.songs),
            DIM_ARTISTS: lambda: build_artist_rows(self.songs),
            DIM_TIMES: lambda: build_time_rows(self.events),
        }
        return builders[table]()

    def table(self, table: Table) -> DataFrame:
        return filter_valid_rows(self.candidates(table), table)

    def keys(self, table: Table) -> DataFrame:
        if table.surrogate_key:
            return number_checkpointed_rows(
                checkpoint_reliably(self.table(table).select()), table.primary_key
            )
        return self.table(table).select(table.primary_key)

    def play_counts(self, *columns: str, **periods: Column) -> DataFrame:
        if self.options.duration_tolerance is not None:
            return super().play_counts(*columns, **periods)
        catalogue_columns = [name for name in columns if name in STAGING_SONGS.columns]
        play_columns = [
            name for name in columns if name not in catalogue_columns
        ] + _alias_columns(periods)
        return count_facts(
            self.events, self.songs, play_columns, catalogue_columns
        ).select(*columns, *periods, "play_count")

    def between(self, start: datetime, end: datetime) -> StagedStar:
        in_range = (col("ts") >= epoch_ms(start)) & (col("ts") < epoch_ms(end))
        return replace(self, events=self.events.filter(in_range))

    def _matches(self) -> DataFrame:
        if self.options.duration_tolerance is None:
            return match_plays(self.events, self.songs)
        matched = match_plays_by_length(
            self.events, self.songs, self.options.duration_tolerance
        )
        return matched.select(*(field.name for field in FACT_SONGPLAYS.supplied_fields))

    def _users(self) -> DataFrame:
        return (
            latest_users(self.events).drop("last_ts")
            if self.options.latest_users
            else build_user_rows(self.events)
        )


def _options_history_path(warehouse: Warehouse) -> SharedPath:
    return warehouse.ledger(FACT_SONGPLAYS) / "options"


def _alias_columns(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]
