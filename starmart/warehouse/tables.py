"""Warehouse table definitions: schemas, column widths, keys and file layout."""

from dataclasses import dataclass, replace
from enum import StrEnum


class Distribution(StrEnum):
    """How a table's rows are distributed across files."""

    EVEN = "even"  # evenly sized files, regardless of column values
    KEY = "key"  # rows with the same distribution key are colocated in one file
    ALL = "all"  # intended for broadcast joins, provided the table is small enough
    AUTO = "auto"  # range-partitioned by the sort key
    AS_COMPUTED = "as-computed"  # one file per task, for jobs whose partitions are already balanced


@dataclass(frozen=True)
class Field:
    """A column definition. ``width`` is the maximum length in UTF-8 bytes; ``points_to`` is a foreign key's target table.

    ``repetitive`` marks a string column dominated by a few values, which can be dictionary-encoded for shuffles.
    """

    name: str
    type: str
    width: int | None = None
    required: bool = False
    points_to: str | None = None
    repetitive: bool = False


@dataclass(frozen=True)
class Table:
    """A table definition. Keys are declared for audits but not enforced, so duplicate keys are stored.

    With ``surrogate_key``, the primary key is generated on append, incrementing from 0 in sort key order.
    The sort key must then be a timestamp.
    """

    name: str
    fields: tuple[Field, ...]
    primary_key: str | None = None
    surrogate_key: bool = False
    distribution: Distribution = Distribution.AUTO
    dist_key: str | None = None
    sort_key: str | None = None

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    @property
    def repetitive_columns(self) -> list[str]:
        return [field.name for field in self.fields if field.repetitive]

    @property
    def supplied_fields(self) -> list[Field]:
        """The fields that appended rows must provide: all except the surrogate key."""
        return [
            field
            for field in self.fields
            if not (self.surrogate_key and field.name == self.primary_key)
        ]


STAGING_EVENTS = Table(
    "staging_events",
    (
        Field("artist", "string"),
        Field("auth", "string"),
        Field("first_name", "string", 20),
        Field("gender", "string", 3),
        Field("item_in_session", "int"),
        Field("last_name", "string", 20),
        Field("length", "double"),
        Field("level", "string", 10),
        Field("location", "string"),
        Field("method", "string", 5),
        Field("page", "string", 50),
        Field("registration", "decimal(15,0)"),
        Field("session_id", "bigint"),
        Field("song", "string"),
        Field("status", "int"),
        Field("ts", "decimal(20,0)"),
        Field("user_agent", "string"),
        Field("user_id", "bigint"),
    ),
    distribution=Distribution.EVEN,
)

STAGING_SONGS = Table(
    "staging_songs",
    (
        Field("num_songs", "int"),
        Field("artist_id", "string", 20),
        Field("artist_latitude", "double"),
        Field("artist_longitude", "double"),
        Field("artist_location", "string"),
        Field("artist_name", "string", 255),
        Field("song_id", "string", 50),
        Field("title", "string", 255),
        Field("duration", "decimal(10,5)"),
        Field("year", "int"),
    ),
    distribution=Distribution.EVEN,
)

FACT_SONGPLAYS = Table(
    "fact_songplays",
    (
        Field("songplay_id", "bigint", required=True),
        Field("start_time", "timestamp_ntz", required=True),
        Field("user_id", "bigint", required=True, points_to="dim_users"),
        Field("level", "string", 10, required=True, repetitive=True),
        Field("song_id", "string", 50, required=True, points_to="dim_songs"),
        Field("artist_id", "string", 50, required=True, points_to="dim_artists"),
        Field("session_id", "bigint", required=True),
        Field("location", "string", 255, required=True, repetitive=True),
        Field("user_agent", "string", 255, required=True, repetitive=True),
    ),
    primary_key="songplay_id",
    surrogate_key=True,
    sort_key="start_time",
)

DIM_USERS = Table(
    "dim_users",
    (
        Field("user_id", "bigint", required=True),
        Field("first_name", "string", 20, required=True),
        Field("last_name", "string", 20, required=True),
        Field("gender", "string", 1, required=True),
        Field("level", "string", 10, required=True),
    ),
    primary_key="user_id",
    distribution=Distribution.ALL,
    sort_key="user_id",
)

DIM_SONGS = Table(
    "dim_songs",
    (
        Field("song_id", "string", 50, required=True),
        Field("title", "string", 255, required=True),
        Field("artist_id", "string", 50, required=True),
        Field("year", "int"),
        Field("duration", "decimal(10,5)", required=True),
    ),
    primary_key="song_id",
    distribution=Distribution.KEY,
    dist_key="artist_id",
    sort_key="title",
)

DIM_ARTISTS = Table(
    "dim_artists",
    (
        Field("artist_id", "string", 50, required=True),
        Field("artist_name", "string", 255, required=True),
        Field("artist_location", "string", 255),
        Field("latitude", "double"),
        Field("longitude", "double"),
    ),
    primary_key="artist_id",
    sort_key="artist_name",
)

DIM_TIMES = Table(
    "dim_times",
    (
        Field("time_id", "bigint", required=True),
        Field("start_time", "timestamp_ntz", required=True),
        Field("hour", "int", required=True),
        Field("day", "int", required=True),
        Field("week", "int", required=True),
        Field("month", "int", required=True),
        Field("year", "int", required=True),
        Field("weekday", "int", required=True),
    ),
    primary_key="time_id",
    surrogate_key=True,
    sort_key="start_time",
)

STAGING_TABLES = (STAGING_EVENTS, STAGING_SONGS)
DIMENSIONS = (DIM_USERS, DIM_SONGS, DIM_ARTISTS, DIM_TIMES)
STAR_TABLES = (FACT_SONGPLAYS, *DIMENSIONS)
TABLES = (*STAGING_TABLES, *STAR_TABLES)
TABLES_BY_NAME = {table.name: table for table in TABLES}

# Backed by the same files as STAGING_EVENTS, but also exposes the source file path that incremental loads record per row.
STAGING_EVENTS_WITH_PATH = replace(
    STAGING_EVENTS, fields=(*STAGING_EVENTS.fields, Field("file_path", "string"))
)

# Control tables: raw records that failed to load, rows quarantined from the star schema, and processed files.
LOAD_ERRORS = Table(
    "load_errors",
    (
        Field("load_id", "bigint"),
        Field("starttime", "timestamp_ntz"),
        Field("table_name", "string"),
        Field("file_path", "string"),
        Field("line_no", "bigint"),
        Field("column_name", "string"),
        Field("raw_value", "string"),
        Field("raw_record", "string"),
        Field("reason", "string"),
    ),
)

QUARANTINED_ROWS = Table(
    "set_aside_rows",
    (
        Field("table_name", "string"),
        Field("broken_rules", "array<struct<column_name: string, rule: string>>"),
        Field("row_json", "string"),
    ),
)

PROCESSED_FILES = Table(
    "handled_files",
    (
        Field("file_path", "string"),
        Field("run_no", "int"),
        Field("status", "string"),
        Field("rejected_count", "bigint"),
    ),
)

_MATCH_COLUMNS = (
    "artist",
    "length",
    "level",
    "location",
    "page",
    "session_id",
    "song",
    "ts",
    "user_agent",
    "user_id",
)

# Staged plays that matched no song on the last attempt, with only the columns needed to match them and build fact rows.
PENDING_PLAYS = Table(
    "waiting_plays",
    tuple(field for field in STAGING_EVENTS.fields if field.name in _MATCH_COLUMNS),
    distribution=Distribution.AS_COMPUTED,
)

# Tables derived from staging for use outside the star schema. Each is fully overwritten on publish.
SONGPLAYS_WIDE = Table(
    "songplays_wide",
    (
        Field("start_time", "timestamp_ntz"),
        Field("user_id", "bigint"),
        Field("level", "string"),
        Field("song_id", "string"),
        Field("artist_id", "string"),
        Field("session_id", "bigint"),
        Field("gender", "string"),
        Field("current_level", "string"),
        Field("title", "string"),
        Field("duration", "decimal(10,5)"),
        Field("artist_name", "string"),
        Field("hour", "int"),
        Field("week", "int"),
        Field("weekday", "int"),
    ),
    distribution=Distribution.AS_COMPUTED,
)

CLEAN_EVENTS = Table(
    "clean_events",
    (
        *(Field(field.name, field.type) for field in STAGING_EVENTS.fields),
        Field("copies", "bigint"),
    ),
    distribution=Distribution.AS_COMPUTED,
)

DAILY_LISTENER_SKETCHES = Table(
    "daily_listener_sketches",
    (
        Field("play_date", "date"),
        Field("play_count", "bigint"),
        Field("sketch", "binary"),
    ),
)

DERIVED_TABLES = (SONGPLAYS_WIDE, CLEAN_EVENTS, DAILY_LISTENER_SKETCHES)
ALL_TABLES = (
    *TABLES,
    *DERIVED_TABLES,
    LOAD_ERRORS,
    QUARANTINED_ROWS,
    PROCESSED_FILES,
    PENDING_PLAYS,
)
