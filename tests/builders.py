"""Builders for small test inputs. All people, artists and songs are fictional."""

import json
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starmart.functions.times import epoch_ms
from starmart.operators.frames import literal_frame
from starmart.plans.star import StagedStar
from starmart.sources.dataset import SCHEMAS
from starmart.sources.path_spec import DEFAULT_EVENT_SPEC
from starmart.storage.scratch import materialize
from starmart.warehouse.tables import STAGING_EVENTS, STAGING_SONGS

LOG_KEYS = [path.removeprefix("$.") for path in DEFAULT_EVENT_SPEC.paths]


def iso_to_epoch_ms(timestamp: str) -> int:
    """Convert an ISO timestamp to epoch milliseconds."""
    return epoch_ms(datetime.fromisoformat(timestamp))


def make_event(**overrides) -> dict:
    """Build a valid play event that matches the default ``song()`` record."""
    return {
        "artist": "The Moths",
        "auth": "Logged In",
        "first_name": "Ada",
        "gender": "F",
        "item_in_session": 0,
        "last_name": "Vale",
        "length": 200.0,
        "level": "free",
        "location": "Northtown",
        "method": "PUT",
        "page": "NextSong",
        "registration": iso_to_epoch_ms("2019-12-02"),
        "session_id": 1,
        "song": "Lantern",
        "status": 200,
        "ts": iso_to_epoch_ms("2020-03-02 10:00"),
        "user_agent": "Player/1 (Desk; x64)",
        "user_id": 1,
    } | overrides


def song(**overrides) -> dict:
    """Build a valid song catalogue record."""
    return {
        "num_songs": 1,
        "artist_id": "AR1",
        "artist_latitude": 10.5,
        "artist_longitude": -20.5,
        "artist_location": "Southtown",
        "artist_name": "The Moths",
        "song_id": "SO1",
        "title": "Lantern",
        "duration": Decimal(200),
        "year": 1999,
    } | overrides


def make_events_df(spark: SparkSession, events: Iterable[dict]) -> DataFrame:
    return literal_frame(spark, (row.values() for row in events), STAGING_EVENTS.schema)


def generate_events_df(
    spark: SparkSession, num_rows: int, **expressions: str
) -> DataFrame:
    """Generate ``num_rows`` plays from ``make_event()``, overriding columns with SQL expressions over the row number ``id``."""
    return _generate_from_template(
        make_events_df(spark, [make_event()]), num_rows, expressions
    )


def generate_songs_df(
    spark: SparkSession, num_rows: int, **expressions: str
) -> DataFrame:
    """Generate ``num_rows`` songs from ``song()``, overriding columns with SQL expressions over the row number ``id``."""
    return _generate_from_template(
        make_songs_df(spark, [song()]), num_rows, expressions
    )


def _generate_from_template(
    row: DataFrame, num_rows: int, expressions: Mapping[str, str]
) -> DataFrame:
    columns = (
        f"CAST({expressions.get(name, name)} AS {dtype}) AS {name}"
        for name, dtype in row.dtypes
    )
    return materialize(
        row.sparkSession.range(0, num_rows, 1, 2)
        .crossJoin(row.hint("broadcast"))
        .selectExpr(*columns)
    )


def make_songs_df(spark: SparkSession, songs: Iterable[dict]) -> DataFrame:
    return literal_frame(spark, (row.values() for row in songs), STAGING_SONGS.schema)


def make_staged_star(
    spark: SparkSession, events: Iterable[dict], songs: Iterable[dict]
) -> StagedStar:
    return StagedStar(make_events_df(spark, events), make_songs_df(spark, songs))


def log_line(row: Mapping, **json_changes) -> str:
    """Serialize an event as a JSON log line."""
    return json.dumps(dict(zip(LOG_KEYS, row.values(), strict=True)) | json_changes)


def make_song_json(row: Mapping, **json_changes) -> str:
    """Serialize a catalogue record as multiline JSON for a song file."""
    return json.dumps({**row, **json_changes}, default=float, indent=2)


def write_files(root: Path, files: Mapping[str, str]) -> str:
    """Write text files under ``root`` and return their shared path prefix."""
    for name, text in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(text.encode())
    return f"{root}/"


def write_dataset(folder: Path, tables: Mapping[str, list[dict]]) -> str:
    """Write a Parquet dataset, leaving omitted tables empty. Requires an active Spark session."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(StructType.fromDDL(schema))
        )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Override the Spark session config for the duration of a block."""
    original_conf = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
