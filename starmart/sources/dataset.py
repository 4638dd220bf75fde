"""Reader for an exported dataset: a folder with one ``<table>.parquet`` file or folder per table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starmart.sources.path_spec import SONG_SPEC, PathSpec, PathSpecError
from starmart.sources.records import filter_accepted, parse_records
from starmart.warehouse.tables import LOAD_ERRORS, STAGING_EVENTS, STAGING_SONGS

CURRENT_EVENT_SPEC = "events_current"

SCHEMAS = {
    "staging_events": STAGING_EVENTS.schema,
    "staging_songs": STAGING_SONGS.schema,
    "log_lines": "file_path string, line_no bigint, modified_at timestamp_ntz, raw_line string",
    "song_files": "file_path string, modified_at timestamp_ntz, raw_text string",
    "load_error_log": LOAD_ERRORS.schema,
    "path_specs": "spec_name string, raw_text string",
}


@dataclass(frozen=True)
class Dataset:
    """Staging tables and errors from previous loads, plus the archived raw input for the next load."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def events(self) -> DataFrame:
        return self.table("staging_events")

    def songs(self) -> DataFrame:
        return self.table("staging_songs")

    def log_records(self) -> DataFrame:
        """Return the raw log lines as ``file_path``, ``line_no``, ``modified_at`` and ``raw_record``."""
        return self.table("log_lines").withColumnRenamed("raw_line", "raw_record")

    def song_records(self) -> DataFrame:
        """Return the raw song files with the same schema as ``log_records``."""
        return self.table("song_files").selectExpr(
            "file_path", "1L AS line_no", "modified_at", "raw_text AS raw_record"
        )

    def event_spec(self, name: str = CURRENT_EVENT_SPEC) -> PathSpec:
        """Load the named path spec, which maps log keys to staging columns."""
        spec_row = self.table("path_specs").filter(col("spec_name") == name).first()
        if spec_row is None:
            raise PathSpecError(f"there is no path spec named {name!r}")
        return PathSpec.parse(STAGING_EVENTS, spec_row.raw_text)

    def delivered_events(self) -> DataFrame:
        """Parse the raw log lines and return the valid records with their source file."""
        return filter_accepted(parse_records(self.log_records(), self.event_spec()))

    def delivered_songs(self) -> DataFrame:
        """Parse the raw song files and return the valid records with their path and modification time."""
        return filter_accepted(parse_records(self.song_records(), SONG_SPEC))
