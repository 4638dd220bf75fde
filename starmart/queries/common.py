"""Shared query helpers for reading datasets, creating scratch warehouses and restoring raw source files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count

from starmart.operators.frames import prepend_literal_columns
from starmart.plans.etl import RunAttempt, Sources
from starmart.plans.exports import publish
from starmart.plans.star import StagedStar
from starmart.sources.archive import restore_documents, restore_logs
from starmart.sources.dataset import Dataset
from starmart.storage.paths import SharedPath
from starmart.storage.scratch import create_scratch_folder
from starmart.warehouse.store import Warehouse
from starmart.warehouse.tables import Table


def read_staged_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the dataset's staged events."""
    return Dataset(spark, data_dir).events()


def read_staged_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the dataset's staged song catalogue."""
    return Dataset(spark, data_dir).songs()


def build_staged_star(spark: SparkSession, data_dir: str) -> StagedStar:
    """Return a star schema derived lazily from the dataset's staging tables."""
    return StagedStar(
        read_staged_events(spark, data_dir), read_staged_songs(spark, data_dir)
    )


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse scoped to the lifetime of the application."""
    return Warehouse(spark, create_scratch_folder(spark, "warehouse"))


def create_populated_warehouse(
    spark: SparkSession, data_dir: str, *tables: Table
) -> Warehouse:
    """Create a scratch warehouse containing only ``tables``, loaded from the dataset's staging tables."""
    warehouse = create_scratch_warehouse(spark)
    for table in tables:
        warehouse.create(table, if_not_exists=False)
    RunAttempt(warehouse).fill_all(build_staged_star(spark, data_dir), tables)
    return warehouse


def publish_and_read(
    spark: SparkSession, data_dir: str, table: Table, location: str | None = None
) -> DataFrame:
    """Write a derived table to the warehouse at ``location`` (a scratch warehouse by default) and read it back."""
    warehouse = (
        Warehouse(spark, location) if location else create_scratch_warehouse(spark)
    )
    publish(
        warehouse,
        table,
        lambda staging_table: Dataset(spark, data_dir).table(staging_table.name),
    )
    return warehouse.read(table)


def compute_table_stats(
    warehouse: Warehouse, table: Table, *aggregates: Column
) -> DataFrame:
    """Return one row with a stored table's ``table_name``, ``row_count`` and the given ``aggregates``."""
    return prepend_literal_columns(
        warehouse.read(table).agg(count("*").alias("row_count"), *aggregates),
        table_name=table.name,
    )


def restore_log_files(dataset: Dataset) -> SharedPath:
    """Restore the dataset's raw log files to a scratch folder and return its path."""
    root = create_scratch_folder(dataset.spark, "logs")
    restore_logs(dataset.log_records(), root)
    return root


def restore_song_files(dataset: Dataset) -> SharedPath:
    """Restore the dataset's raw song files to a scratch folder and return its path."""
    root = create_scratch_folder(dataset.spark, "songs")
    restore_documents(dataset.song_records(), root)
    return root


def restore_sources(spark: SparkSession, data_dir: str) -> Sources:
    """Restore all of the dataset's raw source files, ready for ingestion."""
    dataset = Dataset(spark, data_dir)
    spec = dataset.event_spec()
    return Sources(
        f"{restore_log_files(dataset)}/", f"{restore_song_files(dataset)}/", spec
    )
