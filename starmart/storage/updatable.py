"""Updatable tables. Each update commits a new batch, so an interrupted update leaves the table unchanged."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import StructType

from starmart.operators.frames import literal_frame
from starmart.storage.batches import Batch, BatchFolder, batch_name
from starmart.storage.paths import SharedPath

_SNAPSHOT = "snapshot"


class KeyedTable:
    """A merge-on-read table. Upserts write only the changed rows, and reads return the latest row per key.

    Once ``max_batches`` batches accumulate, they are compacted into one snapshot to keep reads cheap.
    """

    def __init__(
        self, path: SharedPath, schema: str, keys: Sequence[str], max_batches: int = 24
    ):
        self.keys = list(keys)
        self.columns = StructType.fromDDL(schema).names
        self._stored_schema = f"{schema}, _version bigint, _deleted boolean"
        self._folder = BatchFolder(path)
        self._max_batches = max_batches

    def read(self, predicate: Column | None = None) -> DataFrame:
        """Return the latest row for each key, excluding deleted keys.

        ``predicate`` is pushed down to the scan, before deduplication. If it matches one version of a key, it
        must therefore match all later versions too. Any predicate on the key columns meets this requirement.
        """
        live_batches = self._live_batches()
        df = self._folder.read(self._stored_schema, live_batches)
        if predicate is not None:
            df = df.filter(predicate)
        if len(live_batches) > 1:
            values = struct(
                "_deleted", *(name for name in self.columns if name not in self.keys)
            )
            latest_df = df.groupBy(*self.keys).agg(
                max_by(values, "_version").alias("_newest")
            )
            df = latest_df.select(*self.keys, "_newest.*")
        return df.filter(~col("_deleted")).select(*self.columns)

    def has_batch(self, batch: str) -> bool:
        return self._folder.find(batch) is not None

    def upsert(
        self,
        df: DataFrame,
        batch: str | None = None,
        delete_where: Column | None = None,
    ) -> None:
        """Upsert ``df``, which must have at most one row per key. An already committed batch is skipped.

        Rows matching ``delete_where`` are written as tombstones that delete their key.
        """
        batch = batch_name(batch)
        if batch == _SNAPSHOT:
            raise ValueError(f"the batch name {_SNAPSHOT!r} is reserved")
        if self.has_batch(batch):
            return
        self._write(df, batch, lit(False) if delete_where is None else delete_where)
        live_batches = self._live_batches()
        if len(live_batches) >= self._max_batches:
            self._write(self.read(), _SNAPSHOT, lit(False))
            # Retain the batches just compacted until the next snapshot, as in-flight readers may still need them.
            self._folder.remove_own_batches(before=live_batches[0].number)

    def _write(self, df: DataFrame, batch: str, is_deleted: Column) -> None:
        version = lit(self._folder.next_number()).cast("long")
        versioned_df = df.select(
            *self.columns, version.alias("_version"), is_deleted.alias("_deleted")
        )
        self._folder.commit(
            batch, versioned_df.to(StructType.fromDDL(self._stored_schema)).write
        )

    def _live_batches(self) -> list[Batch]:
        batches = self._folder.batches()
        snapshot_number = max(
            (batch.number for batch in batches if batch.name == _SNAPSHOT), default=0
        )
        return [batch for batch in batches if batch.number >= snapshot_number]


class DatePartitionedTable:
    """A date-partitioned table in which a write overwrites only the partitions present in its input.

    Equivalent to a dynamic partition overwrite, but atomic across all affected partitions.
    """

    def __init__(self, path: SharedPath, schema: str, date_column: str):
        self._stored_schema = f"{schema}, batch string"
        self._date_column = date_column
        self._folder = BatchFolder(path)

    def replace_dates(self, df: DataFrame, batch: str | None = None) -> None:
        """Overwrite the date partitions present in ``df``. An already committed batch is skipped."""
        batch = batch_name(batch)
        if self._folder.find(batch):
            return
        output_df = df.withColumns(
            {"batch": lit(batch), "date": col(self._date_column)}
        )
        # Rebalancing writes a small partition as one file and splits a large one across several.
        self._folder.commit(
            batch, output_df.hint("rebalance", "date").write.partitionBy("date")
        )

    def read(self) -> DataFrame:
        """Return the current rows, each with the name of the ``batch`` that wrote it."""
        spark = self._folder.root.spark
        latest_partition_paths = {
            name: str(batch.path / name)
            for batch in self._folder.batches()
            for name in batch.path.names()
            if name.startswith("date=")
        }
        if not latest_partition_paths:
            return literal_frame(spark, [], self._stored_schema)
        return spark.read.schema(self._stored_schema).parquet(
            *latest_partition_paths.values()
        )
