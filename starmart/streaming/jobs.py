"""Base class for streaming jobs.

No job uses a watermark, because events must be counted however late they arrive. History that late events can
update is stored in Parquet tables and read back only for the days a micro-batch affects, instead of accumulating
in Spark's state store.
"""

import json
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from starmart.storage.paths import SharedPath
from starmart.warehouse.store import Warehouse


class StreamJob(ABC):
    """Applies each micro-batch of a stream to the target tables exactly once.

    On restart, Spark replays the unfinished micro-batch from the checkpoint. The write is idempotent: the batch
    name stays the same, and any table that has already committed that name skips it.
    """

    name: str

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.folder = warehouse.root / "streams" / self.name

    @property
    def progress(self) -> SharedPath:
        """The checkpoint location of the streaming query."""
        return self.folder / "progress"

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch: str) -> None:
        """Commit one micro-batch of prepared rows under the name ``batch``."""

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build the job's writer for ``stream_df``. The caller sets the trigger and calls ``start``."""
        checkpoint_path = self.progress

        def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Batch IDs restart with a new checkpoint, so the batch name includes the checkpoint's query ID.
            query_id = json.loads((checkpoint_path / "metadata").read_text())["id"]
            self.apply(batch_df, f"{query_id}-{batch_id}")

        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(apply_batch)
        )
        return writer.option("checkpointLocation", str(checkpoint_path))

    def catch_up(self, stream_df: DataFrame) -> None:
        """Resume from the checkpoint, process all available data, and stop."""
        self.writer(stream_df).trigger(availableNow=True).start().awaitTermination()
