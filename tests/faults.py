"""Fault injection for failures that jobs must recover from: a killed process and a lost executor."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest
from pyspark.sql import SparkSession

from starmart.storage.batches import BatchFolder


@contextmanager
def killed_before_commit(folder_name: str) -> Iterator[None]:
    """Simulate a crash between writing and committing a batch for the named table, and assert that the block raises."""
    original_publish = BatchFolder.publish

    def publish_or_raise(folder: BatchFolder, *args):
        if str(folder.root).endswith(f"/{folder_name}"):
            raise RuntimeError("killed for the test")
        return original_publish(folder, *args)

    with patch.object(BatchFolder, "publish", publish_or_raise), pytest.raises(
        Exception, match="killed for the test"
    ):
        yield


@contextmanager
def executor_lost_afterwards(spark: SparkSession) -> Iterator[None]:
    """Simulate executor loss on exit by unregistering the first map output of every shuffle run in the block."""
    jvm_sc = spark.sparkContext._jsc.sc()
    first_shuffle_id = jvm_sc.newShuffleId() + 1
    yield
    tracker = jvm_sc.env().mapOutputTracker()
    shuffle_server_id = jvm_sc.env().blockManager().shuffleServerId()
    shuffle_ids = range(first_shuffle_id, jvm_sc.newShuffleId())
    assert shuffle_ids
    for shuffle_id in shuffle_ids:
        num_outputs = tracker.getNumAvailableOutputs(shuffle_id)
        tracker.unregisterMapOutput(shuffle_id, 0, shuffle_server_id)
        assert tracker.getNumAvailableOutputs(shuffle_id) == num_outputs - 1
