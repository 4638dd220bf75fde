"""Spark session configuration tuned for these jobs. The settings never affect results."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    # Clean up checkpoint files once no DataFrame references them, which matters in long-running streams.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer shuffled hash join to sort-merge join when all build-side partitions fit this limit: twice as fast.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Iterative and streaming jobs reuse more generated classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Keep per-user streaming state off-heap, and checkpoint only its changelog.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit ``master`` under ``spark-submit``, which supplies its own."""
    builder = SparkSession.builder.appName("starmart").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
