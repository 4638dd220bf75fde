"""Storage for intermediate results that must survive executor loss.

All data is written under the shared folder configured in ``spark.checkpoint.dir``.
"""

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from starmart.storage.paths import ManagedFolder, SharedPath

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MAX_CONCURRENT_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"


def get_checkpoint_root(spark: SparkSession) -> SharedPath:
    """Return the shared folder for intermediate results. It must be configured unless running in local mode."""
    sc = spark.sparkContext
    active_checkpoint_dir = sc.getCheckpointDir()
    root = spark.conf.get("spark.checkpoint.dir", None) or active_checkpoint_dir
    if root is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="starmart-")
        ManagedFolder(spark, root).remove_at_exit()
    if active_checkpoint_dir is None:
        sc.setCheckpointDir(root)
    return SharedPath(spark, root)


def create_scratch_folder(spark: SparkSession, label: str) -> SharedPath:
    """Create an empty folder that is kept until the application exits, so lazy DataFrames can read from it."""
    folder = get_checkpoint_root(spark).own_folder(f"starmart-{label}")
    folder.make_folder()
    folder.remove_at_exit()
    return folder


def checkpoint_reliably(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to a reliable checkpoint, preserving its partitions and their row order."""
    get_checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet files that are kept until the application exits, and read them back.

    Unlike ``checkpoint_reliably``, this does not preserve partitioning, but it enables column pruning and gives
    Spark accurate size statistics for choosing a join strategy.
    """
    folder = get_checkpoint_root(rows.sparkSession).own_folder("starmart-stash")
    materialized_df = _write_and_read(rows, folder)
    folder.remove_at_exit()
    return materialized_df


@contextmanager
def stashed(rows: DataFrame, partition_by: Sequence[str] = ()) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the files when the block exits. ``partition_by`` enables partition pruning."""
    folder = get_checkpoint_root(rows.sparkSession).own_folder("starmart-stash")
    try:
        yield _write_and_read(rows, folder, partition_by)
    finally:
        folder.remove()


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily configure Spark to delete each job's shuffle files as soon as the job finishes.

    Otherwise they remain until garbage collection, so chained materializations accumulate shuffle files on disk.
    """
    with _override_conf(spark, _SHUFFLE_CLEANUP_CONF, "true"):
        yield


@contextmanager
def writing_unsorted(spark: SparkSession, folders: int) -> Iterator[None]:
    """Temporarily let partitioned writes keep one file open per output partition, for up to ``folders`` partitions.

    Otherwise every task first sorts its rows by the partition columns, which spills to disk on large inputs.
    """
    with _override_conf(spark, _MAX_CONCURRENT_WRITERS_CONF, str(folders + 1)):
        yield


@contextmanager
def _override_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


class IterationStateStore:
    """Materializes the state of each loop iteration, retaining only the files of the latest one."""

    def __init__(self):
        self._newest: ManagedFolder | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` as the new state, then delete the previous state, which ``rows`` may be derived from."""
        folder = get_checkpoint_root(rows.sparkSession).own_folder("starmart-stash")
        materialized_df = _write_and_read(rows, folder)
        folder.remove_at_exit()
        if self._newest:
            self._newest.remove()
        self._newest = folder
        return materialized_df


def _write_and_read(
    rows: DataFrame, folder: SharedPath, partition_by: Sequence[str] = ()
) -> DataFrame:
    writer = rows.write.partitionBy(*partition_by) if partition_by else rows.write
    writer.parquet(str(folder))
    return rows.sparkSession.read.schema(rows.schema).parquet(str(folder))
