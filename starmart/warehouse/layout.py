"""Partitions data by a table's distribution style and sort key. Each partition is written as one file."""

import math

from pyspark.sql import DataFrame

from starmart.operators.codebook import DictionaryEncoder
from starmart.operators.frames import (
    estimate_size_bytes,
    is_file_scan,
    get_shuffle_partitions,
)
from starmart.operators.numbering import sort_across_partitions
from starmart.warehouse.tables import Distribution, Table

_MIN_FILE_BYTES = 1 << 20
_TARGET_FILE_BYTES = 128 << 20
# Beyond this many tasks per write, the task overhead outweighs the cost of larger files.
_MAX_FILES = 100_000
# About 250 MB of fact rows in memory.
_ROWS_PER_SORT = 1_000_000


def arrange(df: DataFrame, table: Table) -> DataFrame:
    """Partition and sort ``df`` to match the table's layout, using at most one shuffle.

    Sorted tables without a distribution key are range-partitioned by the sort key, so filters on that key
    can skip whole files using Parquet statistics.
    """
    if table.distribution is Distribution.AS_COMPUTED:
        partitioned_df = df
    elif table.distribution is Distribution.EVEN:
        num_files = file_count(df)
        # Spark bin-packs input files into scan tasks by size, so a scan of many files is already balanced.
        is_balanced = is_file_scan(df) and len(df.inputFiles()) >= num_files
        partitioned_df = (
            df.coalesce(num_files) if is_balanced else df.repartition(num_files)
        )
    elif table.distribution is Distribution.KEY:
        partitioned_df = df.repartition(file_count(df), table.dist_key)
    elif table.sort_key:
        encoder = DictionaryEncoder(df, table.repetitive_columns)
        return sort_across_partitions(
            df, [table.sort_key], estimate_sorted_file_count(df), encoder
        )
    else:
        partitioned_df = df.hint("rebalance")
    return (
        partitioned_df.sortWithinPartitions(table.sort_key)
        if table.sort_key
        else partitioned_df
    )


def file_count(df: DataFrame) -> int:
    """Return an output file count that uses every core or stays near the target size, while avoiding small files.

    The session's shuffle partition count is the upper bound when the size estimate is unreliable, and the lower
    bound when AQE partition coalescing is disabled.
    """
    spark = df.sparkSession
    size_bytes = estimate_size_bytes(df)
    file_bytes = min(
        max(size_bytes // spark.sparkContext.defaultParallelism, _MIN_FILE_BYTES),
        _TARGET_FILE_BYTES,
    )
    coalesce_enabled = (
        spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled") == "true"
    )
    max_files = _MAX_FILES if is_file_scan(df) else get_shuffle_partitions(spark)
    return max(
        1 if coalesce_enabled else get_shuffle_partitions(spark),
        min(size_bytes // file_bytes, max_files),
    )


def estimate_sorted_file_count(df: DataFrame) -> int:
    """Return ``file_count``, raised if needed so each file can be sorted in memory regardless of compression ratio."""
    num_sort_partitions = (
        math.ceil(df.count() / _ROWS_PER_SORT) if is_file_scan(df) else 1
    )
    return max(file_count(df), min(num_sort_partitions, _MAX_FILES))
