"""Global sorting and consecutive row numbering without moving all rows to a single partition."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    get,
    lit,
    monotonically_increasing_id,
    shiftrightunsigned,
    spark_partition_id,
    timestamp_diff,
    when,
    xxhash64,
)

from starmart.functions.columns import ColumnOrName
from starmart.operators.codebook import DictionaryEncoder
from starmart.operators.frames import estimate_size_bytes, literal_array
from starmart.operators.joins import row_hash
from starmart.storage.scratch import checkpoint_reliably

TIE_BREAKER = "_tie"

# monotonically_increasing_id() stores a row's index within its partition in the lower 33 bits.
_INDEX_MASK = (1 << 33) - 1
_SAMPLES_PER_PARTITION = 40
# Rough estimate used to size the sample; it affects only the balance of the range partitions.
_STORED_BYTES_PER_ROW = 8
_TIE_BREAKER_BITS = 12


def sort_across_partitions(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    partitions: int | None = None,
    encoder: DictionaryEncoder | None = None,
) -> DataFrame:
    """Sort globally by range partitioning and then sorting within each partition.

    A plain ``orderBy`` sends all rows with the same sort key to one task. Here ties are broken by row hash and then
    by input partition id, so even large groups of duplicates are split. String columns handled by ``encoder`` are
    shuffled and sorted as numeric codes, so ``order_by`` must not reference them.
    """
    if encoder:
        return encoder.unpack(
            sort_across_partitions(encoder.pack(df), order_by, partitions)
        )
    tagged = df.withColumns({"_hash": row_hash(df), "_origin": spark_partition_id()})
    range_keys = [*order_by, "_hash", "_origin"]
    partitioned = (
        tagged.repartitionByRange(partitions, *range_keys)
        if partitions
        else tagged.repartitionByRange(*range_keys)
    )
    return partitioned.sortWithinPartitions(*order_by, "_hash").drop("_hash", "_origin")


def number_checkpointed_rows(
    df: DataFrame, output_column: str, start: int = 0, step: int = 1
) -> DataFrame:
    """Prepend row numbers ``start``, ``start + step``, ... in the existing row order.

    ``df`` is read twice and must be identical both times, so it has to be a checkpointed DataFrame or a filter of
    one. Only one count per partition is collected, and no rows are shuffled.
    """
    partition_sizes = dict(df.groupBy(spark_partition_id()).count().collect())
    return _prepend_row_numbers(df, partition_sizes, output_column, start, step)


def number_rows(
    df: DataFrame,
    output_column: str,
    order_by: Sequence[ColumnOrName],
    start: int = 0,
    step: int = 1,
    partitions: int | None = None,
) -> DataFrame:
    """Sort by ``order_by`` and prepend gap-free row numbers. The result is independent of the input partitioning."""
    return number_checkpointed_rows(
        checkpoint_reliably(sort_across_partitions(df, order_by, partitions)),
        output_column,
        start,
        step,
    )


def number_by_time(
    df: DataFrame,
    output_column: str,
    time_column: str,
    partitions: int,
    start: int = 0,
    dictionary_columns: Sequence[str] = (),
) -> DataFrame:
    """Sort a file-backed DataFrame by a non-null timestamp column and prepend gap-free row numbers.

    Range boundaries and exact partition sizes are computed from just that column and ``TIE_BREAKER``, which must have
    been added by ``with_tie_breaker``. Full rows are therefore read once and need no checkpoint after the shuffle.
    The repetitive string columns listed in ``dictionary_columns`` are dictionary-encoded for the shuffle.
    """
    bucketed = df.withColumn("_range", lit(0))
    partition_sizes = {}
    if partitions > 1:
        micros = timestamp_diff(
            "MICROSECOND", lit("1970-01-01").cast("timestamp_ntz"), time_column
        )
        estimated_rows = estimate_size_bytes(df) // _STORED_BYTES_PER_ROW
        bucketed = _assign_range_partitions(
            bucketed.withColumn("_time", micros), partitions, estimated_rows
        ).drop("_time")
        partition_sizes = dict(bucketed.groupBy("_range").count().collect())
    encoder = DictionaryEncoder(df, dictionary_columns if partitions > 1 else ())
    partitioned = encoder.unpack(
        encoder.pack(bucketed.drop(TIE_BREAKER)).repartitionById(partitions, "_range")
    ).drop("_range")
    return _prepend_row_numbers(
        partitioned.sortWithinPartitions(time_column, row_hash(partitioned)),
        partition_sizes,
        output_column,
        start,
        1,
    )


def with_tie_breaker(df: DataFrame) -> DataFrame:
    """Add ``TIE_BREAKER``, a short hash that lets rows with equal timestamps, even duplicates, span partitions."""
    combined_hash = xxhash64(row_hash(df), spark_partition_id())
    return df.withColumn(
        TIE_BREAKER, shiftrightunsigned(combined_hash, 64 - _TIE_BREAKER_BITS)
    )


def _assign_range_partitions(
    df: DataFrame, partitions: int, estimated_rows: int
) -> DataFrame:
    """Set ``_range``, initially 0, to each row's partition index by binary search over sampled boundaries."""
    fraction = min(1.0, _SAMPLES_PER_PARTITION * partitions / max(estimated_rows, 1))
    sample = df.select("_time", TIE_BREAKER).sample(fraction, seed=0).toArrow()
    sample = sample.sort_by([(name, "ascending") for name in sample.column_names])
    if not len(sample):
        return df
    bounds = sample.take(
        [len(sample) * index // partitions for index in range(partitions)]
    )
    time_bounds, tie_bounds = (
        literal_array(column.to_pylist()) for column in bounds.columns
    )
    for power in reversed(range((partitions - 1).bit_length())):
        probe = col("_range") + (1 << power)
        time_bound = get(time_bounds, probe)
        tie_bound = get(tie_bounds, probe)
        at_or_above_bound = (col("_time") > time_bound) | (
            (col("_time") == time_bound) & (col(TIE_BREAKER) >= tie_bound)
        )
        df = df.withColumn(
            "_range", when(at_or_above_bound, probe).otherwise(col("_range"))
        )
    return df


def _prepend_row_numbers(
    df: DataFrame,
    partition_sizes: Mapping[int, int],
    output_column: str,
    start: int,
    step: int,
) -> DataFrame:
    offsets = list(
        accumulate(
            (
                partition_sizes.get(index, 0)
                for index in range(max(partition_sizes, default=0))
            ),
            initial=0,
        )
    )
    offset = get(literal_array(offsets), spark_partition_id())
    index = offset + monotonically_increasing_id().bitwiseAND(_INDEX_MASK)
    return df.select((start + step * index).alias(output_column), "*")
