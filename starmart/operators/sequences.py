"""``lead``, ``lag``, ``last`` and ``row_number`` for skewed keys that may have too many rows for one task.

Each key's rows are split into buckets, such as hourly intervals, that are windowed independently. A second window
per key then handles bucket boundaries, processing at most two rows per bucket.

In all functions, ``order_by`` must be unique within a key and ``bucket`` must be non-decreasing in that order.
The keys, ordering columns and bucket must all be non-null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    isnotnull,
    last,
    lead,
    max_by,
    row_number,
    struct,
    when,
)


def with_next(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    bucket: Column,
    columns: Sequence[str],
) -> DataFrame:
    """Add ``next``, a struct of ``columns`` from the key's next row, or null for its last row."""
    return _with_adjacent_row(
        df, keys, [asc(name) for name in order_by], bucket, columns, "next"
    )


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    bucket: Column,
    columns: Sequence[str],
) -> DataFrame:
    """Add ``previous``, a struct of ``columns`` from the key's previous row, or null for its first row."""
    return _with_adjacent_row(
        df, keys, [desc(name) for name in order_by], bucket, columns, "previous"
    )


def _with_adjacent_row(
    df: DataFrame,
    keys: Sequence[str],
    order_by: list[Column],
    bucket: Column,
    columns: Sequence[str],
    output_column: str,
) -> DataFrame:
    adjacent_row = lead(struct(*columns))
    bucket_window = Window.partitionBy(*keys, "_bucket").orderBy(order_by)
    windowed = df.withColumn("_bucket", bucket).withColumns(
        {
            output_column: adjacent_row.over(bucket_window),
            "_opens": row_number().over(bucket_window) == 1,
        }
    )
    is_bucket_end = col(output_column).isNull()
    bucket_ends = (
        windowed.filter(col("_opens") | is_bucket_end)
        .withColumn(
            "_across", adjacent_row.over(Window.partitionBy(*keys).orderBy(order_by))
        )
        .filter(is_bucket_end)
        .select(*df.columns, col("_across").alias(output_column))
    )
    return (
        windowed.filter(~is_bucket_end)
        .select(*df.columns, output_column)
        .unionByName(bucket_ends)
    )


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    bucket: Column,
    output_column: str,
) -> DataFrame:
    """Add the 1-based row number within each key as ``output_column``."""
    bucketed = df.withColumn("_bucket", bucket)
    preceding_count = F.sum("count").over(
        Window.partitionBy(*keys).orderBy("_bucket")
    ) - col("count")
    offsets = (
        bucketed.groupBy(*keys, "_bucket")
        .count()
        .select(*keys, "_bucket", preceding_count.alias("_earlier"))
    )
    bucket_row_number = row_number().over(
        Window.partitionBy(*keys, "_bucket").orderBy(*order_by)
    )
    joined = bucketed.join(offsets, [*keys, "_bucket"])
    return joined.select(
        *df.columns, (col("_earlier") + bucket_row_number).alias(output_column)
    )


def forward_fill(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    bucket: Column,
    column: str,
) -> DataFrame:
    """Fill nulls in ``column`` with the last preceding non-null value for the same key."""
    bucketed = df.withColumn("_bucket", bucket)
    last_value = max_by(column, when(isnotnull(column), struct(*order_by))).alias(
        "_closing"
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    fill_values = bucketed.groupBy(*keys, "_bucket").agg(last_value)
    fill_values = fill_values.select(
        *keys,
        "_bucket",
        last("_closing", ignorenulls=True).over(preceding_window).alias("_carried")
    )
    bucket_fill = last(column, ignorenulls=True).over(
        Window.partitionBy(*keys, "_bucket").orderBy(*order_by)
    )
    filled = bucketed.join(fill_values, [*keys, "_bucket"]).withColumn(
        column, coalesce(bucket_fill, "_carried")
    )
    return filled.select(*df.columns)
