"""Validate a table's data files against its declared sort and distribution keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_distinct, count_if, floor, lit

from starmart.operators.sequences import with_next
from starmart.warehouse.store import Warehouse
from starmart.warehouse.tables import Table

_ROWS_PER_BLOCK = 100_000


def measure_layout(warehouse: Warehouse, table: Table) -> DataFrame:
    """Return one row with the declared layout, row and file counts, and two violation counts that should be 0.

    ``unsorted_files`` counts files not in ascending sort key order, and ``split_keys`` counts distribution key
    values that span multiple files. Each is null if the table does not declare the corresponding key.
    """
    table_df = warehouse.read(table)
    files = table_df.inputFiles()
    indexed_df = table_df.withColumns(
        {
            "_file": col("_metadata.file_name") if files else lit(""),
            "_index": col("_metadata.row_index") if files else lit(0),
        }
    )
    null_long = lit(None).cast("long")
    return table_df.agg(count("*").alias("row_count")).select(
        lit(table.name).alias("table_name"),
        lit(table.distribution.value).alias("dist_style"),
        lit(table.dist_key).cast("string").alias("dist_key"),
        lit(table.sort_key).cast("string").alias("sort_key"),
        "row_count",
        (
            _count_unsorted_files(indexed_df, table.sort_key)
            if table.sort_key
            else null_long
        ).alias("unsorted_files"),
        (
            _count_split_keys(indexed_df, table.dist_key)
            if table.dist_key
            else null_long
        ).alias("split_keys"),
        lit(len(files)).cast("long").alias("file_count"),
    )


def _count_unsorted_files(df: DataFrame, sort_key: str) -> Column:
    block_id = floor(col("_index") / _ROWS_PER_BLOCK)
    adjacent_rows = with_next(
        df.select("_file", "_index", sort_key),
        ["_file"],
        ["_index"],
        block_id,
        [sort_key],
    )
    return (
        adjacent_rows.filter(col(sort_key) > col(f"next.{sort_key}"))
        .agg(count_distinct("_file"))
        .scalar()
    )


def _count_split_keys(df: DataFrame, dist_key: str) -> Column:
    files_per_key = df.groupBy(dist_key).agg(count_distinct("_file").alias("files"))
    return files_per_key.agg(count_if(col("files") > 1)).scalar()
