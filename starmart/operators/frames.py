"""Helpers for building, filtering and estimating the size of DataFrames."""

import json
from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def literal_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from Python rows, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def literal_array(values: Sequence[int]) -> Column:
    """Build an array of longs. Parsing it from JSON keeps it a single literal regardless of length."""
    return from_json(lit(json.dumps(values)), "array<bigint>")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def filter_non_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return df.where(" AND ".join(f"{name} IS NOT NULL" for name in columns))


def prepend_literal_columns(df: DataFrame, **literals: object) -> DataFrame:
    """Prepend literal columns to ``df``, to identify the source of each row in a union."""
    return df.select(*(lit(value).alias(name) for name, value in literals.items()), "*")


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate. It is based on file sizes and greatly overestimates after a join."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_file_scan(df: DataFrame) -> bool:
    """Check whether ``df`` only projects or filters files, so its size is known and a reread recomputes nothing."""
    plan = df._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    return plan.nodeName() == "LogicalRelation"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    return spark._jsparkSession.sessionState().conf().numShufflePartitions()
