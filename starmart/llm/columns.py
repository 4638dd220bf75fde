"""Column helpers for operators that accept DataFrames with arbitrary extra columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit


def text_bytes(column: str = "text") -> Column:
    """Encode a text column as UTF-8 bytes, treating nulls as empty strings."""
    return coalesce(col(column).cast("string"), lit("")).cast("binary")


def temp_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = "_work"
    while name in existing_names:
        name += "_"
    return name
