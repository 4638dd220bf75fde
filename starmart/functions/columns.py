"""Small helpers for building column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit, pmod, struct

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, returning an existing ``Column`` unchanged."""
    return col(column) if isinstance(column, str) else column


def nulls_last_key(*columns: ColumnOrName) -> Column:
    """Build a struct sort key over ``columns`` (ascending, nulls last) for use in ``min_by`` and ``max_by``."""
    fields = []
    for index, column in enumerate(map(as_column, columns)):
        fields += [
            column.isNull().alias(f"null_{index}"),
            column.alias(f"value_{index}"),
        ]
    return struct(*fields)


def sum_or_zero(column: ColumnOrName) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return coalesce(F.sum(column), lit(0))


def floor_to_multiple(column: ColumnOrName, step: int) -> Column:
    """Round down to a multiple of ``step``. Rounding is toward negative infinity, so -0.5 gives ``-step``."""
    floored = floor(column)
    return (floored - pmod(floored, lit(step))).cast("int")


def is_positive_and_finite(column: ColumnOrName) -> Column:
    """Check that a double is positive and finite. Spark orders NaN above infinity, so one bound excludes both."""
    value = as_column(column)
    return (value > 0) & (value < float("inf"))
