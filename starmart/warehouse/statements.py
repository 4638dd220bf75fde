"""Runs user SQL read-only against warehouse tables, so it cannot bypass the warehouse's write path."""

from collections.abc import Mapping, Sequence
from uuid import uuid4

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starmart.warehouse.tables import Table


class InvalidStatementError(ValueError):
    """Raised when a SQL statement is not a query, or its result does not match the target columns."""


def run_select(
    spark: SparkSession, query: str, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Run a query against the named DataFrames in ``tables``, without affecting the session's tables and views."""
    query = query.strip().rstrip(";")
    try:
        spark._jsparkSession.sessionState().sqlParser().parsePlan(f"({query}\n)")
    except ParseException as error:
        raise InvalidStatementError(
            f"only queries can be run; to write, insert a query's result. {error}"
        ) from error
    views = {name: f"starmart_{uuid4().hex}" for name in tables}
    ctes = ", ".join(f"{name} AS (TABLE {view})" for name, view in views.items())
    try:
        for name, view in views.items():
            tables[name].createTempView(view)
        return spark.sql(f"WITH {ctes} ({query}\n)" if views else query)
    finally:
        for view in views.values():
            spark.catalog.dropTempView(view)


def align_to_table_columns(
    df: DataFrame, table: Table, columns: Sequence[str] | None
) -> DataFrame:
    """Rename the columns of ``df`` by position, and add the table's remaining input columns as nulls."""
    input_columns = [field.name for field in table.supplied_fields]
    columns = input_columns if columns is None else list(columns)
    if len(set(columns) & set(input_columns)) < len(columns):
        raise InvalidStatementError(
            f"name each column at most once, out of {', '.join(input_columns)}"
        )
    if len(df.columns) != len(columns):
        raise InvalidStatementError(
            f"the query gives {len(df.columns)} columns for {len(columns)}: {', '.join(columns)}"
        )
    return df.toDF(*columns).withColumns(
        {name: lit(None) for name in input_columns if name not in columns}
    )
