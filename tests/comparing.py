"""Helpers for comparing Spark results against reference SQL run by DuckDB on the same dataset."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path
from urllib.parse import unquote, urlsplit

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from starmart.sources.dataset import SCHEMAS


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run ``sql`` with the dataset's tables registered as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in SCHEMAS:
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def tuples(table: pa.Table | DataFrame) -> list[tuple]:
    """Collect the rows as plain tuples, preserving order."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def assert_same_rows(
    actual: pa.Table | DataFrame, expected: Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, counting duplicates and comparing doubles to nine significant digits."""
    actual_rows = sorted(tuples(actual), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        )
        assert rows_match, f"found {actual_row}, wanted {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, wanted {len(expected_rows)}"


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``result_df`` has the same column names, types and rows as the SQL result."""
    actual = result_df.toArrow()
    expected = run_sql(data_dir, sql)
    actual_schema, expected_schema = (
        [(field.name, field.type) for field in table.schema]
        for table in (actual, expected)
    )
    assert (
        actual_schema == expected_schema
    ), f"found columns {actual_schema}, wanted {expected_schema}"
    assert_same_rows(actual, tuples(expected))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain("formatted")``."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def get_input_files(df: DataFrame) -> list[str]:
    """Return the sorted local paths of the input files of ``df``."""
    return sorted(unquote(urlsplit(uri).path) for uri in df.inputFiles())


def _sort_key(row: tuple) -> tuple:
    non_float_key = [
        (value is None, str(value)) for value in row if not isinstance(value, float)
    ]
    return non_float_key, [
        (math.isnan(value), 0 if math.isnan(value) else value)
        for value in row
        if isinstance(value, float)
    ]


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right
