"""Compares a corpus query result against reference SQL run by DuckDB on the same documents."""

from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tests.comparing import assert_same_rows, tuples


def assert_matches_corpus_sql(result_df: DataFrame, data_dir: Path, sql: str) -> None:
    with duckdb.connect() as connection:
        connection.read_parquet(str(data_dir / "documents.parquet")).create_view(
            "documents"
        )
        expected = connection.sql(sql).to_arrow_table()
    actual = result_df.toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(actual, tuples(expected))
