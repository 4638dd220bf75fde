"""Tests for the results and physical plans of every query on sample, edge-case and empty datasets.

The edge-case dataset also runs with broadcast joins disabled to cover the code path used for large tables.
"""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from starmart.queries.maintenance import ROWS_PER_APPEND_SQL
from starmart.queries.registry import all_queries
from starmart.queries.star_schema import FACT_SONGPLAYS_WITHOUT_KEY_SQL
from tests.awkward_data import path_specs
from tests.builders import write_dataset
from tests.comparing import assert_matches_sql, get_physical_plan

QUERIES = all_queries()
# Reference SQL and columns to ignore for queries with implementation-dependent values, such as surrogate keys.
PARTIAL_SQL = {
    "fact_songplays": (FACT_SONGPLAYS_WITHOUT_KEY_SQL, ["songplay_id"]),
    "compact_table": (ROWS_PER_APPEND_SQL, ["files_before", "files_after"]),
}
SLOW_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


def check_plan(df: DataFrame) -> None:
    plan = get_physical_plan(df)
    assert not [operator for operator in SLOW_OPERATORS if operator in plan]


def check(spark: SparkSession, name: str, data_dir: str) -> None:
    actual_df = QUERIES[name].run(spark, data_dir)
    check_plan(actual_df)
    if name in PARTIAL_SQL:
        sql, ignored_columns = PARTIAL_SQL[name]
        assert_matches_sql(actual_df.drop(*ignored_columns), data_dir, sql)
    elif QUERIES[name].sql:
        assert_matches_sql(actual_df, data_dir, QUERIES[name].sql)
    else:
        # Smoke test only: other test modules validate the results of these queries.
        actual_df.toArrow()


@pytest.fixture(scope="module")
def checked_writes(spark) -> Iterator[None]:
    """Patch Parquet writes and checkpoints so that intermediate physical plans are checked too."""
    dataframe_cls = type(spark.range(0))
    write = DataFrameWriter.parquet
    checkpoint = dataframe_cls.checkpoint
    with (
        patch.object(
            DataFrameWriter,
            "parquet",
            lambda writer, path: check_plan(writer._df) or write(writer, path),
        ),
        patch.object(
            dataframe_cls, "checkpoint", lambda df: check_plan(df) or checkpoint(df)
        ),
    ):
        yield


@pytest.fixture(scope="module")
def checks(
    request, spark, data_root, awkward, tmp_path_factory, checked_writes
) -> Iterator[dict[tuple, Future]]:
    """Run the selected checks in a thread pool, since a single query on tiny data leaves most cores idle."""
    data_dirs = {
        "sample": str(data_root / "sf0.001"),
        "awkward": awkward,
        "shuffled": awkward,
        "empty": write_dataset(
            tmp_path_factory.mktemp("empty"), {"path_specs": path_specs()}
        ),
    }
    sessions = dict.fromkeys(data_dirs, spark) | {"shuffled": spark.newSession()}
    sessions["shuffled"].conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    cases = [
        item.callspec.params
        for item in request.session.items
        if "checks" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (name, dataset): pool.submit(check, sessions[dataset], name, data_dirs[dataset])
        for name, dataset in ((case["name"], case["dataset"]) for case in cases)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("dataset", ["sample", "awkward", "shuffled", "empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query(checks, name, dataset):
    checks[name, dataset].result()
