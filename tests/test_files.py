import pytest
from starmart.sources.files import (
    read_lines,
    relative_path,
    with_line_numbers,
    with_read_order,
)
from starmart.storage.paths import SharedPath
from starmart.storage.scratch import materialize
from tests.builders import settings, write_files
from tests.comparing import assert_same_rows

RECORDS_SCHEMA = "file_path string, line_no bigint, raw_record string"


def read_numbered_lines(root: SharedPath):
    lines_df = materialize(with_read_order(read_lines(root.spark, f"{root}/")))
    return with_line_numbers(lines_df, lines_df).select(
        relative_path(root), "line_no", "raw_record"
    )


@pytest.mark.parametrize(
    ("prefix", "expected"),
    [
        ("logs", "abcd"),
        ("logs/", "abc"),
        ("logs/03/day-2", "ab"),
        ("logs/03/day-21.json", "a"),
        ("LOGS", ""),
        ("l*", ""),
        ("missing/", ""),
    ],
)
def test_prefix_is_literal_and_matches_partial_names(spark, tmp_path, prefix, expected):
    files = {
        "logs/03/day-21.json": "a",
        "logs/03/day-2/x/y.json": "b",
        "logs/03/day-3.json": "c",
        "logs2/z": "d",
    }
    lines_df = read_lines(
        spark,
        write_files(tmp_path, files | {"logs/_temporary/half.json": "e"}) + prefix,
    )
    assert sorted(row.raw_record for row in lines_df.collect()) == list(expected)


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    lines = {
        name: [f"{name} {index}" * (index % 3) for index in range(900)]
        for name in ("a.json", "b.json")
    }
    prefix = write_files(
        tmp_path,
        {name: "\n".join(file_lines) + "\n" for name, file_lines in lines.items()},
    )
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "2000",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        assert read_lines(spark, prefix).select("split_start").distinct().count() > 3
        actual_df = read_numbered_lines(SharedPath(spark, str(tmp_path)))
    assert_same_rows(
        actual_df,
        [(name, *line) for name in lines for line in enumerate(lines[name], start=1)],
    )
