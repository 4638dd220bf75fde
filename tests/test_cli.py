"""End-to-end tests for the CLI commands. The malformed log line is synthetic test data."""

import json

import pyarrow.parquet as pq
import pytest

from starmart.cli import main
from tests.builders import (
    LOG_KEYS,
    make_event,
    log_line,
    song,
    make_song_json,
    write_files,
)


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args, status=0) -> str:
        assert main([str(arg) for arg in args]) == status
        captured = capsys.readouterr()
        return captured.err if status else captured.out

    return run_cli


def test_end_to_end_from_raw_files_to_reports(run, tmp_path):
    files = {
        "logs/day.json": f"{log_line(make_event())}\nno json",
        "songs/A/one.json": make_song_json(song()),
        "paths.json": json.dumps({"jsonpaths": [f"$['{key}']" for key in LOG_KEYS]}),
    }
    raw_dir = write_files(tmp_path / "raw", files)
    warehouse_args = ["--warehouse", tmp_path / "warehouse"]
    etl_args = [
        "etl",
        *warehouse_args,
        "--logs",
        raw_dir + "logs",
        "--songs",
        raw_dir + "songs",
        "--path-spec",
        raw_dir + "paths.json",
    ]

    assert "no table" in run("reports", *warehouse_args, status=1)
    assert "7 empty tables" in run("reset", *warehouse_args)
    assert "1 records for staging_events were rejected" in run(*etl_args, status=1)
    assert "no json" in run("errors", *warehouse_args)
    assert "fact_songplays               1 rows" in run(
        *etl_args, "--max-errors", "any"
    )
    assert "Lantern  1" in run("reports", *warehouse_args)
    assert "malformed" in run("errors", *warehouse_args, "--summary")
    assert "|18              |user_id" in run(
        "columns", *warehouse_args, "staging_events"
    )
    assert "foreign" in run("audit", *warehouse_args)
    assert "Northtown" in run(
        "sql",
        *warehouse_args,
        "SELECT location FROM fact_songplays JOIN dim_times USING (start_time)",
    )


def test_incremental_update_matches_full_rebuild(run, tmp_path):
    unmatched_event = make_event(song="Late", ts=1)
    new_user_event = make_event(song="Late", user_id=2, ts=2)
    files = {
        "one/logs/a.json": f"{log_line(make_event())}\n{log_line(unmatched_event)}",
        "one/songs/a.json": make_song_json(song()),
        "two/logs/a.json": f"{log_line(make_event())}\n{log_line(new_user_event)}",
        "two/songs/a.json": make_song_json(
            song(title="Late", song_id="SO2", artist_id="AR2")
        ),
    }
    raw_dir = write_files(tmp_path / "raw", files)
    warehouse_args = ["--warehouse", tmp_path / "warehouse"]
    run(
        "etl",
        *warehouse_args,
        "--logs",
        raw_dir + "one/logs",
        "--songs",
        raw_dir + "one/songs",
    )

    update_output = run(
        "update",
        *warehouse_args,
        "--logs",
        raw_dir + "two/logs",
        "--songs",
        raw_dir + "two/songs",
        "--delivery",
        "two",
    )

    assert "fact_songplays               3 rows" in update_output
    assert run("rebuild", *warehouse_args) == update_output


@pytest.mark.parametrize("command", ["load-new", "stream-logs"])
def test_incremental_commands_are_idempotent_and_reload_after_reset(
    run, tmp_path, command
):
    logs_dir = write_files(tmp_path / "logs", {"a.json": log_line(make_event())})
    warehouse_args = ["--warehouse", tmp_path / "w"]
    for reset_first in (False, False, True):
        if reset_first:
            run("reset", *warehouse_args)
        run(command, *warehouse_args, "--logs", logs_dir)
        assert "|1  |" in run(
            "sql", *warehouse_args, "SELECT count(*) AS n FROM staging_events"
        )


def test_named_queries_can_be_listed_and_exported(spark, run, data_root, tmp_path):
    assert "top_songs" in run("list")
    run(
        "query",
        "top_songs",
        "--data",
        data_root / "sf0.001",
        "--output",
        tmp_path / "result",
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 10


def test_loaders_skip_files_staged_by_other_loaders(run, tmp_path):
    raw_dir = write_files(tmp_path / "raw", {"songs/a.json": make_song_json(song())})
    warehouse_args = ["--warehouse", tmp_path / "w"]
    commands = [
        ["etl", "--songs", raw_dir + "songs"],
        ["load-new"],
        ["stream-logs"],
        ["load-new"],
    ]
    for expected_count, (file_stem, command) in enumerate(
        zip(["a", "_b", "c", "d"], commands, strict=True), start=1
    ):
        write_files(
            tmp_path / "raw", {f"logs/{file_stem}.json": log_line(make_event())}
        )
        run(*command, *warehouse_args, "--logs", raw_dir + "logs/")
        assert f"|{expected_count}  |" in run(
            "sql", *warehouse_args, "SELECT count(*) AS n FROM staging_events"
        )
    run("compact", *warehouse_args, "staging_events")
    for command in ("stream-logs", "load-new"):
        run(command, *warehouse_args, "--logs", raw_dir + "logs/")
    assert "|4  |" in run(
        "sql", *warehouse_args, "SELECT count(*) AS n FROM staging_events"
    )


def test_etl_options_sql_insert_publish_and_purge(run, tmp_path):
    plays = [make_event(ts=1), make_event(ts=2, level="paid", length=202.0)]
    raw_dir = write_files(
        tmp_path,
        {
            "logs/a.json": "\n".join(map(log_line, plays)),
            "songs/a.json": make_song_json(song()),
        },
    )
    warehouse_args = ["--warehouse", tmp_path / "w"]
    etl_options = ["--duration-tolerance", 2, "--latest-users"]

    etl_output = run(
        "etl",
        *warehouse_args,
        "--logs",
        raw_dir + "logs",
        "--songs",
        raw_dir + "songs",
        *etl_options,
    )
    assert (
        "fact_songplays               1 rows" in etl_output
        and "dim_users                    1 rows" in etl_output
    )
    assert "only queries" in run(
        "sql", *warehouse_args, "INSERT INTO dim_users TABLE dim_users", status=1
    )
    assert "dim_users                    2 rows" in run(
        "sql", *warehouse_args, "TABLE dim_users", "--into", "dim_users"
    )
    assert "songplays_wide has 2 rows" in run(
        "publish", *warehouse_args, "songplays_wide"
    )
    assert "|songplays_wide|2  " in run(
        "purge", *warehouse_args, "--cutoff", "2020-01-01"
    )


def test_reset_lists_directories_that_need_manual_deletion(spark, tmp_path, capsys):
    warehouse_args = ["--warehouse", str(tmp_path / "w")]
    logs_dir = write_files(tmp_path / "logs", {"a.json": log_line(make_event())})
    main(["load-new", *warehouse_args, "--logs", logs_dir])
    main(["reset", *warehouse_args])
    assert (
        f"yours to delete: file:{tmp_path}/w/staging_events\n"
        in capsys.readouterr().err
    )


def test_exported_history_is_globally_sorted_in_file_name_order(
    run, data_root, tmp_path
):
    run(
        "query",
        "user_history_sorted",
        "--data",
        data_root / "sf0.01",
        "--output",
        tmp_path / "history",
    )
    files = sorted((tmp_path / "history").glob("*.parquet"))
    positions = [
        position
        for file in files
        for position in pq.read_table(file)["position"].to_pylist()
    ]
    assert len(files) > 1 and positions == list(range(1, len(positions) + 1))
