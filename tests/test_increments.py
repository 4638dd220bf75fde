"""Idempotency and failure recovery tests for incremental jobs. The malformed log line is synthetic test data."""

from dataclasses import replace
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from starmart.functions.times import timestamp_literal
from starmart.plans import merges, summaries
from starmart.plans.etl import RunAttempt, Sources
from starmart.plans.file_loads import load_new_log_files
from starmart.plans.maintenance import compact
from starmart.sources.path_spec import DEFAULT_EVENT_SPEC
from starmart.warehouse.tables import (
    PROCESSED_FILES,
    LOAD_ERRORS,
    STAGING_EVENTS,
)
from tests.builders import (
    iso_to_epoch_ms,
    make_event,
    make_events_df,
    log_line,
    song,
    make_songs_df,
    write_files,
)
from tests.comparing import assert_same_rows, tuples
from tests.faults import killed_before_commit


def test_each_file_is_loaded_atomically_and_only_once(warehouse, tmp_path):
    assert load_new_log_files(warehouse, f"{tmp_path}/logs/", DEFAULT_EVENT_SPEC) == 0
    files = {
        "a.json": log_line(make_event(ts=1)),
        "b.json": log_line(make_event(ts=2)) + "\nno json",
        "c.json": "\n",
    }
    prefix = write_files(tmp_path / "logs", files)
    assert (
        load_new_log_files(warehouse, prefix, DEFAULT_EVENT_SPEC, files_per_batch=2)
        == 3
    )
    write_files(
        tmp_path / "logs",
        {"a.json": "changed later", "d.json": log_line(make_event(ts=4))},
    )
    assert load_new_log_files(warehouse, prefix, DEFAULT_EVENT_SPEC) == 1
    assert load_new_log_files(warehouse, prefix, DEFAULT_EVENT_SPEC) == 0

    processed_df = warehouse.read(PROCESSED_FILES).selectExpr(
        "right(file_path, 6)", "run_no", "status"
    )
    expected = [
        ("a.json", 2, "loaded"),
        ("b.json", 2, "failed"),
        ("c.json", 2, "loaded"),
        ("d.json", 3, "loaded"),
    ]
    assert_same_rows(processed_df, expected)
    assert_same_rows(warehouse.read(STAGING_EVENTS).select("ts"), [(1,), (4,)])
    assert tuples(warehouse.read(LOAD_ERRORS).select("line_no", "raw_record")) == [
        (2, "no json")
    ]


@pytest.mark.parametrize("stopped_at", ["handled_files", "staging_events"])
def test_interrupted_file_load_resumes_after_new_files_arrive(
    warehouse, tmp_path, stopped_at
):
    prefix = write_files(
        tmp_path / "logs", {"a.json": log_line(make_event(ts=1)), "bad.json": "no json"}
    )
    with killed_before_commit(stopped_at):
        load_new_log_files(warehouse, prefix, DEFAULT_EVENT_SPEC)
    write_files(tmp_path / "logs", {"b.json": log_line(make_event(ts=2))})
    load_new_log_files(warehouse, prefix, DEFAULT_EVENT_SPEC)

    assert_same_rows(warehouse.read(STAGING_EVENTS).select("ts"), [(1,), (2,)])
    assert (
        warehouse.read(PROCESSED_FILES).count(),
        warehouse.read(LOAD_ERRORS).count(),
    ) == (3, 1)


def test_merge_users_ignores_late_events_and_is_atomic(spark, warehouse):
    users = merges.current_users(warehouse)
    existing = [(1, 5), (2, 5), (3, None)]
    merges.merge_users(
        users,
        make_events_df(
            spark, [make_event(user_id=user, ts=ts) for user, ts in existing]
        ),
    )
    before = tuples(users.read())
    incoming = [(1, 5), (2, 6), (3, 1), (4, None)]
    batch_df = make_events_df(
        spark, [make_event(user_id=user, ts=ts, level="paid") for user, ts in incoming]
    )

    with killed_before_commit("current_users"):
        merges.merge_users(users, batch_df)
    assert_same_rows(users.read(), before)

    actions_df = merges.merge_users(users, batch_df)
    assert_same_rows(
        actions_df, [(1, "kept"), (2, "updated"), (3, "updated"), (4, "inserted")]
    )
    assert {row.action for row in merges.merge_users(users, batch_df).collect()} == {
        "kept"
    }
    assert_same_rows(
        users.read().select("user_id", "level"),
        [(1, "free"), (2, "paid"), (3, "paid"), (4, "paid")],
    )


def test_merge_songs_replaces_entire_existing_row(spark, warehouse):
    songs = merges.get_current_songs_table(warehouse)
    songs.upsert(make_songs_df(spark, [song()]))
    file_metadata = {
        "modified_at": timestamp_literal(datetime(2020, 4, 1)),
        "file_path": col("title"),
    }
    batch_df = make_songs_df(
        spark, [song(title="b", year=None), song(title="a")]
    ).withColumns(file_metadata)

    assert tuples(merges.merge_songs(songs, batch_df)) == [("SO1", "updated")]
    assert tuples(merges.merge_songs(songs, batch_df)) == [("SO1", "unchanged")]
    assert tuples(songs.read().select("title", "year")) == [("b", None)]


def delivery(folder, song_records: list[str], events: list[dict]) -> Sources:
    files = {f"songs/{index}.json": record for index, record in enumerate(song_records)}
    root = write_files(
        folder, files | {"logs/day.json": "\n".join(map(log_line, events))}
    )
    return Sources(root + "logs", root + "songs", DEFAULT_EVENT_SPEC)


def test_refresh_overwrites_only_affected_dates(spark, warehouse):
    first = make_event(ts=iso_to_epoch_ms("2020-03-01"))
    second = make_event(ts=iso_to_epoch_ms("2020-03-02"))
    staged_df = make_events_df(spark, [first, second])
    summary = summaries.get_daily_artist_plays_table(warehouse)
    summary.replace_dates(summaries.aggregate_daily_artist_plays(staged_df), "initial")
    batch_df = make_events_df(
        spark, [first, first | {"status": 307}, second | {"page": "Home"}]
    )

    summaries.refresh_daily_artist_plays(summary, staged_df, batch_df, "late")

    expected = [(date(2020, 3, 1), 2, 1, "late"), (date(2020, 3, 2), 1, 1, "initial")]
    assert_same_rows(summary.read().drop("artist"), expected)
