"""Tests for stream recovery after a failure during a micro-batch. The malformed log line is synthetic."""

from datetime import datetime

import pytest

from starmart.functions.times import MINUTE_MS
from starmart.sources.files import stream_lines
from starmart.sources.path_spec import DEFAULT_EVENT_SPEC
from starmart.streaming.counts import HourlyPlaysJob, TrendingTracksJob
from starmart.streaming.ingest import FactIngestJob, LogIngestJob
from starmart.streaming.listeners import SessionizationJob, UserStateJob
from starmart.warehouse.tables import FACT_SONGPLAYS, LOAD_ERRORS, STAGING_EVENTS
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


@pytest.fixture
def feed(spark, tmp_path):
    """Return a helper that writes events and runs a job, optionally after a run that fails before a given commit."""
    input_dir = str(tmp_path / "inbox")

    def process_events(job, events, killed_at=None):
        make_events_df(spark, events).coalesce(1).write.mode("append").parquet(
            input_dir
        )
        stream_df = spark.readStream.schema(STAGING_EVENTS.schema).parquet(input_dir)
        if killed_at:
            with killed_before_commit(killed_at):
                job.catch_up(stream_df)
        job.catch_up(stream_df)

    return process_events


def test_log_lines_are_ingested_exactly_once_after_crash(spark, warehouse, tmp_path):
    job = LogIngestJob(warehouse, DEFAULT_EVENT_SPEC)
    prefix = write_files(
        tmp_path / "logs", {"03/a.json": f"{log_line(make_event(ts=1))}\n\nno json"}
    )
    with killed_before_commit("staging_events"):
        job.catch_up(stream_lines(spark, prefix))
    write_files(
        tmp_path / "logs",
        {f"04/{ts}.json": log_line(make_event(ts=ts)) for ts in (2, 3)},
    )
    job.catch_up(stream_lines(spark, prefix, max_files_per_batch=1))

    assert_same_rows(warehouse.read(STAGING_EVENTS).select("ts"), [(1,), (2,), (3,)])
    assert tuples(warehouse.read(LOAD_ERRORS).select("line_no")) == [(3,)]
    assert len(warehouse.folder(STAGING_EVENTS).batches()) == 3


def test_fact_ingest_deduplicates_redelivered_events(spark, warehouse, feed):
    job = FactIngestJob(warehouse, make_songs_df(spark, [song()]))
    feed(job, [make_event(), make_event()])
    feed(job, [make_event(), make_event(user_id=2, ts=0)], killed_at="staging_events")
    assert_same_rows(
        warehouse.read(FACT_SONGPLAYS).select("songplay_id", "user_id"),
        [(0, 1), (1, 2)],
    )


def test_late_play_updates_hourly_counts_without_double_counting_users(warehouse, feed):
    old_event = make_event(ts=iso_to_epoch_ms("2020-01-01 10:59"))
    new_event = make_event(ts=iso_to_epoch_ms("2020-03-08 02:30"), level=None)
    feed(HourlyPlaysJob(warehouse), [old_event, new_event])
    feed(
        HourlyPlaysJob(warehouse),
        [old_event, old_event | {"user_id": 2}],
        killed_at="result",
    )
    expected = [
        (datetime(2020, 1, 1, 10), "free", 3, 2),
        (datetime(2020, 3, 8, 2), "unknown", 1, 1),
    ]
    assert_same_rows(HourlyPlaysJob(warehouse).result.read(), expected)


def test_windows_spanning_two_days_retain_plays_from_unchanged_day(warehouse, feed):
    job = TrendingTracksJob(warehouse)
    feed(
        job,
        [
            make_event(ts=iso_to_epoch_ms(timestamp))
            for timestamp in (
                "2020-03-01 23:00",
                "2020-03-03 01:00",
                "2020-03-04 01:00",
            )
        ],
    )
    feed(job, [make_event(ts=iso_to_epoch_ms("2020-03-02 12:00"))], killed_at="result")
    counts = {row.window_start: row.play_count for row in job.result.read().collect()}
    assert sum(counts.values()) == 4 * 4
    assert [start for start in sorted(counts) if counts[start] == 2] == [
        datetime(2020, 3, 1, 18),
        datetime(2020, 3, 2, 6),
        datetime(2020, 3, 2, 12),
    ]


def test_user_state_recovers_from_crash_between_upsert_and_checkpoint(warehouse, feed):
    class FailAfterUpsertJob(UserStateJob):
        def apply(self, df, batch):
            super().apply(df, batch)
            raise RuntimeError("killed for the test")

    with pytest.raises(Exception, match="killed for the test"):
        feed(FailAfterUpsertJob(warehouse), [make_event(ts=2000, level="paid")])
    feed(
        UserStateJob(warehouse), [make_event(ts=1000), make_event(ts=1500, page="Home")]
    )
    expected = [
        (1, "paid", datetime(1970, 1, 1, 0, 0, 1), datetime(1970, 1, 1, 0, 0, 2), 2)
    ]
    assert tuples(UserStateJob(warehouse).result.read()) == expected


def test_late_play_merges_sessions_at_exact_gap_boundary(warehouse, feed):
    job = SessionizationJob(warehouse)
    feed(
        job,
        [
            make_event(ts=10 * MINUTE_MS),
            make_event(ts=70 * MINUTE_MS),
            make_event(ts=100 * MINUTE_MS + 1),
        ],
    )
    assert job.sessions().count() == 3
    feed(job, [make_event(ts=40 * MINUTE_MS), make_event(ts=0)], killed_at="sessions")
    last_play_time = datetime(1970, 1, 1, 1, 40, 0, 1000)
    assert_same_rows(
        job.sessions(),
        [
            (1, datetime(1970, 1, 1), datetime(1970, 1, 1, 1, 10), 4),
            (1, last_play_time, last_play_time, 1),
        ],
    )
