"""Tests for jobs that rewrite or append to a populated warehouse, including failure recovery."""

from datetime import datetime
from itertools import pairwise
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from starmart.plans.etl import RunAttempt, rebuild_star
from starmart.plans.maintenance import compact, purge_inactive_users
from starmart.plans.star import StarOptions
from starmart.quality.stored_layout import measure_layout
from starmart.queries import estimates, star_schema
from starmart.warehouse import layout
from starmart.warehouse.rules import ConstraintViolationError
from starmart.warehouse.statements import InvalidStatementError
from starmart.warehouse.store import OnViolation, Warehouse
from starmart.warehouse.tables import (
    DERIVED_TABLES,
    DIM_ARTISTS,
    DIM_SONGS,
    DIM_USERS,
    FACT_SONGPLAYS,
    QUARANTINED_ROWS,
    STAGING_EVENTS,
    TABLES,
)
from tests.builders import iso_to_epoch_ms, make_event, song, make_staged_star
from tests.comparing import assert_same_rows, get_input_files, tuples
from tests.faults import killed_before_commit


def snapshot_tables(warehouse: Warehouse) -> dict[str, list]:
    return {
        table.name: sorted(map(str, tuples(warehouse.read(table))))
        for table in (*TABLES, QUARANTINED_ROWS)
    }


def fill(warehouse: Warehouse, events: list[dict]) -> None:
    warehouse.create_all()
    RunAttempt(warehouse).fill_all(
        make_staged_star(warehouse.spark, events, [song()]), TABLES
    )


@pytest.mark.parametrize(
    "table", [FACT_SONGPLAYS, DIM_SONGS], ids=lambda table: table.name
)
def test_compaction_preserves_rows_keys_and_batch_names_and_restores_layout(
    spark, warehouse, table
):
    def make_batch(batch_no: int):
        songs = [
            song(),
            *(song(title=f"{batch_no}-{n}", artist_id=f"AR{n}") for n in range(9)),
        ]
        return make_staged_star(
            spark, [make_event(ts=ts * 4 + batch_no) for ts in range(50)], songs
        ).table(table)

    warehouse.create(table)
    for batch_no in range(4):
        warehouse.append(table, make_batch(batch_no), f"part-{batch_no}")
    before = tuples(warehouse.read(table))
    with killed_before_commit(table.name):
        compact(warehouse, table)
    assert_same_rows(warehouse.read(table), before)

    with patch.object(layout, "_MIN_FILE_BYTES", 3_000):
        compact(warehouse, table)
    warehouse.append(table, make_batch(2), "part-2")
    compacted_df = Warehouse(spark, warehouse.root).read(table)
    stats = measure_layout(warehouse, table).first()
    assert_same_rows(compacted_df, before)
    assert_same_rows(spark.table(f"{warehouse.database}.{table.name}"), before)
    assert stats.file_count > 1 and not stats.unsorted_files and not stats.split_keys
    assert warehouse.retired_folders() == [warehouse.root / table.name]
    if table.surrogate_key:
        times_per_file = sorted(
            pq.read_table(file)["start_time"].to_pylist()
            for file in get_input_files(compacted_df)
        )
        assert all(
            earlier[-1] <= later[0] for earlier, later in pairwise(times_per_file)
        )
        warehouse.append(table, make_batch(0))
        assert sorted(
            row.songplay_id for row in warehouse.read(table).collect()
        ) == list(range(250))


def test_reset_after_compaction_does_not_restore_old_rows(spark, warehouse):
    fill(warehouse, [make_event()])
    for _ in range(2):
        compact(warehouse, DIM_USERS)
        warehouse.reset()
        assert Warehouse(spark, warehouse.root).read(DIM_USERS).isEmpty()
        warehouse.append(
            DIM_USERS,
            make_staged_star(spark, [make_event()], []).table(DIM_USERS),
            "again",
        )
        assert (
            warehouse.read(DIM_USERS).count()
            == spark.table(f"{warehouse.database}.dim_users").count()
            == 1
        )


def test_purge_recovers_from_interruption_and_removes_only_inactive_users(warehouse):
    old_ts = iso_to_epoch_ms("2020-01-01")
    cutoff = datetime(2020, 2, 1)
    inactive = [
        make_event(ts=old_ts),
        make_event(ts=old_ts, location=None),
        make_event(ts=None),
    ]
    active = [
        make_event(user_id=2, ts=old_ts + 1),
        make_event(user_id=2, ts=iso_to_epoch_ms("2020-02-01"), page="Home"),
    ]
    fill(
        warehouse,
        [
            *inactive,
            *active,
            make_event(user_id=3, ts=None),
            make_event(user_id=None, ts=old_ts),
        ],
    )
    before = snapshot_tables(warehouse)
    with killed_before_commit("dim_users"):
        purge_inactive_users(warehouse, cutoff)
    assert snapshot_tables(warehouse) == before

    removed = [
        ("staging_events", 3, 1),
        ("fact_songplays", 1, 1),
        ("dim_users", 1, 1),
        ("set_aside_rows", 2, 1),
    ]
    assert_same_rows(purge_inactive_users(warehouse, cutoff), removed)
    assert_same_rows(
        purge_inactive_users(warehouse, cutoff),
        [(name, 0, 0) for name, _, _ in removed],
    )
    assert_same_rows(
        warehouse.read(STAGING_EVENTS).select("user_id"), [(2,), (2,), (3,), (None,)]
    )
    assert tuples(warehouse.read(FACT_SONGPLAYS).select("songplay_id", "user_id")) == [
        (1, 2)
    ]
    assert [
        '"user_id":3' in row.row_json
        for row in warehouse.read(QUARANTINED_ROWS).collect()
    ] == [True]


def test_rebuild_star_is_atomic_and_idempotent(warehouse):
    lengths = [200.0, 201.9, 202.0, None, float("nan")]
    fill(
        warehouse,
        [
            *(make_event(length=length) for length in lengths),
            make_event(ts=1, level="paid", gender="N/A"),
        ],
    )
    before = snapshot_tables(warehouse)
    strict_options = StarOptions(duration_tolerance=2.0, latest_users=True)
    with pytest.raises(ConstraintViolationError):
        rebuild_star(warehouse, StarOptions(duration_tolerance=2.0), OnViolation.REFUSE)
    assert snapshot_tables(warehouse) == before

    for _ in range(2):
        rebuild_star(warehouse, strict_options)
        assert [warehouse.read(table).count() for table in TABLES] == [
            6,
            1,
            3,
            1,
            1,
            1,
            2,
        ]


def test_inserted_rows_are_validated_and_visible_to_sql_and_dataframe_reads(
    spark, warehouse
):
    fill(warehouse, [make_event()])
    query = "WITH new AS (SELECT explode(array('Short', repeat('x', 256))) AS name) SELECT name, 'AR2' FROM new;"
    for _ in range(2):
        warehouse.insert(DIM_ARTISTS, query, ["artist_name", "artist_id"], "once")

    reopened = Warehouse(spark, warehouse.root)
    expected = [("Short", None), ("The Moths", 10.5)]
    assert (
        tuples(
            reopened.sql(
                "SELECT artist_name, latitude FROM dim_artists ORDER BY 1 -- by name"
            )
        )
        == expected
    )
    assert_same_rows(
        reopened.read(DIM_ARTISTS).select("artist_name", "latitude"), expected
    )
    assert reopened.read(QUARANTINED_ROWS).first().broken_rules == [
        ("artist_name", "width")
    ]
    for columns in (["songplay_id"], ["level", "level"], ["level", "user_id"]):
        with pytest.raises(InvalidStatementError):
            warehouse.insert(FACT_SONGPLAYS, "SELECT 1", columns)


@pytest.mark.parametrize(
    "statement",
    ["DROP TABLE dim_users", "WITH t AS (SELECT 1) INSERT INTO dim_users TABLE t"],
)
def test_sql_rejects_write_statements(warehouse, statement):
    with pytest.raises(InvalidStatementError):
        warehouse.sql(statement)


def test_derived_tables_can_be_reopened_by_name(spark, awkward, tmp_path):
    jobs = [
        star_schema.songplays_wide,
        star_schema.dedupe_events,
        estimates.approx_listener_rollup,
    ]
    wide_df, deduped_df, rollup_df = (
        job(spark, awkward, warehouse=str(tmp_path)) for job in jobs
    )
    counts = [
        Warehouse(spark, str(tmp_path)).sql(f"TABLE {table.name}").count()
        for table in DERIVED_TABLES
    ]
    assert counts == [
        wide_df.count(),
        deduped_df.count(),
        rollup_df.filter("grain = 'day'").count(),
    ] and all(counts)
