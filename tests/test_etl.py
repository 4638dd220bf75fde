"""End-to-end ETL tests from source files. The malformed records are synthetic test data."""

from dataclasses import replace

import pytest

from starmart.plans.etl import LoadFailedError, RunAttempt, Sources, run_etl
from starmart.sources.files import MissingSourceError
from starmart.sources.path_spec import DEFAULT_EVENT_SPEC
from starmart.warehouse.rules import ConstraintViolationError
from starmart.warehouse.store import OnViolation, Warehouse
from starmart.warehouse.tables import (
    DIM_USERS,
    FACT_SONGPLAYS,
    LOAD_ERRORS,
    QUARANTINED_ROWS,
    TABLES,
)
from tests.builders import make_event, log_line, song, make_song_json, write_files
from tests.comparing import assert_same_rows, tuples
from tests.faults import killed_before_commit

EVENTS = [
    make_event(ts=1),
    make_event(ts=2, user_id=2, gender="N/A"),
    make_event(ts=3, page="Home"),
]


def make_sources(tmp_path, extra_lines=()) -> Sources:
    files = {
        "logs/2020/03/day.json": "\n".join([*map(log_line, EVENTS), *extra_lines]),
        "songs/A/B/C/one.json": make_song_json(song(), extra="ignored"),
    }
    root = write_files(tmp_path / "raw", files)
    return Sources(root + "logs", root + "songs", DEFAULT_EVENT_SPEC)


def get_row_counts(warehouse: Warehouse) -> list[int]:
    return [warehouse.read(table).count() for table in TABLES]


def test_second_run_appends_to_all_tables_and_preserves_surrogate_keys(
    warehouse, tmp_path
):
    run_etl(warehouse, make_sources(tmp_path))
    initial_facts = tuples(warehouse.read(FACT_SONGPLAYS))
    assert get_row_counts(warehouse) == [3, 1, 2, 1, 1, 1, 3]

    run_etl(warehouse, make_sources(tmp_path))
    facts = tuples(warehouse.read(FACT_SONGPLAYS))
    assert get_row_counts(warehouse) == [6, 2, 10, 2, 3, 2, 6]
    assert sorted(row[0] for row in facts) == list(range(10))
    assert set(initial_facts) <= set(facts)


def test_strict_load_fails_on_bad_record_and_persists_errors(warehouse, tmp_path):
    with pytest.raises(LoadFailedError):
        run_etl(
            warehouse,
            make_sources(
                tmp_path, ["", log_line(make_event(), userId="x", method="OPTIONS")]
            ),
        )
    errors_df = warehouse.read(LOAD_ERRORS).selectExpr(
        "right(file_path, 8)", "line_no", "column_name", "reason"
    )
    assert get_row_counts(warehouse) == [0] * 7
    assert_same_rows(
        errors_df,
        [
            ("day.json", 5, "method", "too_wide"),
            ("day.json", 5, "user_id", "bad_number"),
        ],
    )


@pytest.mark.parametrize(
    ("allowance", "statuses"), [(1, ["failed", "skipped"]), (2, ["loaded", "loaded"])]
)
def test_bad_record_limit_counts_records_not_errors(
    warehouse, tmp_path, allowance, statuses
):
    sources = make_sources(
        tmp_path, ["no json", log_line(make_event(), userId="x", status="y")]
    )
    assert [
        result.status
        for result in RunAttempt(warehouse).load_staging(sources, allowance)
    ] == statuses


def test_nonexistent_prefix_raises_missing_source_error(warehouse, tmp_path):
    run = RunAttempt(warehouse)
    with pytest.raises(MissingSourceError):
        run.load_staging(
            replace(make_sources(tmp_path), log_prefix=f"{tmp_path}/raw/lgos")
        )
    assert not any(map(run.finished, TABLES))


def test_constraint_violation_does_not_roll_back_other_tables(warehouse, tmp_path):
    with pytest.raises(ConstraintViolationError):
        run_etl(warehouse, make_sources(tmp_path), on_violation=OnViolation.REFUSE)
    assert warehouse.read(DIM_USERS).isEmpty()
    assert warehouse.read(FACT_SONGPLAYS).count() == 2


@pytest.fixture(scope="module")
def undisturbed(spark, tmp_path_factory) -> Warehouse:
    base_dir = tmp_path_factory.mktemp("undisturbed")
    return run_etl(
        Warehouse(spark, str(base_dir / "warehouse")), make_sources(base_dir)
    ).warehouse


@pytest.mark.parametrize("stopped_at", ["staging_songs", "dim_users"])
def test_resumed_run_matches_uninterrupted_run(
    spark, warehouse, undisturbed, tmp_path, stopped_at
):
    with killed_before_commit(stopped_at):
        run_etl(warehouse, make_sources(tmp_path), "nightly", concurrent=False)
    # The logs are already committed, so the retry must not read them from the source again.
    sources_without_logs = replace(
        make_sources(tmp_path), log_prefix="unreachable://logs"
    )
    run = run_etl(Warehouse(spark, warehouse.root), sources_without_logs, "nightly")

    assert run.attempt == 2
    for table in (*TABLES, QUARANTINED_ROWS):
        assert_same_rows(warehouse.read(table), tuples(undisturbed.read(table)))
