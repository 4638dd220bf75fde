import json
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from starmart.plans.etl import RunAttempt
from starmart.plans.star import StoredStar
from starmart.quality.stored_layout import measure_layout
from starmart.queries.common import read_staged_events
from starmart.queries.star_schema import RERUN_ETL_APPEND_SQL
from starmart.queries.tables import table_layout
from starmart.storage.scratch import materialize
from starmart.warehouse import layout, store
from starmart.warehouse.rules import ConstraintViolationError
from starmart.warehouse.store import MissingTableError, OnViolation, Warehouse
from starmart.warehouse.tables import (
    DIM_SONGS,
    DIM_TIMES,
    DIM_USERS,
    FACT_SONGPLAYS,
    QUARANTINED_ROWS,
    STAGING_EVENTS,
    STAGING_SONGS,
    TABLES,
)
from tests.builders import (
    make_event,
    make_events_df,
    settings,
    song,
    make_songs_df,
    make_staged_star,
)
from tests.comparing import (
    assert_same_rows,
    get_input_files,
    get_physical_plan,
    run_sql,
    tuples,
)


def test_reset_empties_tables_and_preserves_unrelated_files(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.create_all()
    warehouse.append(STAGING_SONGS, make_songs_df(spark, [song()]))
    (tmp_path / "notes.txt").write_text("keep me")

    warehouse.reset()
    warehouse.reset()

    assert all(
        warehouse.exists(table) and warehouse.read(table).isEmpty() for table in TABLES
    )
    assert not list(tmp_path.rglob("*.parquet"))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_warehouse_missing_from_catalog_can_be_reopened_and_reset(spark, warehouse):
    warehouse.append(STAGING_SONGS, make_songs_df(spark, [song(title="old")]))
    reopened = Warehouse(spark, warehouse.root)
    assert tuples(reopened.sql("SELECT title FROM staging_songs")) == [("old",)]

    for title in ("new", "newer"):
        reopened.reset()
        reopened.append(STAGING_SONGS, make_songs_df(spark, [song(title=title)]))
        assert tuples(reopened.sql("SELECT title FROM staging_songs")) == [(title,)]
        assert tuples(
            Warehouse(spark, warehouse.root).read(STAGING_SONGS).select("title")
        ) == [(title,)]


def test_appended_rows_are_visible_to_sql(spark, warehouse):
    warehouse.create_all()
    for expected in (1, 2):
        warehouse.append(STAGING_SONGS, make_songs_df(spark, [song()]))
        assert warehouse.sql("SELECT * FROM staging_songs").count() == expected
    assert spark.catalog.currentDatabase() == "default"


def test_create_existing_table_raises_without_if_not_exists(warehouse):
    warehouse.create(DIM_SONGS, if_not_exists=False)
    with pytest.raises(FileExistsError):
        warehouse.create(DIM_SONGS, if_not_exists=False)


def test_reset_rejects_database_at_different_location(spark, warehouse, tmp_path):
    warehouse.create_all()
    with pytest.raises(ValueError, match="belongs to"):
        Warehouse(spark, str(tmp_path / "elsewhere"), warehouse.database).reset()
    assert warehouse.exists(DIM_SONGS)


def test_columns_raises_for_missing_table(warehouse):
    with pytest.raises(MissingTableError):
        warehouse.columns(DIM_SONGS)


def test_constraint_violation_leaves_table_unchanged(spark, warehouse):
    warehouse.append(DIM_USERS, make_events_df(spark, [make_event()]))
    with pytest.raises(ConstraintViolationError, match="gender width: 1"):
        warehouse.append(
            DIM_USERS,
            make_events_df(
                spark, [make_event(user_id=2), make_event(user_id=3, gender="é")]
            ),
        )
    assert tuples(warehouse.read(DIM_USERS).select("user_id")) == [(1,)]


def test_quarantine_stores_full_row_and_all_violated_rules(spark, warehouse):
    invalid_event = make_event(user_id=2, gender="N/A", level=None)
    events_df = make_events_df(spark, [make_event(gender=""), invalid_event])
    warehouse.append(DIM_USERS, events_df, on_violation=OnViolation.SET_ASIDE)

    [quarantined_row] = warehouse.read(QUARANTINED_ROWS).collect()
    assert tuples(warehouse.read(DIM_USERS).select("user_id")) == [(1,)]
    assert (quarantined_row.table_name, quarantined_row.broken_rules) == (
        "dim_users",
        [("gender", "width"), ("level", "not_null")],
    )
    assert json.loads(quarantined_row.row_json) == {
        name: invalid_event[name] for name in DIM_USERS.columns
    }


def test_surrogate_keys_stay_stable_and_contiguous_across_empty_append(
    spark, warehouse
):
    for timestamps in ([30, 10, 20], [], [5]):
        RunAttempt(warehouse).fill(
            DIM_TIMES,
            make_staged_star(spark, [make_event(ts=ts) for ts in timestamps], []),
        )
    stored_rows = warehouse.read(DIM_TIMES).collect()
    assert {row.time_id: row.start_time.microsecond // 1000 for row in stored_rows} == {
        0: 10,
        1: 20,
        2: 30,
        3: 5,
    }


def test_even_distribution_balances_files_despite_user_skew(
    spark, warehouse, data_root
):
    events_df = read_staged_events(spark, str(data_root / "sf0.1")).withColumn(
        "user_id", lit(1)
    )
    warehouse.append(STAGING_EVENTS, events_df, on_violation=OnViolation.TRUST)
    row_counts = [
        pq.read_metadata(file).num_rows
        for file in get_input_files(warehouse.read(STAGING_EVENTS))
    ]
    assert len(row_counts) > 1
    assert max(row_counts) <= 1.01 * min(row_counts)


def test_balanced_input_skips_shuffle_and_file_count_scales_with_size(spark):
    events_df = materialize(
        make_events_df(spark, [make_event(ts=ts) for ts in range(400)]).repartition(40)
    )
    assert "Exchange" not in get_physical_plan(
        layout.arrange(events_df, STAGING_EVENTS)
    )
    with patch.multiple(layout, _MIN_FILE_BYTES=10_000, _TARGET_FILE_BYTES=10_000):
        assert layout.file_count(events_df) > int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )


def test_validated_append_with_surrogate_keys_computes_rows_once_and_splits_ties(
    spark, warehouse
):
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    facts_df = (
        make_staged_star(
            spark, 800 * [make_event()] + [make_event(level=None)], [song()]
        )
        .candidates(FACT_SONGPLAYS)
        .repartition(8)
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        warehouse.append(
            FACT_SONGPLAYS,
            facts_df.mapInArrow(count_rows, facts_df.schema),
            on_violation=OnViolation.SET_ASIDE,
        )
    stored_df = warehouse.read(FACT_SONGPLAYS)
    assert row_counter.value == 801
    assert sorted(row.songplay_id for row in stored_df.collect()) == list(range(800))
    assert (
        max(pq.read_metadata(file).num_rows for file in get_input_files(stored_df))
        <= 400
    )


def test_constraint_violation_is_raised_before_sorting(spark, warehouse):
    with patch.object(store, "arrange") as mock_arrange, pytest.raises(
        ConstraintViolationError
    ):
        warehouse.append(DIM_USERS, make_events_df(spark, [make_event(level=None)]))
    mock_arrange.assert_not_called()


def test_user_dimension_is_broadcast_in_joins(spark, warehouse):
    RunAttempt(warehouse).fill_all(
        make_staged_star(spark, [make_event()], [song()]), [FACT_SONGPLAYS, DIM_USERS]
    )
    joined_df = StoredStar(warehouse).facts_with(DIM_USERS, ["song_id"], ["first_name"])
    assert "BroadcastHashJoin Inner BuildRight" in get_physical_plan(joined_df)
    assert tuples(joined_df) == [("SO1", "Ada")]


def test_stored_tables_match_declared_layout(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    row_counts_sql = (
        f"SELECT table_name, row_count FROM ({RERUN_ETL_APPEND_SQL}) WHERE run_no = 1"
    )
    row_counts = dict(tuples(run_sql(data_dir, row_counts_sql)))
    declared_layouts = [
        ("staging_events", "even", None, None),
        ("staging_songs", "even", None, None),
        ("fact_songplays", "auto", None, "start_time"),
        ("dim_users", "all", None, "user_id"),
        ("dim_songs", "key", "artist_id", "title"),
        ("dim_artists", "auto", None, "artist_name"),
        ("dim_times", "auto", None, "start_time"),
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        layout_df = table_layout(spark, data_dir)
    expected = [
        (*row, row_counts[row[0]], 0 if row[3] else None, 0 if row[2] else None)
        for row in declared_layouts
    ]
    assert_same_rows(layout_df.drop("file_count"), expected)
    assert layout_df.filter("sort_key IS NOT NULL AND file_count < 2").isEmpty()


def test_measure_layout_detects_unsorted_files_and_split_keys(spark, warehouse):
    for name, titles in [("sorted", "abb"), ("unsorted", "acb")]:
        songs_df = make_songs_df(
            spark, [song(title=title) for title in titles]
        ).coalesce(1)
        warehouse.folder(DIM_SONGS).commit(name, songs_df.write)
    layout_stats = measure_layout(warehouse, DIM_SONGS).first()
    assert (
        layout_stats.row_count,
        layout_stats.file_count,
        layout_stats.unsorted_files,
        layout_stats.split_keys,
    ) == (6, 2, 1, 1)
