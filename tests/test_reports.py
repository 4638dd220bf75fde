from datetime import datetime

import pyarrow.parquet as pq
import pytest

from starmart.analytics.timeline import build_hourly_series
from starmart.plans import reports
from starmart.plans.dimensions import latest_users
from starmart.plans.plays import match_plays, match_plays_by_length
from starmart.plans.star import StoredStar
from starmart.queries import building_blocks, star_schema
from starmart.queries.common import create_populated_warehouse, build_staged_star
from starmart.queries.registry import all_queries
from starmart.warehouse.tables import DIM_TIMES, DIM_USERS, STAR_TABLES
from tests.builders import make_event, make_events_df, song, make_staged_star
from tests.comparing import (
    assert_same_rows,
    get_input_files,
    get_physical_plan,
    run_sql,
    tuples,
)


@pytest.fixture(scope="module")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def stored(spark, data_dir):
    return create_populated_warehouse(spark, data_dir, *STAR_TABLES)


def test_duplicate_song_record_fans_out_play_counts(spark):
    star = make_staged_star(spark, [make_event()], [song(), song()])
    assert tuples(reports.top_songs(star)) == [("Lantern", 4)]
    assert tuples(reports.top_artists(star)) == [("The Moths", 2)]
    assert tuples(reports.plays_by_weekday(star)) == [(1, "Monday", 2)]


def test_user_with_two_levels_is_double_counted_but_has_one_latest_row(spark):
    star = make_staged_star(
        spark, [make_event(ts=2, level="paid"), make_event(ts=1)], [song()]
    )
    assert tuples(reports.top_users(star)) == [(1, "Ada", "Vale", 4)]
    assert tuples(latest_users(star.events)) == [(1, "Ada", "Vale", "F", "paid", 2)]


def test_top_artists_counts_play_for_each_name_of_artist_id(spark):
    star = make_staged_star(
        spark, [make_event()], [song(), song(song_id="SO2", artist_name="Moths & Co")]
    )
    assert tuples(reports.top_artists(star)) == [("Moths & Co", 1), ("The Moths", 1)]


def test_ties_are_broken_by_title(spark):
    titles = "kjihgfedcba"
    star = make_staged_star(
        spark,
        [make_event(song=t) for t in titles],
        [song(title=t, song_id=t) for t in titles],
    )
    assert [row.title for row in reports.top_songs(star).collect()] == list(
        "abcdefghij"
    )


def test_events_other_than_matched_plays_populate_only_dimensions(spark):
    events = [
        make_event(ts=1, song="lantern"),
        make_event(ts=2, page="Home", user_id=2),
        make_event(ts=3, user_id=None),
    ]
    star = make_staged_star(spark, events, [song()])
    assert star.facts().isEmpty()
    assert tuples(star.table(DIM_USERS).select("user_id")) == [(1,)]
    assert star.table(DIM_TIMES).count() == 3


def test_duration_tolerance_is_exclusive_and_optional(spark):
    star = make_staged_star(
        spark,
        [make_event(length=length) for length in (198.5, 202.0, None, float("nan"))],
        [song()],
    )
    assert match_plays(star.events, star.songs).count() == 4
    assert tuples(
        match_plays_by_length(star.events, star.songs, 2.0).select("length_gap")
    ) == [(1.5,)]


def test_broadcasts_small_plays_table_when_song_catalog_is_large(spark):
    songs_df = spark.range(2_000_000).selectExpr(
        "string(id) AS title",
        "'The Moths' AS artist_name",
        "string(id) AS song_id",
        "'AR1' AS artist_id",
    )
    matched_df = match_plays(
        make_events_df(
            spark, [make_event(song="7"), make_event(song="7"), make_event()]
        ),
        songs_df,
    )
    assert "hashpartitioning" not in get_physical_plan(matched_df)
    assert tuples(matched_df.select("song_id")) == [("7",), ("7",)]


def test_reports_on_stored_tables_match_reference_sql_in_order(stored, data_dir):
    results = list(reports.run_reports(stored))
    assert [result.name for result in results] == list(reports.REPORTS)
    for result in results:
        assert result.seconds > 0
        assert result.rows == tuples(run_sql(data_dir, all_queries()[result.name].sql))


def test_failed_report_aborts_remaining_reports(stored):
    def failing_report(star):
        return star.facts().select("no_such_column")

    results = reports.run_reports(
        stored,
        {
            "first": reports.top_songs,
            "broken": failing_report,
            "last": reports.top_users,
        },
    )
    assert next(results).name == "first"
    with pytest.raises(reports.ReportFailed, match="broken"):
        next(results)
    assert list(results) == []


def test_reports_prune_columns_and_push_down_filters(spark, stored, data_dir):
    assert "ReadSchema: struct<location:string>" in get_physical_plan(
        reports.top_locations(StoredStar(stored))
    )
    staged_plan = get_physical_plan(
        reports.top_locations(build_staged_star(spark, data_dir))
    )
    assert "EqualTo(page,NextSong)" in staged_plan
    assert "first_name" not in staged_plan


def test_time_range_is_pushed_down_for_stored_and_staged_stars(spark, stored, data_dir):
    period = datetime(2020, 2, 24), datetime(2020, 3, 9)
    stored_series_df = build_hourly_series(StoredStar(stored), *period)
    staged_series_df = build_hourly_series(build_staged_star(spark, data_dir), *period)
    assert "GreaterThanOrEqual(start_time," in get_physical_plan(stored_series_df)
    assert "GreaterThanOrEqual(ts," in get_physical_plan(staged_series_df)
    assert_same_rows(stored_series_df, tuples(staged_series_df))


def test_fact_keys_have_no_gaps(spark, data_dir):
    keys = sorted(
        row.songplay_id for row in star_schema.fact_songplays(spark, data_dir).collect()
    )
    assert keys == list(range(len(keys))) != []


def test_history_files_are_globally_sorted_in_filename_order(spark, data_dir):
    files = get_input_files(star_schema.user_history_sorted(spark, data_dir))
    positions = [
        position
        for file in files
        for position in pq.read_table(file)["position"].to_pylist()
    ]
    assert len(files) > 1
    assert positions == list(range(1, len(positions) + 1))


@pytest.mark.parametrize(
    "query",
    [building_blocks.sort_ascending, building_blocks.sort_mixed, building_blocks.top_k],
)
def test_sorted_queries_return_rows_in_order(spark, data_dir, query):
    assert tuples(query(spark, data_dir)) == tuples(
        run_sql(data_dir, all_queries()[query.__name__].sql)
    )
