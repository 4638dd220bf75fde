"""Tests that compare sketch-based estimates with exact results."""

from bisect import bisect_left, bisect_right

import pytest

from starmart.queries import estimates
from starmart.queries.shared_sql import PLAYS_CTE
from tests.awkward_data import generate_edge_case_tables
from tests.builders import make_event, make_events_df, write_dataset
from tests.comparing import run_sql, tuples


@pytest.fixture(scope="module", params=["sample", "awkward", "crowded"])
def data_dir(request, spark, data_root, tmp_path_factory) -> str:
    """Return the dataset path. In "crowded", user and track cardinality is too high for any sketch to stay exact."""
    tmp_dir = tmp_path_factory.mktemp(request.param)
    if request.param == "sample":
        return str(data_root / "sf0.01")
    if request.param == "awkward":
        return write_dataset(tmp_dir, generate_edge_case_tables())
    column_overrides = {
        "user_id": "id DIV 2",
        "ts": "CAST(ts + id * 1000 AS decimal(20,0))",
        "length": "double(id * 7919 % 100003 + 1)",
        "song": "CASE WHEN id % 200 = 0 THEN 'just in' WHEN id % 257 = 1 THEN 'just out' ELSE string(id) END",
    }
    events_df = (
        make_events_df(spark, [make_event()])
        .selectExpr("*", "explode(sequence(0L, 299999L)) AS id")
        .repartition(4)
    )
    select_exprs = (
        f"{column_overrides.get(name, name)} AS {name}" for name in make_event()
    )
    events_df.selectExpr(*select_exprs).write.parquet(
        str(tmp_dir / "staging_events.parquet")
    )
    return str(tmp_dir)


def run_exact_query(data_dir: str, sql: str) -> list[tuple]:
    return tuples(run_sql(data_dir, f"WITH {PLAYS_CTE} {sql}"))


def assert_listener_counts_close(actual: list[tuple], expected: list[tuple]) -> None:
    exact_counts = {row[:-1]: row[-1] for row in expected}
    assert sorted(row[:-1] for row in actual) == sorted(exact_counts)
    for *key, estimated_count in actual:
        assert estimated_count == pytest.approx(
            exact_counts[tuple(key)], rel=0.04, abs=1
        )


def test_approx_artist_listeners_is_within_tolerance(spark, data_dir):
    sql = "SELECT artist, count(*), count(DISTINCT user_id) FROM plays WHERE artist IS NOT NULL GROUP BY ALL"
    assert_listener_counts_close(
        tuples(estimates.approx_artist_listeners(spark, data_dir)),
        run_exact_query(data_dir, sql),
    )


def test_approx_listener_rollup_is_within_tolerance(spark, data_dir):
    sql = """
        SELECT grain, date_trunc(grain, start_time)::DATE, count(*), count(DISTINCT user_id)
        FROM (SELECT *, unnest(['day', 'week', 'month', 'year']) AS grain FROM plays WHERE ts IS NOT NULL)
        GROUP BY ALL"""
    assert_listener_counts_close(
        tuples(estimates.approx_listener_rollup(spark, data_dir)),
        run_exact_query(data_dir, sql),
    )


def test_approx_length_quantiles_are_observed_values_within_one_percent_rank_error(
    spark, data_dir
):
    sql = """
        SELECT start_time::DATE, level, list(length ORDER BY length) FROM plays
        WHERE ts IS NOT NULL AND level IS NOT NULL AND isfinite(length) AND length > 0 GROUP BY ALL"""
    lengths_by_group = {
        (day, level): lengths for day, level, lengths in run_exact_query(data_dir, sql)
    }
    rows = estimates.approx_length_quantiles(spark, data_dir).collect()
    assert len(rows) == 6 * len(lengths_by_group)
    for row in rows:
        lengths = lengths_by_group[row.play_date, row.level]
        lower_rank = bisect_left(lengths, row.length)
        upper_rank = bisect_right(lengths, row.length)
        assert row.play_count == len(lengths)
        assert lower_rank < upper_rank
        assert lower_rank <= len(lengths) * (row.percent + 1) / 100
        assert upper_rank >= len(lengths) * (row.percent - 1) / 100


def test_approx_heavy_songs_finds_heavy_hitters_within_error_bounds(spark, data_dir):
    sql = "SELECT artist, song, count(*) FROM plays WHERE artist IS NOT NULL AND song IS NOT NULL GROUP BY ALL"
    exact_counts = {
        (artist, song): count for artist, song, count in run_exact_query(data_dir, sql)
    }
    total_plays = sum(exact_counts.values())
    heavy_hitters = {
        (row.artist, row.song): row
        for row in estimates.approx_heavy_songs(spark, data_dir).collect()
    }
    assert (
        set()
        < {
            track
            for track, count in exact_counts.items()
            if count >= 0.005 * total_plays
        }
        <= heavy_hitters.keys()
    )
    for track, row in heavy_hitters.items():
        assert exact_counts[track] >= 0.004 * total_plays
        assert row.play_count == pytest.approx(
            exact_counts[track], abs=0.0005 * total_plays
        )
        assert row.total_plays == total_plays
