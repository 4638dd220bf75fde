"""Tests for model accuracy on held-out data and model invariants on edge-case data."""

from collections import Counter, defaultdict
from statistics import fmean

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from starmart.analytics.sessions import count_transitions
from starmart.functions.times import DAY_MS, epoch_ms
from starmart.models.embeddings import find_nearest_tracks, build_track_embeddings
from starmart.models.propensity import churn_scores
from starmart.models.recommender import recommend
from starmart.models.release_years import estimate_years
from starmart.queries import predictions
from starmart.queries.common import read_staged_events
from starmart.queries.shared_sql import PLAYS_CTE
from tests.awkward_data import generate_edge_case_tables
from tests.builders import (
    make_event,
    make_events_df,
    song,
    make_songs_df,
    write_dataset,
)
from tests.comparing import assert_matches_sql, assert_same_rows, run_sql, tuples

CUTOFF_MS = epoch_ms(predictions.CUTOFF)


@pytest.fixture(scope="module")
def small(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def large(data_root) -> str:
    return str(data_root / "sf0.1")


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def tracks_by_user(data_dir: str, condition: str) -> dict[int, set]:
    sql = f"WITH {PLAYS_CTE} SELECT user_id, artist, song FROM plays WHERE artist || song IS NOT NULL AND {condition}"
    tracks = defaultdict(set)
    for user, artist, title in tuples(run_sql(data_dir, sql)):
        tracks[user].add((artist, title))
    return tracks


def get_validated_recommendations(spark, data_dir: str) -> dict[int, list]:
    history = tracks_by_user(data_dir, f"ts < {CUTOFF_MS}")
    known_tracks = set().union(*history.values())
    recommendations = defaultdict(list)
    for row in sorted(predictions.recommend_songs(spark, data_dir).collect()):
        recommendations[row.user_id].append(row)
    assert recommendations.keys() <= history.keys()
    for user, tracks in history.items():
        rows, candidates = recommendations[user], known_tracks - tracks
        assert [row.position for row in rows] == list(
            range(1, min(10, len(candidates)) + 1)
        )
        assert len({(row.artist, row.song) for row in rows} & candidates) == len(rows)
        assert [row.score for row in rows] == sorted(
            (row.score for row in rows), reverse=True
        )
    return {
        user: [(row.artist, row.song) for row in rows]
        for user, rows in recommendations.items()
    }


def test_recommendations_beat_popularity_baseline(spark, small):
    history = tracks_by_user(small, f"ts < {CUTOFF_MS}")
    held_out = tracks_by_user(small, f"ts >= {CUTOFF_MS}")
    listener_counts = Counter(track for tracks in history.values() for track in tracks)
    popular_tracks = sorted(
        listener_counts, key=lambda track: (-listener_counts[track], track)
    )
    baseline = {
        user: [track for track in popular_tracks if track not in history[user]][:10]
        for user in history
    }

    def count_hits(recommendations: dict[int, list]) -> int:
        return sum(
            len(held_out[user].intersection(tracks))
            for user, tracks in recommendations.items()
        )

    assert count_hits(get_validated_recommendations(spark, small)) > 1.2 * count_hits(
        baseline
    )


def test_recommends_fewer_tracks_only_when_candidates_are_exhausted(spark, tmp_path):
    events = generate_edge_case_tables()["staging_events"]
    tracks = sorted(
        {
            (row["artist"], row["song"])
            for row in events
            if None not in (row["artist"], row["song"])
        }
    )
    for user, history in [
        (500, tracks),
        (501, tracks[3:]),
        (502, [("Loner", "Only Song")]),
    ]:
        events += [
            make_event(user_id=user, artist=artist, song=title, session_id=None)
            for artist, title in history
        ]
    recommendations = get_validated_recommendations(
        spark, write_dataset(tmp_path, {"staging_events": events})
    )
    assert [len(recommendations[user]) for user in (500, 501, 502)] == [1, 4, 10]


def test_recommends_neighbours_of_hub_artist_with_tied_cooccurrence_counts(spark):
    events = [
        make_event(user_id=0, artist="Hub"),
        *(make_event(user_id=n, artist="Hit", session_id=2) for n in range(1, 99)),
    ]
    for user in range(1, 301):
        events += [
            make_event(user_id=user, artist="Hub", ts=1),
            make_event(user_id=user, artist=f"Neighbour {user}", ts=2),
        ]
    recommendations = (
        recommend(make_events_df(spark, events)).where("user_id = 0").collect()
    )
    assert [row.artist.startswith("Neighbour") for row in recommendations] == [
        True
    ] * 10


def test_churn_scores_meet_auc_threshold(spark, small):
    scores = predictions.predict_churn(spark, small).toPandas()
    assert scores.score.between(0, 1).all()
    assert area_under_roc(scores.churned, scores.score) >= 0.8


def test_upgrade_scores_meet_auc_threshold(spark, large):
    scores = predictions.predict_upgrade(spark, large).toPandas()
    assert area_under_roc(scores.upgraded, scores.score) >= 0.68


def test_churn_cohort_and_labels_match_sql(spark, awkward):
    sql = f"""
        WITH {PLAYS_CTE}
        SELECT user_id, count(*) FILTER (start_time < '2020-03-09') AS prior_plays,
               count(*) FILTER (start_time >= '2020-03-09' AND start_time < '2020-03-23') = 0 AS churned
        FROM plays GROUP BY ALL HAVING prior_plays > 0"""
    assert_matches_sql(
        predictions.predict_churn(spark, awkward).drop("score"), awkward, sql
    )


def test_upgrade_cohort_and_labels_match_sql(spark, awkward):
    sql = """
        SELECT user_id, count(*) FILTER (page = 'Submit Upgrade' AND t >= '2020-02-24' AND t < '2020-03-23') > 0
                   AS upgraded
        FROM (SELECT *, epoch_ms(ts::BIGINT) AS t FROM staging_events WHERE user_id IS NOT NULL AND level IS NOT NULL)
        GROUP BY ALL HAVING last(level ORDER BY t, level) FILTER (t < '2020-02-24') = 'free'"""
    assert_matches_sql(
        predictions.predict_upgrade(spark, awkward).drop("score"), awkward, sql
    )


def test_churn_score_is_constant_with_insufficient_history(spark):
    events_df = make_events_df(
        spark,
        [
            make_event(user_id=user, ts=CUTOFF_MS - user * 5 * DAY_MS)
            for user in range(1, 5)
        ],
    )
    assert (
        churn_scores(events_df, predictions.CUTOFF).select("score").distinct().count()
        == 1
    )


@pytest.mark.parametrize(
    ("query", "cutoff", "hindsight"),
    [
        (predictions.predict_churn, predictions.CUTOFF, ["churned"]),
        (predictions.predict_upgrade, predictions.UPGRADE_CUTOFF, ["upgraded"]),
        (predictions.forecast_hourly_plays, predictions.CUTOFF, ["play_count"]),
    ],
)
def test_events_after_cutoff_do_not_leak_into_predictions(
    spark, small, tmp_path, query, cutoff, hindsight
):
    history_df = read_staged_events(spark, small).where(col("ts") < epoch_ms(cutoff))
    history_df.write.parquet(str(tmp_path / "staging_events.parquet"))
    assert_same_rows(
        query(spark, str(tmp_path)).drop(*hindsight),
        tuples(query(spark, small).drop(*hindsight)),
    )


def test_forecast_beats_mean_baseline(spark, large):
    sql = f"WITH {PLAYS_CTE} SELECT floor((ts - {CUTOFF_MS}) / 3600000)::INT, count(*) FROM plays GROUP BY ALL"
    counts = Counter(dict(tuples(run_sql(large, sql))))
    baseline = fmean(counts[hour] for hour in range(-672, 0))
    hourly = (
        predictions.forecast_hourly_plays(spark, large)
        .toPandas()
        .sort_values("hour_start")
    )
    assert list(hourly.play_count) == [counts[hour] for hour in range(336)]
    assert (hourly.forecast - hourly.play_count).abs().mean() <= 0.6 * (
        baseline - hourly.play_count
    ).abs().mean()


def test_forecast_is_zero_without_history(spark, tmp_path):
    data_dir = write_dataset(tmp_path, {"staging_events": [make_event(ts=CUTOFF_MS)]})
    forecast_df = predictions.forecast_hourly_plays(spark, data_dir).drop("hour_start")
    assert_same_rows(forecast_df, [(1, 0.0)] + [(0, 0.0)] * 335)


@pytest.mark.parametrize("dataset", ["small", "large"])
def test_segments_have_low_inertia_and_assign_users_to_nearest_centroid(
    request, spark, dataset
):
    users = predictions.listener_segments(
        spark, request.getfixturevalue(dataset)
    ).toPandas()
    points = users.filter(like="_share").to_numpy()
    segments = users.segment.to_numpy()
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(4)]
    )
    distances = ((points[:, None] - centroids[None]) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.98
    assert ((points - centroids[segments]) ** 2).sum() <= 0.5 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()


def test_segment_time_of_day_shares_match_sql(spark, awkward):
    dayparts = ["night", "morning", "afternoon", "evening"]
    shares = ", ".join(
        f"avg((hour(start_time) // 6 = {i})::INT) AS {name}_share"
        for i, name in enumerate(dayparts)
    )
    sql = f"WITH {PLAYS_CTE} SELECT user_id, {shares} FROM plays WHERE ts IS NOT NULL GROUP BY ALL"
    assert_matches_sql(
        predictions.listener_segments(spark, awkward).drop("segment"), awkward, sql
    )


def test_estimated_years_beat_mean_baseline(spark, small):
    songs = predictions.estimate_release_year(spark, small).toPandas()
    held_out = songs[songs.held_out]
    mean_year = songs[~songs.held_out].known_year.mean()
    assert songs.estimated_year.notna().all()
    mae = (held_out.estimated_year - held_out.known_year).abs().mean()
    assert mae <= 0.5 * (mean_year - held_out.known_year).abs().mean()


def test_held_out_years_are_excluded_from_training(spark):
    excluded = [
        song(song_id="hidden", year=1950),
        song(song_id="hidden", year=1960),
        song(song_id=None),
    ]
    others = [
        song(song_id="known", year=2000),
        song(song_id="unknown", year=0, artist_id=None, artist_name=None),
    ]
    holdout_filter = col("song_id").isin("hidden", "unknown")
    assert tuples(estimate_years(make_songs_df(spark, excluded), holdout_filter)) == [
        ("hidden", 1960, True, None)
    ]
    expected = [
        ("hidden", 1960, True, 2000.0),
        ("known", 2000, False, 2000.0),
        ("unknown", None, False, 2000.0),
    ]
    assert_same_rows(
        estimate_years(make_songs_df(spark, excluded + others), holdout_filter),
        expected,
    )


def test_embeddings_rank_held_out_successors_above_popularity_matched_negatives(
    spark, small
):
    events_df = read_staged_events(spark, small)
    vectors = {
        row[:2]: np.array(row.vector)
        for row in build_track_embeddings(
            events_df.where(f"ts < {CUTOFF_MS}")
        ).collect()
    }
    held_out = sorted(
        count_transitions(events_df.where(f"ts >= {CUTOFF_MS}"))
        .where("src != dst")
        .collect()
    )
    pairs = np.array(
        [
            (vectors[row.src], vectors[row.dst])
            for row in held_out
            if {row.src, row.dst} <= vectors.keys()
        ]
    )
    anchors, positives = pairs[:, 0], pairs[:, 1]
    negatives = np.random.default_rng(0).permutation(positives)
    assert np.allclose(np.linalg.norm(list(vectors.values()), axis=1), 1)
    assert (
        (anchors * positives).sum(axis=1) > (anchors * negatives).sum(axis=1)
    ).mean() >= 0.68


def test_nearest_tracks_come_from_the_same_sessions(spark):
    sessions = ["abcabca", "cbacb", "xyzxyzx", "zyxzy", "q"]
    events = [
        make_event(session_id=session_id, ts=ts, song=title)
        for session_id, titles in enumerate(sessions)
        for ts, title in enumerate(titles)
    ]
    vectors_df = build_track_embeddings(
        make_events_df(
            spark, [*events, make_event(song=None), make_event(song="r", ts=None)]
        ),
        steps=3,
    )
    assert vectors_df.count() == 8
    assert {
        row.song
        for row in find_nearest_tracks(vectors_df, "The Moths", "a", k=2).collect()
    } == {"b", "c"}
    assert find_nearest_tracks(vectors_df, "The Moths", "unknown").isEmpty()
