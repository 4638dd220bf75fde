"""Tests for the graph algorithms against pure Python reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise
from unittest.mock import patch

import pytest

from starmart.analytics.sessions import compute_track_pagerank
from starmart.operators import communities
from starmart.operators.communities import find_communities
from starmart.operators.components import connected_components
from starmart.operators.frames import literal_frame
from starmart.operators.graphs import resident_edges
from starmart.queries.connections import artist_communities
from starmart.queries.shared_sql import PLAYS_CTE
from tests.awkward_data import ARTISTS, generate_edge_case_tables
from tests.builders import make_event, make_events_df
from tests.comparing import assert_same_rows, get_physical_plan, run_sql, tuples


def reference_flow_scores(events: list[dict], iterations: int) -> list[tuple]:
    keys = ("user_id", "session_id", "ts", "artist", "song")
    plays = {
        tuple(row[key] for key in keys) for row in events if row["page"] == "NextSong"
    }
    plays = sorted(play for play in plays if None not in play)
    successors = {play[3:]: [] for play in plays}
    for prev_play, next_play in pairwise(plays):
        if prev_play[:2] == next_play[:2]:
            successors[prev_play[3:]].append(next_play[3:])
    scores = dict.fromkeys(successors, 1 / len(successors))
    for _ in range(iterations):
        next_scores = dict.fromkeys(successors, 0.15 / len(successors))
        for track, score in scores.items():
            targets = successors[track] or successors
            for target in targets:
                next_scores[target] += 0.85 * score / len(targets)
        scores = next_scores
    return [(*track, score) for track, score in scores.items()]


@pytest.fixture(scope="module")
def flow_events() -> list[dict]:
    dangling_events = [
        make_event(user_id=77, ts=1),
        make_event(user_id=77, ts=2, song="Dead End"),
    ]
    return [
        *generate_edge_case_tables()["staging_events"],
        *dangling_events,
        make_event(user_id=78, song="Alone"),
    ]


def test_pagerank_matches_reference_power_iteration(spark, flow_events):
    assert_same_rows(
        compute_track_pagerank(make_events_df(spark, flow_events)),
        reference_flow_scores(flow_events, 20),
    )


def test_pagerank_matches_reference_without_broadcast(spark, flow_events, no_broadcast):
    assert_same_rows(
        compute_track_pagerank(make_events_df(spark, flow_events), iterations=3),
        reference_flow_scores(flow_events, 3),
    )


def test_cached_edges_are_not_reshuffled(spark, no_broadcast):
    edges_df = spark.range(3_000).selectExpr(
        "IF(id % 3 = 0, 0, id) AS src", "id AS dst"
    )
    nodes_df = spark.range(3_000).toDF("src")
    with resident_edges(edges_df, nodes_df) as graph:
        assert graph.with_source(nodes_df).count() == 3_000
        plan = get_physical_plan(graph.with_source(nodes_df))
    assert "Exchange" not in plan[: plan.index("InMemoryTableScan")]


def test_connected_components_handles_long_chain_hub_and_cycles(spark):
    chain = random.Random(4).sample(range(100, 300), 200)
    edges = [
        *pairwise(chain),
        *((50, leaf) for leaf in range(1, 50)),
        (900, 900),
        (901, 902),
        (902, 901),
    ]
    expected = [
        *((node, 100) for node in range(101, 300)),
        *((node, 1) for node in range(2, 51)),
        (902, 901),
    ]
    assert_same_rows(
        connected_components(literal_frame(spark, edges, "src int, dst int")), expected
    )


def test_communities_match_ring_cliques_and_do_not_span_components(spark):
    cliques = [range(start, start + 6) for start in range(0, 24, 6)]
    edges = [(a, b, 3) for clique in cliques for a, b in combinations(clique, 2)]
    edges += [(clique[-1], (clique[-1] + 1) % 24, 1) for clique in cliques] + [
        (30, 31, 2)
    ]
    actual_df = find_communities(
        literal_frame(spark, edges, "src int, dst int, weight bigint")
    )
    assert_same_rows(
        actual_df.select("node", "community"),
        [(node, node // 6 * 6) for node in [*range(24), 30, 31]],
    )


def test_community_detection_runs_as_many_levels_as_needed(spark):
    chain_df = spark.range(3_000).selectExpr(
        "id AS src", "id + 1 AS dst", "1L AS weight"
    )
    with patch.object(
        communities, "_optimise_level", wraps=communities._optimise_level
    ) as optimise_level_spy:
        sizes = [
            row["count"]
            for row in find_communities(chain_df).groupBy("community").count().collect()
        ]
    assert optimise_level_spy.call_count > 4
    assert 1 - len(sizes) / 3_000 - sum((size / 3_000) ** 2 for size in sizes) > 0.95


def check_communities_and_get_modularity(spark, data_dir: str) -> float:
    """Validate artist degrees and community labels, then return the modularity."""
    edges_sql = f"""
        WITH {PLAYS_CTE}, heard AS (SELECT DISTINCT user_id, session_id, artist FROM plays)
        SELECT a.artist, b.artist, count(*) AS n FROM heard a JOIN heard b USING (user_id, session_id)
        WHERE a.artist <> b.artist GROUP BY ALL HAVING n >= 2"""
    edges = tuples(run_sql(data_dir, edges_sql))
    rows = artist_communities(spark, data_dir).collect()
    community_by_artist = {row.artist: row.community for row in rows}
    degrees = Counter()
    volumes = Counter()
    members = defaultdict(list)
    for artist, _, weight in edges:
        degrees[artist] += weight
        volumes[community_by_artist[artist]] += weight
        members[community_by_artist[artist]].append(artist)
    internal_weight = sum(
        weight
        for a, b, weight in edges
        if community_by_artist[a] == community_by_artist[b]
    )
    assert {row.artist: row.degree for row in rows} == degrees
    assert all(label == min(artists) for label, artists in members.items())
    return internal_weight / degrees.total() - sum(
        (volume / degrees.total()) ** 2 for volume in volumes.values()
    )


def test_artist_communities_meet_modularity_threshold(spark, data_root):
    assert check_communities_and_get_modularity(spark, str(data_root / "sf0.1")) >= 0.45


def test_edge_case_modularity_is_no_worse_than_singleton_communities(spark, awkward):
    assert check_communities_and_get_modularity(spark, awkward) >= -1 / len(ARTISTS)
