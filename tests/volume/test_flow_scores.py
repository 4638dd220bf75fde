import pytest

from starmart.analytics.sessions import compute_track_pagerank
from tests.builders import generate_events_df
from tests.costs import measured


def test_titles_are_shuffled_once_per_play(spark, no_broadcast):
    title_expr = "sha2(string(pmod(hash(id), 2000)), 512)"
    events_df = generate_events_df(
        spark, 20_000, song=title_expr, session_id="id DIV 20", ts="id"
    )
    with measured(spark) as metrics:
        assert sum(
            row.score
            for row in compute_track_pagerank(events_df, iterations=1).collect()
        ) == pytest.approx(1)
    assert metrics.shuffled_bytes < 3 * 20_000 * 128
