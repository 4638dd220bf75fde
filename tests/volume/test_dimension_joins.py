from starmart.plans.star import StagedStar
from starmart.warehouse.tables import DIM_TIMES
from tests.builders import generate_events_df, generate_songs_df
from tests.comparing import assert_same_rows
from tests.costs import measured


def test_large_dimension_join_matches_plays_once(spark, no_broadcast):
    star = StagedStar(
        generate_events_df(spark, 10_000, ts="id % 50"), generate_songs_df(spark, 1)
    )
    with measured(spark) as metrics:
        assert_same_rows(
            star.facts_with(DIM_TIMES, ["song_id"], ["year"]), 10_000 * [("SO1", 1970)]
        )
    assert metrics.shuffled_rows < 2.5 * 10_000
