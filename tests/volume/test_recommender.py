from starmart.models.recommender import recommend
from tests.builders import generate_events_df
from tests.costs import measured


def test_candidates_are_shuffled_once(spark, no_broadcast):
    num_users, num_artists = 100, 80
    events_df = generate_events_df(
        spark,
        num_users * num_artists,
        user_id=f"id % {num_users}",
        artist=f"id DIV {num_users}",
        song="id % 20",
        session_id="id",
    )
    with measured(spark) as metrics:
        recommendations = recommend(events_df).collect()
    assert len(recommendations) == num_users * 10
    assert all(int(row.song) != row.user_id % 20 for row in recommendations)
    # Each artist has two candidate lists, each with one track the user has played and ten unplayed tracks.
    num_candidates = num_users * num_artists * 2 * 11
    assert metrics.shuffled_rows < 2 * num_candidates
