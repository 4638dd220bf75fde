from starmart.models.embeddings import build_track_embeddings
from tests.builders import generate_events_df
from tests.costs import measured


def test_vectors_are_shuffled_once_per_block_in_single_precision(spark, no_broadcast):
    events_df = generate_events_df(
        spark, 20_000, song="pmod(hash(id), 2000)", session_id="id DIV 20", ts="id"
    )
    with measured(spark) as metrics:
        assert (
            len(build_track_embeddings(events_df, steps=3).collect())
            == events_df.select("song").distinct().count()
        )
    assert metrics.shuffled_bytes < 12_000_000
