from unittest.mock import patch

from starmart.operators.codebook import DictionaryEncoder
from starmart.plans.plays import match_plays
from starmart.quality.keys import compute_id_stats
from starmart.warehouse import layout
from starmart.warehouse.tables import FACT_SONGPLAYS
from tests.builders import generate_events_df, generate_songs_df
from tests.comparing import assert_same_rows, get_input_files, tuples
from tests.costs import measured


def test_dictionary_encoding_round_trips_frequent_rare_empty_and_null_strings(spark):
    df = spark.range(6_000).selectExpr(
        "id",
        "get(array('é', '', NULL, string(id), repeat('x', 300)), int(id % 5)) AS a",
        "IF(id > 9, 'é', NULL) AS b",
    )
    encoder = DictionaryEncoder(df, ["a", "b"])
    assert encoder.pack(df).filter("a IN ('é', '') OR b IS NOT NULL").isEmpty()
    assert_same_rows(encoder.unpack(encoder.pack(df)), tuples(df))


def test_id_stats_are_exact_with_duplicates_gaps_and_nulls(spark):
    ids_df = spark.range(-70, 200).union(
        spark.sql("SELECT explode(array(5, 63, -1, NULL, 9000000000))")
    )
    assert tuples(compute_id_stats(ids_df, "id")) == [(275, 271, 9_000_000_000)]
    assert tuples(compute_id_stats(ids_df.limit(0), "id")) == [(0, 0, None)]


def test_unmatched_plays_are_not_shuffled(spark, no_broadcast):
    events_df = generate_events_df(spark, 10_000, song="id")
    songs_df = generate_songs_df(spark, 100, title="id")
    with measured(spark) as metrics:
        assert len(match_plays(events_df, songs_df).collect()) == 100
    assert metrics.shuffled_rows < 2_000


def test_append_limits_rows_per_sort_for_highly_compressible_facts(spark, warehouse):
    facts_df = match_plays(
        generate_events_df(spark, 4_000, ts="id"), generate_songs_df(spark, 1)
    )
    with patch.object(layout, "_ROWS_PER_SORT", 1_000):
        warehouse.append(FACT_SONGPLAYS, facts_df)
    stored_df = warehouse.read(FACT_SONGPLAYS)
    assert len(get_input_files(stored_df)) == 4
    assert_same_rows(
        stored_df,
        [
            (songplay_id, *row)
            for songplay_id, row in enumerate(sorted(tuples(facts_df)))
        ],
    )
