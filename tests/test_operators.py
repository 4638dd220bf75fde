"""Tests for the generic operators against pure Python results, using skewed data with one hot key."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, floor, rand, spark_partition_id

from starmart.operators.frames import literal_frame
from starmart.operators.joins import (
    SALT,
    HotKeys,
    KeyBloomFilter,
    find_new_rows,
    find_duplicate_candidates,
    skew_join,
)
from starmart.operators.numbering import number_rows, sort_across_partitions
from starmart.operators.ranking import first_per_key, mode_per_key, top_k_per_group
from starmart.operators.sequences import with_next, with_row_number, with_previous
from starmart.storage.scratch import checkpoint_reliably
from tests.comparing import assert_same_rows, get_physical_plan, tuples
from tests.faults import executor_lost_afterwards


@pytest.fixture
def lopsided(spark):
    """Return 30,000 skewed rows in 12 partitions: a third are duplicates of one row, and a few have a null key."""
    df = spark.range(0, 30_000, 1, 12)
    return df.selectExpr(
        "nullif(IF(id % 3 = 0, 0, id % 500), 499) AS k", "IF(id % 3 = 0, 0, id) AS v"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, lopsided, no_broadcast, how):
    right_df = literal_frame(
        spark,
        [(0, "a"), (0, "b"), (7, "c"), (None, "d"), (999, "e")],
        "k bigint, w string",
    )
    joined_df = skew_join(lopsided, right_df, ["k"], how)
    assert SALT in get_physical_plan(joined_df)
    assert Counter(tuples(joined_df)) == Counter(
        tuples(lopsided.join(right_df, "k", how))
    )


def test_salted_join_matches_int_and_bigint_keys(spark, lopsided, no_broadcast):
    right_df = literal_frame(spark, [(0,), (7,)], "k int")
    assert (
        skew_join(lopsided, right_df, ["k"]).count()
        == lopsided.filter("k IN (0, 7)").count()
    )


def test_salting_distributes_duplicate_rows(lopsided):
    bucket_sizes_df = (
        HotKeys(lopsided, ["k"]).scatter(lopsided).groupBy("k", SALT).count()
    )
    assert bucket_sizes_df.agg(F.max("count")).first()[0] <= 30_000 / 8


def test_salting_is_deterministic_when_task_retry_reorders_rows(lopsided):
    hot_keys = HotKeys(lopsided, ["k"])
    reordered_df = checkpoint_reliably(lopsided.sortWithinPartitions(rand(1)))
    assert Counter(tuples(hot_keys.scatter(reordered_df))) == Counter(
        tuples(hot_keys.scatter(lopsided))
    )


def test_salted_join_and_sort_preserve_rows_after_executor_loss(
    spark, lopsided, no_broadcast
):
    joined_df = skew_join(
        lopsided.repartition(6, "v"), spark.range(500).toDF("k"), ["k"]
    )
    sorted_df = sort_across_partitions(joined_df, ["k"], partitions=5)
    with executor_lost_afterwards(spark):
        expected = sorted_df.collect()
    assert sorted_df.collect() == expected


def test_skew_join_rejects_full_outer_join(lopsided):
    with pytest.raises(ValueError, match="full"):
        skew_join(lopsided, lopsided, ["k"], "full")


def test_find_new_rows_uses_null_safe_equality(spark):
    df = literal_frame(
        spark, [(1, None), (2, None), (2, None), (3, "x")], "k int, v string"
    )
    assert_same_rows(find_new_rows(df, df.filter("k = 1")), [(2, None), (3, "x")])


def test_large_table_is_filtered_to_duplicate_candidates_of_small_batch(
    spark, lopsided
):
    batch_df = literal_frame(spark, [(7, 7), (None, 499), (7, 8)], "k int, v int")
    assert_same_rows(
        find_duplicate_candidates(lopsided, batch_df), [(7, 7), (None, 499)]
    )
    assert_same_rows(find_new_rows(batch_df, lopsided), [(7, 8)])


def test_sort_distributes_duplicate_rows_across_partitions(lopsided):
    sorted_df = sort_across_partitions(lopsided, ["k"], partitions=8)
    partition_sizes_df = sorted_df.groupBy(spark_partition_id()).count()
    assert partition_sizes_df.agg(F.max("count")).first()[0] < 30_000 / 5


def test_row_numbers_are_ordered_gapless_and_independent_of_partitioning(lopsided):
    def collect_numbered_rows(df):
        return sorted(
            tuples(
                number_rows(
                    df, "n", [desc_nulls_last("k")], start=10, step=2, partitions=7
                )
            )
        )

    rows = collect_numbered_rows(lopsided)
    assert [row[0] for row in rows] == list(range(10, 60_010, 2))
    assert [row[1] for row in rows] == sorted(
        (row[1] for row in rows), key=lambda k: 1 if k is None else -k
    )
    assert collect_numbered_rows(lopsided.repartition(3)) == rows


def test_bucketed_windows_match_unbucketed_windows(spark):
    rng = random.Random(1)
    times = {
        key: sorted(rng.sample(range(400), size))
        for key, size in enumerate([150, 12, 2, 1])
    }
    df = literal_frame(
        spark, [(key, t) for key in times for t in times[key]], "k int, t int"
    )
    window = (["k"], ["t"], floor(col("t") / 10))

    actual_df = with_previous(
        with_next(with_row_number(df, *window, "n"), *window, ["t"]), *window, ["t"]
    )

    expected = [
        (key, t, index + 1, padded[index + 2], padded[index])
        for key in times
        for padded in [[None, *times[key], None]]
        for index, t in enumerate(times[key])
    ]
    assert_same_rows(
        actual_df.selectExpr("k", "t", "n", "next.t AS after", "previous.t AS before"),
        expected,
    )


def test_first_per_key_sorts_nulls_last_and_mode_breaks_ties_by_lowest_value(spark):
    df = literal_frame(
        spark,
        [(1, None), *((1, value) for value in "bbcca"), (2, None)],
        "k int, v string",
    )
    assert_same_rows(first_per_key(df, ["k"], ["v"]), [(1, "a"), (2, None)])
    assert_same_rows(mode_per_key(df, ["k"], ["v"]), [(1, "b", 4), (2, None, 1)])


def test_top_k_per_group_applies_partial_limit_before_shuffle(lopsided):
    top_k_df = top_k_per_group(lopsided, ["k"], "v", [], 2)
    assert "row_number(), 2, Partial" in get_physical_plan(top_k_df)
    assert tuples(top_k_df.filter("k = 7").orderBy("position")) == [
        (7, 29_507, 1),
        (7, 28_507, 2),
    ]


@pytest.mark.parametrize(("words", "most_passed"), [(1, 10_000), (1_000, 1_100)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, words, most_passed
):
    df = spark.range(10_000).selectExpr("nullif(id, 0) AS k")
    bloom_filter = KeyBloomFilter(
        df.filter("k IS NULL OR k < 1000").selectExpr("int(k) AS k"), words
    )
    passed_count = bloom_filter.passed(df).count()
    rejected_df = bloom_filter.stopped(df)
    assert passed_count <= most_passed
    assert (
        rejected_df.count()
        == rejected_df.filter("k >= 1000").count()
        == 10_000 - passed_count
    )
