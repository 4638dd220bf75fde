"""Tests comparing the pruned similarity searches with brute-force results."""

import random
from collections import Counter
from itertools import combinations, product

import pytest

from starmart.operators.cooccurrence import (
    find_frequent_pairs,
    find_frequent_triples,
    find_nearest_items,
)
from starmart.operators.edit_distance import edit_distance_join
from starmart.operators.frames import literal_frame
from starmart.operators.set_similarity import (
    find_prefix_candidates,
    find_similar_sets,
    with_item_frequency,
)
from starmart.quality.matching import suggest_songs
from tests.awkward_data import generate_edge_case_tables
from tests.builders import make_events_df, make_songs_df
from tests.comparing import assert_same_rows, tuples


def edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for row, left_char in enumerate(left, start=1):
        prev_costs, costs = costs, [row]
        for column, right_char in enumerate(right):
            costs.append(
                min(
                    costs[-1] + 1,
                    prev_costs[column + 1] + 1,
                    prev_costs[column] + (left_char != right_char),
                )
            )
    return costs[-1]


def random_sets(seed: int, num_sets: int, num_items: int) -> list[set[int]]:
    rng = random.Random(seed)
    weights = [1 / (item + 1) for item in range(num_items)]
    return [
        set(rng.choices(range(num_items), weights, k=rng.randint(1, 14)))
        for _ in range(num_sets)
    ]


def make_members_df(spark, sets, id_column: str):
    rows = [(index, item) for index, items in enumerate(sets) for item in items]
    return literal_frame(spark, rows, f"{id_column} int, item int")


@pytest.mark.parametrize("max_distance", [1, 2])
def test_edit_distance_join_matches_brute_force(spark, max_distance):
    texts = [
        "".join(chars) for size in range(7) for chars in product("a🎵", repeat=size)
    ]
    df = literal_frame(spark, [(0, text) for text in texts], "block int, text string")
    matches_df = edit_distance_join(
        df.toDF("block", "query"), df.toDF("block", "entry"), ["block"], max_distance
    )
    distances = ((a, b, edit_distance(a, b)) for a, b in product(texts, repeat=2))
    expected = {row for row in distances if row[2] <= max_distance}
    assert set(tuples(matches_df.select("query", "entry", "distance"))) == expected


def test_suggests_songs_with_smallest_edit_distance(spark):
    tables = generate_edge_case_tables()
    events = tables["staging_events"]
    songs = tables["staging_songs"]
    play_counts = Counter(
        (e["artist"], e["song"])
        for e in events
        if e["page"] == "NextSong" and e["user_id"] is not None
    )
    records = [(s["artist_name"], s["title"], s["song_id"]) for s in songs]
    expected = []
    for track in play_counts.keys() - {record[:2] for record in records}:
        if None in track:
            continue
        distances = [
            (
                sorted(
                    edit_distance(a.lower(), b.lower())
                    for a, b in zip(track, record, strict=False)
                ),
                record[2],
            )
            for record in records
            if None not in record
        ]
        if candidates := [
            (larger, song_id)
            for (smaller, larger), song_id in distances
            if smaller == 0 and larger <= 2
        ]:
            expected.append(
                (*track, min(candidates)[1], min(candidates)[0], play_counts[track])
            )

    assert len(expected) > 20
    assert_same_rows(
        suggest_songs(make_events_df(spark, events), make_songs_df(spark, songs)),
        expected,
    )


@pytest.mark.parametrize("min_count", [1, 2, 5])
def test_frequent_itemsets_have_exact_counts(spark, min_count):
    baskets = [*random_sets(2, 60, 40), set(range(45)), set(range(0, 45, 2))]
    counts = Counter(
        itemset
        for basket in baskets
        for size in (1, 2, 3)
        for itemset in combinations(sorted(basket), size)
    )
    frequent = {
        itemset: count for itemset, count in counts.items() if count >= min_count
    }
    members_df = make_members_df(spark, baskets, "basket")

    pairs_df = find_frequent_pairs(members_df, min_count, tile_items=4)

    expected_pairs = [
        (*itemset, counts[itemset[:1]], counts[itemset[1:]], count)
        for itemset, count in frequent.items()
        if len(itemset) == 2
    ]
    assert_same_rows(pairs_df, expected_pairs)
    assert_same_rows(
        find_frequent_triples(members_df, pairs_df, min_count),
        [(*itemset, n) for itemset, n in frequent.items() if len(itemset) == 3],
    )


def test_frequent_pairs_avoids_pair_explosion_for_large_basket(spark):
    items_df = spark.range(200_000)
    members_df = items_df.selectExpr("-1L AS basket", "id AS item").union(
        items_df.selectExpr("id DIV 2", "id")
    )
    assert find_frequent_pairs(members_df, 2).filter("shared = 2").count() == 100_000


@pytest.mark.parametrize("threshold", [0.3, 0.5, 0.8])
def test_similar_sets_match_brute_force_jaccard(spark, threshold):
    sets = random_sets(3, 150, 25)
    sets += sets[:10]
    pairs = combinations(
        [(index, items) for index, items in enumerate(sets) if len(items) >= 3], 2
    )
    scored = [(i, j, len(a & b), len(a & b) / len(a | b)) for (i, a), (j, b) in pairs]
    expected = [row for row in scored if row[3] >= threshold]

    assert expected
    assert_same_rows(
        find_similar_sets(make_members_df(spark, sets, "owner"), threshold, min_size=3),
        expected,
    )


def test_prefix_filter_prunes_small_sets_sharing_only_popular_items(spark):
    sets = [{-1, -2, -3, 2 * user, 2 * user + 1} for user in range(4_000)] + [
        {-1, -2, -3, 0, 9_999}
    ]
    members_df = make_members_df(spark, sets, "owner")
    assert find_prefix_candidates(with_item_frequency(members_df), 0.5).count() == 1
    assert_same_rows(find_similar_sets(members_df, 0.5), [(0, 4_000, 4, 4 / 6)])


@pytest.mark.parametrize(
    ("min_count", "tile_items"), [(1, 9), (2, 9), (2, 2), (3, 100)]
)
def test_nearest_items_match_brute_force_for_any_masked_basket_count(
    spark, min_count, tile_items
):
    baskets = [
        *random_sets(5, 100, 40),
        set(range(60)),
        set(range(0, 60, 2)),
        set(range(20, 60)),
    ]
    baskets_by_item = [
        {index for index, basket in enumerate(baskets) if item in basket}
        for item in range(60)
    ]
    expected = []
    for item, item_baskets in enumerate(baskets_by_item):
        scored = [
            (
                -len(item_baskets & other_baskets) / len(item_baskets | other_baskets),
                other,
                len(item_baskets & other_baskets),
            )
            for other, other_baskets in enumerate(baskets_by_item)
        ]
        nearest = sorted(
            row for row in scored if row[1] != item and row[2] >= min_count
        )[:3]
        expected += [
            (item, other, shared, -neg_jaccard, rank)
            for rank, (neg_jaccard, other, shared) in enumerate(nearest, start=1)
        ]
    assert_same_rows(
        find_nearest_items(
            make_members_df(spark, baskets, "basket"), 3, min_count, tile_items
        ),
        expected,
    )


def test_nearest_items_avoids_pair_explosion_for_two_large_baskets(spark):
    members_df = spark.range(100_000).selectExpr(
        "explode(array(-1L, -2L, id DIV 2)) AS basket", "id AS item"
    )
    nearest_df = find_nearest_items(members_df, 2, min_count=2)
    expected_condition = "other = IF(position = 1, item ^ 1, IF(item < 2, 2, 0)) AND shared = 4 - position"
    assert tuple(
        nearest_df.selectExpr("count(*)", f"count_if({expected_condition})").first()
    ) == (200_000, 200_000)
