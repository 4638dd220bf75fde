import re
from fractions import Fraction
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from starmart.llm import bitmap_tiles, jaccard
from starmart.llm.arrays import mix64
from starmart.llm.jaccard import (
    drop_near_duplicates,
    find_similarity_components,
    similarity_join,
)
from starmart.llm.queries import SIMILAR_DOCUMENTS_SQL, similar_documents
from tests.comparing import assert_same_rows, tuples
from tests.llm.corpora import (
    assert_preserves_conflicting_columns,
    make_documents_df,
    apply_random_edits,
    random_text,
    with_conflicting_columns,
    random_words,
)
from tests.llm.sql import assert_matches_corpus_sql


def shingle_set(text: str | None, width: int) -> frozenset:
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return frozenset(
        tuple(tokens[i : i + width]) for i in range(max(len(tokens) - width + 1, 1))
    ) - {()}


def brute_force_clusters(
    rows: list[tuple], width: int, threshold: Fraction
) -> list[tuple]:
    shingle_sets = [shingle_set(text, width) for _, text in rows]
    labels = {doc_id: doc_id for doc_id, _ in rows}
    for ((left_id, _), left), ((right_id, _), right) in combinations(
        zip(rows, shingle_sets, strict=True), 2
    ):
        if (
            None not in (left_id, right_id)
            and left
            and len(left & right) >= threshold * len(left | right)
        ):
            min_label, max_label = sorted([labels[left_id], labels[right_id]])
            labels = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in labels.items()
            }
    return [
        (doc_id, len(shingles), labels[doc_id])
        for (doc_id, _), shingles in zip(rows, shingle_sets, strict=True)
    ]


def generate_near_duplicates() -> list[tuple]:
    """Generate cumulatively and independently edited copies that straddle the similarity threshold and band boundaries."""
    texts = []
    for length in (18, 33, 66, 130):
        edited = base = random_words(length, length)
        for step in range(25):
            edited = apply_random_edits(edited, 1, (length, step))
            texts += [
                edited,
                apply_random_edits(base, step % 4, (step, length)),
                base[: length // 2] + random_words((step, length), 20),
            ]
    return [(i * 7919 % 1009, " ".join(words)) for i, words in enumerate(texts)]


@pytest.mark.parametrize(
    ("width", "threshold", "block_docs"),
    [(3, "0.9", 128), (5, "0.8", 3), (1, "0.3", 8)],
)
def test_components_match_brute_force_across_tile_sizes(
    spark, no_broadcast, width, threshold, block_docs
):
    components_df = find_similarity_components(
        make_documents_df(spark, generate_near_duplicates()),
        width,
        float(threshold),
        block_docs,
    )
    assert_same_rows(
        components_df,
        brute_force_clusters(generate_near_duplicates(), width, Fraction(threshold)),
    )


@pytest.mark.parametrize(
    ("width", "threshold", "block_docs"), [(3, "0.9", 128), (5, "0.8", 3)]
)
def test_pairs_and_link_counts_match_brute_force(
    spark, no_broadcast, width, threshold, block_docs
):
    text = random_text("twins", 100)
    edge_case_rows = [
        (2000, text),
        (2000, f"{text} more"),
        (2000, ""),
        (2001, text),
        (2001, text),
        (2002, None),
        (None, text),
    ]
    rows = [*generate_near_duplicates(), *edge_case_rows]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows), "copies", "n_links"
    )
    result = similarity_join(docs_df, width, float(threshold), block_docs)

    def is_similar(left: frozenset, right: frozenset) -> bool:
        return len(left & right) >= Fraction(threshold) * len(left | right)

    doc_shingles = [(doc_id, shingle_set(text, width)) for doc_id, text in rows]
    eligible_docs = [
        (doc_id, shingles)
        for doc_id, shingles in doc_shingles
        if doc_id is not None and shingles
    ]
    canonical_ids = {
        shingles: min(doc_id for doc_id, other in eligible_docs if other == shingles)
        for _, shingles in eligible_docs
    }
    expected_pairs = [
        (*sorted([canonical_ids[a], canonical_ids[b]]), len(a & b) / len(a | b))
        for a, b in combinations(canonical_ids, 2)
        if is_similar(a, b)
    ]
    expected_members = [
        (
            doc_id,
            len(a),
            sum(is_similar(a, b) for _, b in eligible_docs) - 1,
            canonical_ids[a],
        )
        for doc_id, a in eligible_docs
    ]
    expected_members += [
        (doc_id, len(a), 0, None)
        for doc_id, a in doc_shingles
        if doc_id is None or not a
    ]
    assert_same_rows(result.pairs, expected_pairs)
    assert_same_rows(result.members, expected_members)


def test_handles_edge_case_rows(spark):
    long_words = random_words("long", 100_000)
    nine_shingle_words = random_words("nine", 11)
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "oNE\r",
        "one two",
        "É",
        "é",
        "a b",
        "a b",
        "x " * 50,
        "x x x",
    ]
    texts += map(
        " ".join,
        [
            long_words,
            apply_random_edits(long_words, 50, 0),
            nine_shingle_words,
            [*nine_shingle_words, "tie"],
        ],
    )
    rows = [
        *enumerate(texts),
        (30, "one two"),
        (30, "one two"),
        (31, "a b"),
        (31, "one"),
        (None, "one"),
    ]
    components_df = find_similarity_components(
        with_conflicting_columns(make_documents_df(spark, rows), "component_id"), 3, 0.9
    )
    assert_same_rows(components_df, brute_force_clusters(rows, 3, Fraction("0.9")))
    assert (15, 10, 14) in tuples(components_df)


def test_large_cluster_is_connected_without_pairwise_block_comparison(spark):
    base = random_words("family", 200)
    rows = [
        (doc_id, " ".join(apply_random_edits(base, 1, doc_id))) for doc_id in range(600)
    ]
    row_counts = []
    gather_tiles = jaccard._gather_tiles
    with patch.object(
        jaccard,
        "_gather_tiles",
        lambda df, name: row_counts.append(df.count()) or gather_tiles(df, name),
    ):
        components_df = find_similarity_components(
            make_documents_df(spark, rows), block_docs=8
        )
    assert {row.component_id for row in components_df.collect()} == {0}
    assert max(row_counts) < 10 * len(rows)


def test_drop_near_duplicates_keeps_min_id_per_cluster_and_rows_without_text_or_id(
    spark,
):
    text = random_text("kept", 100)
    rows = [
        (2, text),
        (1, text + " more"),
        (3, random_text("other", 100)),
        (4, None),
        (5, None),
        (None, text),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(make_documents_df(spark, rows), "unwanted")
    )
    assert_preserves_conflicting_columns(deduplicated_df)
    assert_same_rows(deduplicated_df.select("doc_id", "text"), rows[1:])


def test_empty_input_has_no_components(spark):
    assert tuples(find_similarity_components(make_documents_df(spark, []))) == []


def test_empty_input_has_no_pairs_or_members(spark):
    assert list(map(tuples, similarity_join(make_documents_df(spark, [])))) == [[], []]


@given(
    st.sets(st.integers(1, 80), min_size=1), st.sets(st.integers(1, 80), max_size=12)
)
def test_blocking_keys_and_bitmaps_keep_pairs_exactly_at_threshold(
    left, symmetric_diff
):
    right = left ^ symmetric_diff
    if left & right:
        threshold = Fraction(len(left & right), len(left | right))
        hashed_sets = sorted(
            (
                np.sort(mix64(np.array(list(shingles), np.uint64)))
                for shingles in (left, right)
            ),
            key=len,
        )
        assert np.intersect1d(
            *(
                bitmap_tiles.compute_blocking_keys(hashes, threshold)
                for hashes in hashed_sets
            )
        ).size
        assert bitmap_tiles.compute_component_labels(
            hashed_sets, np.array([1, 2]), threshold
        ).tolist() == [1, 1]


def test_similar_documents_query_matches_reference_sql(spark, data_root):
    data_dir = data_root / "sf0.01"
    assert_matches_corpus_sql(
        similar_documents(spark, str(data_dir)), data_dir, SIMILAR_DOCUMENTS_SQL
    )
