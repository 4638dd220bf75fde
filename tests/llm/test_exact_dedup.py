from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from starmart.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    find_duplicate_fingerprints,
)
from starmart.llm.queries import EXACT_COPIES_SQL, exact_copies
from starmart.llm.quotient_filter import CountingQuotientFilter
from tests.comparing import assert_same_rows, tuples
from tests.llm.corpora import (
    assert_preserves_conflicting_columns,
    make_documents_df,
    random_text,
    with_conflicting_columns,
)
from tests.llm.sql import assert_matches_corpus_sql

LONG_TEXT = random_text(0, 300_000)
ROWS = [
    *enumerate(
        [
            None,
            "",
            "a",
            "A",
            "a ",
            "a",
            "é",
            "é",
            LONG_TEXT,
            LONG_TEXT,
            LONG_TEXT + ".",
        ]
    ),
    *((i, "common" if i % 3 else f"rare {i}") for i in range(100, 400)),
    (50, "twice"),
    (50, "twice"),
    (None, "a"),
    (None, "only without an id"),
]


@given(
    st.lists(
        st.lists(st.integers(0, 2**61 - 1) | st.integers(0, 5), min_size=1),
        min_size=1,
        max_size=5,
    )
)
def test_quotient_filters_of_any_size_merge_losslessly(partitions):
    arrays = [np.array(sorted(partition), np.uint64) for partition in partitions]
    filters = [
        CountingQuotientFilter.build(array, np.ones(len(array), np.int64), 61)
        for array in arrays
    ]
    merged = CountingQuotientFilter.merge(
        [CountingQuotientFilter.from_bytes(cqf.to_bytes()) for cqf in filters]
    )
    assert list(zip(*merged.entries(), strict=True)) == sorted(
        Counter(sum(partitions, [])).items()
    )


def test_serialized_filter_is_smaller_than_raw_fingerprints():
    fingerprints = np.sort(
        np.random.default_rng(0).integers(2**56, size=100_000, dtype=np.uint64)
    )
    assert (
        len(
            CountingQuotientFilter.build(
                fingerprints, np.ones(100_000, np.int64), 56
            ).to_bytes()
        )
        < 600_000
    )


def test_finds_duplicate_fingerprints_across_partitions(spark):
    fingerprints_df = spark.range(1_000, numPartitions=7).select(
        (col("id") % 990 * 1_000_003).alias("fingerprint")
    )
    assert_same_rows(
        find_duplicate_fingerprints(fingerprints_df, 30),
        [(i * 1_000_003,) for i in range(10)],
    )


@pytest.mark.parametrize("fingerprint_bits", [63, 3])
def test_groups_byte_identical_texts_despite_fingerprint_collisions(
    spark, no_broadcast, fingerprint_bits
):
    expected = []
    for doc_id, text in ROWS:
        group_ids = [
            other_id
            for other_id, other_text in ROWS
            if (other_text or "") == (text or "")
        ]
        keep_id = max(
            (other_id for other_id in group_ids if other_id is not None), default=None
        )
        expected.append(
            (
                doc_id,
                keep_id,
                len(group_ids),
                doc_id == keep_id,
                sha256((text or "").encode()).hexdigest(),
            )
        )
    docs_df = with_conflicting_columns(
        make_documents_df(spark, ROWS), "keep_id", "kept"
    )
    assert_same_rows(find_exact_duplicates(docs_df, fingerprint_bits), expected)


def test_drop_exact_duplicates_keeps_one_unchanged_row_per_text(spark):
    rows = [
        (1, ""),
        (2, None),
        (3, "a"),
        (4, "a"),
        (None, "a"),
        (5, "b"),
        (5, "b"),
        (None, "c"),
        (6, LONG_TEXT),
        (7, LONG_TEXT),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_preserves_conflicting_columns(deduplicated_df)
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        [(2, None), (4, "a"), (5, "b"), (None, "c"), (7, LONG_TEXT)],
    )


def test_empty_input_has_no_duplicates(spark):
    assert (
        tuples(find_exact_duplicates(make_documents_df(spark, [])))
        == tuples(drop_exact_duplicates(make_documents_df(spark, [])))
        == []
    )


def test_exact_copies_query_matches_reference_sql(spark, data_root):
    assert_matches_corpus_sql(
        exact_copies(spark, str(data_root / "sf0.01")),
        data_root / "sf0.01",
        EXACT_COPIES_SQL,
    )
