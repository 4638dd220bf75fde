import random
import re
import tracemalloc
from collections import Counter
from hashlib import sha256
from itertools import compress, pairwise
from os.path import commonprefix
from unittest.mock import patch

import numpy as np
import pyarrow.parquet as pq
import pytest

from starmart.llm import repeats
from starmart.llm.induced_sort import sort_suffixes_descending
from starmart.llm.queries import repeated_passages
from starmart.llm.repeats import remove_repeated_substrings
from starmart.llm.spill import SpillStorage, SpillingQueue
from starmart.operators.frames import get_shuffle_partitions
from tests.comparing import assert_same_rows, tuples
from tests.llm.corpora import (
    assert_preserves_conflicting_columns,
    make_documents_df,
    random_text,
    with_conflicting_columns,
)


def brute_force_remove_repeats(rows: list[tuple], length: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[offset : offset + length]
        for text in texts
        for offset in range(len(text) - length + 1)
    )
    results = []
    for (doc_id, _), text in zip(rows, texts, strict=True):
        keep_mask = bytearray(b"\1" * len(text))
        for offset in range(len(text) - length + 1):
            if window_counts[text[offset : offset + length]] > 1:
                keep_mask[offset : offset + length] = bytes(length)
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"\0+", keep_mask)
        ]
        results.append((doc_id, spans, bytes(compress(text, keep_mask))))
    return results


def assert_equals_brute_force(spark, rows, length, **options):
    result_df = remove_repeated_substrings(
        with_conflicting_columns(make_documents_df(spark, rows), "kept", "edges"),
        length,
        **options,
    )
    assert_preserves_conflicting_columns(result_df)
    assert_same_rows(
        result_df.select("doc_id", "removed_spans", "kept"),
        brute_force_remove_repeats(rows, length),
    )


def test_queue_spills_preserves_tie_order_and_cleans_up_files(tmp_path):
    keys = np.random.default_rng(0).integers(20, size=(50, 100))
    with SpillStorage(tmp_path.as_uri(), memory_bytes=4_000) as storage:
        queue = SpillingQueue(storage)
        for block_index, block in enumerate(np.sort(keys)):
            queue.push(np.stack([block, 100 * block_index + np.arange(100)]))
        assert len(list(tmp_path.iterdir())) > 10
        drained = np.concatenate(list(queue.drain()), axis=1).T.tolist()
    assert len(drained) == keys.size and drained == sorted(drained)
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize("memory_bytes", [200, 5_000, 1 << 20])
def test_suffix_and_lcp_arrays_match_naive_sort(tmp_path, memory_bytes):
    rng = random.Random(memory_bytes)
    texts = [
        b"a",
        b"a" * 90,
        bytes(range(50)),
        bytes(range(50, 0, -1)),
        b"mississippi",
        b"ab" * 70,
        b"\0\xff\0" * 30,
    ]
    for _ in range(25):
        pattern = bytes(
            rng.choices(b"abcd"[: rng.randint(1, 4)], k=rng.randint(1, 120))
        )
        texts.append(pattern * rng.randint(1, 5))
    for text in texts:
        with SpillStorage(tmp_path.as_uri(), memory_bytes) as storage:
            suffix_array, lcp_array = np.concatenate(
                list(sort_suffixes_descending(np.frombuffer(text, np.uint8), storage)),
                axis=1,
            )
        expected_order = sorted(
            range(len(text)), key=lambda offset: text[offset:], reverse=True
        )
        assert suffix_array.tolist() == expected_order
        assert lcp_array.tolist() == [
            0,
            *(
                len(commonprefix([text[a:], text[b:]]))
                for a, b in pairwise(expected_order)
            ),
        ]


def test_sort_peak_memory_is_under_half_of_suffix_and_lcp_array_size(tmp_path):
    text = np.random.default_rng(0).integers(4, size=500_000, dtype=np.uint8)
    tracemalloc.start()
    with SpillStorage(tmp_path.as_uri(), memory_bytes=1 << 19) as storage:
        assert sum(
            block.shape[1] for block in sort_suffixes_descending(text, storage)
        ) == len(text)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < 16 * len(text) / 2


@pytest.mark.parametrize("length", [1, 7, 16])
def test_short_windows_over_binary_alphabet_with_spilling(spark, length):
    rows = [
        (doc_id, "".join(random.Random(doc_id).choices("ab", k=doc_id * 3)))
        for doc_id in range(25)
    ]
    assert_equals_brute_force(spark, [*rows, (99, "c")], length, memory_bytes=20_000)


def test_handles_edge_case_rows_and_passages_near_min_length(spark, no_broadcast):
    passage = random_text("passage", 200)
    long_text = random_text("long", 30_000)
    texts = [
        None,
        "",
        "short",
        "short",
        "a" * 200,
        "b" * 201,
        "xyz" * 9_000,
        "é" + "ü" * 101,
        long_text + long_text[500:800],
    ]
    texts += [
        f"{delimiter}{passage[:199]}{delimiter}{passage[300:500]}{delimiter}"
        for delimiter in "12"
    ]
    texts += [
        passage[600:1000],
        passage[600:800],
        passage[800:1000],
        passage[1000:1100],
        passage[1100:1200],
    ]
    rows = [
        *enumerate(texts),
        (50, random_text(50, 60)),
        (50, random_text(50, 60)),
        (50, random_text(51, 60)),
        (None, long_text[:300]),
    ]
    assert_equals_brute_force(spark, rows, 200)


def test_frequent_passage_boundaries_do_not_skew_shards(spark):
    passage = random_text("common", 60)
    rows = [
        (doc_id, f"{random_text(doc_id, 25)} {passage} {random_text(-doc_id, 25)}")
        for doc_id in range(1, 1_500)
    ]
    with patch.object(
        repeats, "_unique_windows", wraps=repeats._unique_windows
    ) as unique_windows_spy:
        assert_equals_brute_force(spark, rows, 200)
    assert (
        unique_windows_spy.call_args.args[0]
        .groupBy("anchor")
        .count()
        .filter("count > 1000")
        .isEmpty()
    )


def test_shard_count_scales_with_input_size(spark):
    rows = [
        (
            doc_id,
            f"{random_text(doc_id, 25)} {random_text(-(doc_id // 2), 60)} {random_text(-doc_id, 9)}",
        )
        for doc_id in range(2, 60)
    ]
    with (
        patch.object(repeats, "_SHARD_BYTES", 1_000),
        patch.object(
            repeats, "_unique_windows", wraps=repeats._unique_windows
        ) as unique_windows_spy,
    ):
        assert_equals_brute_force(spark, rows, 200)
    assert unique_windows_spy.call_args.args[2] > get_shuffle_partitions(spark)


def test_empty_input_returns_no_rows(spark):
    assert tuples(remove_repeated_substrings(make_documents_df(spark, []))) == []


def test_repeated_passages_query_matches_brute_force_counts_and_digests(
    spark, data_root
):
    rows = tuples(
        pq.read_table(
            data_root / "sf0.001/documents.parquet", columns=["doc_id", "text"]
        )
    )
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(retained_bytes),
            len(spans),
            sha256(retained_bytes).hexdigest(),
        )
        for (_, text), (doc_id, spans, retained_bytes) in zip(
            rows, brute_force_remove_repeats(rows, 200), strict=True
        )
    ]
    assert_same_rows(repeated_passages(spark, str(data_root / "sf0.001")), expected)
