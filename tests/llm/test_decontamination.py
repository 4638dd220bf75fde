import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starmart.llm.cgk import ItemIndex, EditTolerance, CgkEmbedding, compute_signatures
from starmart.llm.decontamination import drop_contaminated, find_contamination
from starmart.llm.queries import benchmark_contamination
from starmart.llm.words import hash_alphanumeric_tokens
from starmart.operators.frames import literal_frame
from tests.comparing import assert_same_rows, tuples
from tests.llm.corpora import (
    assert_preserves_conflicting_columns,
    make_documents_df,
    apply_random_edits,
    random_text,
    with_conflicting_columns,
    random_words,
)

QUESTION = random_words("question", 40)


def make_benchmark_df(spark, rows):
    return literal_frame(spark, rows, "item_id bigint, text string")


def min_edit_distance(item_words: list[str], text_words: list[str]) -> int:
    costs = [0] * (len(text_words) + 1)
    for item_word in item_words:
        prev_costs, costs = costs, [costs[0] + 1]
        for i, text_word in enumerate(text_words):
            costs.append(
                min(
                    prev_costs[i] + (item_word != text_word),
                    prev_costs[i + 1] + 1,
                    costs[i] + 1,
                )
            )
    return min(costs)


def test_signature_hashes_sampled_random_walk_steps():
    windows = np.random.default_rng(0).integers(256, size=(9, 200))
    embedding = CgkEmbedding.draw(9, repetition=3)
    for window, signature in zip(
        windows.T, compute_signatures(windows, 3).tolist(), strict=True
    ):
        position, total = 0, 0
        for step in range(18):
            if position < len(window):
                total += int(embedding.weights[step, window[position]])
                position += int(embedding.moves[step, window[position]])
        assert signature == total * 4 % 2**64


@pytest.mark.parametrize("length", [4, 10, 12, 20, 30, 47, 50, 90, 150])
def test_recall_against_brute_force_at_max_edit_distance(length):
    items = [random_words((length, i), length) for i in range(200)]
    texts = [
        [*random_words(i, i % 17), *apply_random_edits(item, length // 10, i), "end"]
        for i, item in enumerate(items)
    ]
    index = ItemIndex(
        hash_alphanumeric_tokens(pa.array(map(" ".join, items))), EditTolerance()
    )
    matches = index.search(hash_alphanumeric_tokens(pa.array(map(" ".join, texts))))
    assert sum(map(bool, matches)) >= 0.92 * len(items)
    assert all(
        matches[i] in ({}, {i: min_edit_distance(items[i], texts[i])})
        for i in range(40)
    )


def test_handles_edge_case_rows_and_near_misses(spark, no_broadcast):
    question = " ".join(QUESTION)
    words_with_five_edits = [
        "other" if i % 8 == 3 else word for i, word in enumerate(QUESTION)
    ]
    rows = [
        (1, f"{random_text(1, 200_000)} {question}"),
        (2, ",\n".join(QUESTION[:20] + QUESTION[21:]).upper()),
        (3, " ".join(words_with_five_edits)),
        (4, " ".join(QUESTION[:20])),
        (5, " ".join(QUESTION[20:])),
        (6, None),
        (7, ""),
        (8, "前文。日本の首都はどこですか。"),
        *[(9, question), (9, question), (9, "clean"), (None, question)],
    ]
    items = [
        (1, question),
        (1, question),
        (2, question + "?"),
        (3, None),
        (4, "?!"),
        (5, "日本の首都はどこですか"),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows, partitions=1), "min_edits"
    )

    expected = [
        (doc_id, True, [1, 2], num_edits)
        for doc_id, num_edits in [(1, 0), (2, 1), (9, 0), (9, 0), (None, 0)]
    ]
    expected += [
        (8, True, [5], 0),
        *((doc_id, False, [], None) for doc_id in (3, 4, 5, 6, 7, 9)),
    ]
    assert_same_rows(
        find_contamination(docs_df, make_benchmark_df(spark, items), block_bytes=300),
        expected,
    )
    clean_df = drop_contaminated(docs_df, make_benchmark_df(spark, items))
    assert_preserves_conflicting_columns(clean_df)
    assert_same_rows(clean_df.select("doc_id", "text"), [*rows[2:7], (9, "clean")])


def test_handles_empty_benchmark_or_corpus(spark):
    assert tuples(
        find_contamination(
            make_documents_df(spark, [(1, "text")]), make_benchmark_df(spark, [])
        )
    ) == [(1, False, [], None)]
    assert (
        tuples(
            find_contamination(
                make_documents_df(spark, []), make_benchmark_df(spark, [(1, "text")])
            )
        )
        == []
    )


def test_contamination_query_matches_substring_search(spark, data_root):
    data_dir = data_root / "sf0.01"
    items = tuples(pq.read_table(data_dir / "benchmark.parquet"))
    expected = [
        (
            doc_id,
            [
                item_id
                for item_id, item_text in items
                if item_text.lower() in text.lower()
            ],
        )
        for doc_id, text in tuples(
            pq.read_table(data_dir / "documents.parquet", columns=["doc_id", "text"])
        )
    ]
    assert any(matched_item_ids for _, matched_item_ids in expected)
    assert_same_rows(
        benchmark_contamination(spark, str(data_dir)).select("doc_id", "item_ids"),
        expected,
    )
