import pytest

import corpus_pipeline
from starmart.llm import bpe
from starmart.llm.queries import load_standard_tokenizer
from starmart.operators.frames import literal_frame
from starmart.storage.scratch import materialize
from tests.comparing import assert_same_rows, tuples
from tests.llm.corpora import (
    apply_random_edits,
    random_text,
    with_conflicting_columns,
    random_words,
)

SCHEMA = "doc_id bigint, text string, lang string"
ITEM = random_text("item", 30)
STORY = random_words("story", 300)
ROWS = [
    *[
        (1, None, "xx"),
        (2, "", None),
        (3, "12 345", "xx"),
        (4, random_text(4, 50, "αβγδεζηθ"), None),
    ],
    *[
        (5, random_text(5, 80), "xx"),
        (6, random_text(5, 80), None),
        (7, random_text(7, 80), "xx"),
        (7, random_text(7, 80), "xx"),
    ],
    *[(8, " ".join(STORY), "xx"), (9, " ".join(apply_random_edits(STORY, 2, 0)), "xx")],
    *[
        (10, f"{random_text(10, 99)} {ITEM}", "xx"),
        (11, random_text(11, 100_000), "xx"),
        (None, random_text(12, 80), "xx"),
    ],
]


@pytest.fixture
def folder(spark, tmp_path) -> str:
    literal_frame(spark, [(1, ITEM)], "item_id bigint, text string").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    return str(tmp_path)


def test_each_stage_drops_expected_rows_and_preserves_the_rest(spark, folder):
    docs_df = with_conflicting_columns(
        literal_frame(spark, ROWS, SCHEMA), "score", "n_tokens"
    )
    *filter_stages, (_, encode) = corpus_pipeline.STAGES
    for (_, stage), dropped_ids in zip(
        filter_stages, [(1, 2, 3, 4), (5, 7), (9,), (10,)], strict=True
    ):
        expected = tuples(docs_df)
        for doc_id in dropped_ids:
            expected.remove(next(row for row in expected if row[0] == doc_id))
        filtered_df = materialize(stage(spark, docs_df, folder))
        assert filtered_df.dtypes == docs_df.dtypes
        assert_same_rows(filtered_df, expected)
        docs_df = filtered_df
    decoded_df = bpe.decode(encode(spark, docs_df, folder), load_standard_tokenizer())
    assert_same_rows(
        decoded_df.select("doc_id", "decoded"), tuples(docs_df.select("doc_id", "text"))
    )


@pytest.mark.parametrize(
    ("rows", "expected"), [(ROWS, [6, 7, 8, 11, None]), ([], [])], ids=["odd", "empty"]
)
def test_pipeline_end_to_end(spark, folder, rows, expected):
    literal_frame(spark, rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    assert_same_rows(corpus_pipeline.run(spark, folder).select("doc_id"), zip(expected))
