import os
import random
import struct
import sys
from hashlib import sha256
from itertools import batched, pairwise

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starmart.llm import bpe
from starmart.llm.arrays import RaggedArray
from starmart.llm.bpe_tables import PrefixEncoder
from starmart.llm.pieces import pretokenize
from starmart.llm.queries import load_standard_tokenizer, token_round_trip
from starmart.operators.frames import literal_frame
from tests.comparing import assert_same_rows, tuples
from tests.llm.corpora import (
    assert_preserves_conflicting_columns,
    make_documents_df,
    random_text,
    with_conflicting_columns,
)

FRAGMENTS = [
    *"ab e'sSt1٣ \t\n\r\x00\x1c\x85\xa0　é日🙂.-_́",
    "'ll",
    "<|endoftext|>",
    "<|end",
    "   ",
    "aaa",
]


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


def reference_bpe_encode(piece: bytes, merges: list[tuple[int, int]]) -> list[int]:
    tokens = list(piece)
    while candidates := [
        (merges.index(pair), position)
        for position, pair in enumerate(pairwise(tokens))
        if pair in merges
    ]:
        rank, position = min(candidates)
        tokens[position : position + 2] = [256 + rank]
    return tokens


@pytest.mark.parametrize("seed", range(20))
def test_prefix_encoder_matches_reference_bpe_for_random_vocabularies(seed):
    rng = random.Random(seed)
    vocab = {97: b"a", 98: b"b"}
    merges = []
    for _ in range(25):
        left, right = rng.choices(
            [token for token, token_bytes in vocab.items() if len(token_bytes) < 5], k=2
        )
        if vocab[left] + vocab[right] not in vocab.values():
            vocab[256 + len(merges)] = vocab[left] + vocab[right]
            merges.append((left, right))
    pieces = [bytes(rng.choices(b"aab", k=length)) for length in range(70)]
    encoded = PrefixEncoder(merges).encode(RaggedArray.from_bytes(pa.array(pieces)))
    assert [tokens.tolist() for tokens in encoded] == [
        reference_bpe_encode(piece, merges) for piece in pieces
    ]


@settings(deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
        min_size=1,
        max_size=20,
    )
)
def test_token_ids_match_tokenizers_library(library, texts):
    encoded = load_standard_tokenizer().encode(pa.array(texts))
    assert encoded.to_pylist() == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert load_standard_tokenizer().decode(encoded).to_pylist() == texts


def test_pretokenize_matches_tokenizers_library_for_all_code_points(library):
    code_points = [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]
    for batch in batched(code_points, 4096):
        text = "".join(f"a{chr(code_point)}1" for code_point in batch)
        expected = [
            text[start:end]
            for _, (start, end) in library.pre_tokenizer.pre_tokenize_str(text)
        ]
        assert pretokenize(text) == expected


def test_letters_from_newer_unicode_versions_are_treated_as_symbols(library):
    texts = ["\U000323b0's", "\U00013460's"]
    assert load_standard_tokenizer().encode(pa.array(texts)).to_pylist() == [
        library.encode(text).ids for text in texts
    ]


def test_round_trip_handles_edge_case_rows(spark, library):
    texts = [
        None,
        "",
        "twice",
        "twice",
        "=" * 50_001,
        random_text(1, 5_000).replace(" ", ""),
        random_text(2, 100_000),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [(None, text) for text in texts]),
        "token_ids",
        "decoded",
    )
    result_df = bpe.decode(
        bpe.encode(docs_df, load_standard_tokenizer()), load_standard_tokenizer()
    )
    assert_preserves_conflicting_columns(result_df)
    expected = [(text, library.encode(text or "").ids, text or "") for text in texts]
    assert_same_rows(result_df.select("text", "token_ids", "decoded"), expected)


def test_decode_skips_unknown_ids_and_replaces_truncated_utf8(spark, library):
    truncated_ids = library.encode("日本").ids[:-1]
    ids_df = literal_frame(
        spark,
        [(None,), ([64, None, -1, 99_999, 50_256],), (truncated_ids,)],
        "token_ids array<int>",
    )
    decoded = [
        row.decoded for row in bpe.decode(ids_df, load_standard_tokenizer()).collect()
    ]
    assert decoded == ["", "a<|endoftext|>", library.decode(truncated_ids)]


def test_round_trip_handles_empty_input(spark):
    assert (
        tuples(
            bpe.decode(
                bpe.encode(make_documents_df(spark, []), load_standard_tokenizer()),
                load_standard_tokenizer(),
            )
        )
        == []
    )


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="only plain byte-level"):
        bpe.ByteLevelBpe.from_file(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_round_trip_query_hashes_token_ids_and_decoded_text(spark, data_root, library):
    expected = []
    for doc_id, text in tuples(
        pq.read_table(
            data_root / "sf0.001/documents.parquet", columns=["doc_id", "text"]
        )
    ):
        ids = library.encode(text).ids
        digests = (
            sha256(content).hexdigest()
            for content in (struct.pack(f"<{len(ids)}I", *ids), text.encode())
        )
        expected.append((doc_id, len(ids), *digests))
    assert_same_rows(token_round_trip(spark, str(data_root / "sf0.001")), expected)
