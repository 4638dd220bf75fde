import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from starmart.llm.language import (
    identify_languages,
    filter_known_languages,
    train_profiles,
    encode_texts,
    encode_trigrams,
)
from starmart.llm.queries import read_corpus_table, document_languages
from starmart.operators.frames import literal_frame
from tests.comparing import assert_same_rows, tuples
from tests.llm.corpora import (
    assert_preserves_conflicting_columns,
    make_documents_df,
    random_text,
    with_conflicting_columns,
)

ALPHABETS = {"aa": "abcdelmn", "bb": "aeiklort", "cc": "абвгдеж"}


def make_labelled_df(spark, rows):
    return literal_frame(spark, rows, "lang string, text string")


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [
        (lang, random_text((lang, seed), 200, alphabet))
        for lang, alphabet in ALPHABETS.items()
        for seed in range(5)
    ]
    return train_profiles(
        make_labelled_df(
            spark, [*rows, (None, "unlabelled"), ("digits", "123"), ("nothing", None)]
        )
    )


def test_text_vector_is_weighted_sum_of_trigram_vectors():
    texts = ["Ab, ab ab abc!", None, "日本語", "7", random_text(1, 2_000)]
    for text, vector in zip(texts, encode_texts(pa.array(texts), 128), strict=True):
        expected = np.zeros(128)
        padded_text = f" {re.sub(r'[\W\d]', ' ', (text or '').lower())} "
        for (a, b, c), count in Counter(re.findall(r"(?=(.\S.))", padded_text)).items():
            expected += (
                count.bit_length()
                * encode_trigrams(
                    np.array([ord(a) << 42 | ord(b) << 21 | ord(c)]), 128
                )[0]
            )
        assert (vector == expected).all()


def test_encoding_is_sensitive_to_character_order():
    forward_vector, reversed_vector = encode_texts(pa.array(["abc", "cba"]), 2048)
    assert abs(forward_vector @ reversed_vector) < 0.1 * (
        forward_vector @ forward_vector
    )


def test_predictions_for_edge_case_rows(spark, profiles):
    mixed_language_text = (
        random_text(0, 300, "абв") + " " + random_text(0, 100_000, ALPHABETS["bb"])
    )
    rows = [
        (1, random_text(9, 30, ALPHABETS["aa"]).upper()),
        (2, mixed_language_text),
        (None, random_text(9, 9, ALPHABETS["cc"])),
    ]
    rows += [(3, None), (4, ""), (5, "12 ?!"), (5, "12 ?!")]
    predictions_df = identify_languages(
        with_conflicting_columns(make_documents_df(spark, rows), "Score", "lang"),
        profiles,
    )
    assert profiles.languages == ("aa", "bb", "cc")
    assert_preserves_conflicting_columns(predictions_df)
    expected = [
        (1, "aa"),
        (2, "bb"),
        (None, "cc"),
        (3, "und"),
        (4, "und"),
        (5, "und"),
        (5, "und"),
    ]
    assert_same_rows(predictions_df.select("doc_id", "lang_pred"), expected)
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0 < row.score <= 1
        for row in predictions_df.collect()
    )


def test_breaks_ties_alphabetically_by_language(spark):
    tied_profiles = train_profiles(
        make_labelled_df(spark, [("y", "same words"), ("x", "same words")])
    )
    assert (
        identify_languages(make_documents_df(spark, [(1, "words")]), tied_profiles)
        .first()
        .lang_pred
        == "x"
    )


def test_filter_drops_unknown_scripts_and_texts_without_letters(spark, profiles):
    rows = [
        (1, random_text(9, 30, ALPHABETS["aa"])),
        (2, random_text(9, 30, "αβγδεζηθ")),
        (3, "404"),
        (4, None),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows), "score")
    assert tuples(filter_known_languages(docs_df, profiles)) == tuples(
        docs_df.filter("doc_id = 1")
    )
    assert_same_rows(
        filter_known_languages(
            docs_df, train_profiles(make_labelled_df(spark, []))
        ).select("doc_id"),
        [(1,), (2,)],
    )


def test_filter_drops_unknown_language_in_known_script(spark, data_root):
    docs_df = read_corpus_table(spark, str(data_root / "sf0.01"), "documents")
    filtered_df = filter_known_languages(
        docs_df, train_profiles(docs_df.filter("lang != 'de'"))
    )
    counts_before, counts_after = (
        Counter(row.lang for row in df.select("lang").collect())
        for df in (docs_df, filtered_df)
    )
    assert counts_after["de"] < 0.2 * counts_before["de"]
    assert all(
        counts_after[lang] > 0.98 * counts_before[lang]
        for lang in counts_before
        if lang != "de"
    )


def test_filter_uses_lower_score_threshold_for_large_alphabets(spark):
    alphabet = "".join(map(chr, range(0x4E00, 0x4E40)))
    trained_profiles = train_profiles(
        make_labelled_df(
            spark, [("dd", random_text(seed, 300, alphabet)) for seed in range(300)]
        )
    )
    held_out_df = make_documents_df(
        spark, [(seed, random_text(-seed, 300, alphabet)) for seed in range(1, 21)]
    )
    assert (
        identify_languages(held_out_df, trained_profiles).agg(F.max("score")).first()[0]
        < 0.25
    )
    assert filter_known_languages(held_out_df, trained_profiles).count() == 20


def test_filter_keeps_similar_length_texts_despite_duplicated_training_text(spark):
    texts = [
        random_text(seed, length, ALPHABETS["aa"])
        for length in (40, 400)
        for seed in range(20)
    ]
    trained_profiles = train_profiles(
        make_labelled_df(
            spark,
            [("aa", text) for text in [*texts, *[random_text(0, 25, "wxyz")] * 400]],
        )
    )
    assert filter_known_languages(
        make_documents_df(spark, enumerate(texts)), trained_profiles
    ).count() == len(texts)


def test_empty_inputs(spark, profiles):
    assert tuples(identify_languages(make_documents_df(spark, []), profiles)) == []
    empty_profiles = train_profiles(make_labelled_df(spark, []))
    assert tuples(
        identify_languages(make_documents_df(spark, [(1, "word")]), empty_profiles)
    ) == [(1, "word", "und", 0.0)]


def test_classifies_held_out_documents_without_label_leakage(
    spark, data_root, tmp_path
):
    docs_df = read_corpus_table(spark, str(data_root / "sf0.01"), "documents")
    predictions_df = document_languages(spark, str(data_root / "sf0.01"))
    joined_df = docs_df.join(predictions_df, "doc_id")
    assert (
        joined_df.filter("held_out").selectExpr("avg(int(lang = lang_pred))").first()[0]
        > 0.97
    )

    relabelled_df = joined_df.withColumn(
        "lang", when(col("held_out"), "zz").otherwise(col("lang"))
    )
    relabelled_df.select(*docs_df.columns).repartition(5).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert_same_rows(document_languages(spark, str(tmp_path)), tuples(predictions_df))
