"""Tests for license detection. The license notices are synthetic test data and do not apply to this file."""

import pyarrow as pa
import pytest

from starmart.llm.license_templates import STANDARD_TEMPLATES, LicenseTemplate
from starmart.llm.licenses import (
    ROWS_PER_BAND,
    TemplateIndex,
    compute_num_bands,
    scan_licenses,
)
from starmart.llm.queries import read_corpus_table, document_licenses
from tests.comparing import assert_same_rows, tuples
from tests.llm.corpora import (
    assert_preserves_conflicting_columns,
    make_documents_df,
    apply_random_edits,
    random_text,
    with_conflicting_columns,
    random_words,
)


def shingle_set(words: list[str]) -> set[tuple]:
    return set(zip(words, words[1:], words[2:], strict=False))


@pytest.mark.parametrize("similarity", [0.15, 0.5, 0.9])
def test_num_bands_is_minimum_for_target_recall(similarity):
    num_bands = compute_num_bands(similarity, 0.999)
    band_miss_prob = 1 - similarity**ROWS_PER_BAND
    assert band_miss_prob**num_bands <= 0.001 < band_miss_prob ** (num_bands - 1)


def test_standard_templates_match_at_any_offset_without_false_positives():
    cases = [
        (template, offset)
        for template in STANDARD_TEMPLATES
        for offset in (0, 1, 7, 62, 129)
    ]
    texts = pa.array(
        f"{random_text(offset, offset)} {template.text} {random_text(1, offset % 3)}"
        for template, offset in cases
    )
    for (template, offset), matches in zip(
        cases, TemplateIndex(STANDARD_TEMPLATES).search(texts), strict=True
    ):
        actual = [
            (match["license"], match["first_word"], match["containment"])
            for match in matches.as_py()
        ]
        assert actual == [(template.license, offset, 1.0)]


def test_edited_notice_matches_agree_with_brute_force_containment():
    originals = [random_words(length, length) for length in (17, 30, 55, 100, 210)]
    index = TemplateIndex(
        [
            LicenseTemplate(str(len(words)), "permissive", " ".join(words))
            for words in originals
        ]
    )
    outcomes = set()
    for original in originals:
        variants = [
            random_words(seed, seed)
            + apply_random_edits(original, seed % (len(original) // 8 + 1), seed)
            for seed in range(300, 360)
        ]
        for variant, matches in zip(
            variants,
            index.search(pa.array(map(" ".join, variants))).to_pylist(),
            strict=True,
        ):
            containment = len(shingle_set(original) & shingle_set(variant)) / len(
                shingle_set(original)
            )
            assert [match["containment"] for match in matches] == (
                [containment] if containment >= 0.8 else []
            )
            outcomes.add(containment >= 0.8)
    assert outcomes == {True, False}


def test_handles_edge_case_rows(spark):
    multi_license_text = "ALL RIGHTS\nRESERVED, except parts under the MIT license."
    rows = [
        (1, None),
        (2, ""),
        (3, multi_license_text),
        (3, multi_license_text),
        (None, random_text(0, 50_000) + " CC BY-NC-SA 4.0"),
    ]
    rows += [(4, "all rights"), (5, "reserved; a licensed pilot studied at MIT")]
    result_df = scan_licenses(
        with_conflicting_columns(
            make_documents_df(spark, rows, partitions=1), "licenses"
        )
    )
    assert_preserves_conflicting_columns(result_df)
    expected = [(doc_id, [], None) for doc_id in (1, 2, 4, 5)] + [
        (None, ["CC-BY-NC-SA-4.0"], "non_commercial")
    ]
    expected += 2 * [(3, ["LicenseRef-All-Rights-Reserved", "MIT"], "proprietary")]
    assert_same_rows(result_df.select("doc_id", "licenses", "license_kind"), expected)


def test_superset_license_suppresses_subset_match():
    text = " ... ".join(
        template.text
        for template in STANDARD_TEMPLATES
        if template.license.startswith("BSD")
    )
    [matches] = TemplateIndex(STANDARD_TEMPLATES).search(pa.array([text])).to_pylist()
    assert {match["license"] for match in matches} == {"BSD-3-Clause"}


def test_reports_all_tied_templates(spark):
    tied_templates = [
        LicenseTemplate(name, "permissive", "use it as you like") for name in ("B", "A")
    ]
    assert scan_licenses(
        make_documents_df(spark, [(1, "Use it as you like.")]), tied_templates
    ).first().licenses == ["A", "B"]


def test_empty_inputs(spark):
    assert tuples(scan_licenses(make_documents_df(spark, []))) == []
    assert scan_licenses(make_documents_df(spark, [(1, None)])).first().licenses == []
    assert (
        scan_licenses(make_documents_df(spark, [(1, "All rights reserved")]), [])
        .first()
        .licenses
        == []
    )


def test_document_licenses_query_matches_keyword_search(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    keywords = {
        "Apache": "apache license",
        "CC": "by-nc",
        "GPL": "gnu",
        "LicenseRef": "rights res",
        "MIT": "mit license",
    }
    for row in (
        read_corpus_table(spark, data_dir, "documents")
        .join(document_licenses(spark, data_dir), "doc_id")
        .collect()
    ):
        expected = [
            name for name, keyword in keywords.items() if keyword in row.text.lower()
        ]
        assert [name.split("-")[0] for name in row.licenses] == expected
