"""Tests for URL classification. All URLs are synthetic."""

import math

import pytest
from pyspark.sql.functions import lit

from starmart.llm.urls import (
    ALLOW,
    BLOCK,
    Rule,
    UrlModel,
    hash_ngrams,
    classify_urls,
    train_url_model,
)
from starmart.operators.frames import literal_frame
from tests.comparing import assert_same_rows, tuples
from tests.llm.corpora import (
    assert_preserves_conflicting_columns,
    assert_runs_without_python,
    with_conflicting_columns,
    random_words,
)

RULES = [
    Rule("test", "/", ALLOW),
    Rule("shop.test", "/en/", BLOCK),
    Rule("www.shop.test", "/en/", ALLOW),
    Rule("tie.test", "/", ALLOW),
    Rule("tie.test", "/", BLOCK),
]
BLOCK_ALL_MODEL = UrlModel((0.0,) * 8, bias=2.0)


def generate_labelled_urls_df(spark, seed: str, count: int):
    url_templates = [
        "https://{}.test/news/{}",
        "http://{}-casino.test/{}",
        "https://{}.test/{}",
        "https://{}.test/pills/{}",
    ]
    site_names = random_words(seed, count)
    rows = [
        (url_templates[i % 4].format(name, i), i % 2 == 1)
        for i, name in enumerate(site_names)
        if i % 2 == 0 or i % 3
    ]
    return literal_frame(spark, rows, "url string, blocked boolean")


def test_applies_longest_matching_rule_and_falls_back_to_model(spark):
    long_path = "/" + "x" * 100_000
    expected = [
        (
            "HTTP://A.Shop.TEST/en/Page?q=/x#y",
            "a.shop.test",
            "/en/Page",
            "shop.test/en/",
            BLOCK,
        ),
        (
            "http://www.shop.test/en/",
            "www.shop.test",
            "/en/",
            "www.shop.test/en/",
            ALLOW,
        ),
        ("http://workshop.test/en/", "workshop.test", "/en/", "test/", ALLOW),
        ("http://shop.test/EN/", "shop.test", "/EN/", "test/", ALLOW),
        ("http://shop.test?to=http://x/en/", "shop.test", "", None, BLOCK),
        ("http://É.test:80/a\nb#c", "É.test:80", "/a\nb", None, BLOCK),
        (f"http://test{long_path}", "test", long_path, "test/", ALLOW),
        *2 * [("http://tie.test/", "tie.test", "/", "tie.test/", BLOCK)],
        *((url, "", "", None, BLOCK) for url in (None, "", "shop.test/en/")),
    ]
    pages_df = with_conflicting_columns(
        literal_frame(spark, [row[:1] for row in expected], "url string"),
        "host",
        "Rule",
    )
    classified_df = classify_urls(pages_df.repartition(2), RULES, BLOCK_ALL_MODEL)
    assert_runs_without_python(classified_df)
    assert_preserves_conflicting_columns(classified_df)
    assert_same_rows(
        classified_df.select("url", "host", "path", "rule", "verdict"), expected
    )


def test_block_probability_is_sigmoid_of_normalised_weights(spark):
    model = UrlModel(tuple(i / 64 - 0.5 for i in range(64)), 0.25)
    features = hash_ngrams(lit("a.b"), lit("/"), 64)
    buckets, probability = (
        spark.range(1).select(features, model.block_chance(features)).first()
    )
    margin = 0.25 + sum(model.weights[bucket] for bucket in buckets) / math.sqrt(
        len(buckets)
    )
    assert 1 < len(buckets) <= 7
    assert probability == pytest.approx(1 / (1 + math.exp(-margin)), abs=1e-4)


def test_model_trained_on_bounded_sample_generalises_to_unseen_urls(spark):
    edge_cases_df = literal_frame(
        spark,
        [(None, True), ("http://a.test", None), ("", False)],
        "url string, blocked boolean",
    )
    model = train_url_model(
        generate_labelled_urls_df(spark, "seen", 600).union(edge_cases_df),
        max_examples=100,
    )
    classified_df = classify_urls(
        generate_labelled_urls_df(spark, "unseen", 400), [], model
    )
    assert (
        classified_df.selectExpr("avg(int(blocked = (verdict = 'block')))").first()[0]
        > 0.98
    )


def test_empty_inputs(spark):
    model = train_url_model(generate_labelled_urls_df(spark, "", 0))
    assert {
        row.verdict
        for row in classify_urls(
            generate_labelled_urls_df(spark, "", 8), [], model
        ).collect()
    } == {ALLOW}
    assert (
        tuples(classify_urls(generate_labelled_urls_df(spark, "", 0), RULES, model))
        == []
    )
