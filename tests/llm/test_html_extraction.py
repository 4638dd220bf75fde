"""Tests for HTML text extraction. All pages are synthetic, and some are intentionally malformed."""

import html
import re

import pytest

from starmart.llm.html_extraction import infer_templates, extract_main_text
from starmart.llm.html_pages import tokenize
from starmart.llm.html_slots import Page
from starmart.llm.html_templates import Template
from starmart.llm.queries import read_corpus_table, page_texts
from starmart.operators.frames import literal_frame
from tests.comparing import assert_same_rows, tuples
from tests.llm.corpora import (
    assert_preserves_conflicting_columns,
    random_text,
    with_conflicting_columns,
)

PAGES_SCHEMA = "url string, html string"


def run_extraction(spark, rows):
    pages_df = with_conflicting_columns(
        literal_frame(spark, rows, PAGES_SCHEMA), "template", "text"
    )
    return extract_main_text(pages_df.repartition(3), infer_templates(pages_df))


def make_non_semantic_page(page_index: int) -> tuple[str, str]:
    """Return (HTML, article text) for a page with no semantic markup and more boilerplate than article text."""
    title = random_text(("title", page_index), 4)
    paragraphs = [
        random_text((page_index, i), 2 + 9 * page_index)
        for i in range(1 + page_index % 3)
    ]
    offer = (
        f"<div class=d><h3>Offer</h3><p>{random_text('offer', 90)}</p></div>"
        if page_index % 2
        else ""
    )
    source = (
        f"<body><div class=a><p>{random_text('welcome', 300)}</p></div>"
        f"<div class=b><h1>{title}</h1><p>{'<p>'.join(paragraphs)}{offer}<div class=e>Print this page</div></div>"
        f"<div class=c><h3>Weather</h3><p>{random_text(('weather', page_index), 12)}</p></div></body>"
    )
    return source, " ".join([title, *paragraphs])


def test_inferred_template_extracts_article_when_single_page_heuristics_fail(
    spark, no_broadcast
):
    pages = [make_non_semantic_page(i) for i in range(9)]
    assert all(
        Page(tokenize(source)).main_text(Template([])) != article
        for source, article in pages
    )
    result_df = run_extraction(
        spark, [(f"http://a.test/{i}", source) for i, (source, _) in enumerate(pages)]
    )
    assert_same_rows(result_df.select("html", "text"), pages)


def test_optional_section_class_is_nested_in_root_class(spark):
    pages_df = literal_frame(
        spark,
        [("http://a.test/", make_non_semantic_page(i)[0]) for i in range(9)],
        PAGES_SCHEMA,
    )
    root_class, offer_class = Template.from_json(
        infer_templates(pages_df).first().template
    ).classes
    assert (root_class.outer, len(root_class.fixed)) == (None, 3)
    assert (offer_class.outer, len(offer_class.roles), len(offer_class.fixed)) == (
        0,
        5,
        2,
    )


@pytest.mark.parametrize(
    ("source", "expected"),
    [
        (
            "<article><h1>A</h1><p>b<b>c</b> \n d<br>e<p>&lt;p&gt; &amp;lt; &#233;&#x41;",
            "A bc d e <p> &lt; éA",
        ),
        (
            "<title>t</title><script>a='</p>'</script><!-- <p>c --><style>p{}</style><p title='>'>1 < 2",
            "1 < 2",
        ),
        (
            "<header><h1>Site</h1></header><nav>n</nav><main><p>a<aside>s</aside><p>b</main><footer>f</footer>",
            "a b",
        ),
        (
            "<article><header><h1>T</h1></header><p>a<div class='ad-slot'>x</div><form>f</form><p>b</article>",
            "T a b",
        ),
        (
            "<article><p>a</article><div id=comments><article><p>a much longer comment</article></div>",
            "a",
        ),
        (
            "<form><div class='page has-sidebar'><main><ul><li>a<li><a href=x>b</a></ul></main></div></form>",
            "a b",
        ),
        (
            "<div class=cookieNotice>long cookie text</div><h1>T</h1><div class=story><p>one two</div>",
            "T one two",
        ),
        (
            "<article><p>same<p>same<table><tr><td>1<td>2<tr><td>3</table><p>cut off <a hr",
            "same same 1 2 3 cut off",
        ),
        ("<div><a href=a>Home</a> | <a href=b>News</a></div><p>text</p>", "text"),
        (
            "<div class=x><h1>T</h1><p>the story</div><div class=y><p>longer remarks of readers</div>",
            "T the story",
        ),
        (
            "<div class=sidebar-left><h1>T</h1><p>the story<div class=sidebar>s</div></div>",
            "T the story",
        ),
        (
            "<header><h1>Site</h1></header><div class=post><header><h1>T</h1></header><p>story</div>",
            "T story",
        ),
        ("<p>elsewhere</p><article></article>", ""),
        ("plain &#" + "9" * 5_000 + ";", "plain �"),
        ("<div>" * 20_000 + "deep", "deep"),
    ],
    ids=range(15),
)
def test_extracts_main_text_without_template(source, expected):
    assert Page(tokenize(source)).main_text(Template([])) == expected


def test_handles_edge_case_rows_and_hosts_with_duplicate_pages(spark):
    long_text = random_text(0, 200_000)
    duplicate_html = "<nav>menu</nav><article><h1>Title</h1><p>Text</p></article>"
    rows = [
        (None, "<p>no host"),
        ("http://a.test/", None),
        ("http://a.test/", ""),
        ("http://a.test/", f"<p>{long_text}"),
    ]
    rows += 4 * [("http://copies.test/", duplicate_html)]
    rows += [
        ("http://quotes.test/", f"<article><p>Our motto.<p>{i}</article>")
        for i in range(4)
    ]
    result_df = run_extraction(spark, rows)
    assert_preserves_conflicting_columns(result_df)
    expected = [
        "no host",
        "",
        "",
        long_text,
        *4 * ["Title Text"],
        *(f"Our motto. {i}" for i in range(4)),
    ]
    assert_same_rows(result_df.select("text"), zip(expected))


def test_empty_input_returns_no_rows(spark):
    assert tuples(run_extraction(spark, [])) == []


def test_page_texts_query_extracts_full_sample_articles(spark, data_root):
    data_dir, expected = str(data_root / "sf0.01"), []
    for page in read_corpus_table(spark, data_dir, "pages").collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page.page_id, page.url, text, len(text)))
    assert_same_rows(page_texts(spark, data_dir), expected)
