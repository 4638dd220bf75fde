"""Extracts the main text of web pages by inferring each host's template.

A token's occurrence vector (its count on each of the host's pages) is never built. It is fingerprinted by summing
hashes of (page, count). The sums are order-independent, so even a skewed host with a third of all pages is aggregated
map-side. Only its frequent tokens are collected in one task, and their number is bounded by a few pages' token count.
"""

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    collect_list,
    count,
    lit,
    shiftright,
    struct,
    xxhash64,
)

from starmart.llm.columns import text_bytes
from starmart.llm.html_pages import tokenize
from starmart.llm.html_slots import Page
from starmart.llm.html_templates import Template, TokenSummary
from starmart.llm.tasks import map_batches, prepare
from starmart.llm.urls import url_host
from starmart.operators.joins import skew_join
from starmart.storage.scratch import materialize

_OCCURRENCES_SCHEMA = (
    "site bigint, page bigint, role bigint, parent bigint, depth int, is_text boolean, position int, count int, "
    "mass bigint"
)


def infer_templates(
    pages: DataFrame, min_pages: int = 3, min_share: float = 0.1
) -> DataFrame:
    """Infer a ``template`` for each ``site`` (the hash of a host) from the ``url`` and ``html`` columns.

    A token is frequent if it occurs on at least ``min_pages`` pages and at least ``min_share`` of the host's pages.
    Hosts with fewer than ``min_pages`` pages get no template, and pages without a host are grouped as one host.
    """
    sources = pages.select(
        _site_hash(), xxhash64("html").alias("page"), text_bytes("html").alias("html")
    )
    occurrences = map_batches(sources, _count_occurrences, _OCCURRENCES_SCHEMA)
    # Each term has 24 bits, so the sums cannot overflow.
    hash_sums = [
        F.sum(shiftright(xxhash64(lit(seed), "page", "count"), 40)) for seed in range(3)
    ]
    tokens = occurrences.groupBy("site", "role", "parent", "depth", "is_text").agg(
        count("*").alias("support"),
        xxhash64(*hash_sums).alias("vector"),
        avg("position").alias("position"),
        avg("mass").alias("mass"),
    )
    tokens = materialize(tokens.filter(col("support") >= min_pages))
    page_counts = tokens.filter("depth = 0").select(
        "site", col("support").alias("pages")
    )
    frequent_tokens = skew_join(tokens, page_counts, ["site"]).filter(
        col("support") >= min_share * col("pages")
    )
    by_site = frequent_tokens.groupBy("site").agg(
        collect_list(struct(*TokenSummary._fields)).alias("tokens")
    )
    return materialize(
        map_batches(by_site, _infer_site_templates, "site bigint, template string")
    )


def extract_main_text(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """Extract the article from the full ``html`` into a ``text`` column, replacing any existing one.

    The template determines which slot holds the article, and its static text is excluded. So is anything marked up as
    a menu, header, footer, sidebar, notice, advert, form or comment. Pages with no matching template fall back to
    markup and text length heuristics; tied containers are all kept. Character references are decoded, whitespace is
    collapsed, and blocks are joined with a single space. Null or empty HTML produces an empty string. Duplicate rows
    each get their text, and empty input returns no rows.
    """
    prepare(pages.sparkSession)

    def extract_batch(sources: pa.Array, site_templates: pa.Array) -> pa.Array:
        parse = lru_cache(maxsize=256)(Template.from_json)
        pairs = zip(sources.to_pylist(), site_templates.to_pylist(), strict=True)
        return pa.array(
            [_read(source).main_text(parse(template)) for source, template in pairs],
            pa.string(),
        )

    # Include the URL so the skew join can distinguish a large site's pages when spreading them across tasks.
    df = skew_join(
        pages.select(_site_hash(), "url", struct("*").alias("row")),
        templates,
        ["site"],
        "left",
    )
    df = df.select(
        "row",
        arrow_udf(extract_batch, "string")(text_bytes("row.html"), "template").alias(
            "text"
        ),
    )
    return df.select(col("row").withField("text", col("text")).alias("row")).select(
        "row.*"
    )


def _site_hash() -> Column:
    return xxhash64(url_host()).alias("site")


def _read(source: bytes) -> Page:
    return Page(tokenize(source.decode(errors="replace")))


def _count_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[Iterator[list]]:
    """Emit one row per page and role with its occurrence count, first position and total text length."""
    for batch in batches:
        rows = []
        for site, page_hash, source in zip(*batch.to_pydict().values(), strict=True):
            page = _read(source)
            text_lengths, by_role = page.masses(), {}
            for position, token in enumerate(page.tokens):
                if token.role not in by_role:
                    parent_role = token.parent.role if token.parent else -1
                    by_role[token.role] = (
                        parent_role,
                        token.depth,
                        not token.tag,
                        position,
                        [],
                    )
                by_role[token.role][-1].append(text_lengths[token])
            rows += [
                (site, page_hash, role, *fields, len(lengths), sum(lengths))
                for role, (*fields, lengths) in by_role.items()
            ]
        if rows:
            yield map(list, zip(*rows, strict=True))


def _infer_site_templates(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        site_summaries = (
            [TokenSummary(**token) for token in tokens]
            for tokens in batch["tokens"].to_pylist()
        )
        yield batch["site"], [
            Template.deduce(summaries).to_json() for summaries in site_summaries
        ]
