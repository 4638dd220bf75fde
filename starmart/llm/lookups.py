"""Helpers for joining per-document results back to the corpus without shuffling unmatched texts."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from starmart.llm.columns import text_bytes
from starmart.operators.joins import KeyBloomFilter
from starmart.storage.scratch import materialize


def text_key() -> dict[str, Column]:
    """Return join key columns that identify a document's text, even when ``doc_id`` is null or duplicated."""
    return {
        "id": coalesce(col("doc_id").cast("long"), lit(0)),
        "version": xxhash64(text_bytes()),
    }


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the ``text_key`` columns and ``text`` as bytes."""
    return docs.select(
        *(expr.alias(name) for name, expr in text_key().items()),
        text_bytes().alias("text")
    )


def join_results(
    docs: DataFrame, results: DataFrame, keys: Mapping[str, Column]
) -> DataFrame:
    """Left join documents to the materialized ``results``, returning each document as the struct ``row``.

    ``keys`` maps each join key column of ``results`` to the expression that computes it from a document. Nesting the
    documents in a struct avoids column name collisions.
    """
    keyed_docs = docs.select(
        *(expr.alias(name) for name, expr in keys.items()), struct("*").alias("row")
    )
    bloom_filter = KeyBloomFilter(results.select(*keys))
    joined = bloom_filter.passed(keyed_docs).join(results, list(keys), "left")
    return joined.unionByName(
        bloom_filter.stopped(keyed_docs), allowMissingColumns=True
    )


def exclude_doc_ids(docs: DataFrame, excluded_ids: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` is null or not in ``excluded_ids``, unchanged (an anti join)."""
    exclusions = materialize(excluded_ids.select("doc_id", lit(True).alias("unwanted")))
    return (
        join_results(docs, exclusions, {"doc_id": col("doc_id")})
        .filter("unwanted IS NULL")
        .select("row.*")
    )
