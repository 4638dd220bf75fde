"""Finds documents that contain exact or approximate matches of benchmark items.

Texts and items are compared as word sequences, ignoring case and punctuation. An edit inserts, deletes or replaces
one word. Exact matches are always found, and approximate matches with the probability set by ``EditTolerance``. Every
match is verified by computing its exact edit distance.

The benchmark is indexed and broadcast in blocks of bounded size, and the corpus is scanned once per block. Only the
matches and the matched documents are shuffled.
"""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    inline,
    lit,
    octet_length,
    pmod,
    sort_array,
    xxhash64,
)

from starmart.llm.cgk import ItemIndex, EditTolerance
from starmart.llm.columns import text_bytes
from starmart.llm.lookups import text_key, join_results
from starmart.llm.tasks import apply_text_udf
from starmart.llm.words import hash_alphanumeric_tokens
from starmart.operators.frames import union_all
from starmart.storage.scratch import materialize

# The index for 1 MB of prose takes about 100 MB.
BLOCK_BYTES = 1 << 20

_MATCHES_TYPE = "array<struct<item_id: bigint, edits: int>>"
_SLICE_BYTES = 1 << 20


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: EditTolerance = EditTolerance(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, the sorted matching ``item_ids`` and their ``min_edits`` for each row.

    ``benchmark`` must have ``item_id`` and ``text``. Texts are searched in full regardless of length, and each row is
    evaluated on its own text, even if its id is null or duplicated. A text that is null or has no words is clean, with
    empty ``item_ids`` and null ``min_edits``; an item with such a text matches nothing. Tied items are all listed, and
    item ids are deduplicated. An empty benchmark leaves all documents clean, and an empty corpus returns no rows.
    Other columns are ignored.
    """
    block_results = _search_by_block(docs, benchmark, tolerance, block_bytes)
    joined = join_results(
        block_results[0],
        _merge_matches(block_results),
        {name: col(name) for name in text_key()},
    )
    return joined.selectExpr(
        "row.doc_id",
        "min_edits IS NOT NULL AS contaminated",
        "coalesce(item_ids, array()) AS item_ids",
        "min_edits",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, tolerance: EditTolerance = EditTolerance()
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would flag and return the rest unchanged."""
    matches = _merge_matches(_search_by_block(docs, benchmark, tolerance, BLOCK_BYTES))
    return (
        join_results(docs, matches, text_key())
        .filter("min_edits IS NULL")
        .select("row.*")
    )


def _search_by_block(
    docs: DataFrame, benchmark: DataFrame, tolerance: EditTolerance, block_bytes: int
) -> list[DataFrame]:
    """Return one materialized DataFrame per benchmark block, with each document's matches in ``found``."""
    spark, block_results = docs.sparkSession, []
    key_columns = [value.alias(name) for name, value in text_key().items()]
    for items in _blocks(benchmark, block_bytes):
        token_hashes = hash_alphanumeric_tokens(
            pa.array([item.text for item in items], pa.binary())
        )
        block = spark.sparkContext.broadcast(
            ([item.item_id for item in items], ItemIndex(token_hashes, tolerance))
        )
        matches = apply_text_udf(
            spark, partial(_search_block, block=block), _MATCHES_TYPE, _SLICE_BYTES
        )
        block_results.append(
            materialize(docs.select("doc_id", *key_columns, matches.alias("found")))
        )
        block.destroy()
    return block_results


def _merge_matches(block_results: list[DataFrame]) -> DataFrame:
    by_text = (
        union_all(block_results)
        .select(*text_key(), inline("found"))
        .groupBy(*text_key())
    )
    item_ids = sort_array(collect_set("item_id")).alias("item_ids")
    return materialize(by_text.agg(item_ids, F.min("edits").alias("min_edits")))


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[list[Row]]:
    """Hash-partition the distinct items into blocks of up to roughly ``block_bytes``."""
    items = benchmark.select(col("item_id").cast("long"), text_bytes().alias("text"))
    num_blocks = (
        items.agg(F.sum(octet_length("text") + 1)).first()[0] or 0
    ) // block_bytes + 1
    for block_id in range(num_blocks):
        yield items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block_id
        ).distinct().collect()


def _search_block(texts: pa.Array, block: Broadcast) -> pa.Array:
    item_ids, index = block.value
    matches = [
        [(item_ids[item], edits) for item, edits in hits.items()]
        for hits in index.search(hash_alphanumeric_tokens(texts))
    ]
    return pa.array(
        matches, pa.list_(pa.struct({"item_id": pa.int64(), "edits": pa.int32()}))
    )
