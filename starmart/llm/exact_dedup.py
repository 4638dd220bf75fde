"""Finds documents with identical texts using counting quotient filters.

Each partition counts its text fingerprints in one filter per shard of the fingerprint range. The filters are merged
by shard, and only texts whose fingerprint occurs more than once are compared byte for byte. Duplicates are
pre-aggregated before every shuffle, so even a text that makes up a third of the corpus costs one entry per partition.

Null texts are treated as empty. No other normalisation is applied, and texts are compared in full regardless of length.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    left,
    lit,
    max_by,
    sha2,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)

from starmart.llm.arrays import run_start_mask
from starmart.llm.columns import text_bytes
from starmart.llm.quotient_filter import CountingQuotientFilter
from starmart.llm.tasks import map_batches
from starmart.operators.frames import get_shuffle_partitions
from starmart.operators.joins import KeyBloomFilter, skew_join
from starmart.storage.scratch import materialize

_BUFFERED_FINGERPRINTS = 1 << 21
_SHARDS_PER_PARTITION = 4


def find_exact_duplicates(docs: DataFrame, fingerprint_bits: int = 63) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    In each group of identical texts the largest ``doc_id`` is kept, with nulls ranked lowest. Duplicate rows each
    count towards ``group_size`` and get the same result. Other columns are ignored, and empty input returns no rows.
    Lowering ``fingerprint_bits`` shrinks the filters at the cost of more text comparisons; the result is unaffected.
    """
    texts = docs.select(
        "doc_id", _fingerprint(fingerprint_bits), text_bytes().alias("text")
    )
    digest = sha2("text", 256).alias("text_sha256")
    doc_hashes = materialize(texts.select("doc_id", "fingerprint", digest))
    candidates = KeyBloomFilter(
        find_duplicate_fingerprints(doc_hashes, fingerprint_bits)
    ).passed(texts)
    groups = candidates.groupBy("fingerprint", "text").agg(
        F.max("doc_id").alias("largest"), count("*").alias("copies")
    )
    # The texts have been compared, so use the digest as the join key to avoid shuffling them again.
    groups = materialize(
        groups.filter("copies > 1").select("fingerprint", digest, "largest", "copies")
    )
    return skew_join(
        doc_hashes, groups, ["fingerprint", "text_sha256"], "left"
    ).selectExpr(
        "doc_id",
        "coalesce(largest, doc_id) AS keep_id",
        "coalesce(copies, 1) AS group_size",
        "doc_id <=> coalesce(largest, doc_id) AS kept",
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, fingerprint_bits: int = 63) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest ``doc_id`` and all of its columns.

    Identical rows are reduced to one. Ties on id and text are broken by the remaining columns.
    """
    keyed_docs = docs.select(
        _fingerprint(fingerprint_bits),
        text_bytes().alias("text"),
        struct("*").alias("row"),
    )
    bloom_filter = KeyBloomFilter(
        find_duplicate_fingerprints(keyed_docs, fingerprint_bits)
    )
    # The text is already shuffled as the grouping key, so the struct only needs to record whether it was null.
    stripped_row = col("row").withField("text", left(col("row.text"), lit(0)))
    max_id_row = max_by(
        stripped_row, struct("row.doc_id", to_json(stripped_row))
    ).alias("row")
    deduplicated = (
        bloom_filter.passed(keyed_docs).groupBy("fingerprint", "text").agg(max_id_row)
    )
    restored_row = (
        col("row")
        .withField("text", concat("row.text", col("text").cast("string")))
        .alias("row")
    )
    return (
        bloom_filter.stopped(keyed_docs)
        .select("row")
        .union(deduplicated.select(restored_row))
        .select("row.*")
    )


def find_duplicate_fingerprints(df: DataFrame, bits: int) -> DataFrame:
    """Return the ``fingerprint`` values that occur in more than one row. ``bits`` is the fingerprint width."""
    shard_bits = min(
        (_SHARDS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)).bit_length(),
        bits - 1,
    )
    build, merge = (
        partial(step, bits=bits - shard_bits)
        for step in (_build_filters, _merge_filters)
    )
    filters = map_batches(
        df.select("fingerprint"), build, "shard bigint, filter binary"
    )
    return materialize(
        map_batches(
            filters.repartition("shard").sortWithinPartitions("shard"),
            merge,
            "fingerprint bigint",
        )
    )


def _fingerprint(bits: int) -> Column:
    if not 2 <= bits <= 63:
        raise ValueError("a fingerprint has 2 to 63 bits")
    return shiftrightunsigned(xxhash64(text_bytes()), 64 - bits).alias("fingerprint")


def _build_filters(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[tuple]:
    """Build one filter per shard from the lowest ``bits`` bits of each fingerprint. The high bits are the shard id."""
    for fingerprints in _iter_sorted_buffers(batches):
        shards = fingerprints >> bits
        shard_starts = np.flatnonzero(run_start_mask(shards))
        parts = np.split(
            (fingerprints & ((1 << bits) - 1)).view(np.uint64), shard_starts[1:]
        )
        filters = [
            CountingQuotientFilter.build(part, np.ones(len(part), np.int64), bits)
            for part in parts
        ]
        yield shards[shard_starts], [
            shard_filter.to_bytes() for shard_filter in filters
        ]


def _iter_sorted_buffers(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    buffered, size = [], 0
    for batch in batches:
        buffered.append(batch["fingerprint"].to_numpy())
        size += len(batch)
        if size >= _BUFFERED_FINGERPRINTS:
            yield np.sort(np.concatenate(buffered))
            buffered, size = [], 0
    if size:
        yield np.sort(np.concatenate(buffered))


def _merge_filters(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[tuple]:
    rows = (
        row
        for batch in batches
        for row in zip(*batch.to_pydict().values(), strict=True)
    )
    for shard, group in groupby(rows, key=itemgetter(0)):
        filters, num_buffered = [], 0
        for _, filter_bytes in group:
            filters.append(CountingQuotientFilter.from_bytes(filter_bytes))
            num_buffered += len(filters[-1])
            if num_buffered >= _BUFFERED_FINGERPRINTS:
                filters = [CountingQuotientFilter.merge(filters)]
                num_buffered = 0
        fingerprints, counts = CountingQuotientFilter.merge(filters).entries()
        yield (fingerprints[counts > 1].view(np.int64) | shard << bits,)
