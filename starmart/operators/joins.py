"""Equi-joins that keep partitions balanced when join keys are skewed."""

import json
import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    desc,
    explode,
    expr,
    from_json,
    lit,
    pmod,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType, DoubleType, FloatType

from starmart.operators.frames import (
    estimate_size_bytes,
    prepend_literal_columns,
    get_shuffle_partitions,
)
from starmart.storage.scratch import stashed

SALT = "_salt"

_SAMPLE_FRACTION = 0.01
# Any key outside the top 1,000 holds under 0.1% of the rows; adaptive query execution handles that skew.
_MAX_HOT_KEYS = 1_000
# Keep salt buckets well below the average partition size, since several may hash to the same partition.
_SALT_BUCKETS_PER_PARTITION = 4
# Smaller sample counts are unreliable, and such small buckets do not justify replicating the matching rows.
_MIN_SAMPLES_PER_BUCKET = 10
# Hashes do not compress, so the salt keeps just enough bits to distinguish most keys within a partition.
_SALT_BITS = 16
# Caps the filter at 16 MB of rows. The false positive rate is 7% at ten million keys.
_BLOOM_FILTER_WORDS = 1 << 20


def fits_broadcast(rows: DataFrame, expansion_factor: int = 1) -> bool:
    """Whether the estimated size is within ``spark.sql.autoBroadcastJoinThreshold``.

    The estimate counts compressed bytes, as Spark's own does. ``expansion`` allows for very repetitive rows.
    """
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return expansion_factor * estimate_size_bytes(rows) <= threshold


def row_hash(rows: DataFrame) -> Column:
    """Return a hash of each row's atomic columns that is stable across task retries.

    Floating-point columns are excluded because a recomputed sum may differ in its low-order bits.
    """
    hash_columns = [
        field.name
        for field in rows.schema
        if isinstance(field.dataType, AtomicType)
        and not isinstance(field.dataType, DoubleType | FloatType)
    ]
    return xxhash64(lit(0), *hash_columns)


def _hash_with_matching_types(rows: DataFrame, columns: Sequence[str]) -> Column:
    """Hash ``columns`` cast to their types in ``rows``, since equal numbers of different widths hash differently."""
    return xxhash64(
        *(col(name).try_cast(rows.schema[name].dataType) for name in columns)
    )


class HotKeys:
    """Skewed join keys and the number of salt buckets for each.

    Hot keys are detected lazily from a sample of ``rows``. The sample affects only partition balance,
    never the join result, so an instance can be reused across joins on similar data.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        self._rows = rows
        self._key_hash = _hash_with_matching_types(rows, keys)

    @cached_property
    def _pieces(self) -> DataFrame:
        spark = self._rows.sparkSession
        sample = self._rows.select(self._key_hash.alias("key")).sample(
            _SAMPLE_FRACTION, seed=0
        )
        top_keys = (
            sample.rollup("key").count().orderBy(desc("count")).limit(_MAX_HOT_KEYS + 1)
        )
        counts = dict(top_keys.collect())
        avg_partition_size = counts.pop(None, 0) / get_shuffle_partitions(spark)
        bucket_size = max(
            avg_partition_size / _SALT_BUCKETS_PER_PARTITION, _MIN_SAMPLES_PER_BUCKET
        )
        hot_keys = [
            (key, math.ceil(count / bucket_size))
            for key, count in counts.items()
            if count > bucket_size
        ]
        pairs = explode(
            from_json(lit(json.dumps(hot_keys)), "array<array<bigint>>")
        ).alias("pair")
        bucket_counts = (
            spark.sql("SELECT 1")
            .select(pairs)
            .selectExpr("pair[0] AS _hot_key", "int(pair[1]) AS _pieces")
        )
        return bucket_counts if hot_keys else bucket_counts.limit(0)

    def scatter(self, rows: DataFrame) -> DataFrame:
        """Add a ``SALT`` column that assigns each row to one of its key's salt buckets.

        The row hash distributes distinct rows and the input partition id distributes duplicates. Both are
        deterministic, so a retried task assigns every row to the same bucket.
        """
        num_buckets = col("_pieces")
        bucket = (
            pmod(row_hash(rows), num_buckets) + spark_partition_id()
        ) % num_buckets
        return self._salted(rows, when(num_buckets.isNull(), 0).otherwise(bucket))

    def replicate(self, rows: DataFrame) -> DataFrame:
        """Replicate each row once per salt bucket of its key, adding that bucket's ``SALT``."""
        return self._salted(
            rows, expr("explode(sequence(0, coalesce(_pieces, 1) - 1))")
        )

    def _salted(self, rows: DataFrame, bucket: Column) -> DataFrame:
        joined = rows.join(
            broadcast(self._pieces), self._key_hash == col("_hot_key"), "left"
        )
        # Mix in the key hash so that sorting on the salt rarely needs to compare the keys themselves.
        salt = shiftrightunsigned(self._key_hash, 64 - _SALT_BITS).bitwiseXOR(
            col("_piece")
        )
        return joined.withColumn("_piece", bucket).select(
            *rows.columns, salt.alias(SALT)
        )


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join ``left``, which may have hot keys, to ``right``.

    ``right`` is broadcast if it is small enough. Otherwise the hot keys of ``left`` are salted and only their
    matching rows in ``right`` are replicated. Pass ``hot`` to reuse known hot keys or to sample a cheaper DataFrame.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"repeating rows of the right side would change the result of a {how} join"
        )
    if fits_broadcast(right):
        return left.join(broadcast(right), list(on), how)
    hot = hot or HotKeys(left, on)
    return hot.scatter(left).join(hot.replicate(right), [SALT, *on], how).drop(SALT)


class KeyBloomFilter:
    """A Bloom filter over the rows of ``keys``, used to drop unmatched wide rows before a shuffle.

    It holds at most ``num_words`` 64-bit words regardless of the number of keys, so it can always be broadcast.
    The false positive rate rises as it fills, so an exact check must follow. Nulls compare as equal.
    """

    def __init__(self, keys: DataFrame, num_words: int = _BLOOM_FILTER_WORDS):
        key_hash = _hash_with_matching_types(keys, keys.columns)
        first_bit, second_bit = (
            call_function(
                "shiftleft",
                lit(1).cast("long"),
                shiftright(key_hash, shift).bitwiseAND(63).cast("int"),
            )
            for shift in (52, 58)
        )
        word_index = pmod(key_hash, lit(num_words))
        mask = first_bit.bitwiseOR(second_bit)
        self._words = broadcast(
            keys.groupBy(word_index.alias("_sieve_word")).agg(
                bit_or(mask).alias("_sieve_bits")
            )
        )
        self._is_set = (word_index == self._words["_sieve_word"]) & (
            self._words["_sieve_bits"].bitwiseAND(mask) == mask
        )

    def passed(self, rows: DataFrame) -> DataFrame:
        """Return all rows that match a key, plus any false positives."""
        return rows.join(self._words, self._is_set, "left_semi")

    def stopped(self, rows: DataFrame) -> DataFrame:
        """Return the rows rejected by the filter, which are guaranteed not to match any key."""
        return rows.join(self._words, self._is_set, "left_anti")


def find_duplicate_candidates(known: DataFrame, rows: DataFrame) -> DataFrame:
    """Return the rows of ``known`` that may also occur in ``rows``, projected to the columns of ``rows``.

    Other rows are dropped map-side, so comparing an incoming batch with a large table does not shuffle that table.
    """
    return KeyBloomFilter(rows).passed(known.select(*rows.columns))


def find_new_rows(rows: DataFrame, known: DataFrame) -> DataFrame:
    """Return the distinct ``rows`` absent from ``known``, using null-safe equality on the columns of ``rows``.

    Unlike an anti-join, a single aggregation over both sides deduplicates before the shuffle.
    """
    return _except_distinct(rows, find_duplicate_candidates(known, rows))


@contextmanager
def new_wide_rows(rows: DataFrame, known: DataFrame) -> Iterator[DataFrame]:
    """Like ``find_new_rows``, but for wide, mostly new rows. The result is materialized until the context exits.

    Hashes are compared first. A row with a unique hash is guaranteed to be new and is not shuffled; the rest are
    compared on all columns. Both inputs are read several times.
    """
    hash_col = _hash_with_matching_types(rows, rows.columns).alias("_row_hash")
    hashes = rows.select(hash_col).union(
        find_duplicate_candidates(known, rows).select(hash_col)
    )
    with stashed(
        hashes.groupBy("_row_hash").count().filter("count > 1").drop("count")
    ) as duplicate_hashes:
        bloom_filter = KeyBloomFilter(duplicate_hashes)
        candidates, known_candidates = (
            bloom_filter.passed(df.select(*rows.columns, hash_col))
            for df in (rows, known)
        )
        new_rows = bloom_filter.stopped(rows.select("*", hash_col)).union(
            _except_distinct(candidates, known_candidates)
        )
        with stashed(new_rows.drop("_row_hash")) as materialized:
            yield materialized


def _except_distinct(rows: DataFrame, known: DataFrame) -> DataFrame:
    combined = prepend_literal_columns(rows, _known=False).union(
        prepend_literal_columns(known, _known=True)
    )
    deduplicated = combined.groupBy(*rows.columns).agg(F.max("_known").alias("_known"))
    return deduplicated.filter(~col("_known")).drop("_known")
