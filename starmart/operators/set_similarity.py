"""Exact Jaccard similarity self-join using prefix filtering.

With items ordered by ascending frequency, two similar sets must share an item in their prefixes. Candidate pairs
therefore come only from rare items, and very frequent items produce none. See Xiao, Wang, Lin
and Yu, "Efficient Similarity Joins for Near Duplicate Detection" (2008).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from starmart.operators.joins import skew_join
from starmart.storage.scratch import materialize

# Prevents floating-point error from rounding an integer bound up to the next integer.
_EPSILON = 1e-6


def find_similar_sets(
    members: DataFrame, threshold: float, min_size: int = 1
) -> DataFrame:
    """Return all pairs ``owner_a < owner_b`` with ``similarity >= threshold``, and their ``shared`` item count.

    ``members`` must contain distinct ``(owner, item)`` rows. Sets smaller than ``min_size`` are excluded.
    """
    members = with_item_frequency(materialize(members))
    candidates = materialize(
        _candidates(find_prefix_candidates(members, threshold, min_size), threshold)
    )

    # Look up the smaller set's remaining items in the larger set.
    suffix_overlaps = (
        skew_join(members.withColumnRenamed("owner", "small"), candidates, ["small"])
        .filter("popularity > counted_to")
        .join(members.selectExpr("owner AS large", "item"), ["large", "item"])
        .groupBy("small", "large")
        .count()
    )
    overlap = col("seen") + coalesce("count", lit(0))
    pairs = candidates.join(suffix_overlaps, ["small", "large"], "left").select(
        least("small", "large").alias("owner_a"),
        greatest("small", "large").alias("owner_b"),
        overlap.alias("shared"),
        (overlap / (col("both_sizes") - overlap)).alias("similarity"),
    )
    return pairs.filter(col("similarity") >= threshold)


def with_item_frequency(members: DataFrame) -> DataFrame:
    """Replace each item with a numeric id and add ``popularity``, the number of sets that contain it."""
    items = members.groupBy("item").agg(count("*").alias("popularity"))
    items = materialize(items.withColumn("number", monotonically_increasing_id()))
    return materialize(
        skew_join(members, items, ["item"]).selectExpr(
            "owner", "number AS item", "popularity"
        )
    )


def find_prefix_candidates(
    members: DataFrame, threshold: float, min_size: int = 1
) -> DataFrame:
    """Return one row per item shared by the prefixes of a set ``a`` and a larger set ``b`` that pass the size filter.

    The smaller set must share a larger fraction of its items, so its prefix is shorter. This keeps frequent items out
    of the prefixes of small sets, which would otherwise all pair with each other.
    """
    owner_window = Window.partitionBy("owner")
    histogram = (
        members.groupBy("owner", "popularity")
        .count()
        .withColumn("size", F.sum("count").over(owner_window))
    )
    suffix_size = col("size") - F.sum("count").over(owner_window.orderBy("popularity"))
    histogram = materialize(
        histogram.withColumn("beyond", suffix_size).filter(col("size") >= min_size)
    )
    index_prefixes = _build_prefixes(
        members, histogram, 2 * threshold / (1 + threshold)
    ).toDF("item", "a")
    probe_prefixes = _build_prefixes(members, histogram, threshold).toDF("item", "b")
    size_filter = (col("a") < col("b")) & (
        col("a.size") >= _ceil_with_tolerance(threshold * col("b.size"))
    )
    return (
        skew_join(probe_prefixes, index_prefixes, ["item"])
        .filter(size_filter)
        .filter("a.owner != b.owner")
    )


def _build_prefixes(
    members: DataFrame, histogram: DataFrame, overlap_ratio: float
) -> DataFrame:
    """Return each set's prefix of rarest items, with its frequency cutoff (``cut``) and suffix size (``beyond``).

    A matching set shares at least ``overlap_ratio * size`` items, so the suffix must be smaller than that. Splitting
    at a frequency boundary requires only a histogram per set, which avoids sorting its items.
    """
    cutoffs = histogram.filter(
        col("beyond") < _ceil_with_tolerance(overlap_ratio * col("size"))
    ).groupBy("owner", "size")
    sets = cutoffs.agg(
        F.min("popularity").alias("cut"), F.max("beyond").alias("beyond")
    )
    prefixes = skew_join(members.filter("popularity > 1"), sets, ["owner"]).filter(
        "popularity <= cut"
    )
    return materialize(
        prefixes.select("item", struct("size", "owner", "cut", "beyond").alias("set"))
    )


def _candidates(prefix_matches: DataFrame, threshold: float) -> DataFrame:
    """Return the size-filtered pairs whose prefix overlap is large enough that they can still reach the threshold.

    Overlap is counted exactly up to the lower of the two frequency cutoffs. The remaining overlap is bounded by
    the suffix size of the set with that cutoff.
    """
    total_size = col("a.size") + col("b.size")
    max_suffix_overlap = when(col("a.cut") <= col("b.cut"), col("a.beyond")).otherwise(
        col("b.beyond")
    )
    return (
        prefix_matches.groupBy(
            col("a.owner").alias("small"), col("b.owner").alias("large")
        )
        .agg(
            count("*").alias("seen"),
            F.max(least("a.cut", "b.cut")).alias("counted_to"),
            F.max(total_size).alias("both_sizes"),
            F.max(max_suffix_overlap).alias("left_to_share"),
        )
        .filter(
            col("seen") + col("left_to_share")
            >= _ceil_with_tolerance(threshold / (1 + threshold) * col("both_sizes"))
        )
    )


def _ceil_with_tolerance(bound: Column) -> Column:
    return ceil(bound - _EPSILON)
