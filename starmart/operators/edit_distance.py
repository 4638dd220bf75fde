"""Edit-distance similarity join that avoids comparing all pairs.

If a string is split into ``d + 1`` segments, at least one segment is unchanged after ``d`` edits, and its offset
shifts by a bounded amount. An equi-join on segments therefore generates candidates with no false negatives. Probe
positions follow Li, Deng, Wang and Feng, "Pass-Join: A Partition-based Method for Similarity Joins" (2011).
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, length, levenshtein

from starmart.operators.joins import KeyBloomFilter, skew_join
from starmart.storage.scratch import materialize

_SEGMENT_KEY = ["_length", "_part", "_segment"]
# Up to this block size, comparing a query with every entry is cheaper than shuffling a copy of it per probe.
_SMALL_BLOCK = 128


def edit_distance_join(
    queries: DataFrame, entries: DataFrame, block: Sequence[str], max_distance: int
) -> DataFrame:
    """Join on the blocking key ``block`` where ``queries.query`` is within ``max_distance`` of ``entries.entry``.

    ``distance`` is the Levenshtein distance in code points. The result may contain duplicate pairs, so callers
    should aggregate it. Only strings in large blocks are split into segments.
    """
    entries = materialize(entries)
    block_sizes = entries.groupBy(*block).agg(count("*").alias("_entries"))
    # A Bloom filter false positive routes both sides of a small block to the segment join, so no pairs are lost.
    large_block_filter = KeyBloomFilter(
        materialize(block_sizes.filter(col("_entries") > _SMALL_BLOCK).select(*block))
    )
    candidates = skew_join(
        large_block_filter.stopped(queries), large_block_filter.stopped(entries), block
    ).unionByName(
        _join_on_segments(
            large_block_filter.passed(queries),
            large_block_filter.passed(entries),
            block,
            max_distance,
        )
    )
    distance = levenshtein("query", "entry", max_distance)
    return candidates.withColumn("distance", distance).filter(col("distance") >= 0)


def _join_on_segments(
    queries: DataFrame, entries: DataFrame, block: Sequence[str], max_distance: int
) -> DataFrame:
    num_segments = max_distance + 1
    start = f"(_part * _length DIV {num_segments})"
    size = f"((_part + 1) * _length DIV {num_segments} - {start})"
    segments = entries.selectExpr(
        "*",
        "length(entry) AS _length",
        f"explode(sequence(0, {max_distance})) AS _part",
    )
    segments = segments.withColumn(
        "_segment", expr(f"substr(entry, {start} + 1, {size})")
    )

    offsets = ", ".join(
        f"struct({index}, {length_diff}, {shift})"
        for index, length_diff, shift in _enumerate_probes(max_distance)
    )
    probes = (
        queries.selectExpr("*", f"inline(array({offsets})) AS (_part, _growth, _shift)")
        .withColumn("_length", length("query") - col("_growth"))
        .filter(
            f"_length >= 0 AND {start} + _shift BETWEEN 0 AND length(query) - {size}"
        )
        .withColumn("_segment", expr(f"substr(query, {start} + _shift + 1, {size})"))
        .drop("_growth", "_shift")
    )
    return skew_join(probes, segments, [*block, *_SEGMENT_KEY]).drop(*_SEGMENT_KEY)


def _enumerate_probes(max_distance: int) -> list[tuple[int, int, int]]:
    """List ``(index, length_diff, shift)`` probes with at most ``index`` edits before the segment, the rest after."""
    return [
        (index, length_diff, shift)
        for index in range(max_distance + 1)
        for length_diff in range(-max_distance, max_distance + 1)
        for shift in range(-index, index + 1)
        if abs(length_diff - shift) <= max_distance - index
    ]
