"""Ranking and top-k operators. Each one prunes rows before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc_nulls_last,
    min_by,
    row_number,
    struct,
)

from starmart.functions.columns import ColumnOrName, nulls_last_key


def build_ranking_order(measure: str, tie_breakers: Sequence[str]) -> list[Column]:
    """Build a sort order of ``measure`` descending, then ``tie_breakers`` ascending, all with nulls last."""
    return [desc_nulls_last(measure), *map(asc_nulls_last, tie_breakers)]


def top_k(df: DataFrame, measure: str, k: int | None) -> DataFrame:
    """Return the top ``k`` rows (all if None) sorted by ``measure`` descending. Other columns break ties in order."""
    ranked = df.orderBy(
        build_ranking_order(measure, [name for name in df.columns if name != measure])
    )
    return ranked if k is None else ranked.limit(k)


def top_k_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    measure: str,
    tie_breakers: Sequence[str],
    k: int,
) -> DataFrame:
    """Return the top ``k`` rows per group, with their 1-based rank in ``position``.

    Spark rewrites the row number filter as a limit that each task applies before the shuffle, so each task
    shuffles at most ``k`` rows per group regardless of group size.
    """
    position = row_number().over(
        Window.partitionBy(*group_by).orderBy(
            build_ranking_order(measure, tie_breakers)
        )
    )
    return df.withColumn("position", position).filter(col("position") <= k)


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    *aggregates: Column
) -> DataFrame:
    """Return each key's first row by ``order_by`` (ascending, nulls last), plus ``aggregates`` over all its rows."""
    values = struct(*(name for name in df.columns if name not in keys))
    first_rows = df.groupBy(*keys).agg(
        min_by(values, nulls_last_key(*order_by)).alias("_first"), *aggregates
    )
    return first_rows.select(
        *("_first.*" if name == "_first" else name for name in first_rows.columns)
    )


def mode_per_key(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return each key's mode of ``columns`` (smallest on ties) and its distinct combination count as ``variants``."""
    counts = df.groupBy(*keys, *columns).agg(count("*").alias("_count"))
    return first_per_key(
        counts, keys, [-col("_count"), *columns], count("*").alias("variants")
    ).drop("_count")
