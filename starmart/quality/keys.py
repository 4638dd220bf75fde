"""Audits the primary and foreign keys that the star schema declares but does not enforce."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, shiftright

from starmart.functions.columns import sum_or_zero
from starmart.operators.frames import prepend_literal_columns, union_all
from starmart.plans.star import Star
from starmart.warehouse.tables import FACT_SONGPLAYS, STAR_TABLES, TABLES_BY_NAME


def audit_keys(star: Star) -> DataFrame:
    """Count the duplicate or orphaned values of each declared key, and the rows affected.

    Rows are pre-aggregated by key value, so a popular song or user is reduced to one row before any join.
    """
    summaries = []
    for table in STAR_TABLES:
        duplicate_keys = (
            star.keys(table).groupBy(table.primary_key).count().filter(col("count") > 1)
        )
        summaries.append(
            _summarise_violations(
                duplicate_keys, table.name, table.primary_key, "primary"
            )
        )
    for field in FACT_SONGPLAYS.fields:
        if field.points_to:
            dim_keys = (
                star.keys(TABLES_BY_NAME[field.points_to]).toDF(field.name).distinct()
            )
            orphaned_keys = (
                star.play_counts(field.name)
                .toDF(field.name, "count")
                .join(dim_keys, field.name, "left_anti")
            )
            summaries.append(
                _summarise_violations(
                    orphaned_keys, FACT_SONGPLAYS.name, field.name, "foreign"
                )
            )
    return union_all(summaries)


def _summarise_violations(
    violations: DataFrame, table_name: str, column_name: str, key_type: str
) -> DataFrame:
    totals = violations.agg(
        count("*").alias("bad_values"), sum_or_zero("count").alias("bad_rows")
    )
    return prepend_literal_columns(
        totals, table_name=table_name, column_name=column_name, kind=key_type
    )


def compute_id_stats(df: DataFrame, key: str) -> DataFrame:
    """Return one row with the ``row_count``, exact ``distinct_ids`` and ``max_id`` of an integer column.

    Ids are packed into 64-bit bitmaps for the shuffle, so 64 consecutive ids take a single row.
    """
    bitmaps = df.groupBy(shiftright(key, 6)).agg(
        count("*").alias("size"),
        expr(f"bit_or(shiftleft(1L, int({key} & 63))) AS bits"),
        F.max(key).alias("top"),
    )
    return bitmaps.selectExpr(
        "coalesce(sum(size), 0) AS row_count",
        "coalesce(sum(bit_count(bits)), 0) AS distinct_ids",
        "max(top) AS max_id",
    )
