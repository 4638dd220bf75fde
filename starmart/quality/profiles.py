"""Column profiling to help choose data quality rules and distribution keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, try_divide, when

from starmart.functions.columns import sum_or_zero
from starmart.operators.frames import literal_frame


def profile_columns(df: DataFrame) -> DataFrame:
    """Return row, null and exact distinct counts per column, plus empty count and max byte length for strings.

    All columns share one scan and one shuffle, with map-side aggregation of equal values.
    """
    # Adding zero normalises -0.0 to 0.0; they are equal but cast to different strings.
    string_exprs = [
        f"string({name} + 0)" if dtype == "double" else f"string({name})"
        for name, dtype in df.dtypes
    ]
    unpivoted = df.selectExpr(
        f"posexplode(array({', '.join(string_exprs)})) AS (position, value)"
    )
    value, count = col("value"), col("count")
    stats = (
        unpivoted.groupBy("position", "value")
        .count()
        .groupBy("position")
        .agg(
            F.sum(count).alias("row_count"),
            F.sum(when(value.isNull(), count)).alias("null_count"),
            F.count(value).alias("distinct_count"),
            F.sum(when(value == "", count)).alias("empty_count"),
            F.max(octet_length(value)).alias("max_bytes"),
        )
    )
    column_metadata = [
        (position, name, dtype == "string")
        for position, (name, dtype) in enumerate(df.dtypes)
    ]
    return (
        literal_frame(
            df.sparkSession,
            column_metadata,
            "position int, column_name string, is_text boolean",
        )
        .join(stats, "position", "left")
        .fillna(0, ["row_count", "null_count", "distinct_count", "empty_count"])
        .withColumns(
            {
                name: when(col("is_text"), col(name))
                for name in ("empty_count", "max_bytes")
            }
        )
        .drop("position", "is_text")
    )


def measure_key_skew(key_counts: DataFrame, count_col: str) -> DataFrame:
    """Measure the skew of a distribution key, given one row per key value with its row count in ``count_col``.

    ``skew`` is the ratio of the largest group size to the mean group size; 1 means a uniform distribution.
    """
    stats = key_counts.agg(
        sum_or_zero(count_col).alias("row_count"),
        F.count("*").alias("distinct_values"),
        coalesce(F.max(count_col), lit(0)).alias("largest_group"),
    )
    skew_numerator = col("largest_group").cast("double") * col("distinct_values")
    return stats.withColumn("skew", try_divide(skew_numerator, "row_count"))
