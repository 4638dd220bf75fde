"""Reports on the load errors table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from starmart.operators.frames import filter_non_null, union_all
from starmart.operators.ranking import mode_per_key, top_k

_ERROR_GROUP_KEY = ["table_name", "column_name", "reason"]


def get_recent_errors(errors: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` most recent errors with all their columns."""
    return top_k(errors, "starttime", k)


def summarise_errors(errors: DataFrame) -> DataFrame:
    """Return error, record and load counts, the time range and the most common value per table, column and reason."""
    totals = errors.groupBy(*_ERROR_GROUP_KEY).agg(
        count("*").alias("error_count"),
        count_distinct("file_path", "line_no").alias("record_count"),
        count_distinct("load_id").alias("load_count"),
        F.min("starttime").alias("first_seen"),
        F.max("starttime").alias("last_seen"),
    )
    raw_values = filter_non_null(errors, "raw_value").withColumnRenamed(
        "raw_value", "common_value"
    )
    # Union and regroup the two aggregates, because an equi-join would not match rows with a null column_name.
    aggregates = union_all(
        [
            totals,
            mode_per_key(raw_values, _ERROR_GROUP_KEY, ["common_value"]).drop(
                "variants"
            ),
        ]
    )
    return aggregates.groupBy(*_ERROR_GROUP_KEY).agg(
        *(
            F.max(name).alias(name)
            for name in aggregates.drop(*_ERROR_GROUP_KEY).columns
        )
    )
