"""Jobs that rewrite stored tables. Each builds new tables and then swaps them in, so it is safe to interrupt.

No other job may write to the same tables concurrently.
"""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get_json_object

from starmart.functions.times import epoch_ms
from starmart.operators.concurrency import map_concurrently
from starmart.operators.frames import (
    filter_non_null,
    prepend_literal_columns,
    union_all,
)
from starmart.operators.joins import KeyBloomFilter, skew_join
from starmart.storage.scratch import materialize
from starmart.warehouse.store import OnViolation, Warehouse
from starmart.warehouse.tables import (
    ALL_TABLES,
    QUARANTINED_ROWS,
    STAGING_EVENTS,
    STAGING_EVENTS_WITH_PATH,
    Distribution,
    Table,
)


def compact(warehouse: Warehouse, table: Table) -> None:
    """Compact a table's batches into one, so that its distribution and sort key apply to the whole table.

    Row values and surrogate keys are preserved, and an append replayed after compaction is still skipped.
    """
    warehouse.require(table)
    with warehouse.replacing(table) as draft:
        draft.append(
            _as_copy_target(table),
            warehouse.read(_as_copy_target(table)),
            on_violation=OnViolation.TRUST,
        )


def purge_inactive_users(warehouse: Warehouse, cutoff: datetime) -> DataFrame:
    """Delete users whose last staged event is before ``cutoff`` from every table that contains user ids.

    Returns each table's ``removed_rows`` and ``removed_users``. All other rows keep their values and keys, and users
    with no event timestamp are retained. The old files remain in the retired directories until you delete those.
    Load errors are not purged because they hold raw text with no reliable user id.
    """
    warehouse.require(STAGING_EVENTS)
    last_seen = (
        filter_non_null(warehouse.read(STAGING_EVENTS), "user_id")
        .groupBy("user_id")
        .agg(F.max("ts").alias("ts"))
    )
    inactive_users = materialize(
        last_seen.filter(col("ts") < epoch_ms(cutoff)).select("user_id")
    )
    tables = [
        t
        for t in ALL_TABLES
        if ("user_id" in t.columns or t is QUARANTINED_ROWS) and warehouse.exists(t)
    ]
    table_dfs = {table: _read_with_user_id(warehouse, table) for table in tables}
    removal_counts = materialize(
        union_all(
            prepend_literal_columns(
                _count_removals(inactive_users, table_dfs[table]), table_name=table.name
            )
            for table in tables
        )
    )

    if not inactive_users.isEmpty():
        bloom_filter = KeyBloomFilter(inactive_users)
        with warehouse.replacing(*tables) as draft:

            def purge_table(table: Table) -> None:
                false_positives = skew_join(
                    bloom_filter.passed(table_dfs[table]),
                    inactive_users,
                    ["user_id"],
                    "left_anti",
                )
                retained_rows = bloom_filter.stopped(table_dfs[table]).unionByName(
                    false_positives
                )
                draft.append(
                    _as_purge_target(table),
                    retained_rows,
                    on_violation=OnViolation.TRUST,
                )

            map_concurrently(warehouse.spark, purge_table, tables)
    return removal_counts


def _as_copy_target(table: Table) -> Table:
    """Return a table definition for copying stored rows with their existing keys and source file paths."""
    return replace(
        STAGING_EVENTS_WITH_PATH if table is STAGING_EVENTS else table,
        surrogate_key=False,
    )


def _as_purge_target(table: Table) -> Table:
    """Like ``_as_copy_target``, but skip ``EVEN`` repartitioning because a purge's scan is already split by size."""
    if table.distribution is Distribution.EVEN:
        return replace(_as_copy_target(table), distribution=Distribution.AS_COMPUTED)
    return _as_copy_target(table)


def _read_with_user_id(warehouse: Warehouse, table: Table) -> DataFrame:
    df = warehouse.read(_as_copy_target(table))
    if table is QUARANTINED_ROWS:
        return df.withColumn(
            "user_id", get_json_object("row_json", "$.user_id").cast("long")
        )
    return df


def _count_removals(users: DataFrame, df: DataFrame) -> DataFrame:
    counts = df.groupBy("user_id").count().join(users, "user_id", "left_semi")
    return counts.selectExpr(
        "coalesce(sum(count), 0) AS removed_rows", "count(*) AS removed_users"
    )
