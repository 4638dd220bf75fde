"""Upserts incoming batches into dimensions that hold one row per key.

Only changed rows are written, in a single commit. An interrupted merge therefore leaves the previous version
readable, and merging the same batch again is a no-op.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, max_by, struct, when

from starmart.plans.dimensions import latest_users
from starmart.storage.scratch import materialize
from starmart.storage.updatable import KeyedTable
from starmart.warehouse.rules import filter_valid_rows
from starmart.warehouse.store import Warehouse
from starmart.warehouse.tables import DIM_SONGS, DIM_USERS

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"
KEPT = "kept"


def current_users(warehouse: Warehouse) -> KeyedTable:
    """Return the table of each user's latest attributes and the timestamp of the play they come from."""
    return KeyedTable(
        warehouse.root / "current_users",
        f"{DIM_USERS.schema}, last_ts decimal(20,0)",
        ["user_id"],
    )


def get_current_songs_table(warehouse: Warehouse) -> KeyedTable:
    """Return the table holding the latest record for each song id."""
    return KeyedTable(warehouse.root / "current_songs", DIM_SONGS.schema, ["song_id"])


def merge_users(users: KeyedTable, events: DataFrame) -> DataFrame:
    """Upsert each user from their latest play, updating only if it is strictly newer than the stored one.

    This prevents late-arriving events from overwriting newer values. Returns the ``action`` per incoming user.
    """
    source_ts = col("last_ts")
    target_ts = col("stored.last_ts")
    is_newer = source_ts.isNotNull() & (target_ts.isNull() | (source_ts > target_ts))
    return _merge(users, latest_users(events), when(is_newer, UPDATED).otherwise(KEPT))


def merge_songs(songs: KeyedTable, records: DataFrame) -> DataFrame:
    """Upsert each song's latest record by ``modified_at``, then ``file_path``, replacing the entire row.

    Returns the ``action`` per incoming song.
    """
    values = struct(*DIM_SONGS.columns[1:])
    latest_record = max_by(values, struct("modified_at", "file_path")).alias("record")
    source = (
        filter_valid_rows(records, DIM_SONGS)
        .groupBy("song_id")
        .agg(latest_record)
        .select("song_id", "record.*")
    )
    return _merge(
        songs, source, when(values == col("stored"), UNCHANGED).otherwise(UPDATED)
    )


def _merge(
    target: KeyedTable, source: DataFrame, action_when_matched: Column
) -> DataFrame:
    values = struct(*(name for name in target.columns if name not in target.keys))
    joined = source.join(
        target.read().select(*target.keys, values.alias("stored")), target.keys, "left"
    )
    action = when(col("stored").isNull(), INSERTED).otherwise(action_when_matched)
    merge_actions = materialize(joined.select(*target.columns, action.alias("action")))
    target.upsert(merge_actions.filter(col("action").isin(INSERTED, UPDATED)))
    return merge_actions.select(*target.keys, "action")
