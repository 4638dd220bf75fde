"""Column expressions for event timestamps and calendar fields.

Logs use epoch milliseconds and the warehouse stores UTC values as ``timestamp_ntz``. Spark's
``timestamp_millis``, ``date_trunc`` and ``date_format`` all depend on the session time zone, so this module
avoids them.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    dayofmonth,
    dayofweek,
    floor,
    get,
    hour,
    lit,
    month,
    timestamp_add,
    trunc,
    unix_date,
    weekofyear,
    year,
)

from starmart.functions.columns import ColumnOrName, as_column

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

# English day names, indexed by weekday number (0 to 6).
WEEKDAY_NAMES = (
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
)


def epoch_ms(dt: datetime) -> int:
    """Convert a naive UTC datetime to epoch milliseconds."""
    return (dt - datetime(1970, 1, 1)) // timedelta(milliseconds=1)


def timestamp_literal(dt: datetime) -> Column:
    """Convert a naive UTC datetime to a ``timestamp_ntz`` literal."""
    return lit(dt.isoformat(sep=" ")).cast("timestamp_ntz")


def to_timestamp(ms: ColumnOrName) -> Column:
    """Convert epoch milliseconds to a UTC ``timestamp_ntz``, preserving millisecond precision."""
    return timestamp_add(
        "MILLISECOND",
        as_column(ms).cast("long"),
        timestamp_literal(datetime(1970, 1, 1)),
    )


def time_slot(ms: ColumnOrName, slot_ms: int) -> Column:
    """Return the index of the ``slot_ms``-wide time bucket containing ``ms``, counted from the epoch."""
    return floor(as_column(ms).cast("long") / slot_ms)


def to_date(ms: ColumnOrName) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return date_from_unix_date(time_slot(ms, DAY_MS).cast("int"))


def epoch_hour(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to whole hours since the epoch."""
    return unix_date(as_column(timestamp).cast("date")).cast("long") * 24 + hour(
        timestamp
    )


def week_start(day: ColumnOrName) -> Column:
    """Truncate a date or timestamp to the Monday of its week."""
    return trunc(as_column(day).cast("date"), "week")


def weekday(timestamp: ColumnOrName) -> Column:
    """Return the day of the week, from 0 for Sunday to 6 for Saturday."""
    return dayofweek(timestamp) - 1


def weekday_name(weekday_number: ColumnOrName) -> Column:
    """Return the full English name of a ``weekday`` number, without padding."""
    return get(lit(list(WEEKDAY_NAMES)), as_column(weekday_number))


def calendar_fields(timestamp: ColumnOrName) -> dict[str, Column]:
    """Return the time dimension columns. ``week`` is the ISO week, but ``year`` is the calendar year."""
    return {
        "hour": hour(timestamp),
        "day": dayofmonth(timestamp),
        "week": weekofyear(timestamp),
        "month": month(timestamp),
        "year": year(timestamp),
        "weekday": weekday(timestamp),
    }
