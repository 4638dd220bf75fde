"""The five standard listening reports.

A play counts once for every dimension row with its key, exactly as in a fact-to-dimension join.
Both sides are pre-aggregated by key, so the join processes one row per key instead of one per play.
"""

import logging
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from starmart.functions.times import weekday, weekday_name
from starmart.operators.frames import literal_frame
from starmart.operators.ranking import top_k
from starmart.plans.star import Star, StoredStar
from starmart.warehouse.store import Warehouse
from starmart.warehouse.tables import DIM_ARTISTS, DIM_SONGS, DIM_USERS, Table

logger = logging.getLogger(__name__)

LISTING_SCHEMA = (
    "report string, position int, item_id bigint, label string, play_count bigint"
)


def top_songs(star: Star, k: int | None = 10) -> DataFrame:
    """Return the most played titles. Different songs with the same title are aggregated together."""
    return _top_by_dimension(star, DIM_SONGS, ["title"], k)


def top_users(star: Star, k: int | None = 10) -> DataFrame:
    """Return the most active users. A user seen as both free and paid has two dimension rows and is double-counted."""
    return _top_by_dimension(star, DIM_USERS, ["user_id", "first_name", "last_name"], k)


def top_artists(star: Star, k: int | None = 10) -> DataFrame:
    """Return the most played artist names. Every name of an artist id is credited with that id's plays."""
    return _top_by_dimension(star, DIM_ARTISTS, ["artist_name"], k)


def top_locations(star: Star, k: int | None = 10) -> DataFrame:
    """Return the listener locations with the most plays."""
    return top_k(star.play_counts("location"), "play_count", k)


def plays_by_weekday(star: Star) -> DataFrame:
    """Count plays per day of the week, starting with Sunday.

    The weekday is derived from the fact's timestamp, since the time dimension is as large as the fact table.
    """
    counts = star.play_counts(weekday=weekday("start_time"))
    return counts.select(
        "weekday", weekday_name("weekday").alias("weekday_name"), "play_count"
    ).orderBy("weekday")


def _top_by_dimension(
    star: Star, dimension: Table, group_columns: Sequence[str], k: int | None
) -> DataFrame:
    join_key = dimension.primary_key
    dim_counts = (
        star.table(dimension)
        .groupBy(*dict.fromkeys([join_key, *group_columns]))
        .count()
    )
    total_plays = F.sum(col("play_count") * col("count")).alias("play_count")
    return top_k(
        dim_counts.join(star.play_counts(join_key), join_key)
        .groupBy(*group_columns)
        .agg(total_plays),
        "play_count",
        k,
    )


REPORTS: Mapping[str, Callable[[Star], DataFrame]] = {
    report.__name__: report
    for report in (top_songs, top_users, top_artists, top_locations, plays_by_weekday)
}


@dataclass(frozen=True)
class ReportResult:
    """A report's collected rows, in order, and its execution time."""

    name: str
    columns: list[str]
    rows: list[Row]
    seconds: float

    def listing(self) -> Iterator[tuple]:
        """Yield rows in the schema shared by all reports: report name, position, optional id, label and play count."""
        for position, (*group_values, play_count) in enumerate(self.rows, start=1):
            item_id = group_values.pop(0) if isinstance(group_values[0], int) else None
            yield self.name, position, item_id, " ".join(group_values), play_count


def get_report_counts(star: Star, report: ReportResult) -> dict[tuple, int]:
    """Look up the play counts of a report's groups in another star schema, even if they are outside its top k."""
    report_fn = REPORTS[report.name]
    all_counts = (
        report_fn(star) if report_fn is plays_by_weekday else report_fn(star, k=None)
    )
    report_rows = literal_frame(
        all_counts.sparkSession, report.rows, all_counts.schema.toDDL()
    )
    return {
        row[:-1]: row[-1]
        for row in all_counts.join(
            broadcast(report_rows), report.columns[:-1], "left_semi"
        ).collect()
    }


class ReportFailed(Exception):
    """Raised when a report fails. The remaining reports are not run."""


def run_reports(
    warehouse: Warehouse, reports: Mapping[str, Callable[[Star], DataFrame]] = REPORTS
) -> Iterator[ReportResult]:
    """Run the reports sequentially against the stored star schema, stopping at the first failure."""
    star = StoredStar(warehouse)
    for name, report_fn in reports.items():
        started_at = time.perf_counter()
        try:
            report_df = report_fn(star)
            rows = report_df.collect()
        except Exception as error:
            raise ReportFailed(f"report {name} failed: {error}") from error
        elapsed_seconds = time.perf_counter() - started_at
        logger.info("%s took %.3f s", name, elapsed_seconds)
        yield ReportResult(name, report_df.columns, rows, elapsed_seconds)
