"""The command line: reset, load, maintain, report on and inspect a warehouse."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from starmart.plans.etl import LoadFailedError, Sources, rebuild_star, run_etl
from starmart.plans.exports import publish
from starmart.plans.file_loads import load_new_log_files
from starmart.plans.increments import DeliveryNameTaken, apply_delivery
from starmart.plans.maintenance import compact, purge_inactive_users
from starmart.plans.reports import ReportFailed, run_reports
from starmart.plans.star import StarOptions, StoredStar
from starmart.quality.keys import audit_keys
from starmart.quality.load_errors import summarise_errors, get_recent_errors
from starmart.quality.stored_layout import measure_layout
from starmart.queries.registry import all_queries
from starmart.session import build_session
from starmart.sources.files import MissingSourceError, stream_lines
from starmart.sources.path_spec import DEFAULT_EVENT_SPEC, PathSpec, PathSpecError
from starmart.storage.batches import batch_name
from starmart.storage.paths import SharedPath
from starmart.streaming.ingest import LogIngestJob
from starmart.warehouse.rules import ConstraintViolationError
from starmart.warehouse.statements import InvalidStatementError
from starmart.warehouse.store import MissingTableError, OnViolation, Warehouse
from starmart.warehouse.tables import (
    DERIVED_TABLES,
    LOAD_ERRORS,
    STAGING_EVENTS,
    TABLES,
    TABLES_BY_NAME,
)

Handler = Callable[[SparkSession, argparse.Namespace], None]

_EXPECTED_FAILURES = (
    InvalidStatementError,
    DeliveryNameTaken,
    LoadFailedError,
    MissingSourceError,
    MissingTableError,
    PathSpecError,
    ReportFailed,
    ConstraintViolationError,
)
_DERIVED_BY_NAME = {table.name: table for table in DERIVED_TABLES}
_SHOWN_ROWS = 100


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in all_queries().items():
            print(f"{name:28}{query.summary}")
        return 0
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("starmart").setLevel(logging.INFO)
    try:
        args.handler(build_session(args.master), args)
    except _EXPECTED_FAILURES as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _reset(spark: SparkSession, args: argparse.Namespace) -> None:
    """drop the seven tables and create them empty"""
    warehouse = _get_warehouse(spark, args)
    warehouse.reset()
    print(f"{len(TABLES)} empty tables at {warehouse.root}")
    _print_retired_folders(warehouse)


def _etl(spark: SparkSession, args: argparse.Namespace) -> None:
    """load logs and songs into staging, then fill the star schema"""
    warehouse = _get_warehouse(spark, args)
    sources = _build_sources(spark, args)
    run_etl(
        warehouse,
        sources,
        args.run_id,
        args.max_errors,
        OnViolation(args.on_violation),
        options=_build_star_options(args),
    )
    _print_row_counts(warehouse)


def _update(spark: SparkSession, args: argparse.Namespace) -> None:
    """add only a delivery's new songs and events to a filled warehouse"""
    warehouse = _get_warehouse(spark, args)
    apply_delivery(warehouse, _build_sources(spark, args), args.delivery)
    _print_row_counts(warehouse)


def _rebuild(spark: SparkSession, args: argparse.Namespace) -> None:
    """replace the star tables by a new build from staging"""
    warehouse = _get_warehouse(spark, args)
    rebuild_star(warehouse, _build_star_options(args), OnViolation(args.on_violation))
    _print_row_counts(warehouse)
    _print_retired_folders(warehouse)


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """rewrite a table's appends as one, keeping rows and keys"""
    warehouse = _get_warehouse(spark, args)
    table = TABLES_BY_NAME[args.table]
    compact(warehouse, table)
    _show(measure_layout(warehouse, table))
    _print_retired_folders(warehouse)


def _purge(spark: SparkSession, args: argparse.Namespace) -> None:
    """delete the rows of users who were last seen before a cutoff"""
    warehouse = _get_warehouse(spark, args)
    _show(purge_inactive_users(warehouse, args.cutoff))
    _print_retired_folders(warehouse)


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """derive a table from staging and store it under its name"""
    warehouse = _get_warehouse(spark, args)
    table = _DERIVED_BY_NAME[args.table]
    warehouse.require(STAGING_EVENTS)
    publish(warehouse, table, warehouse.read)
    print(f"{table.name} has {warehouse.read(table).count():,} rows")
    _print_retired_folders(warehouse)


def _load_new(spark: SparkSession, args: argparse.Namespace) -> None:
    """stage the log files that no earlier run has handled"""
    print(
        f"{load_new_log_files(_get_warehouse(spark, args), args.logs, _load_event_spec(spark, args))} new files handled"
    )


def _stream_logs(spark: SparkSession, args: argparse.Namespace) -> None:
    """stage log files as they arrive"""
    job = LogIngestJob(_get_warehouse(spark, args), _load_event_spec(spark, args))
    lines = stream_lines(spark, args.logs)
    if args.every:
        job.writer(lines).trigger(processingTime=args.every).start().awaitTermination()
    else:
        job.catch_up(lines)


def _reports(spark: SparkSession, args: argparse.Namespace) -> None:
    """print the five standard reports with their timings"""
    for report in run_reports(_get_warehouse(spark, args)):
        print(f"\n{report.name} ({report.seconds:.3f} s)")
        lines = [
            report.columns,
            *([str(value) for value in row] for row in report.rows),
        ]
        widths = [max(map(len, column)) for column in zip(*lines, strict=True)]
        for line in lines:
            print("  ".join(map(str.ljust, line, widths)).rstrip())


def _errors(spark: SparkSession, args: argparse.Namespace) -> None:
    """print the newest load errors, or a summary of all"""
    warehouse = _get_warehouse(spark, args)
    warehouse.require(STAGING_EVENTS)
    errors = warehouse.read(LOAD_ERRORS)
    _show(
        summarise_errors(errors) if args.summary else get_recent_errors(errors),
        vertical=not args.summary,
    )


def _columns(spark: SparkSession, args: argparse.Namespace) -> None:
    """print a table's columns with their positions"""
    _show(_get_warehouse(spark, args).column_listing([TABLES_BY_NAME[args.table]]))


def _audit(spark: SparkSession, args: argparse.Namespace) -> None:
    """count breaches of the declared primary and foreign keys"""
    _show(audit_keys(StoredStar(_get_warehouse(spark, args))))


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """run a Spark SQL query over the warehouse's tables, or append its result to one"""
    warehouse = _get_warehouse(spark, args)
    if args.into is None:
        _write_or_show(warehouse.sql(args.statement), args.output)
        return
    columns = args.columns and [name.strip() for name in args.columns.split(",")]
    warehouse.insert(
        TABLES_BY_NAME[args.into],
        args.statement,
        columns,
        args.batch,
        OnViolation(args.on_violation),
    )
    _print_row_counts(warehouse)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """run a named query over an exported dataset"""
    query = all_queries()[args.name]
    if args.output and query.writes_own_files:
        query.run(spark, args.data, output=args.output)
    else:
        _write_or_show(query.run(spark, args.data), args.output)


def _get_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.database)


def _build_sources(spark: SparkSession, args: argparse.Namespace) -> Sources:
    return Sources(args.logs, args.songs, _load_event_spec(spark, args))


def _build_star_options(args: argparse.Namespace) -> StarOptions:
    return StarOptions(args.duration_tolerance, args.latest_users)


def _load_event_spec(spark: SparkSession, args: argparse.Namespace) -> PathSpec:
    if args.path_spec is None:
        return DEFAULT_EVENT_SPEC
    spec_path = SharedPath(spark, args.path_spec)
    if not spec_path.exists():
        raise PathSpecError(f"there is no path spec at {spec_path}")
    return PathSpec.parse(STAGING_EVENTS, spec_path.read_text(), allow_brackets=True)


def _print_row_counts(warehouse: Warehouse) -> None:
    for table in TABLES:
        print(f"{table.name:16}{warehouse.read(table).count():>14,} rows")


def _print_retired_folders(warehouse: Warehouse) -> None:
    for folder in warehouse.retired_folders():
        print(f"retired, and yours to delete: {folder}", file=sys.stderr)


def _show(df: DataFrame, vertical: bool = False) -> None:
    df.show(_SHOWN_ROWS, truncate=False, vertical=vertical)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        _show(df)


def _parse_error_limit(text: str) -> int | None:
    if text != "any" and not text.isdecimal():
        raise argparse.ArgumentTypeError("expected a number or 'any'")
    return None if text == "any" else int(text)


def _build_parser() -> argparse.ArgumentParser:
    warehouse_parser = argparse.ArgumentParser(add_help=False)
    warehouse_parser.add_argument(
        "--warehouse", required=True, help="the warehouse's folder or URI"
    )
    warehouse_parser.add_argument(
        "--database", help="its name in the catalog; derived from the folder by default"
    )
    logs_parser = argparse.ArgumentParser(add_help=False)
    logs_parser.add_argument("--logs", required=True, help="prefix of the log files")
    logs_parser.add_argument(
        "--path-spec",
        help='a file with {"jsonpaths": [...]}; the usual log keys by default',
    )
    songs_parser = argparse.ArgumentParser(add_help=False)
    songs_parser.add_argument("--songs", required=True, help="prefix of the song files")
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output",
        help="a new folder for the whole result as Parquet; print by default",
    )
    constraints_parser = argparse.ArgumentParser(add_help=False)
    constraints_parser.add_argument(
        "--on-violation",
        choices=[OnViolation.SET_ASIDE.value, OnViolation.REFUSE.value],
        default=OnViolation.SET_ASIDE.value,
        help="what to do about rows that break a table's rules",
    )
    star_parser = argparse.ArgumentParser(add_help=False)
    star_parser.add_argument(
        "--duration-tolerance",
        type=float,
        help="seconds by which play and song may differ in length",
    )
    star_parser.add_argument(
        "--latest-users",
        action="store_true",
        help="keep one row per user, from their latest play",
    )

    parser = argparse.ArgumentParser(prog="starmart", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit supplies it"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Handler, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=handler.__doc__, parents=parents)
        subparser.set_defaults(handler=handler)
        return subparser

    add_command("reset", _reset, warehouse_parser)
    etl_parser = add_command(
        "etl",
        _etl,
        warehouse_parser,
        logs_parser,
        songs_parser,
        constraints_parser,
        star_parser,
    )
    etl_parser.add_argument(
        "--run-id", type=batch_name, help="repeat the id of a stopped run to resume it"
    )
    etl_parser.add_argument(
        "--max-errors",
        type=_parse_error_limit,
        default=0,
        help="bad records allowed per source, or 'any'",
    )
    update_parser = add_command(
        "update", _update, warehouse_parser, logs_parser, songs_parser
    )
    update_parser.add_argument(
        "--delivery",
        type=batch_name,
        required=True,
        help="its name; repeat it to resume",
    )
    add_command("rebuild", _rebuild, warehouse_parser, constraints_parser, star_parser)
    add_command("compact", _compact, warehouse_parser).add_argument(
        "table", choices=TABLES_BY_NAME
    )
    purge_parser = add_command("purge", _purge, warehouse_parser)
    purge_parser.add_argument(
        "--cutoff",
        type=datetime.fromisoformat,
        required=True,
        help="a UTC date or time",
    )
    add_command("publish", _publish, warehouse_parser).add_argument(
        "table", choices=_DERIVED_BY_NAME
    )
    add_command("load-new", _load_new, warehouse_parser, logs_parser)
    stream_parser = add_command(
        "stream-logs", _stream_logs, warehouse_parser, logs_parser
    )
    stream_parser.add_argument(
        "--every",
        help="keep running at an interval such as '1 minute'; catch up by default",
    )
    add_command("reports", _reports, warehouse_parser)
    add_command("errors", _errors, warehouse_parser).add_argument(
        "--summary", action="store_true"
    )
    add_command("columns", _columns, warehouse_parser).add_argument(
        "table", choices=TABLES_BY_NAME
    )
    add_command("audit", _audit, warehouse_parser)
    sql_parser = add_command(
        "sql", _sql, warehouse_parser, output_parser, constraints_parser
    )
    sql_parser.add_argument("statement")
    sql_parser.add_argument(
        "--into", choices=TABLES_BY_NAME, help="the table to append the result to"
    )
    sql_parser.add_argument(
        "--columns",
        help="the columns of that table which the result fills, separated by commas",
    )
    sql_parser.add_argument(
        "--batch",
        type=batch_name,
        help="a name for the insert; one that is repeated is skipped",
    )
    query_parser = add_command("query", _query, output_parser)
    query_parser.add_argument("name", choices=all_queries(), metavar="name")
    query_parser.add_argument(
        "--data", required=True, help="the dataset's folder or URI"
    )
    subparsers.add_parser("list", help="list the named queries")
    return parser
