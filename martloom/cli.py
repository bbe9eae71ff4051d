"""The command line. Every command prints its outcome and exits with 0, or with 1 after an error."""

import argparse
import json
import logging
import re
from collections.abc import Sequence
from dataclasses import asdict
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.functions import desc

from martloom.feeds import InputError
from martloom.model.extracts import Extracts
from martloom.model.rollups import inventory_by_product
from martloom.plans.changes import archived_changes
from martloom.plans.daily import catch_up
from martloom.plans.dashboard import write_requested_reports, refresh_dashboard
from martloom.plans.live import refresh_live
from martloom.plans.refresh import RunOptions, refresh_day
from martloom.plans.restore import restore
from martloom.ready_made import QUERIES, accepts_parameter, describe_query
from martloom.reports.dashboard import Selection
from martloom.session import build_session
from martloom.sinks.publishing import PublishedTables
from martloom.sinks.run_log import ERROR, SUCCESS
from martloom.sinks.snapshots import Snapshots
from martloom.sources.drops import Drops
from martloom.sources.files import list_skipped_files
from martloom.sources.live import LiveSources
from martloom.sources.scans import report_rejected
from martloom.sources.service import HttpTransport
from martloom.sources.workbooks import scan_workbooks
from martloom.storage.folders import Folder
from martloom.storage.tables import VersionedTable
from martloom.streaming.arrivals import (
    SALES_LINE_SCHEMA,
    STOCK_COUNT_SCHEMA,
    read_file_stream,
    arriving_rows,
)
from martloom.streaming.sales import ProductJob, TransactionJob, WeeklyRevenueJob
from martloom.streaming.stock import CurrentStockJob, ReorderAlertJob
from martloom.streaming.workbooks import WorkbookJob

logger = logging.getLogger(__name__)

CommandResult = dict[str, object]

_STREAMS_REQUIRING_EXTRACTS = ("products", "transactions")
_STREAM_NAMES = (
    *_STREAMS_REQUIRING_EXTRACTS,
    "weekly-revenue",
    "workbooks",
    "current-stock",
    "reorder-alerts",
)


def main(argv: Sequence[str] | None = None) -> int:
    args = _parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("martloom").setLevel(args.log_level)
    if args.command == "list":
        print("\n".join(f"{name:<28}{describe_query(name)}" for name in QUERIES))
        return 0
    try:
        result = {"status": SUCCESS} | args.run(build_session(args.master), args)
    except Exception as exc:
        logger.exception("%s failed", args.command)
        result = {"status": ERROR, "error": str(exc)}
    print(json.dumps(result, indent=2, default=str))
    return int(result["status"] != SUCCESS)


def run_command(spark: SparkSession, argv: Sequence[str]) -> CommandResult:
    """Run a command on an existing SparkSession, e.g. from a notebook. Exceptions propagate."""
    args = _parse_args(argv)
    return args.run(spark, args)


def _run_refresh(spark: SparkSession, args: argparse.Namespace) -> CommandResult:
    drops = Drops.from_tables(spark, args.input)
    output = Folder(spark, args.output)
    day = args.day or max(drops.days(), default=None)
    if day is None:
        raise InputError(f"no drop in {args.input}")
    return asdict(refresh_day(drops, day, output, _build_run_options(args)))


def _run_live_refresh(spark: SparkSession, args: argparse.Namespace) -> CommandResult:
    transport = HttpTransport(args.catalog_url)
    output = Folder(spark, args.output)
    sources = LiveSources(
        spark, transport, args.workbooks, args.stock_files, args.split_csv
    )
    run_time = args.run_time or _parse_run_time(datetime.now(UTC).isoformat())
    return asdict(refresh_live(sources, run_time, output, _build_run_options(args)))


def _run_daily(spark: SparkSession, args: argparse.Namespace) -> CommandResult:
    drops = Drops.from_tables(spark, args.input)
    output = Folder(spark, args.output)
    run_log_df = catch_up(drops, output, args.date_format, args.database)
    latest_run = run_log_df.orderBy(desc("run_timestamp")).first()
    return latest_run.asDict() if latest_run else {}


def _run_restore(spark: SparkSession, args: argparse.Namespace) -> CommandResult:
    snapshots = Snapshots(Folder(spark, args.archive or args.output), args.run_time)
    published = PublishedTables(Folder(spark, args.output), args.database)
    return {"dataset_rows": restore(snapshots, published)}


def _changes(spark: SparkSession, args: argparse.Namespace) -> CommandResult:
    output = Folder(spark, args.output)
    table = VersionedTable(output / "product_changes")
    table.replace(archived_changes(output, args.since))
    counts = table.read().groupBy("change_type").count()
    return {"changes": dict(counts.collect()), "output": table.location()}


def _run_dashboard(spark: SparkSession, args: argparse.Namespace) -> CommandResult:
    output = Folder(spark, args.output)
    reports = refresh_dashboard(output)
    if args.database:
        PublishedTables(output, args.database).serve()
    return {"reports": list(reports)}


def _run_report(spark: SparkSession, args: argparse.Namespace) -> CommandResult:
    as_of = args.as_of or datetime.now(UTC).date()
    reports = write_requested_reports(
        Folder(spark, args.output), args.name, _build_selection(args), as_of
    )
    return {"reports": list(reports), "as_of": as_of}


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> CommandResult:
    output = Folder(spark, args.output)
    extracts = Extracts(spark, args.extracts)
    job_args = output, args.date_format
    read_stream = partial(
        arriving_rows, spark, args.landing, files_per_batch=args.files_per_batch
    )
    match args.table:
        case "products":
            stock_totals = inventory_by_product(extracts.inventory)
            ProductJob(*job_args).catch_up(
                read_stream(SALES_LINE_SCHEMA), extracts.catalog, stock_totals
            )
        case "transactions":
            TransactionJob(*job_args).catch_up(
                read_stream(SALES_LINE_SCHEMA), extracts.catalog
            )
        case "weekly-revenue":
            WeeklyRevenueJob(*job_args).catch_up(read_stream(SALES_LINE_SCHEMA))
        case "workbooks":
            files = read_file_stream(spark, args.landing, ".xlsx", args.files_per_batch)
            WorkbookJob(*job_args).catch_up(files)
            skipped_files = scan_workbooks(
                list_skipped_files(spark, args.landing, ".xlsx")
            ).rejected
            skipped_report = report_rejected(skipped_files, output / "passed_over")
            return {"output": args.output, "passed_over": skipped_report}
        case "current-stock":
            CurrentStockJob(*job_args).catch_up(read_stream(STOCK_COUNT_SCHEMA))
        case "reorder-alerts":
            ReorderAlertJob(*job_args).catch_up(read_stream(STOCK_COUNT_SCHEMA))
    return {"output": args.output}


def _run_query(spark: SparkSession, args: argparse.Namespace) -> CommandResult:
    result = QUERIES[args.name](spark, args.input, **_get_query_parameters(args))
    if args.output is None:
        result.show()
    else:
        result.write.parquet(args.output)
    return {"output": args.output}


def _get_query_parameters(args: argparse.Namespace) -> dict[str, object]:
    selection = (
        None if _build_selection(args) == Selection() else _build_selection(args)
    )
    parameters = {
        "output_dir": args.tables,
        "selection": selection,
        "as_of": args.as_of,
        "date_formats": args.date_format,
        "database": args.database,
    }
    return {parameter: value for parameter, value in parameters.items() if value}


def _build_selection(args: argparse.Namespace) -> Selection:
    return Selection(
        args.category, args.supplier, args.active and args.active == "true"
    )


def _build_run_options(args: argparse.Namespace) -> RunOptions:
    return RunOptions(args.dry_run, args.date_format, args.database)


def _parse_run_time(text: str) -> datetime:
    """Parse an ISO timestamp into a naive UTC datetime, truncated to seconds."""
    parsed = datetime.fromisoformat(text)
    return (parsed.astimezone(UTC) if parsed.tzinfo else parsed).replace(
        tzinfo=None, microsecond=0
    )


def _validate_request_name(text: str) -> str:
    if not re.fullmatch(r"[^\W_][\w-]*", text):
        raise argparse.ArgumentTypeError(
            "use letters and digits, and after the first also - and _"
        )
    return text


def _parse_args(argv: Sequence[str] | None) -> argparse.Namespace:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if (
        args.command == "follow"
        and args.table in _STREAMS_REQUIRING_EXTRACTS
        and not args.extracts
    ):
        parser.error(f"following {args.table} needs --extracts")
    if args.command == "query":
        if unsupported := [
            name
            for name in _get_query_parameters(args)
            if not accepts_parameter(args.name, name)
        ]:
            parser.error(f"{args.name} takes no {' and no '.join(unsupported)}")
    return args


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="martloom", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default the one of spark-submit"
    )
    parser.add_argument(
        "--log-level", default="INFO", choices=("DEBUG", "INFO", "WARNING")
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    parent_parsers = (argparse.ArgumentParser(add_help=False) for _ in range(6))
    input_opts, output_opts, db_opts, date_opts, dry_run_opts, filter_opts = (
        parent_parsers
    )
    input_opts.add_argument("--input", required=True, help="folder of input tables")
    output_opts.add_argument(
        "--output", required=True, help="folder that holds the job's tables"
    )
    db_opts.add_argument("--database", help="keep a view of each published table there")
    dry_run_opts.add_argument(
        "--dry-run", action="store_true", help="archive, but do not publish"
    )
    date_opts.add_argument(
        "--date-format",
        action="append",
        default=[],
        help="a further format, such as dd/MM/yyyy",
    )
    filter_opts.add_argument(
        "--category", action="append", help="only this one; may be repeated"
    )
    filter_opts.add_argument(
        "--supplier", action="append", help="only this one; may be repeated"
    )
    filter_opts.add_argument(
        "--active", choices=("true", "false"), help="only such products"
    )
    filter_opts.add_argument(
        "--as-of", type=date.fromisoformat, help="the day of the stock reports"
    )

    def add_command(
        name: str, handler, summary: str, *parents
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    run_opts = (output_opts, db_opts, date_opts)
    refresh_cmd = add_command(
        "refresh",
        _run_refresh,
        "refresh from one day's drop",
        input_opts,
        *run_opts,
        dry_run_opts,
    )
    refresh_cmd.add_argument(
        "--day", type=date.fromisoformat, help="by default the latest"
    )

    live_cmd = add_command(
        "refresh-live",
        _run_live_refresh,
        "refresh from the sources",
        *run_opts,
        dry_run_opts,
    )
    live_cmd.add_argument(
        "--catalog-url", required=True, help="endpoint of the JSON-RPC service"
    )
    live_cmd.add_argument(
        "--workbooks", required=True, help="XLSX file, or a folder of them"
    )
    live_cmd.add_argument(
        "--stock-files", required=True, help="CSV file, or a folder of them"
    )
    live_cmd.add_argument(
        "--split-csv", action="store_true", help="split huge files at line ends"
    )
    live_cmd.add_argument(
        "--run-time", type=_parse_run_time, help="in UTC; by default now"
    )

    add_command(
        "daily",
        _run_daily,
        "refresh from every day's drop not yet run",
        input_opts,
        *run_opts,
    )

    restore_cmd = add_command(
        "restore", _run_restore, "publish an archived run again", output_opts, db_opts
    )
    restore_cmd.add_argument(
        "--run-time", type=_parse_run_time, required=True, help="of that run, in UTC"
    )
    restore_cmd.add_argument(
        "--archive", help="folder that holds the snapshots; by default the output"
    )

    changes_cmd = add_command(
        "changes", _changes, "compare the products of archived days", output_opts
    )
    changes_cmd.add_argument(
        "--since", type=date.fromisoformat, default=date.min, help="first day"
    )

    add_command(
        "dashboard",
        _run_dashboard,
        "rebuild the reports from the tables",
        output_opts,
        db_opts,
    )

    report_cmd = add_command(
        "report",
        _run_report,
        "store the reports of a selection",
        output_opts,
        filter_opts,
    )
    report_cmd.add_argument(
        "name", type=_validate_request_name, help="what to store this request under"
    )

    follow_cmd = add_command(
        "follow",
        _run_stream,
        "take newly arrived files into a table",
        output_opts,
        date_opts,
    )
    follow_cmd.add_argument("table", choices=_STREAM_NAMES)
    follow_cmd.add_argument(
        "--landing", required=True, help="folder in which the files arrive"
    )
    follow_cmd.add_argument(
        "--extracts", help="folder with the current catalog and stock extracts"
    )
    follow_cmd.add_argument("--files-per-batch", type=int)

    query_cmd = add_command(
        "query",
        _run_query,
        "run a ready-made query",
        input_opts,
        filter_opts,
        date_opts,
        db_opts,
    )
    query_cmd.add_argument("name", choices=QUERIES, metavar="name")
    query_cmd.add_argument(
        "--output", help="new Parquet folder; by default the first rows are shown"
    )
    query_cmd.add_argument(
        "--tables", help="where to keep the tables that the query itself writes"
    )
    add_command("list", None, "list the ready-made queries")
    return parser
