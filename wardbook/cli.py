"""Command-line interface. See `python -m wardbook --help`."""

from __future__ import annotations

import argparse
import inspect
import json
import re
from collections.abc import Sequence
from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession

from wardbook.defaults import TODAY
from wardbook.jobs import get_all_jobs
from wardbook.loads.database import extract_tables, read_sources
from wardbook.loads.extracts import clinical_extract_load
from wardbook.period import Period
from wardbook.plans.catalog import read_catalog, read_requests
from wardbook.plans.report_queue import FAILED, process_requests
from wardbook.plans.report_types import list_report_types
from wardbook.session import build_session
from wardbook.sources.filed_table import FiledTable
from wardbook.sources.records import Records
from wardbook.sources.sinks import FORMAT_OPTIONS, publish

_ISO_PATTERN_TYPES = {
    r"\d{4}-\d\d-\d\d": date,
    r"\d{4}-\d\d-\d\d[T ]\d\d:.*": datetime,
    r"\d\d:\d\d(:\d\d)?": time,
}


def parse_option(text: str) -> tuple[str, object]:
    """Parse NAME=VALUE, reading the value as an ISO date or time, then as JSON, falling back to plain text."""
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not NAME=VALUE")
    for pattern, value_type in _ISO_PATTERN_TYPES.items():
        if re.fullmatch(pattern, value):
            return name, value_type.fromisoformat(value)
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _folders(text: str) -> str | list[str]:
    return text.split(",") if "," in text else text


def _parse_period(arguments: argparse.Namespace) -> Period | None:
    return Period(*arguments.period) if arguments.period else None


def _show_result(result: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.show:
        result.show(arguments.show, truncate=60)


def _list_jobs() -> None:
    for name, job_fn in get_all_jobs().items():
        print(f"{name:32}{inspect.getdoc(job_fn).splitlines()[0]}")
    print("\nReport types for a catalog:", ", ".join(list_report_types()))


def _run(spark: SparkSession, arguments: argparse.Namespace) -> int:
    job_fn = get_all_jobs()[arguments.job]
    options = dict(arguments.set)
    parameters = inspect.signature(job_fn).parameters
    if period := _parse_period(arguments):
        if "months" in parameters:
            options["months"] = period.months()
        elif "period" in parameters:
            options["period"] = period
        else:
            raise ValueError(f"{arguments.job} has no period")
    job_writes_output = "output" in parameters
    if job_writes_output:
        options["output"] = arguments.output
    try:
        result = job_fn(spark, arguments.data, **options)
    except TypeError as error:
        if not any(f"keyword argument {name!r}" in str(error) for name in options):
            raise
        raise ValueError(f"{arguments.job} has no such option: {error}") from error
    if arguments.output and not job_writes_output:
        result = publish(result, arguments.output)
    _show_result(result, arguments)
    return 0


def _run_extract_command(spark: SparkSession, arguments: argparse.Namespace) -> int:
    tables = read_sources(spark, arguments.sources)
    statuses = extract_tables(
        spark, tables, arguments.output, connections=arguments.connections
    )
    _show_result(statuses, arguments)
    return 0 if statuses.where("NOT is_complete").isEmpty() else 1


def _run_load_command(spark: SparkSession, arguments: argparse.Namespace) -> int:
    _show_result(
        clinical_extract_load(
            spark, arguments.data, _parse_period(arguments), arguments.output
        ),
        arguments,
    )
    return 0


def _run_queue_command(spark: SparkSession, arguments: argparse.Namespace) -> int:
    catalog = read_catalog(spark, arguments.catalog, arguments.today)
    requests = read_requests(spark, arguments.requests)
    statuses = process_requests(
        Records(spark, arguments.data),
        catalog,
        requests,
        arguments.output,
        arguments.format,
    )
    _show_result(statuses.orderBy("report", "start"), arguments)
    return 0 if statuses.where(statuses.status == FAILED).isEmpty() else 1


def _run_table_command(spark: SparkSession, arguments: argparse.Namespace) -> int:
    table = FiledTable.for_reading(spark, arguments.folder)
    for folder in table.superseded() if arguments.superseded else table.folders():
        print(folder)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    session_parser = argparse.ArgumentParser(add_help=False)
    session_parser.add_argument(
        "--master", help="the Spark master; leave it out under spark-submit"
    )
    session_parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="how many rows to print"
    )
    data_parser = argparse.ArgumentParser(add_help=False)
    data_parser.add_argument(
        "--data",
        "--input",
        type=_folders,
        required=True,
        metavar="FOLDER",
        help="the input tables; reports also take several folders, separated by commas",
    )
    period_parser = argparse.ArgumentParser(add_help=False)
    period_parser.add_argument(
        "--period",
        nargs=2,
        type=date.fromisoformat,
        metavar=("START", "END"),
        help="both included",
    )
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output", required=True, metavar="FOLDER", help="where to write"
    )

    parser = argparse.ArgumentParser(
        prog="wardbook", description="Hospital reporting on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs and the report types")

    run_parser = subparsers.add_parser(
        "run", parents=[data_parser, period_parser, session_parser], help="run one job"
    )
    run_parser.add_argument("job", choices=list(get_all_jobs()), metavar="JOB")
    run_parser.add_argument(
        "--output",
        metavar="FOLDER",
        help="where to write; without it the result is only shown",
    )
    run_parser.add_argument(
        "--set",
        type=parse_option,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a job option",
    )
    run_parser.set_defaults(handler=_run)

    extract_parser = subparsers.add_parser(
        "extract",
        parents=[output_parser, session_parser],
        help="copy tables out of databases",
    )
    extract_parser.add_argument(
        "--sources",
        required=True,
        metavar="FILE",
        help="a JSON list of databases and their tables",
    )
    extract_parser.add_argument(
        "--connections", type=int, default=32, help="the most connections per table"
    )
    extract_parser.set_defaults(handler=_run_extract_command)

    load_parser = subparsers.add_parser(
        "load",
        parents=[data_parser, output_parser, period_parser, session_parser],
        help="check extracts and file them",
    )
    load_parser.set_defaults(handler=_run_load_command)

    queue_parser = subparsers.add_parser(
        "queue",
        parents=[data_parser, output_parser, session_parser],
        help="write the requested catalog reports",
    )
    queue_parser.add_argument(
        "--catalog",
        required=True,
        metavar="FILE",
        help="the report definitions, as JSON",
    )
    queue_parser.add_argument(
        "--requests",
        required=True,
        metavar="FILE",
        help="the reports and periods wanted, as JSON",
    )
    queue_parser.add_argument(
        "--format", choices=list(FORMAT_OPTIONS), default="parquet"
    )
    queue_parser.add_argument(
        "--today",
        type=date.fromisoformat,
        default=TODAY,
        help="for ages and open stays",
    )
    queue_parser.set_defaults(handler=_run_queue_command)

    table_parser = subparsers.add_parser(
        "table",
        parents=[session_parser],
        help="print the current folders of a filed table",
    )
    table_parser.add_argument("folder")
    table_parser.add_argument(
        "--superseded",
        action="store_true",
        help="print the folders no longer in use instead",
    )
    table_parser.set_defaults(handler=_run_table_command)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI. The exit code is 0 on success, 1 on partial failure and 2 on invalid input."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    if arguments.command == "list":
        _list_jobs()
        return 0
    try:
        return arguments.handler(build_session(arguments.master), arguments)
    except (ValueError, FileExistsError, FileNotFoundError) as error:
        parser.exit(2, f"wardbook: {error}\n")
