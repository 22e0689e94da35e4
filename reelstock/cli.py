"""Command-line interface. Subcommands and their arguments are generated from the functions in ``commands``."""

from __future__ import annotations

import argparse
import csv
import inspect
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from reelstock import commands
from reelstock.functions.attempts import CONCURRENCY, TIMEOUT_SECONDS
from reelstock.jobs import all_jobs
from reelstock.session import build_session
from reelstock.sources.catalog import Layout
from reelstock.sources.http_service import HttpService
from reelstock.sources.service import CHUNK_SIZE, ProductService, RecordedService
from reelstock.sources.tables import read_table

_COMMANDS = (
    commands.sort_movies,
    commands.high_rated,
    commands.revenue_extremes,
    commands.total_revenue,
    commands.top_profit,
    commands.top_people,
    commands.genre_counts,
    commands.all_reports,
    commands.merge,
    commands.consolidate,
    commands.transcode,
    commands.feed,
    commands.crawl,
    commands.crawl_arrivals,
    commands.retry_failed,
    commands.crawl_report,
    commands.waiting,
    commands.queue_retries,
    commands.unreadable,
    commands.export,
    commands.compact,
    commands.page,
    commands.failures,
    commands.run,
)
_HELP = {
    "source": "a CSV file, a folder of them, or a Parquet table",
    "deliveries": "a folder of CSV files, or a Parquet table of whole files",
    "id_list": "text files with a header and an ID first on each line, or a Parquet table",
    "inbox": "the folder in which files arrive",
    "output": "where to write",
    "folder": "the crawl's output folder",
    "job": "a name that the command 'jobs' lists",
    "data_dir": "the folder that holds the Parquet tables",
    "pivot": "two-digit years below this are 20xx",
    "threshold": "the rating to exceed",
    "places": "the length of the list",
    "from_separator": "the separator of the source",
    "to_separator": "the separator of the output",
    "batch_size": "products per batch",
    "max_attempts": "requests per ID",
    "block_size": "IDs per block",
    "offset": "lines to skip",
    "keep_watching": "wait for more files instead of stopping",
    "one_file": "write OUTPUT as one file with one header, not as a folder of parts",
    "queue": "the output of 'queue-retries', whose IDs go on with their next attempt when it is due",
    "reread": "parse every stored file again instead of trusting those whose name and length are known",
    "by_batch": "one line per batch instead of per run",
}


def _header(text: str) -> tuple[str, str]:
    name, colon, value = text.partition(":")
    if not colon:
        raise argparse.ArgumentTypeError("a header is written 'Name: value'")
    return name.strip(), value.strip()


def _add_service_options(parser: argparse.ArgumentParser) -> None:
    service_group = parser.add_mutually_exclusive_group(required=True)
    service_group.add_argument(
        "--url-template", help="the service's address, with {} for the ID"
    )
    service_group.add_argument(
        "--recorded-log", help="answer from this request log instead"
    )
    parser.add_argument(
        "--header", type=_header, action="append", default=[], help="'Name: value'"
    )
    parser.add_argument(
        "--concurrency", type=int, default=CONCURRENCY, help="requests at once"
    )
    parser.add_argument(
        "--timeout", type=float, default=TIMEOUT_SECONDS, help="seconds per request"
    )
    parser.add_argument(
        "--chunk-size",
        type=int,
        default=CHUNK_SIZE,
        help="IDs between saves of the answers",
    )


def _build_service(spark: SparkSession, options: argparse.Namespace) -> ProductService:
    if options.recorded_log:
        return RecordedService(read_table(spark, options.recorded_log, "fetch_log"))
    headers = dict(options.header)
    return HttpService(
        options.url_template,
        headers,
        options.concurrency,
        options.timeout,
        options.chunk_size,
    )


def _position(text: str) -> tuple[str, int]:
    name, _, position = text.partition("=")
    return name, int(position)


def _add_layout_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--separator",
        default=",",
        help="the separator of source and output (default: ',')",
    )
    parser.add_argument(
        "--position",
        type=_position,
        action="append",
        default=[],
        help="a column's place, as revenue=22",
    )


def _resolve_argument(
    spark: SparkSession, options: argparse.Namespace, name: str
) -> object:
    if name == "service":
        return _build_service(spark, options)
    if name == "layout":
        return Layout(options.separator, dict(options.position))
    return getattr(options, name)


def _get_command_parameters(command: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(command).parameters.values())[1:]


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    name, default = parameter.name, parameter.default
    flag = f"--{name.replace('_', '-')}"
    if name == "service":
        _add_service_options(parser)
    elif name == "layout":
        _add_layout_options(parser)
    elif default is inspect.Parameter.empty:
        choices = all_jobs() if name == "job" else None
        parser.add_argument(name, metavar=name, choices=choices, help=_HELP[name])
    elif default is False:
        parser.add_argument(flag, action="store_true", help=_HELP[name])
    else:
        help_text = f"{_HELP[name]} (default: {default!r})"
        parser.add_argument(flag, type=type(default), default=default, help=help_text)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="reelstock")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in _COMMANDS:
        name = command.__name__.replace("_", "-")
        description = command.__doc__
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.set_defaults(command=command)
        for parameter in _get_command_parameters(command):
            _add_parameter(subparser, parameter)
    subparsers.add_parser("jobs", help="List the jobs that 'run' knows.").set_defaults(
        command=None
    )
    return parser


def _print_report(report_df: DataFrame) -> None:
    writer = csv.writer(sys.stdout, delimiter="\t", lineterminator="\n")
    writer.writerow(report_df.columns)
    writer.writerows(report_df.toLocalIterator())


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in the active Spark session, creating one if needed."""
    options = _build_parser().parse_args(argv)
    if options.command is None:
        print("job\tpurpose")
        for name, job in all_jobs().items():
            print(f"{name}\t{job.__doc__.splitlines()[0]}")
        return
    spark = SparkSession.getActiveSession() or build_session()
    args = (
        _resolve_argument(spark, options, parameter.name)
        for parameter in _get_command_parameters(options.command)
    )
    report_df = options.command(spark, *args)
    if report_df is not None:
        _print_report(report_df)
