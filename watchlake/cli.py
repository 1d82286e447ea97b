"""Command-line interface: ``python -m watchlake COMMAND``."""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchlake.catalog import QUERIES
from watchlake.functions.parsing import instant
from watchlake.jobs.telemetry import sync_telemetry
from watchlake.plans.bronze import watchlists
from watchlake.plans.dashboard.headings import with_headings
from watchlake.plans.gold.folder import GoldValidationError, check_gold
from watchlake.session import build_session
from watchlake.sources.files import read_watchlist_files
from watchlake.sources.lake import Lake
from watchlake.streaming.schedule import Schedule


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Return exit status 1 if a watchlist or gold directory fails validation."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in sorted(QUERIES.items()):
            print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")
        return 0
    if args.command == "run":
        try:
            args.options = _query_options(args)
        except ValueError as error:
            parser.error(str(error))

    try:
        result_df = args.action(build_session(args.master), args)
    except GoldValidationError as error:
        print(f"gold was refused: {error}", file=sys.stderr)
        return 1
    output_df = (
        with_headings(result_df, args.name)
        if args.command == "run" and args.headings
        else result_df
    )
    if args.output:
        output_df.write.parquet(args.output)
    else:
        output_df.show(args.rows, truncate=60)
    is_check = args.command.startswith("check-")
    return int(is_check and not result_df.filter("verdict != 'ok'").isEmpty())


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--master", help="Spark master, unless spark-submit sets it"
    )
    common_parser.add_argument(
        "--output", help="write the result to this new Parquet folder"
    )
    common_parser.add_argument(
        "--rows", type=int, default=20, help="rows to print without --output"
    )

    parser = argparse.ArgumentParser(prog="watchlake")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name the jobs and queries that can be run")

    def add_command(
        name: str, action: Callable[..., DataFrame]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=[common_parser], help=action.__doc__
        )
        subparser.set_defaults(action=action)
        return subparser

    run_parser = add_command("run", _run)
    run_parser.add_argument("name", choices=QUERIES, metavar="NAME")
    run_parser.add_argument(
        "--input", required=True, help="the folder that collectors fill"
    )
    run_parser.add_argument(
        "--lake", help="the lake that a job keeps, or that a query reads"
    )
    run_parser.add_argument(
        "--client", help="show only the client of exactly this name"
    )
    run_parser.add_argument(
        "--channels", nargs="+", help="the client's channels to report on"
    )
    run_parser.add_argument(
        "--first-day", type=date.fromisoformat, help="first landing day to backfill"
    )
    run_parser.add_argument(
        "--last-day", type=date.fromisoformat, help="last landing day to backfill"
    )
    run_parser.add_argument(
        "--headings", action="store_true", help="use the dashboard's headings"
    )
    run_parser.add_argument(
        "--interval-minutes", type=float, help="keep a stream running on this timer"
    )
    run_parser.add_argument(
        "--files-per-batch", type=int, help="the most files a stream takes at once"
    )

    telemetry_parser = add_command("telemetry", _publish_telemetry)
    telemetry_parser.add_argument("--lake", required=True)
    telemetry_parser.add_argument(
        "--captured-at", help="ISO-8601 label of the capture; by default now"
    )
    telemetry_parser.add_argument(
        "--logs", help="publish this input folder's logs, not the lake's"
    )

    for watchlist_parser in (
        add_command("open-runs", _open_runs),
        add_command("tasks", _tasks),
    ):
        watchlist_parser.add_argument(
            "path", help="a watchlist file, or a folder of them"
        )
        watchlist_parser.add_argument(
            "--at", type=datetime.fromisoformat, help="the start; by default now"
        )
    add_command("check-watchlists", _check_watchlists).add_argument(
        "path", help="as for tasks"
    )
    add_command("check-gold", _check_gold).add_argument(
        "path", help="the gold folder of a lake"
    )
    return parser


def _query_options(args: argparse.Namespace) -> dict[str, object]:
    raw_options = {
        name: getattr(args, name)
        for name in ("client", "channels", "first_day", "last_day")
    }
    raw_options["lake_dir"] = args.lake
    options = {name: value for name, value in raw_options.items() if value is not None}
    if args.interval_minutes is not None or args.files_per_batch is not None:
        options["schedule"] = Schedule(args.interval_minutes, args.files_per_batch)
    unsupported = (
        options.keys() - inspect.signature(QUERIES[args.name]).parameters.keys()
    )
    if unsupported:
        raise ValueError(f"{args.name} takes no {' or '.join(sorted(unsupported))}")
    return options


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a job or query on an input folder."""
    return QUERIES[args.name](spark, args.input, **args.options)


def _publish_telemetry(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Publish runs and calls as SQL tables, and capture the lake's volume."""
    return sync_telemetry(Lake(spark, args.lake), args.captured_at, args.logs)


def _open_runs(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Open a run for each watchlist file, with its id and snapshot label."""
    started_at = None if args.at is None else instant(F.lit(args.at.isoformat()))
    return watchlists.opened_runs(
        read_watchlist_files(spark, args.path), "source_file", started_at
    )


def _tasks(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List what a collector has to fetch for a new run of each watchlist file."""
    return watchlists.tasks(_open_runs(spark, args))


def _check_watchlists(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Check watchlist files."""
    return watchlists.verdicts(
        read_watchlist_files(spark, args.path), key="source_file"
    )


def _check_gold(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Check whether the dashboard can read a gold folder."""
    return check_gold(spark, args.path)
