"""Command-line interface for listing, describing and running jobs."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence
from datetime import date, datetime
from zoneinfo import ZoneInfo

from pyspark.sql import SparkSession

from gridloom.catalog import COMMANDS, get_required_options
from gridloom.schema import GRID_TIME_ZONE


def _parse_hour_base(text: str) -> int | None:
    hour_bases = {"0": 0, "1": 1, "detect": None}
    if text not in hour_bases:
        raise argparse.ArgumentTypeError(f"choose from {', '.join(hour_bases)}")
    return hour_bases[text]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="gridloom", description="Load and analyse five-minute grid data."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list all jobs and queries")
    describe_parser = subparsers.add_parser("describe", help="explain one job or query")
    describe_parser.add_argument("job", choices=COMMANDS, metavar="JOB")
    run_parser = subparsers.add_parser(
        "run", help="run one job or query", argument_default=argparse.SUPPRESS
    )
    run_parser.add_argument("job", choices=COMMANDS, metavar="JOB")
    run_parser.add_argument("--data-dir", required=True, help="folder of input tables")
    run_parser.add_argument(
        "--store-dir",
        help="folder of stored tables; without it, a job makes a trial run",
    )
    run_parser.add_argument(
        "--run-date",
        type=date.fromisoformat,
        help="YYYY-MM-DD; by default, today on the grid's clock",
    )
    run_parser.add_argument(
        "--landing-dir",
        help="folder of downloaded reports, to read instead of report_files",
    )
    run_parser.add_argument(
        "--archive-dir",
        help="folder of old fact CSV files, to read instead of history_files",
    )
    run_parser.add_argument(
        "--pages-dir",
        help="folder of saved publication pages, to read instead of release_pages",
    )
    run_parser.add_argument(
        "--workbooks-dir",
        help="folder of downloaded workbooks, to read instead of feed_workbooks",
    )
    run_parser.add_argument("--feed-dir", help="folder of feed CSV files to load")
    run_parser.add_argument(
        "--files-dir",
        help="folder that holds reports, archives, pages, workbooks and feeds",
    )
    run_parser.add_argument(
        "--hour-base",
        type=_parse_hour_base,
        help="the feed's first hour of the day: 0 (default), 1 or detect",
    )
    run_parser.add_argument(
        "--export-csv",
        action="store_true",
        help="publish the CSV files of the sources that changed",
    )
    run_parser.add_argument(
        "--align-by",
        choices=("position", "label"),
        help="how the daily run lines reports up",
    )
    run_parser.add_argument(
        "--files-per-batch", type=int, help="most input files in one batch of a stream"
    )
    run_parser.add_argument(
        "--output",
        help="new folder for the result as Parquet; without it, the first rows are shown",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the CLI, using the Spark session configured by `spark-submit` or a local session otherwise."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in COMMANDS.items():
            print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")
        return

    job = COMMANDS[args.job]
    if args.command == "describe":
        print(inspect.getdoc(job))
        return

    job_params = inspect.signature(job).parameters
    options = {
        name: value
        for name, value in vars(args).items()
        if name not in ("command", "job", "output")
    }
    for name in options.keys() - job_params.keys():
        parser.error(f"{args.job} takes no --{name.replace('_', '-')}")
    for name in get_required_options(job) - options.keys():
        parser.error(f"{args.job} needs --{name.replace('_', '-')}")
    if "run_date" in job_params:
        options.setdefault("run_date", datetime.now(ZoneInfo(GRID_TIME_ZONE)).date())

    result = job(SparkSession.builder.appName("gridloom").getOrCreate(), **options)
    if "output" in args:
        result.write.parquet(args.output)
    else:
        result.show()
