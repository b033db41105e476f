"""Command-line interface to list and run built-in jobs, or check a table for key fanout."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence

from grainkeeper.jobs import discover_jobs
from grainkeeper.operators.checks import DEFAULT_MAX_RATIO
from grainkeeper.session import build_session
from grainkeeper.sources.warehouse import WAREHOUSE_SETTING
from grainkeeper.workflows.suites import ModelSpec, analyze_models


def _list_jobs(arguments: argparse.Namespace) -> int:
    for name, job in discover_jobs().items():
        print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")
    return 0


def _run_job(arguments: argparse.Namespace) -> int:
    spark = build_session(
        {WAREHOUSE_SETTING: arguments.warehouse} if arguments.warehouse else {}
    )
    result = discover_jobs()[arguments.job](spark, arguments.data_dir)
    if arguments.output:
        result.write.mode("errorifexists").parquet(arguments.output)
    else:
        result.show(arguments.show, truncate=False)
    return 0


def _run_check(arguments: argparse.Namespace) -> int:
    spark = build_session()
    is_path = "/" in arguments.table
    table = (
        spark.read.load(arguments.table, arguments.format)
        if is_path
        else arguments.table
    )
    (report,) = analyze_models(
        [ModelSpec(arguments.table, table, keys=arguments.keys)]
    ).collect()
    passed = report.fanout_ratio <= arguments.max_ratio
    status = "PASS" if passed else "FAIL"
    print(f"{status}: {report.total_rows} rows, {report.distinct_groups} keys")
    return 0 if passed else 1


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="grainkeeper", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="list the jobs").set_defaults(command=_list_jobs)

    run_parser = subparsers.add_parser("run", help="run a job on a folder of extracts")
    run_parser.add_argument("job", choices=discover_jobs(), metavar="JOB")
    run_parser.add_argument("data_dir", help="the folder that holds <table>.parquet")
    run_parser.add_argument(
        "--warehouse", help="keep tables and progress here, and resume from them"
    )
    run_parser.add_argument(
        "--output", help="write the result to this new Parquet folder"
    )
    run_parser.add_argument(
        "--show", type=int, default=50, help="rows to print without --output"
    )
    run_parser.set_defaults(command=_run_job)

    check_parser = subparsers.add_parser(
        "check", help="exit with 1 if a table fans out on a key"
    )
    check_parser.add_argument(
        "table", help="a catalog name, or a path if it contains a slash"
    )
    check_parser.add_argument("keys", nargs="+", metavar="KEY_COLUMN")
    check_parser.add_argument("--max-ratio", type=float, default=DEFAULT_MAX_RATIO)
    check_parser.add_argument(
        "--format", default="parquet", help="the file format of a path"
    )
    check_parser.set_defaults(command=_run_check)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("grainkeeper").setLevel(logging.INFO)
    return arguments.command(arguments)
