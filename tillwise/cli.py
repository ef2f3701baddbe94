"""Command-line interface: ``python -m tillwise JOB DATA_DIR [OUTPUT_DIR] [options]``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from tillwise.jobs import Jobs, get_all_jobs
from tillwise.session import build_session
from tillwise.sources.files import Location
from tillwise.sources.reports import write_table


def build_parser(jobs: Jobs) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, exposing its keyword-only parameters as options."""
    parser = argparse.ArgumentParser(prog="tillwise", description="Run a job on Spark.")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in sorted(jobs.items()):
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("data_dir", help="the folder with the input tables")
        parameters = inspect.signature(job).parameters
        if "output_dir" in parameters:
            subparser.add_argument(
                "output_dir", help="the folder for the job's files and tables"
            )
        for parameter in parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                _add_option(subparser, parameter.name, parameter.default)
        subparser.add_argument(
            "--save", metavar="DIR", help="also write the result to a new Parquet table"
        )
        subparser.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=20,
            help="rows to print (default: 20)",
        )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Jobs | None = None) -> None:
    """Run a job selected from ``jobs`` (default: the basket jobs). Configure the cluster through ``spark-submit``."""
    jobs = jobs or get_all_jobs()
    options = vars(build_parser(jobs).parse_args(argv))
    job = jobs[options.pop("job")]
    save_dir = options.pop("save")
    num_rows = options.pop("show")
    spark = build_session()
    result = job(spark, **options)
    if save_dir:
        result = write_table(result, Location(spark, save_dir))
    result.show(num_rows, truncate=False)


def _add_option(parser: argparse.ArgumentParser, name: str, default: object) -> None:
    is_multi_value = isinstance(default, tuple)
    sample_value = default[0] if is_multi_value else default
    parser.add_argument(
        f"--{name.replace('_', '-')}",
        type=str if sample_value is None else type(sample_value),
        nargs="+" if is_multi_value else None,
        default=default,
        help=f"default: {default}",
    )
