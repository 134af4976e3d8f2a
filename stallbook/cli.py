"""Command-line interface: one subcommand per job, with keyword-only parameters as options."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from enum import Enum
from typing import get_args

from pyspark.sql import DataFrame

from stallbook.jobs import JOBS, Job
from stallbook.period import PeriodError
from stallbook.session import build_session
from stallbook.sources.catalog import SourceError
from stallbook.sources.outputs import Outputs


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each job."""
    parser = argparse.ArgumentParser(
        prog="stallbook",
        description="Sales and delivery analytics for marketplace sellers.",
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0]
        command = subparsers.add_parser(name, help=summary, description=description)
        command.add_argument(
            "--source", required=True, help="a folder, or database:NAME"
        )
        command.add_argument(
            "--output", help="the folder to store in; without it, nothing is kept"
        )
        for param in inspect.signature(job).parameters.values():
            if param.kind is param.KEYWORD_ONLY:
                _add_job_argument(command, param)
    return parser


def _add_job_argument(
    command: argparse.ArgumentParser, param: inspect.Parameter
) -> None:
    flag = f"--{param.name.replace('_', '-')}"
    arg_type = (get_args(param.annotation) or [param.annotation])[0]
    if arg_type is bool:
        command.add_argument(flag, action="store_true")
    elif param.default is param.empty:
        command.add_argument(flag, type=arg_type, required=True)
    else:
        choices = list(arg_type) if issubclass(arg_type, Enum) else None
        command.add_argument(
            flag,
            type=arg_type,
            choices=choices,
            default=param.default,
            help="default: %(default)s",
        )


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named on the command line and show the first rows of its result."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("stallbook").setLevel(logging.INFO)
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    job = JOBS[options.pop("job")]
    source = options.pop("source")
    output = options.pop("output")
    try:
        result = _run_job(job, source, output, options)
    except (PeriodError, SourceError) as error:
        parser.error(str(error))
    result.show(truncate=40)


def _run_job(job: Job, source: str, output: str | None, options: dict) -> DataFrame:
    """Run a job and return its result.

    Jobs that accept ``output_dir`` write their own tables. For other jobs, the result is written
    to a table named after the job if ``output`` is set.
    """
    spark = build_session()
    if "output_dir" in inspect.signature(job).parameters:
        return job(spark, source, output, **options)
    report = job(spark, source, **options)
    return (
        Outputs(spark, output).table(job.__name__).write(report) if output else report
    )
