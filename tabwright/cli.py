"""Command-line interface: ``python -m tabwright JOB --input PATH --output PATH``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from tabwright import plans, streaming
from tabwright.session import build_session
from tabwright.sources.csv_records import UnclosedQuoteError
from tabwright.sources.output import JobOutput
from tabwright.sources.tables import MissingColumnsError, MissingInputError, Source

Job = Callable[..., DataFrame]


def _is_job_function(function: Callable) -> bool:
    signature = inspect.signature(function)
    required = [
        name
        for name, parameter in signature.parameters.items()
        if parameter.default is parameter.empty
    ]
    is_public = not function.__name__.startswith(("_", "read_"))
    return (
        is_public
        and required == ["spark", "source"]
        and signature.return_annotation == "DataFrame"
    )


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return a module's job functions, keyed by name."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if _is_job_function(function)
    }


def discover_jobs() -> dict[str, Job]:
    """Return all jobs in the ``plans`` and ``streaming`` packages, keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= get_module_jobs(importlib.import_module(module_info.name))
    return dict(sorted(jobs.items()))


def run_job(spark: SparkSession, job: Job, source: Source, output: str) -> DataFrame:
    """Run a job and write its result to ``output``, unless the job has already written it there."""
    accepts_output = "output" in inspect.signature(job).parameters
    result = job(spark, source, output) if accepts_output else job(spark, source)
    job_output = JobOutput(spark, output)
    return (
        result
        if accepts_output and job_output.holds(result)
        else job_output.table(job.__name__, result)
    )


def parse_source(inputs: Sequence[str]) -> Source:
    """Return a table-to-path mapping if every input is ``TABLE=PATH``, otherwise an ordered list of search paths."""
    pairs = [text.partition("=") for text in inputs]
    if all(name.isidentifier() and path for name, _, path in pairs):
        return {name: path for name, _, path in pairs}
    return list(inputs)


def _build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    job_listing = "\n".join(
        f"  {name:38}{inspect.getdoc(job).splitlines()[0]}"
        for name, job in jobs.items()
    )
    parser = argparse.ArgumentParser(
        prog="tabwright",
        epilog=f"jobs:\n{job_listing}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=jobs, metavar="JOB")
    parser.add_argument(
        "--input",
        nargs="+",
        required=True,
        help="paths to search in order, or TABLE=PATH pairs",
    )
    parser.add_argument(
        "--output",
        required=True,
        help="the folder to write to; it is created if need be",
    )
    parser.add_argument(
        "--master", help="for example local[8]; leave it out under spark-submit"
    )
    return parser


def main(argv: Sequence[str] | None = None, jobs: dict[str, Job] | None = None) -> int:
    """Run the selected job, show its first rows and return the exit code. ``jobs`` defaults to ``discover_jobs()``."""
    jobs = jobs or discover_jobs()
    args = _build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tabwright").setLevel(logging.INFO)
    try:
        result = run_job(
            build_session(args.master),
            jobs[args.job],
            parse_source(args.input),
            args.output,
        )
    except (MissingInputError, MissingColumnsError, UnclosedQuoteError) as error:
        print(f"tabwright: {error}", file=sys.stderr)
        return 2
    result.show(5)
    return 0
