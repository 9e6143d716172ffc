"""Command-line interface: `python -m halfstar JOB FOLDER [--out-dir FOLDER] [options]`."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from halfstar.plans import (
    experiments,
    exploration,
    ingest,
    learned,
    maintenance,
    models,
    profiles,
    recommendations,
    serving,
    splits,
    study,
)
from halfstar.session import build_session
from halfstar.sources.store import Table
from halfstar.streaming import jobs as streams

JOB_MODULES = (
    study,
    ingest,
    splits,
    profiles,
    models,
    experiments,
    maintenance,
    serving,
    recommendations,
    exploration,
    learned,
    streams,
)


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find the public functions in `JOB_MODULES` that take a session and return a DataFrame."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function) and function.__module__ == module.__name__
        if not name.startswith("_") and _is_job_signature(inspect.signature(function))
    }


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, exposing the job's parameters as arguments."""
    parser = argparse.ArgumentParser(
        prog="halfstar", description="Rating analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in find_jobs().items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(name, help=summary, description=description)
        command.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_argument(command, parameter)
        command.add_argument(
            "--show", type=int, default=20, help="rows of the result to print"
        )
        command.add_argument(
            "--save", metavar="FOLDER", help="also store the result as a table"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and print the first rows of its result."""
    options = vars(build_parser().parse_args(argv))
    job, n_rows, save_path = (options.pop(name) for name in ("job", "show", "save"))
    spark = build_session()
    spark.sparkContext.setLogLevel("WARN")
    result = job(spark, **options)
    if save_path:
        result = Table(spark, save_path).replace(result)
    result.show(n_rows, truncate=60)


def _is_job_signature(signature: inspect.Signature) -> bool:
    return (
        "spark" in signature.parameters and signature.return_annotation == "DataFrame"
    )


def _add_argument(
    command: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    default = parameter.default
    flag = "--" + parameter.name.replace("_", "-")
    if default is parameter.empty:
        command.add_argument(parameter.name)
    elif default is None:
        command.add_argument(flag)
    elif isinstance(default, tuple):
        command.add_argument(
            flag, nargs=len(default), default=default, help="default: %(default)s"
        )
    else:
        command.add_argument(
            flag, type=type(default), default=default, help="default: %(default)s"
        )
