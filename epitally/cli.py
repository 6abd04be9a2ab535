"""Command-line interface to run the full study from CSV files or one job on a data directory."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from epitally.plans import (
    area_models,
    extracts,
    features,
    from_csv,
    ingest,
    quality,
    state_models,
    statistics,
    streams,
    trends,
)
from epitally.session import build_session
from epitally.sources.csv_files import write_csv

_JOB_MODULES = (
    from_csv,
    extracts,
    trends,
    features,
    statistics,
    quality,
    ingest,
    streams,
    area_models,
    state_models,
)


def discover_jobs(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in ``modules``, keyed by job name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> None:
    """Run the job named in ``argv`` and show its result or write it to a new directory."""
    args = _build_parser(modules).parse_args(argv)
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("epitally").setLevel(logging.INFO)
    job = discover_jobs(modules)[args.job]
    job_kwargs = {
        param.name: getattr(args, param.name) for param in _get_job_parameters(job)
    }
    result = job(spark or build_session(args.master), **job_kwargs)
    if not args.output:
        result.show(args.show, truncate=40)
    elif args.csv:
        write_csv(result, args.output)
    else:
        result.write.parquet(args.output)


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    """Return the job's parameters after the Spark session, which become its CLI arguments."""
    return list(inspect.signature(job).parameters.values())[1:]


def _build_parser(modules: Sequence[ModuleType]) -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    common.add_argument(
        "--output", help="a new folder for the result, instead of showing it"
    )
    common.add_argument(
        "--csv", action="store_true", help="write CSV instead of Parquet"
    )
    common.add_argument(
        "--show", type=int, default=40, help="rows to show (default: 40)"
    )

    parser = argparse.ArgumentParser(prog="epitally", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            parents=[common],
            help=description.splitlines()[0],
            description=description,
        )
        for param in _get_job_parameters(job):
            if param.default is param.empty:
                subparser.add_argument(param.name)
            else:
                subparser.add_argument(
                    f"--{param.name}",
                    type=str if param.default is None else type(param.default),
                    default=param.default,
                    help="default: %(default)s",
                )
    return parser
