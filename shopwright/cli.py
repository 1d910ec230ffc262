"""Command-line interface: ``python -m shopwright <job> <source> [options]``.

Options are generated from each job's keyword parameters, and help text from its docstring.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import SparkSession

from shopwright.jobs import JOBS
from shopwright.session import build_session
from shopwright.sources.jdbc import Database

# Keyword arguments for add_argument(), keyed by the job parameter's type annotation.
_ARGPARSE_KWARGS_BY_TYPE = {
    "str": {},
    "Location": {"metavar": "FOLDER"},
    "int": {"type": int},
    "float": {"type": float},
    "bool": {"action": "store_true"},
    "date": {"type": date.fromisoformat},
    "datetime": {"type": datetime.fromisoformat},
    "Iterable[int]": {"type": int, "nargs": "+"},
    "Iterable[str]": {"nargs": "+"},
    "Sequence[str]": {"nargs": "+"},
    "Database": {"metavar": "JDBC_URL"},
}
_CREDENTIAL_ENV_VARS = {
    "user": "SHOPWRIGHT_DB_USER",
    "password": "SHOPWRIGHT_DB_PASSWORD",
}


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    options = vars(_build_parser(jobs).parse_args(argv))
    job_name = options.pop("job")
    output_path = options.pop("save")
    num_rows = options.pop("show")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("shopwright").setLevel(logging.INFO)

    spark = SparkSession.getActiveSession() or build_session(f"shopwright {job_name}")
    if options.get("database"):
        credentials = {
            key: os.environ[var]
            for key, var in _CREDENTIAL_ENV_VARS.items()
            if var in os.environ
        }
        options["database"] = Database(spark, options["database"], credentials)
    result_df = jobs[job_name](spark, **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(num_rows, truncate=60)


def _build_parser(jobs: Mapping[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "shopwright", description="Run one job on a set of tables."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        job_parser.add_argument(
            "source", help="folder holding <table>.parquet for each table"
        )
        _add_job_arguments(job_parser, job)
        job_parser.add_argument(
            "--save", metavar="PATH", help="write the result to a new Parquet folder"
        )
        job_parser.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=50,
            help="rows to print otherwise",
        )
    return parser


def _add_job_arguments(parser: argparse.ArgumentParser, job: Callable) -> None:
    for parameter in inspect.signature(job).parameters.values():
        kwargs = _ARGPARSE_KWARGS_BY_TYPE.get(
            parameter.annotation.removesuffix(" | None")
        )
        if parameter.default is not parameter.empty and kwargs is not None:
            flag = "--" + parameter.name.replace("_", "-")
            parser.add_argument(
                flag, default=parameter.default, help="default: %(default)s", **kwargs
            )
