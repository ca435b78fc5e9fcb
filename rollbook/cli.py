"""Command-line interface: one subcommand per report or job, with an option for each of its parameters."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from rollbook.catalog import catalog
from rollbook.errors import JobValidationError
from rollbook.jobs.enrolment_loads import land_enrolment_extract
from rollbook.jobs.flat_tables import nest_flat_tables
from rollbook.scratch import scratch_scope
from rollbook.session import build_session
from rollbook.sources.delimited import write_extract
from rollbook.sources.records import Records

EXIT_VALIDATION_ERROR = 3


def main(argv: Sequence[str] | None = None) -> int:
    options = vars(_build_parser().parse_args(argv))
    job_name = options.pop("job")
    output_path = options.pop("output")
    output_format = options.pop("format")
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("rollbook").setLevel(logging.INFO)

    spark = build_session()
    if database := options.pop("database", None):
        options["source"] = Records.from_catalog(spark, database)
    try:
        with scratch_scope(spark):
            _write_output(
                _get_commands()[job_name](spark, **options), output_path, output_format
            )
    except JobValidationError as error:
        print(f"{job_name} was refused: {error}", file=sys.stderr)
        return EXIT_VALIDATION_ERROR
    return 0


def _get_commands() -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs that read the source tables, plus those that read an export instead."""
    return catalog() | {
        "land_enrolment_extract": land_enrolment_extract,
        "nest_flat_tables": nest_flat_tables,
    }


def _write_output(df: DataFrame, output_path: str | None, output_format: str) -> None:
    if output_path is None:
        df.show()
    elif output_format == "csv":
        write_extract(df, output_path)
    else:
        df.write.format(output_format).save(output_path)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="rollbook", description="Student-records and timetable analytics."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in _get_commands().items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--output",
            help="new folder to write the result to; without it, the first rows are shown",
        )
        subparser.add_argument(
            "--format", choices=["parquet", "orc", "json", "csv"], default="parquet"
        )
    return parser


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    if parameter.name == "source":
        source_group = subparser.add_mutually_exclusive_group(required=True)
        source_group.add_argument(
            flag, help="folder that holds the source tables as <name>.parquet"
        )
        source_group.add_argument(
            "--database", help="catalog database that holds the source tables"
        )
    else:
        value_type = (get_args(parameter.annotation) or [parameter.annotation])[0]
        required = parameter.default is parameter.empty
        subparser.add_argument(
            flag,
            type=(
                value_type.fromisoformat
                if value_type in (datetime, date)
                else value_type
            ),
            nargs="+" if get_origin(parameter.annotation) is Sequence else None,
            required=required,
            default=parameter.default,
            help=(
                None
                if required
                else f"default: {'now' if parameter.name == 'as_of' else parameter.default}"
            ),
        )
