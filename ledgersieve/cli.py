"""Command-line interface. Options are generated from job signatures to keep the two in sync."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields, is_dataclass
from datetime import date
from typing import Any, get_args

from pyspark.sql import DataFrame

from ledgersieve.jobs import discover_jobs
from ledgersieve.session import build_session
from ledgersieve.sources.warehouse import Warehouse


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified in ``argv`` and print the first rows of its result."""
    parser = build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("ledgersieve").setLevel(logging.INFO)
    try:
        result_df = options.run(options)
    except (FileNotFoundError, ValueError) as exc:
        parser.error(str(exc))
    result_df.show(options.show, truncate=False)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, plus ``table`` to show a stored table."""
    parser = argparse.ArgumentParser(
        "ledgersieve", description="Audit analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="name", metavar="job", required=True)
    for name, job in discover_jobs().items():
        subparser = _add_command(subparsers, name, inspect.getdoc(job))
        subparser.add_argument(
            "source", help="folder of input tables, warehouse or catalog:DATABASE"
        )
        subparser.add_argument(
            "--output", help="warehouse folder in which to store the result"
        )
        subparser.add_argument(
            "--database", help="also publish the stored tables in this database"
        )
        for param in _get_job_parameters(job):
            _add_parameter_options(
                subparser, param.name, param.annotation, param.default
            )
        subparser.set_defaults(run=_run_job, job=job)

    subparser = _add_command(subparsers, "table", "Show a stored table.")
    subparser.add_argument("warehouse")
    subparser.add_argument("table")
    subparser.set_defaults(run=_open_table)
    return parser


def _add_command(
    subparsers: Any, name: str, description: str
) -> argparse.ArgumentParser:
    subparser = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    subparser.add_argument(
        "--show", type=int, default=20, metavar="N", help="rows to print"
    )
    return subparser


def _get_job_parameters(job: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    params = inspect.signature(job).parameters
    return [
        param
        for name, param in params.items()
        if name not in ("spark", "source", "output")
    ]


def _add_parameter_options(
    subparser: argparse.ArgumentParser, name: str, annotation: Any, default: Any
) -> None:
    """Add an option for a parameter, or one option per field if it is a dataclass."""
    if is_dataclass(default):
        for field in fields(default):
            _add_parameter_options(
                subparser, field.name, field.type, getattr(default, field.name)
            )
        return
    value_type = next(iter(get_args(annotation)), annotation)
    is_multi_value = isinstance(default, tuple)
    subparser.add_argument(
        f"--{name.replace('_', '-')}",
        type=date.fromisoformat if value_type is date else value_type,
        nargs="*" if is_multi_value else None,
        default=default,
        metavar=value_type.__name__.upper(),
        help=f"default: {' '.join(map(str, default)) if is_multi_value else default}",
    )


def _run_job(options: argparse.Namespace) -> DataFrame:
    if options.database and not options.output:
        raise ValueError("--database needs --output")
    option_values = vars(options)
    job_kwargs = {}
    for param in _get_job_parameters(options.job):
        if is_dataclass(param.default):
            field_values = {
                field.name: option_values[field.name] for field in fields(param.default)
            }
            job_kwargs[param.name] = type(param.default)(**field_values)
        else:
            job_kwargs[param.name] = option_values[param.name]

    spark = build_session()
    warehouse = options.output and Warehouse(spark, options.output, options.database)
    if "output" in inspect.signature(options.job).parameters:
        return options.job(spark, options.source, warehouse, **job_kwargs)
    report_df = options.job(spark, options.source, **job_kwargs)
    return warehouse.replace(options.name, report_df) if warehouse else report_df


def _open_table(options: argparse.Namespace) -> DataFrame:
    return Warehouse(build_session(), options.warehouse).read(options.table)
