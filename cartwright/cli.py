"""Command-line interface with one subcommand per job, generated from the job's signature.

Parameters without a default become positional arguments, and the rest become options. Dataclass
parameters, such as the revenue report's settings, are flattened into one option per field.
"""

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal, InvalidOperation
from types import NoneType, UnionType
from typing import Any, NamedTuple, get_args, get_origin

import pandas as pd
from pyspark.sql import SparkSession

from cartwright.errors import JobError
from cartwright.jobs import Job, discover_jobs
from cartwright.session import build_session
from cartwright.sources.scratch import scratch_scope


class _Parameter(NamedTuple):
    name: str
    annotation: Any
    default: Any


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named on the command line and show or save its result.

    Intermediate results are cleaned up afterwards. Without ``--out-dir``, this includes the tables
    the job would publish, which makes it a dry run.
    """
    jobs = discover_jobs()
    args = vars(build_parser(jobs).parse_args(argv))
    job = jobs[args["job"]]

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cartwright").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    with scratch_scope(spark):
        try:
            result_df = job(spark, **_build_job_kwargs(_get_job_parameters(job), args))
        except JobError as error:
            raise SystemExit(f"{job.__name__}: {error}") from None
        if args["save_to"]:
            result_df.write.format(args["save_format"]).option("header", True).save(
                args["save_to"]
            )
        else:
            result_df.show(args["show"], truncate=80)


def build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(
        prog="cartwright", description="Run one of the shop's jobs."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        for parameter in _flatten_parameters(_get_job_parameters(job)):
            _add_argument(subparser, parameter)
        output = subparser.add_argument_group("result")
        output.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="default: 20"
        )
        output.add_argument(
            "--save-to", metavar="FOLDER", help="write all rows to a new folder"
        )
        output.add_argument(
            "--save-format", choices=("parquet", "json", "csv"), default="parquet"
        )
    return parser


def _get_job_parameters(job: Job) -> list[_Parameter]:
    job_params = list(inspect.signature(job).parameters.values())[1:]
    return [
        _Parameter(param.name, param.annotation, param.default) for param in job_params
    ]


def _get_dataclass_parameters(settings: Any) -> list[_Parameter]:
    fields = dataclasses.fields(settings)
    return [
        _Parameter(field.name, field.type, getattr(settings, field.name))
        for field in fields
    ]


def _flatten_parameters(parameters: list[_Parameter]) -> Iterator[_Parameter]:
    for parameter in parameters:
        if dataclasses.is_dataclass(parameter.default):
            yield from _flatten_parameters(_get_dataclass_parameters(parameter.default))
        else:
            yield parameter


def _build_job_kwargs(
    parameters: list[_Parameter], args: Mapping[str, Any]
) -> dict[str, Any]:
    """Convert parsed CLI arguments to job kwargs, rebuilding dataclasses and mappings."""
    kwargs = {}
    for name, annotation, default in parameters:
        if dataclasses.is_dataclass(default):
            kwargs[name] = annotation(
                **_build_job_kwargs(_get_dataclass_parameters(default), args)
            )
        elif get_origin(annotation) is Mapping:
            kwargs[name] = dict(args[name])
        else:
            kwargs[name] = args[name]
    return kwargs


def _add_argument(parser: argparse.ArgumentParser, parameter: _Parameter) -> None:
    name, annotation, default = parameter
    if isinstance(annotation, UnionType):
        (annotation,) = set(get_args(annotation)) - {NoneType}
    origin = get_origin(annotation)
    type_args = get_args(annotation)

    if annotation is bool:
        kwargs = {"action": "store_true"}
    elif origin is Mapping:
        kwargs = {"type": _assignment, "nargs": "+", "metavar": "NAME=VALUE"}
    elif origin:
        has_fixed_length = origin is tuple and Ellipsis not in type_args
        kwargs = {
            "type": _get_type_parser(type_args[0]),
            "nargs": len(type_args) if has_fixed_length else "+",
        }
    else:
        kwargs = {"type": _get_type_parser(annotation)}

    if default is inspect.Parameter.empty:
        parser.add_argument(name, **kwargs)
    else:
        display_default = (
            " ".join(map(str, default)) if isinstance(default, tuple) else default
        )
        help_text = f"default: {display_default}" if default else None
        parser.add_argument(
            f"--{name.replace('_', '-')}", default=default, help=help_text, **kwargs
        )


def _get_type_parser(data_type: type) -> Callable[[str], Any]:
    parsers = {
        date: date.fromisoformat,
        datetime: datetime.fromisoformat,
        timedelta: _duration,
        Decimal: _decimal,
    }
    return parsers.get(data_type, data_type)


def _duration(text: str) -> timedelta:
    return pd.Timedelta(text).to_pytimedelta()


def _decimal(text: str) -> Decimal:
    try:
        return Decimal(text)
    except InvalidOperation:
        raise argparse.ArgumentTypeError(f"{text!r} is not a number") from None


def _assignment(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key.strip(), value
