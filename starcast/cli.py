"""Command-line interface. Each job is a subcommand, with options generated from its parameters."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from typing import Any, get_args, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from starcast.plans import (
    collaborative,
    features,
    hybrid,
    ingest,
    models,
    ratings,
    recommendations,
    refresh,
    reports,
    serving,
    similarity,
)
from starcast.session import build_session
from starcast.sources.store import Store
from starcast.sources.tables import InputError
from starcast.streaming import deliveries, scoring, totals

Job = Callable[..., DataFrame | None]

_JOB_MODULES = (
    *(
        hybrid,
        serving,
        collaborative,
        similarity,
        ratings,
        features,
        models,
        recommendations,
    ),
    *(reports, ingest, refresh, totals, deliveries, scoring),
)

# A job is any public function defined in these modules whose first parameter is ``spark``.
JOBS: dict[str, Job] = {
    name: function
    for module in _JOB_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:1] == ["spark"]
}


def _parameters(job: Job) -> list[inspect.Parameter]:
    return list(inspect.signature(job, eval_str=True).parameters.values())[1:]


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


def _add_option(
    parser: argparse.ArgumentParser, name: str, type_hint: Any, default: Any
) -> None:
    flag = "--" + name.replace("_", "-")
    value_type, *optional = get_args(type_hint) or [type_hint]

    # argparse includes this function's name in its error messages.
    def value(text: str) -> Any:
        return None if optional and text == "none" else value_type(text)

    kwargs = (
        {"action": argparse.BooleanOptionalAction}
        if value_type is bool
        else {"type": value}
    )
    parser.add_argument(flag, default=default, help="default: %(default)s", **kwargs)


def build_parser() -> argparse.ArgumentParser:
    """Build the parser for all jobs. Dataclass parameters expand to one option per field."""
    parser = argparse.ArgumentParser(
        prog="starcast", description="Predict star ratings on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name,
            help=summary,
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument(
            "--output-dir", required=True, help="the folder to publish in"
        )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            type=_setting,
            metavar="KEY=VALUE",
            help="a Spark setting; may be repeated",
        )
        for parameter in _parameters(job):
            default = parameter.default
            if parameter.name == "output_dir":
                continue
            if default is parameter.empty:
                subparser.add_argument(parameter.name)
            elif dataclasses.is_dataclass(default):
                subparser.epilog = inspect.getdoc(default)
                for field, type_hint in get_type_hints(type(default)).items():
                    _add_option(subparser, field, type_hint, getattr(default, field))
            else:
                _add_option(subparser, parameter.name, parameter.annotation, default)
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> Store:
    """Run the selected job. If it takes no ``output_dir``, publish its result as a table."""
    job, arg_values = JOBS[args.job], vars(args)
    job_kwargs = {}
    for parameter in _parameters(job):
        if dataclasses.is_dataclass(parameter.default):
            fields = {
                f.name: arg_values[f.name]
                for f in dataclasses.fields(parameter.default)
            }
            job_kwargs[parameter.name] = dataclasses.replace(
                parameter.default, **fields
            )
        else:
            job_kwargs[parameter.name] = arg_values[parameter.name]
    result = job(spark, **job_kwargs)
    store = Store(spark, args.output_dir)
    if "output_dir" not in job_kwargs:
        store.replace(args.job, result)
    return store


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job, print its output paths and return the exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("starcast").setLevel(logging.INFO)
    spark = build_session(f"starcast {args.job}", settings=dict(args.conf))
    try:
        store = run(spark, args)
    except (InputError, FileNotFoundError) as error:
        print(f"starcast: {error}", file=sys.stderr)
        return 1
    for name in store.names:
        print(f"{name}: {' '.join(store.paths(name))}")
    return 0
