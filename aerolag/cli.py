"""Command-line interface. Each job is exposed as a subcommand, with its parameters as options."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import UTC, datetime
from types import ModuleType
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from aerolag import jobs
from aerolag.plans.models.stages import TreeParams
from aerolag.plans.scoring.cascade import Cascade
from aerolag.session import start_session
from aerolag.sources.scratch import temporary_scratch
from aerolag.sources.tables import Output
from aerolag.streaming.positions import EARLIEST, parse_start
from aerolag.streaming.runner import StreamOptions

# Maps a job parameter's type annotation to its argparse settings.
_OPTION_TYPES: dict[str, dict[str, Any]] = {
    "str": {"type": str},
    "int": {"type": int},
    "float": {"type": float},
    "datetime": {"type": datetime.fromisoformat},
    "Sequence[str]": {"type": str, "nargs": "+"},
    "Sequence[int]": {"type": int, "nargs": "+"},
}

# Job parameters that default to the current time.
_CURRENT_TIME_PARAMS = ("now", "run_time")


def build_parser(catalog: ModuleType = jobs) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job exported by the ``catalog`` module."""
    parser = argparse.ArgumentParser(
        prog=catalog.__package__, description="Data jobs on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name in catalog.__all__:
        job = getattr(catalog, name)
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(function=job)
        _add_options(subparser, job)
    return parser


def run_job(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run the selected job with the parsed command-line options."""
    job = options.function
    parameters = inspect.signature(job).parameters
    kwargs = {
        name: value
        for name, value in vars(options).items()
        if name in parameters and value is not None
    }
    if "pace" in parameters:
        kwargs["pace"] = StreamOptions(
            options.files_per_batch, options.interval, options.start
        )
    if "trees" in parameters:
        kwargs["trees"] = TreeParams(
            **{field.name: getattr(options, field.name) for field in fields(TreeParams)}
        )
    if "cascade" in parameters and options.model_dir:
        kwargs["cascade"] = Cascade.load(Output(spark, options.model_dir))
    return job(spark, **kwargs)


def main(argv: Sequence[str] | None = None, catalog: ModuleType = jobs) -> None:
    options = build_parser(catalog).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("aerolag").setLevel(logging.INFO)
    spark = start_session()
    with temporary_scratch(spark):
        result_df = run_job(spark, options)
        if options.result_dir:
            result_df.write.parquet(options.result_dir)
        else:
            result_df.show(truncate=40)


def _add_options(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        option = f"--{parameter.name.replace('_', '-')}"
        if parameter.name == "pace":
            parser.add_argument(
                "--files-per-batch",
                type=int,
                help="the most input files in one micro-batch",
            )
            parser.add_argument(
                "--interval",
                help='keep running, with a micro-batch every "30 seconds" or the like',
            )
            parser.add_argument(
                "--start",
                type=parse_start,
                default=EARLIEST,
                help="where a new consumer starts: latest, or a time",
            )
        elif parameter.name == "trees":
            for field in fields(TreeParams):
                name = f"--{field.name.replace('_', '-')}"
                default = field.default
                parser.add_argument(
                    name,
                    type=type(default),
                    default=default,
                    help=f"default: {default}",
                )
        elif parameter.name == "cascade":
            parser.add_argument(
                "--model-dir",
                help="score with these trained models, not the weather baseline",
            )
        elif parameter.name in _CURRENT_TIME_PARAMS:
            parser.add_argument(
                option,
                type=datetime.fromisoformat,
                default=datetime.now(UTC),
                help="default: now",
            )
        else:
            required = parameter.default is parameter.empty
            parser.add_argument(
                option,
                required=required,
                help=(
                    None
                    if required or not parameter.default
                    else f"default: {parameter.default}"
                ),
                **_OPTION_TYPES[parameter.annotation.removesuffix(" | None")],
            )
    parser.add_argument(
        "--result-dir",
        help="write the result to this new Parquet folder instead of showing it",
    )
