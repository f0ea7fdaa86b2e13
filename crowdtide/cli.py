"""Command-line interface: ``python -m crowdtide <job> <data folder> [options]``, with one subcommand per job."""

import argparse
import inspect
import logging
import sys
import typing
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from crowdtide.errors import CrowdtideError
from crowdtide.operators.tables import sort_for_display
from crowdtide.plans import (
    daily,
    forecasts,
    hourly,
    ingestion,
    posts,
    scores,
    sentiment,
    signals,
    streams,
    training,
)
from crowdtide.plans.inputs import SCORE_DIR_SETTING
from crowdtide.sources import sinks

JOB_MODULES = (
    ingestion,
    posts,
    signals,
    sentiment,
    scores,
    hourly,
    daily,
    training,
    forecasts,
    streams,
)

# Every other setting comes from ``spark-submit`` or the cluster's defaults.
SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

_SIMPLE_TYPES = (str, int, float)


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in ``modules``, keyed by job name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build an argument parser that exposes each job's keyword-only parameters as options."""
    parser = argparse.ArgumentParser(
        prog="crowdtide", description="Trading signals from forum posts and price bars."
    )
    parser.add_argument(
        "--score-dir",
        metavar="PATH",
        help="reuse and add to the text scores that are stored there",
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job).replace("``", "")
        command = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        command.formatter_class = argparse.RawDescriptionHelpFormatter
        command.add_argument("data_dir", help="the folder that holds the input tables")
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                _add_option(command, parameter)
        command.add_argument(
            "--save",
            metavar="PATH",
            help="write the result there instead of showing its first rows",
        )
        command.add_argument(
            "--format",
            default="parquet",
            choices=["parquet", "csv", "json"],
            help="of --save",
        )
        command.add_argument(
            "--order-by",
            metavar="COLUMNS",
            help="sort the result, as in --order-by=-equity,symbol",
        )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> int:
    """Run one job and return the exit status."""
    options = vars(build_parser(modules).parse_args(argv))
    name, data_dir, save_path, file_format, order_by = map(
        options.pop, ("job", "data_dir", "save", "format", "order_by")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("crowdtide").setLevel(logging.INFO)
    try:
        spark = _get_or_create_session(name)
        if score_dir := options.pop("score_dir"):
            spark.conf.set(SCORE_DIR_SETTING, score_dir)
        result = discover_jobs(modules)[name](spark, data_dir, **options)
        if order_by:
            result = sort_for_display(result, order_by.split(","))
        if save_path:
            sinks.write_table(result, save_path, file_format)
        else:
            result.show(truncate=40)
    except (CrowdtideError, AnalysisException, FileExistsError, ValueError) as error:
        print("crowdtide:", str(error).partition("\n")[0], file=sys.stderr)
        return 1
    return 0


def _get_or_create_session(job_name: str) -> SparkSession:
    builder = SparkSession.builder.appName(f"crowdtide {job_name}").config(
        map=SESSION_SETTINGS
    )
    return SparkSession.getActiveSession() or builder.getOrCreate()


def _add_option(command: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    """Add an option for a parameter that takes a string, a number or a list of those. Models are Python API only."""
    arg_type = next(iter(typing.get_args(parameter.annotation)), parameter.annotation)
    if arg_type not in _SIMPLE_TYPES:
        return
    required = parameter.default is parameter.empty
    command.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        type=arg_type,
        nargs="*" if typing.get_origin(parameter.annotation) is Sequence else None,
        required=required,
        default=argparse.SUPPRESS,
        help=(
            None
            if required or not parameter.default
            else f"default: {parameter.default}"
        ),
    )
