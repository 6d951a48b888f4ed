"""Command-line interface with one subcommand per job and options generated from the job's signature."""

import argparse
import importlib
import inspect
import logging
import pkgutil
import typing
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from visitcast import plans
from visitcast.functions.periods import Period
from visitcast.ml.converged import Converged
from visitcast.ml.descent import ConstantRate
from visitcast.ml.store import ModelStore
from visitcast.plans.calendars import Calendar
from visitcast.plans.steps import StepFailed, log, step
from visitcast.sources.datasets import Dataset
from visitcast.sources.filesystem import Folder
from visitcast.streaming.runner import StreamRun

Job = Callable[..., DataFrame]

DISPLAY_ROWS = 40

_SOLVERS = (ConstantRate, Converged)


def discover_jobs() -> dict[str, Job]:
    """Return the jobs from all modules in ``visitcast.plans``, keyed by name."""
    jobs = {}
    for module_info in pkgutil.iter_modules(plans.__path__):
        jobs |= get_module_jobs(
            importlib.import_module(f"{plans.__name__}.{module_info.name}")
        )
    return jobs


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the module's public functions that take ``(spark, data_dir)`` and return a DataFrame."""
    jobs = {}
    for name, function in inspect.getmembers(module, inspect.isfunction):
        signature = inspect.signature(function)
        has_job_params = list(signature.parameters)[:2] == ["spark", "data_dir"]
        is_local_public = (
            function.__module__ == module.__name__ and not name.startswith("_")
        )
        if (
            is_local_public
            and has_job_params
            and signature.return_annotation is DataFrame
        ):
            jobs[name] = function
    return jobs


def build_parser(offered: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build a parser for the ``offered`` jobs (default: ``discover_jobs()``), using their docstrings as help text."""
    parser = argparse.ArgumentParser(
        prog="visitcast", description="Run one job on the tables of a folder."
    )
    commands = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in (offered or discover_jobs()).items():
        command = commands.add_parser(
            name,
            help=_job_summary(job).replace("%", "%%"),
            description=inspect.getdoc(job),
        )
        command.set_defaults(job=job)
        command.add_argument("data_dir", help="the folder that holds the input")
        command.add_argument(
            "--output",
            help="write the result to this new Parquet folder instead of showing it",
        )
        for parameter in _job_parameters(job):
            _add_option(command, parameter)
    return parser


def main(
    argv: Sequence[str] | None = None, offered: Mapping[str, Job] | None = None
) -> int:
    """Run one job and return its exit code. On failure, log the failed step and return 1."""
    args = build_parser(offered).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"visitcast {args.job.__name__}").getOrCreate()
    try:
        with step(args.job.__name__):
            if args.output and Folder(spark, args.output).exists():
                raise FileExistsError(
                    f"The output folder {args.output} exists already."
                )
            options = {
                parameter.name: _option_value(spark, args, parameter)
                for parameter in _job_parameters(args.job)
            }
            result_df = args.job(spark, args.data_dir, **options)
            if args.output:
                result_df.write.parquet(args.output)
            else:
                result_df.show(DISPLAY_ROWS, truncate=False)
    except StepFailed:
        log.exception("The job failed.")
        return 1
    return 0


def _job_summary(job: Job) -> str:
    return inspect.getdoc(job).splitlines()[0]


def _job_parameters(job: Job) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[2:]


def _parameter_type(parameter: inspect.Parameter) -> type:
    """Return the parameter's annotated type, unwrapping ``T | None`` to ``T``."""
    return next(iter(typing.get_args(parameter.annotation)), parameter.annotation)


def _period(text: str) -> Period:
    first, _, last = text.partition(":")
    try:
        return Period(first, last)
    except ValueError:
        raise argparse.ArgumentTypeError(
            f"{text!r} is no period such as 20170101:20170131"
        ) from None


def _to_cli_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def _solver_options(parameter: inspect.Parameter) -> dict[str, str]:
    """Map solver fields to options, e.g. ``learn_rate`` for ``solver`` and ``next_learn_rate`` for ``next_solver``."""
    return {
        field.name: parameter.name.removesuffix("solver") + field.name
        for field in fields(parameter.default)
    }


def _add_option(command: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = _to_cli_flag(parameter.name)
    param_type = _parameter_type(parameter)
    required = parameter.default is inspect.Parameter.empty
    if param_type is Dataset:
        command.add_argument(
            flag,
            required=required,
            metavar="NAME",
            help="the dataset to write to; created if new",
        )
        command.add_argument(
            "--warehouse", metavar="FOLDER", help="where a new dataset is put"
        )
    elif param_type is ModelStore:
        command.add_argument(flag, metavar="FOLDER", help="where models are kept")
    elif param_type is StreamRun:
        command.add_argument(
            flag,
            metavar="FOLDER",
            help="where progress and tables are kept; reuse it to resume",
        )
        command.add_argument(
            "--every",
            metavar="INTERVAL",
            help="keep watching for files, such as '5 minutes'",
        )
    elif param_type is Calendar:
        for field in fields(Calendar):
            _add_period(
                command, f"--{field.name}", getattr(parameter.default, field.name)
            )
    elif param_type in _SOLVERS:
        for name, option in _solver_options(parameter).items():
            default = getattr(parameter.default, name)
            command.add_argument(
                _to_cli_flag(option),
                type=type(default),
                default=default,
                help="default: %(default)s",
            )
    elif param_type is Period:
        _add_period(command, flag, None if required else parameter.default, required)
    elif param_type is bool:
        command.add_argument(flag, action="store_true")
    elif required:
        command.add_argument(flag, type=param_type, required=True)
    else:
        command.add_argument(
            flag,
            type=param_type,
            default=parameter.default,
            help="default: %(default)s",
        )


def _add_period(
    command: argparse.ArgumentParser,
    flag: str,
    default: Period | None,
    required: bool = False,
) -> None:
    hint = default and f"default: {default.first}:{default.last}"
    command.add_argument(
        flag,
        type=_period,
        default=default,
        required=required,
        metavar="FIRST:LAST",
        help=hint,
    )


def _option_value(
    spark: SparkSession, args: argparse.Namespace, parameter: inspect.Parameter
):
    param_type = _parameter_type(parameter)
    value = getattr(args, parameter.name, None)
    if param_type is Calendar:
        return Calendar(
            **{field.name: getattr(args, field.name) for field in fields(Calendar)}
        )
    if param_type in _SOLVERS:
        return param_type(
            **{
                name: getattr(args, option)
                for name, option in _solver_options(parameter).items()
            }
        )
    if param_type is StreamRun:
        return StreamRun(value or StreamRun.fresh(spark).folder, args.every)
    if value and param_type is Dataset:
        return Dataset.create(
            spark, value, _job_summary(args.job), args.warehouse, exist_ok=True
        )
    if value and param_type is ModelStore:
        return ModelStore(spark, value)
    return value
