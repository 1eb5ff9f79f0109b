"""Command-line interface: ``parcelcast JOB --input FOLDER --output FOLDER [options]``."""

import argparse
import datetime as dt
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields, is_dataclass, replace
from types import ModuleType
from typing import Any

from pyspark.sql import DataFrame

from parcelcast.functions.geometry import Box, Polygon
from parcelcast.plans import (
    baselines,
    city_map,
    cleaning,
    datasets,
    error_reports,
    feature_choice,
    loading,
    modelling,
    operations,
    profiling,
    submissions,
    tuning,
)
from parcelcast.session import build_session
from parcelcast.sources.sinks import write_table
from parcelcast.streaming import parcels, sales

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    submissions,
    operations,
    loading,
    profiling,
    cleaning,
    datasets,
    feature_choice,
    modelling,
    tuning,
    baselines,
    error_reports,
    city_map,
    sales,
    parcels,
)


def discover_jobs(modules: Sequence[ModuleType] = _JOB_MODULES) -> dict[str, Job]:
    """Return all jobs by name. A job is a public function with signature ``(spark, data_dir, ...) -> DataFrame``."""
    return {
        name: func
        for module in modules
        for name, func in vars(module).items()
        if inspect.isfunction(func) and not name.startswith("_") and _is_job(func)
    }


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _JOB_MODULES
) -> None:
    """Run one job, write its result to ``<output>/results/<job>`` and show the first rows."""
    parser = build_parser(modules)
    args = vars(parser.parse_args(argv))
    job_name, output_dir = args["job"], args["output"]
    job = discover_jobs(modules)[job_name]
    try:
        kwargs = build_job_kwargs(job, args)
    except (TypeError, ValueError) as error:
        parser.error(str(error))
    if "output_dir" in inspect.signature(job).parameters:
        kwargs["output_dir"] = output_dir

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("parcelcast").setLevel(logging.INFO)
    spark = build_session(args["master"])
    write_table(
        job(spark, args["input"], **kwargs), f"{output_dir}/results/{job_name}"
    ).show(args["show"])


def build_job_kwargs(job: Job, args: dict[str, Any]) -> dict[str, Any]:
    """Build a job's keyword arguments from parsed CLI arguments. Settings dataclasses are overridden per field."""
    kwargs = {}
    for name, default in _get_keyword_defaults(job).items():
        if _is_settings_group(default):
            kwargs[name] = replace(
                default, **{field.name: args[field.name] for field in fields(default)}
            )
        else:
            kwargs[name] = args[name]
    return kwargs


def build_parser(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and an option for each of the job's keyword arguments."""
    parser = argparse.ArgumentParser(
        prog="parcelcast", description="Run one job over a folder of input tables."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.formatter_class = argparse.RawDescriptionHelpFormatter
        subparser.add_argument(
            "--input", required=True, help="the folder of input tables"
        )
        subparser.add_argument("--output", required=True, help="the folder to write to")
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="how many result rows to print"
        )
        for option, default in _get_keyword_defaults(job).items():
            if _is_settings_group(default):
                group = subparser.add_argument_group(option, inspect.getdoc(default))
                for field_name, value in vars(default).items():
                    _add_option(group.add_argument, field_name, value)
            else:
                _add_option(subparser.add_argument, option, default)
    return parser


def _add_option(add_argument: Callable[..., object], name: str, default: Any) -> None:
    flag = "--" + name.replace("_", "-")
    common_kwargs = {"default": default, "help": "default: %(default)s"}
    if isinstance(default, bool):
        add_argument(flag, action=argparse.BooleanOptionalAction, **common_kwargs)
    elif isinstance(default, dt.date):
        add_argument(flag, type=dt.date.fromisoformat, **common_kwargs)
    elif isinstance(default, (Box, Polygon)):
        add_argument(
            flag,
            type=_parse_region,
            default=default,
            help="[west, south, east, north] or [[lon, lat], ...]",
        )
    else:
        is_string = isinstance(default, str) or name.endswith(("_dir", "_file"))
        add_argument(flag, type=str if is_string else json.loads, **common_kwargs)


def _parse_region(text: str) -> Box | Polygon:
    coords = json.loads(text)
    return (
        Polygon(tuple(map(tuple, coords)))
        if any(isinstance(coord, list) for coord in coords)
        else Box(*coords)
    )


def _is_job(func: Callable) -> bool:
    signature = inspect.signature(func)
    return (
        list(signature.parameters)[:2] == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )


def _get_keyword_defaults(job: Job) -> dict[str, Any]:
    return job.__kwdefaults__ or {}


def _is_settings_group(default: Any) -> bool:
    return is_dataclass(default) and not isinstance(default, (Box, Polygon))
