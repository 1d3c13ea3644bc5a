"""Command-line interface: ``python -m tickerloom JOB DATA_DIR [options]``."""

from __future__ import annotations

import argparse
import datetime
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from tickerloom.plans import (
    collect,
    features,
    forecast,
    load,
    maintain,
    news,
    preprocess,
    rebuild,
    reports,
    research,
)
from tickerloom.streaming import bars as bar_streams
from tickerloom.streaming import news as news_streams

_JOB_MODULES = (
    rebuild,
    collect,
    load,
    maintain,
    features,
    preprocess,
    news,
    reports,
    research,
    forecast,
    bar_streams,
    news_streams,
)
_COMMON_PARAMS = ["spark", "data_dir"]


def discover_jobs(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in ``modules`` whose first parameters are ``spark`` and ``data_dir``."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == _COMMON_PARAMS
    }


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _JOB_MODULES
) -> None:
    options = vars(_build_parser(modules).parse_args(argv))
    job_name = options.pop("job")
    rows_to_show = options.pop("show")
    output_path = options.pop("output")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tickerloom").setLevel(logging.INFO)

    builder = SparkSession.builder.appName(f"tickerloom {job_name}").config(
        "spark.ui.enabled", options.pop("ui")
    )
    result_df = discover_jobs(modules)[job_name](builder.getOrCreate(), **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(rows_to_show)


def _build_parser(modules: Sequence[ModuleType]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tickerloom", description="Turn prices and news into model-ready tables."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=docstring.splitlines()[0].replace("%", "%%"),
            description=docstring,
        )
        subparser.add_argument(
            "data_dir", help="folder with the input tables, or a store"
        )
        for parameter in list(inspect.signature(job).parameters.values())[
            len(_COMMON_PARAMS) :
        ]:
            flag = "--" + parameter.name.replace("_", "-")
            subparser.add_argument(
                flag,
                default=parameter.default,
                help="default: %(default)s",
                **_infer_argument_options(parameter),
            )
        subparser.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="result rows to print"
        )
        subparser.add_argument(
            "--output", help="write the result to this new Parquet folder instead"
        )
        subparser.add_argument(
            "--ui",
            action="store_true",
            help="serve Spark's web page while the job runs",
        )
    return parser


def _infer_argument_options(parameter: inspect.Parameter) -> dict:
    """Infer the ``add_argument`` options for a job parameter from its default value."""
    default = parameter.default
    if isinstance(default, bool):
        return {"action": argparse.BooleanOptionalAction}
    if isinstance(default, tuple):
        return {"nargs": "+", "type": type(default[0])}
    if isinstance(default, datetime.date):
        return {"type": datetime.date.fromisoformat}
    if default is None:
        return {
            "type": json.loads if parameter.annotation.startswith("Mapping") else str
        }
    return {"type": type(default)}
