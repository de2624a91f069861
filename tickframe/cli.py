"""Run any job or report from the command line: ``python -m tickframe JOB --input-dir DIR``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
import typing
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from tickframe import plans, streaming
from tickframe.catalog import ReadOnlyWarehouse
from tickframe.session import build_session
from tickframe.streaming.runner import Pace

_OPTION_PARSERS = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find the public functions in ``plans`` and ``streaming`` with a ``(spark, input_dir, ...)`` signature."""
    jobs = {}
    for package in (plans, streaming):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, job in inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            ):
                has_job_signature = list(inspect.signature(job).parameters)[:2] == [
                    "spark",
                    "input_dir",
                ]
                if (
                    has_job_signature
                    and job.__module__ == module.name
                    and not name.startswith("_")
                ):
                    jobs[name] = job
    return jobs


def _add_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    """Add a CLI option for each job parameter of a supported type. Omitted options use the job's defaults.

    Jobs that write tables require ``--warehouse-dir``; otherwise the tables would go to scratch space and be lost.
    """
    hints = typing.get_type_hints(job)
    is_read_only = (
        typing.get_type_hints(job, include_extras=True).get("warehouse_dir")
        == ReadOnlyWarehouse
    )
    for name, parameter in inspect.signature(job).parameters.items():
        flag = f"--{name.replace('_', '-')}"
        is_optional = type(None) in typing.get_args(hints[name])
        param_type = typing.get_args(hints[name])[0] if is_optional else hints[name]
        if param_type is Pace:
            parser.add_argument("--files-per-batch", type=int)
            parser.add_argument(
                "--every", help='keep running with this interval, such as "1 minute"'
            )
        elif param_type is bool:
            parser.add_argument(flag, action=argparse.BooleanOptionalAction)
        elif param_type in _OPTION_PARSERS:
            is_required = parameter.default is parameter.empty or (
                name == "warehouse_dir" and not is_read_only
            )
            parser.add_argument(
                flag, type=_OPTION_PARSERS[param_type], required=is_required
            )


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(prog="tickframe", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        doc = inspect.getdoc(job)
        summary = doc.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name, help=summary, description=doc, argument_default=argparse.SUPPRESS
        )
        _add_options(subparser, job)
        subparser.add_argument(
            "--output-dir",
            help="write the result to this new folder instead of showing its start",
        )
        subparser.set_defaults(job=job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected job. Master and cluster settings come from ``spark-submit``."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    output_dir = options.pop("output_dir", None)
    if trigger_options := {
        name: options.pop(name)
        for name in ("files_per_batch", "every")
        if name in options
    }:
        options["pace"] = Pace(**trigger_options)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tickframe").setLevel(logging.INFO)

    result_df = job(build_session(), **options)
    if output_dir:
        result_df.write.parquet(output_dir)
    else:
        result_df.show()
