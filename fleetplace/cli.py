"""Run any job from the command line: ``python -m fleetplace <job> <data_dir> [options]``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from importlib import import_module
from types import UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from fleetplace.session import build_session
from fleetplace.sources.tables import write_table

_PACKAGES = (
    "workflows",
    "sources",
    "operators",
    "plans",
    "experiments",
    "ml",
    "streaming",
)


def discover_jobs(
    packages: Sequence[str] = _PACKAGES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in each package's ``jobs`` module, keyed by name."""
    modules = (import_module(f"fleetplace.{package}.jobs") for package in packages)
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def build_parser(packages: Sequence[str] = _PACKAGES) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per optional job parameter."""
    parser = argparse.ArgumentParser(
        prog="fleetplace", description="Run a job on Spark over a folder of tables."
    )
    subparsers = parser.add_subparsers(metavar="job", required=True)
    for name, job in discover_jobs(packages).items():
        summary = inspect.getdoc(job).partition("\n")[0]
        subparser = subparsers.add_parser(
            name, help=summary.replace("%", "%%"), description=summary
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="folder with the input tables")
        subparser.add_argument(
            "--save-to",
            help="store the result as a table in this folder instead of showing it",
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to show (default: %(default)s)"
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.default is not parameter.empty:
                _add_option(subparser, parameter)
    return parser


def main(
    argv: Sequence[str] | None = None, packages: Sequence[str] = _PACKAGES
) -> None:
    """Parse the arguments, run the selected job, and show or save its result."""
    options = vars(build_parser(packages).parse_args(argv))
    job = options.pop("job")
    save_to = options.pop("save_to")
    num_rows = options.pop("show")
    logging.basicConfig()
    logging.getLogger("fleetplace").setLevel(logging.INFO)
    if "preview" in options and not save_to:
        options["preview"] = options["preview"] or num_rows
    result = job(build_session(), **options)
    if save_to:
        write_table(result, save_to, job.__name__)
    else:
        result.show(num_rows, truncate=60)


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    """Add a boolean flag, single-value option or multi-value option based on the parameter's type annotation."""
    param_type = parameter.annotation
    param_type = (
        get_args(param_type)[0] if isinstance(param_type, UnionType) else param_type
    )
    if param_type is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif get_origin(param_type):
        kwargs = {"type": get_args(param_type)[0], "nargs": "+"}
    else:
        kwargs = {"type": date.fromisoformat if param_type is date else param_type}
    help_text = None if parameter.default is None else "default: %(default)s"
    parser.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        default=parameter.default,
        help=help_text,
        **kwargs,
    )
