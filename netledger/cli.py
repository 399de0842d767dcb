"""Run jobs from the command line: ``python -m netledger --help``."""

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from fractions import Fraction

from netledger.session import build_session
from netledger.sinks.database import Database
from netledger.streaming.landing import run_available

JOB_PACKAGES = (
    "plans",
    "sources",
    "maintenance",
    "reports",
    "graph",
    "streaming",
    "models",
)


def _find_functions_by_required_params(*required: str) -> dict[str, Callable]:
    """Find public functions in the job packages whose required parameters exactly match ``required``."""
    functions = {}
    for package in (
        importlib.import_module(f"netledger.{name}") for name in JOB_PACKAGES
    ):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            ):
                parameters = inspect.signature(function).parameters.values()
                required_names = tuple(
                    param.name for param in parameters if param.default is param.empty
                )
                if required_names == required and not name.startswith("_"):
                    functions[name] = function
    return functions


def find_jobs() -> dict[str, Callable]:
    """Find batch jobs that read a data directory and return a DataFrame."""
    return _find_functions_by_required_params("spark", "data_dir")


def find_streams() -> dict[str, Callable]:
    """Find streaming jobs that read from a landing directory."""
    return _find_functions_by_required_params("spark", "landing_dir", "output_dir")


def find_import_jobs() -> dict[str, Callable]:
    """Find jobs that import a directory of saved files into an input table."""
    return _find_functions_by_required_params("spark", "files_dir", "output_dir")


def _add_cli_argument(
    subparser: argparse.ArgumentParser, param: inspect.Parameter
) -> None:
    flag = "--" + param.name.replace("_", "-")
    if param.name.endswith(("_dir", "_date")):
        subparser.add_argument(flag, required=param.default is param.empty)
    elif param.name == "database":
        subparser.add_argument(
            flag,
            type=Database.from_file,
            help="a TOML file with the connection settings",
        )
    elif isinstance(param.default, int | float | str | Fraction):
        subparser.add_argument(
            flag,
            type=type(param.default),
            default=param.default,
            help="default: %(default)s",
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="netledger", description="Load and analyse the daily history of networks."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in {**find_import_jobs(), **find_jobs(), **find_streams()}.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        parameters = inspect.signature(job).parameters
        for param in parameters.values():
            _add_cli_argument(subparser, param)
        if "landing_dir" in parameters:
            subparser.add_argument(
                "--every",
                help="keep running at this interval, like '1 minute', instead of stopping",
            )
        else:
            subparser.add_argument(
                "--result",
                help="a new folder for the result as Parquet, instead of showing it",
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    job, interval, result_path = (
        options.pop(name, None) for name in ("job", "every", "result")
    )
    result = job(build_session(), **options)
    if interval:
        result.trigger(processingTime=interval).start().awaitTermination()
    elif "landing_dir" in options:
        run_available(result)
    elif result_path:
        result.write.parquet(result_path)
    else:
        result.show()
