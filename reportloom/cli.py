"""CLI: ``python -m reportloom JOB DATA_DIR [options]``. Options are derived from each job's function signature."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType
from typing import Any, get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reportloom import plans
from reportloom.session import build_session
from reportloom.sinks.store import Store
from reportloom.sources.scan import Scanner
from reportloom.streaming import jobs as streaming_jobs

JobFunction = Callable[..., Any]

_PREVIEW_ROWS = 20
_SCANNER_OPTIONS = ("max_in_flight", "max_per_tenant", "prefetch", "retries")


def discover_batch_jobs() -> dict[str, JobFunction]:
    """Return all jobs in ``reportloom.plans``, keyed by name."""
    module_names = (
        f"{plans.__name__}.{module_info.name}"
        for module_info in pkgutil.iter_modules(plans.__path__)
    )
    modules = map(importlib.import_module, module_names)
    return {
        name: job for module in modules for name, job in get_module_jobs(module).items()
    }


def read_output(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """Read the current rows of any job's output table, such as ``errors``."""
    return Store(spark, out_dir).read(table)


def main(argv: Sequence[str] | None = None) -> None:
    jobs = (
        discover_batch_jobs()
        | {"read_output": read_output}
        | get_module_jobs(streaming_jobs)
    )
    run(
        build_parser("reportloom", "Fetch, validate and publish ERP reports.", jobs),
        argv,
    )


def run(parser: argparse.ArgumentParser, argv: Sequence[str] | None = None) -> None:
    options = vars(parser.parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("reportloom").setLevel(logging.INFO)
    job = options.pop("job")
    result_dir = options.pop("result_dir", None)
    if "max_in_flight" in options:
        options["scanner"] = Scanner(
            **{name: options.pop(name) for name in _SCANNER_OPTIONS}
        )
    result = job(build_session(), **options)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif result_dir:
        result.write.parquet(result_dir)
    else:
        result.show(_PREVIEW_ROWS)


def get_module_jobs(module: ModuleType) -> dict[str, JobFunction]:
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def build_parser(
    program: str, description: str, jobs: Mapping[str, JobFunction]
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog=program, description=description)
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in jobs.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__.splitlines()[0], description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_parameter(subparser, parameter)
        if inspect.signature(job).return_annotation is not StreamingQuery:
            subparser.add_argument(
                "--result-dir",
                help="a new folder for the returned rows, instead of a preview",
            )
    return parser


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    types = {parameter.annotation, *get_args(parameter.annotation)}
    if Scanner in types:
        parser.add_argument(
            "--max-in-flight",
            type=int,
            help="requests in flight at once, over all tenants",
        )
        parser.add_argument(
            "--max-per-tenant",
            type=int,
            help="requests in flight at once for one tenant",
        )
        parser.add_argument(
            "--prefetch",
            action="store_true",
            help="fetch the pages of a run side by side",
        )
        parser.add_argument(
            "--retries",
            type=int,
            default=0,
            help="further tries after throttling or an outage",
        )
    elif parameter.default is parameter.empty:
        parser.add_argument(parameter.name)
    else:
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            default=parameter.default,
            type=int if int in types else str,
            nargs="+" if Sequence[str] in types else None,
        )
