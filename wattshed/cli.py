"""Command-line interface: `python -m wattshed JOB DATA_DIR OUTPUT_DIR [--export DIR] [--set NAME=VALUE ...]`."""

import argparse
import ast
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from wattshed import plans, sources, streaming
from wattshed.session import build_session
from wattshed.sources.exports import export_parquet, require_new_folder
from wattshed.sources.tables import Table


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs, keyed by name.

    A job is a public function in a job module whose first two parameters are `spark` and `data_dir`.
    """
    module_names = [f"{sources.__name__}.convert"]
    for package in (plans, streaming):
        module_names += [
            info.name
            for info in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
        ]
    return {
        name: function
        for module_name in module_names
        for name, function in inspect.getmembers(
            importlib.import_module(module_name), inspect.isfunction
        )
        if function.__module__ == module_name
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _setting(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    try:
        return name, ast.literal_eval(value)
    except (SyntaxError, ValueError):
        return name, value


def _build_parser(jobs: dict[str, Callable[..., DataFrame]]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wattshed", description="Estimate hourly electricity demand on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in sorted(jobs.items()):
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        subparser.add_argument("data_dir", help="folder of the raw sources")
        subparser.add_argument("output_dir", help="folder for tables and reports")
        subparser.add_argument(
            "--master",
            help="Spark master, unless spark-submit or the configuration names one",
        )
        subparser.add_argument(
            "--export",
            metavar="DIR",
            help="a new folder to write the result to as plain Parquet",
        )
        job_params = [
            p
            for p in inspect.signature(job).parameters
            if p not in ("spark", "data_dir", "output_dir")
        ]
        subparser.add_argument(
            "--set",
            type=_setting,
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help=f"a parameter, as text or a Python literal: {', '.join(job_params) or 'this job has none'}",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and show the first rows of its result.

    If the job has no `output_dir` parameter, its result is written to a table named after the job.
    """
    jobs = discover_jobs()
    args = _build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = build_session(args.master)
    job = jobs[args.job]
    job_kwargs = dict(args.set)
    require_new_folder(spark, args.export)
    if "output_dir" in inspect.signature(job).parameters:
        result_df = job(spark, args.data_dir, args.output_dir, **job_kwargs)
    else:
        table = Table(spark, f"{args.output_dir}/{args.job}")
        table.replace(job(spark, args.data_dir, **job_kwargs))
        result_df = table.read()
    (export_parquet(result_df, args.export) if args.export else result_df).show()
