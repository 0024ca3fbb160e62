"""Command-line interface: `python -m reelbook JOB FOLDER [options]`.

Each job is exposed as a subcommand, with its keyword-only parameters as options.
"""

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from reelbook import plans, streaming
from reelbook.functions.urls import Site
from reelbook.operators.models import WithResources
from reelbook.sources.catalog import UrlFiles
from reelbook.streaming.feed import Feed
from reelbook.workspace import write_table

Job = Callable[..., DataFrame]

_FUNCTION_ARGUMENT = {"type": pkgutil.resolve_name, "metavar": "MODULE:FUNCTION"}

# Options whose argparse settings cannot be inferred from their default value.
_OPTIONS: dict[str, dict[str, Any]] = {
    "urls": {"nargs": "+", "metavar": "URL"},
    "site": {"nargs": "+", "metavar": ("NAME", "MARKER")},
    "languages": {"nargs": "+", "metavar": "CODE"},
    "days": {"nargs": "+", "metavar": "YYYY-MM-DD"},
    "tables": {"nargs": "+", "metavar": "TABLE"},
    "connections": {"type": int},
    "n_buckets": {"type": int},
    "load_model": _FUNCTION_ARGUMENT,
    "load_summarizer": _FUNCTION_ARGUMENT,
    "open_client": _FUNCTION_ARGUMENT,
}
# Required on the command line because their defaults only suit the sample tables.
_REQUIRED_OPTIONS = {"url", "phrase", "words", "load_model"}
_STREAM_OPTIONS = {"inbox": str, "files_per_batch": int, "poll_every": str}

# Model loader options, and the per-task resources a model can request.
_LOADERS = {"load_model", "load_summarizer"}
_RESOURCES = {"cpus": int, "gpus": float}


def find_jobs() -> dict[str, Job]:
    """Return jobs by name. A job is a public function that takes `spark` and returns a DataFrame."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, func in inspect.getmembers(module, inspect.isfunction):
                is_local_public = (
                    func.__module__ == module.__name__ and not name.startswith("_")
                )
                type_hints = func.__annotations__
                if (
                    is_local_public
                    and "spark" in type_hints
                    and type_hints.get("return") is DataFrame
                ):
                    jobs[name] = func
    return dict(sorted(jobs.items()))


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and write its result to `--output`, or show the first rows if that is omitted."""
    jobs = find_jobs()
    parser = argparse.ArgumentParser(
        prog="reelbook", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.partition("\n")[0],
            description=description,
            argument_default=argparse.SUPPRESS,
        )
        _add_options(subparser, job)

    options = vars(parser.parse_args(argv))
    name = options.pop("job")
    input_dir = options.pop("folder")
    if "site" in options:
        site_name, *markers = options["site"]
        if not markers:
            parser.error("--site takes a name and at least one marker")
        options["site"] = Site(site_name, tuple(markers))
    if feed_args := {
        option: options.pop(option) for option in _STREAM_OPTIONS if option in options
    }:
        options["feed"] = Feed(**feed_args)
    _run_job(jobs[name], input_dir, options)


def _add_options(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.add_argument("folder", help="the folder of input tables or files")
    parser.add_argument("--output", help="where to write the result")
    for name, parameter in inspect.signature(job).parameters.items():
        if name == "feed":
            for option, arg_type in _STREAM_OPTIONS.items():
                parser.add_argument(_to_flag(option), type=arg_type)
        elif parameter.kind is parameter.KEYWORD_ONLY and name != "output":
            default = parameter.default
            inferred_spec = {
                "type": type(default) if isinstance(default, (int, float)) else str
            }
            arg_spec = _OPTIONS.get(name, inferred_spec)
            required = default is parameter.empty or name in _REQUIRED_OPTIONS
            parser.add_argument(_to_flag(name), required=required, **arg_spec)
        if name == "urls":
            parser.add_argument("--url-files", dest=name, type=UrlFiles, metavar="PATH")
    if _LOADERS & inspect.signature(job).parameters.keys():
        for resource, arg_type in _RESOURCES.items():
            parser.add_argument(f"--model-{resource}", dest=resource, type=arg_type)


def _to_flag(parameter: str) -> str:
    return "--" + parameter.replace("_", "-")


def _run_job(job: Job, input_dir: str, options: dict[str, Any]) -> None:
    spark = SparkSession.builder.appName(f"reelbook {job.__name__}").getOrCreate()
    if resources := {name: options.pop(name) for name in _RESOURCES if name in options}:
        for name, parameter in inspect.signature(job).parameters.items():
            if name in _LOADERS:
                loader = options.get(name, parameter.default)
                options[name] = WithResources.per_task(loader, **resources)
    output = options.pop("output", None)
    if output is None:
        job(spark, input_dir, **options).show()
    elif "output" in inspect.signature(job).parameters:
        job(spark, input_dir, output=output, **options)
    else:
        write_table(job(spark, input_dir, **options), output)
