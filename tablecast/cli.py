"""CLI for running jobs: ``python -m tablecast JOB --input DIR [--output DIR] [--set NAME=VALUE]``."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from dataclasses import fields, is_dataclass, replace
from types import ModuleType
from typing import Any

from pyspark.sql import SparkSession

from tablecast import jobs
from tablecast.session import build_session
from tablecast.sources.inputs import CsvFolder
from tablecast.sources.workspace import Workspace


def build_job_parser(command: str, registry: ModuleType) -> argparse.ArgumentParser:
    """Build an argument parser for running any job exported by ``registry``."""
    names = registry.__all__
    summaries = [
        f"  {name}\n      {_get_job_summary(getattr(registry, name))}" for name in names
    ]
    parser = argparse.ArgumentParser(
        prog=command,
        description="Run one job on the tables in a folder, and show the start of its result.",
        epilog="\n".join(["jobs:", *summaries]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=names, metavar="JOB")
    parser.add_argument(
        "--input", required=True, metavar="DIR", help="holds the input tables"
    )
    parser.add_argument(
        "--output",
        metavar="DIR",
        help="keeps the job's outputs, and as JOB_result its result unless that is one of them",
    )
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter or model setting of the job, as JSON; may be repeated",
    )
    return parser


def _get_job_summary(job: Callable) -> str:
    return inspect.getdoc(job).splitlines()[0].replace("``", "")


def build_job_arguments(
    job: Callable, overrides: Sequence[str], output_dir: str | None
) -> dict[str, Any]:
    """Build kwargs for ``job``. Fields of ``settings`` or ``pace`` are overridden by field name."""
    parameters = inspect.signature(job).parameters
    kwargs = {
        name: p.default for name, p in parameters.items() if p.kind is p.KEYWORD_ONLY
    }
    option_to_param = {}
    for name, default in kwargs.items():
        options = (
            [field.name for field in fields(default)]
            if is_dataclass(default)
            else [name]
        )
        option_to_param |= dict.fromkeys(options, name)

    for override in overrides:
        name, _, raw_value = override.partition("=")
        if name not in option_to_param:
            raise ValueError(
                f"{job.__name__} takes {sorted(option_to_param)}, not {name}"
            )
        param = option_to_param[name]
        value = json.loads(raw_value)
        kwargs[param] = (
            value if param == name else replace(kwargs[param], **{name: value})
        )
    if "output_dir" in parameters:
        kwargs["output_dir"] = output_dir
    return kwargs


def run_job(
    job: Callable,
    input_dir: str | CsvFolder,
    args: argparse.Namespace,
    on_error: Callable,
) -> None:
    """Run ``job`` with :func:`build_job_parser` args, calling ``on_error`` on a bad ``--set``."""
    try:
        kwargs = build_job_arguments(job, args.set, args.output)
    except ValueError as exc:
        on_error(f"--set: {exc}")

    spark = SparkSession.getActiveSession() or build_session(f"tablecast {args.job}")
    result = job(spark, input_dir, **kwargs)
    if args.output and not (workspace := Workspace(spark, args.output)).holds(result):
        result = workspace.write(f"{args.job}_result", result)
    result.show(truncate=40)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the selected job."""
    parser = build_job_parser("tablecast", jobs)
    parser.add_argument(
        "--separator", default=",", metavar="CHAR", help="of CSV inputs"
    )
    parser.add_argument(
        "--multi-line",
        action="store_true",
        help="quoted fields of CSV inputs may span lines",
    )
    args = parser.parse_args(argv)
    input_dir = CsvFolder(args.input, args.separator, args.multi_line)
    run_job(getattr(jobs, args.job), input_dir, args, parser.error)
