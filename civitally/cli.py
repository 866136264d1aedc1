"""CLI: ``civitally JOB DATA_DIR [options]``. Options are derived from each job's parameters."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from typing import get_args

from civitally.catalog import Job, get_all_jobs
from civitally.session import create_session
from civitally.sources import filesystem
from civitally.sources.exports import export_csv, export_json, export_parquet
from civitally.sources.scratch import clear_scratch
from civitally.streaming.runner import StreamSettings

_EXPORTS = {"parquet": export_parquet, "csv": export_csv, "json": export_json}


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. ``jobs`` defaults to ``get_all_jobs()``."""
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("data_dir", help="the folder that holds the inputs")
    common.add_argument(
        "--save-result", metavar="PATH", help="a new folder for the whole result"
    )
    common.add_argument("--result-format", choices=_EXPORTS, default="parquet")
    common.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )
    common.add_argument(
        "--print-schema", action="store_true", help="print the result's columns"
    )

    parser = argparse.ArgumentParser(prog="civitally")
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in (jobs or get_all_jobs()).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            parents=[common],
            help=description.splitlines()[0],
            description=description,
        )
        subparser.set_defaults(job=job)
        _add_options(subparser, job)
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run a job, print and optionally save its result, then clean up its scratch tables."""
    parser = build_parser(jobs)
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("civitally").setLevel(logging.INFO)

    job: Job = args.job
    spark = create_session(f"civitally {job.__name__}")
    if args.save_result and filesystem.exists(spark, args.save_result):
        parser.error(f"{args.save_result} exists already")
    result = job(spark, args.data_dir, **_extract_options(args, job))
    if args.save_result:
        result = _EXPORTS[args.result_format](result, args.save_result)
    if args.print_schema:
        result.printSchema()
    result.show(args.show, truncate=False)
    clear_scratch(spark)


def _get_optional_parameters(function: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(function).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.default is not parameter.empty
    ]


def _add_options(parser: argparse.ArgumentParser, function: Callable) -> None:
    for parameter in _get_optional_parameters(function):
        flag = "--" + parameter.name.replace("_", "-")
        annotation = parameter.annotation
        if annotation is StreamSettings:
            _add_options(parser, StreamSettings)
        elif annotation is bool:
            parser.add_argument(flag, action="store_true")
        else:
            value_type = next(iter(get_args(annotation)), annotation)
            parser.add_argument(
                flag,
                type=value_type,
                default=parameter.default,
                help="default: %(default)s",
            )


def _extract_options(args: argparse.Namespace, function: Callable) -> dict[str, object]:
    return {
        parameter.name: (
            StreamSettings(**_extract_options(args, StreamSettings))
            if parameter.annotation is StreamSettings
            else getattr(args, parameter.name)
        )
        for parameter in _get_optional_parameters(function)
    }
