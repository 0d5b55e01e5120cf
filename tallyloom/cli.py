"""CLI with one subcommand per job, exposing the job's keyword-only parameters as options."""

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence
from datetime import date
from types import NoneType, UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from tallyloom.catalog import JOBS, Job
from tallyloom.session import build_session
from tallyloom.sources.extracts import SourceError, validate_tables
from tallyloom.sources.schemas import SCHEMAS
from tallyloom.sources.tables import Warehouse


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> None:
    options = vars(_build_parser(jobs).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyloom").setLevel(logging.INFO)
    spark = build_session(options.pop("master"))
    rows_to_show = options.pop("show")
    skip_source_check = options.pop("skip_source_check")
    try:
        if not skip_source_check:
            validate_tables(spark, options["source_dir"], SCHEMAS, missing_ok=True)
        result = run_job(spark, jobs[options.pop("job")], **options)
    except SourceError as error:
        raise SystemExit(f"tallyloom: {error}") from error
    if rows_to_show:
        result.show(rows_to_show)


def run_job(
    spark: SparkSession, job: Job, source_dir: str, output_dir: str, **parameters: Any
) -> DataFrame:
    """Run a job. If it takes no `output_dir`, write its result there as a table named after it."""
    if "output_dir" in inspect.signature(job).parameters:
        return job(spark, source_dir, output_dir, **parameters)
    report = job(spark, source_dir, **parameters)
    return Warehouse(spark, output_dir).table(job.__name__).replace(report)


def _build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    parent_parser = argparse.ArgumentParser(add_help=False)
    parent_parser.add_argument("source_dir", help="the folder of source extracts")
    parent_parser.add_argument("output_dir", help="the folder of stored tables")
    parent_parser.add_argument(
        "--show", type=int, default=0, metavar="ROWS", help="print result rows"
    )
    parent_parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    parent_parser.add_argument(
        "--skip-source-check",
        action="store_true",
        help="run although a source lacks columns",
    )
    parser = argparse.ArgumentParser(prog="tallyloom")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            parents=[parent_parser],
            description=description,
            help=description.splitlines()[0],
        )
        _add_options(subparser, job)
    return parser


def _add_options(subparser: argparse.ArgumentParser, job: Job) -> None:
    for parameter in inspect.signature(job).parameters.values():
        if parameter.kind is not parameter.KEYWORD_ONLY:
            continue
        if parameter.default is parameter.empty:
            option_kwargs = {"required": True}
        else:
            option_kwargs = {
                "default": parameter.default,
                "help": "default: %(default)s",
            }
        flag = "--" + parameter.name.replace("_", "-")
        subparser.add_argument(
            flag, **option_kwargs, **_get_argparse_kwargs(parameter.annotation)
        )


def _get_argparse_kwargs(annotation: Any) -> dict[str, Any]:
    """Return the `add_argument` keyword arguments for a type annotation."""
    if get_origin(annotation) is UnionType:
        return _get_argparse_kwargs(
            next(arg for arg in get_args(annotation) if arg is not NoneType)
        )
    if get_origin(annotation) is Sequence:
        return {"nargs": "+", **_get_argparse_kwargs(get_args(annotation)[0])}
    if annotation is bool:
        return {"action": "store_true"}
    return {"type": date.fromisoformat if annotation is date else annotation}
