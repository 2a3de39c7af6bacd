"""The command line: list the jobs, land downloads, run a job, and name the folders that are no longer needed."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence

from panelspark.jobs import JOBS
from panelspark.session import build_session
from panelspark.sinks.scratch import scratch_scope
from panelspark.sinks.warehouse import Warehouse
from panelspark.sources.defaults import write_default_inputs
from panelspark.sources.downloads import (
    land_food_csv,
    land_food_zips,
    land_macro_json,
    land_poverty_json,
)
from panelspark.sources.landing import Landing

_DOWNLOADS = {
    "macro-json": land_macro_json,
    "food-csv": land_food_csv,
    "food-zip": land_food_zips,
    "poverty-json": land_poverty_json,
}


def main(arguments: Sequence[str] | None = None) -> None:
    """Run a CLI command. Exceptions propagate so that schedulers see a non-zero exit status."""
    parser = _build_parser()
    args = parser.parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("panelspark").setLevel(logging.INFO)
    if args.command == "list":
        for name, job in JOBS.items():
            print(f"{name:31} {job.__doc__.splitlines()[0]}")
    elif args.command == "land":
        landing = Landing(build_session(args.master), args.landing)
        _DOWNLOADS[args.kind](landing, args.path)
        write_default_inputs(landing)
    elif args.command == "superseded":
        for folder in Warehouse(
            build_session(args.master), args.warehouse
        ).superseded_folders():
            print(folder)
    else:
        _run_job(parser, args)


def _run_job(parser: argparse.ArgumentParser, args: argparse.Namespace) -> None:
    job, parameters = JOBS[args.job], dict(args.set)
    signature = inspect.signature(job)
    if "warehouse_dir" in signature.parameters:
        parameters["warehouse_dir"] = args.warehouse
    try:
        signature.bind(None, args.landing, **parameters)
    except TypeError as error:
        parser.error(f"{args.job} {error}")
    spark = build_session(args.master)
    with scratch_scope(spark):
        result_df = job(spark, args.landing, **parameters)
        if args.output:
            result_df.write.parquet(args.output)
        else:
            result_df.show(truncate=40)


def _parse_parameter(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        raise argparse.ArgumentTypeError(
            f"{text!r} is not of the form name=number, name=true or name=false"
        ) from None


def _build_parser() -> argparse.ArgumentParser:
    session_parser = argparse.ArgumentParser(add_help=False)
    session_parser.add_argument(
        "--master", help="the Spark master, unless spark-submit gives it"
    )
    common_parser = argparse.ArgumentParser(add_help=False, parents=[session_parser])
    common_parser.add_argument(
        "--landing", required=True, help="the folder of the landed inputs"
    )

    parser = argparse.ArgumentParser(prog="panelspark", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="show all jobs with what they do")

    land_parser = subparsers.add_parser(
        "land",
        parents=[common_parser],
        help="add downloaded files to the landing folder",
    )
    land_parser.add_argument("kind", choices=_DOWNLOADS)
    land_parser.add_argument("path", help="a file, folder or pattern")

    run_parser = subparsers.add_parser("run", parents=[common_parser], help="run a job")
    run_parser.add_argument("job", choices=JOBS, metavar="job")
    run_parser.add_argument(
        "--warehouse",
        help="the folder of the stored tables; without it, nothing carries over",
    )
    run_parser.add_argument(
        "--output",
        help="a new folder for the result as Parquet; without it, the first rows are shown",
    )
    run_parser.add_argument(
        "--set",
        type=_parse_parameter,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a job's option",
    )

    superseded_parser = subparsers.add_parser(
        "superseded",
        parents=[session_parser],
        help="list the folders no longer in force",
    )
    superseded_parser.add_argument(
        "--warehouse", required=True, help="the folder of the stored tables"
    )
    return parser
