"""Run any job from the command line."""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import logging
import sys
from collections.abc import Mapping, Sequence
from dataclasses import fields, is_dataclass, replace

from barwright.errors import BarwrightError
from barwright.plans.catalog import Job, discover_jobs
from barwright.session import build_session


def main(
    argv: Sequence[str] | None = None, offered: Mapping[str, Job] | None = None
) -> int:
    """Run the job specified on the command line and return the exit code."""
    offered = offered or discover_jobs()
    args = _build_parser(offered).parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("barwright").setLevel(logging.INFO)
    job = offered[args.job]
    spark = build_session(args.master)
    try:
        result_df = job(spark, args.data_dir, **_build_job_options(job, args))
        if args.save:
            result_df.write.parquet(args.save)
        else:
            result_df.show(args.show, truncate=False)
    except BarwrightError as error:
        print(f"barwright: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser(offered: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="barwright", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in offered.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        subparser.add_argument("data_dir", help="the folder that holds the raw tables")
        subparser.add_argument(
            "--master", help="the Spark master, if spark-submit does not set it"
        )
        subparser.add_argument(
            "--show", type=int, default=20, metavar="N", help="rows to print"
        )
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to a new folder"
        )
        for option, default in _get_job_defaults(job).items():
            for flag, value in _flatten_option(option, default).items():
                _add_flag(subparser, flag, value)
    return parser


def _get_job_defaults(job: Job) -> dict[str, object]:
    parameters = list(inspect.signature(job).parameters.values())[2:]
    return {parameter.name: parameter.default for parameter in parameters}


def _flatten_option(option: str, default: object) -> dict[str, object]:
    """Map a job option to CLI flags: one for a simple value, or one per field for a dataclass."""
    if is_dataclass(default):
        return {field.name: getattr(default, field.name) for field in fields(default)}
    is_simple = isinstance(default, int | float | str | None) or default == ()
    return {option: default} if is_simple else {}


def _add_flag(parser: argparse.ArgumentParser, name: str, default: object) -> None:
    if isinstance(default, bool):
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif isinstance(default, tuple):
        kwargs = {"type": lambda names: tuple(names.split(",")), "metavar": "A,B"}
    elif isinstance(default, dt.date):
        kwargs = {"type": dt.date.fromisoformat, "metavar": "YYYY-MM-DD"}
    else:
        kwargs = {"type": str if default is None else type(default)}
    help_text = None if default in (None, ()) else f"default: {default}"
    parser.add_argument(
        f"--{name.replace('_', '-')}", default=default, help=help_text, **kwargs
    )


def _build_job_options(job: Job, args: argparse.Namespace) -> dict[str, object]:
    options = {}
    for option, default in _get_job_defaults(job).items():
        values = {
            flag: getattr(args, flag) for flag in _flatten_option(option, default)
        }
        options |= (
            {option: replace(default, **values)} if is_dataclass(default) else values
        )
    return options
