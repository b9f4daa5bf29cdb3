"""Command-line interface with one subcommand per job and one option per keyword-only parameter."""

import argparse
import inspect
from collections.abc import Mapping, Sequence
from datetime import date, datetime

from gridload.catalog import JobFunction, get_all_jobs
from gridload.days import DayRange
from gridload.session import build_session
from gridload.sources.store import publish_table

_ARGPARSE_KWARGS_BY_TYPE = {
    int: {"type": int},
    float: {"type": float},
    bool: {"action": argparse.BooleanOptionalAction},
    str: {},
    str | None: {},
    date: {"type": date.fromisoformat},
    date | None: {"type": date.fromisoformat},
    datetime: {"type": datetime.fromisoformat},
    DayRange: {"type": DayRange.parse, "metavar": "FIRST:LAST"},
    Sequence[str]: {"nargs": "*"},
    Sequence[int]: {"type": int, "nargs": "+"},
    tuple[str, str]: {"nargs": 2, "metavar": ("LEFT", "RIGHT")},
}


def build_parser(
    jobs: Mapping[str, JobFunction] | None = None,
) -> argparse.ArgumentParser:
    """Build the parser for ``jobs`` (default: all). Parsing stores the selected job in ``job``."""
    parser = argparse.ArgumentParser(
        prog="gridload",
        description="Hourly electricity load, price and temperature analytics.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in (jobs or get_all_jobs()).items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.partition("\n")[0].replace("%", "%%")
        _add_options(
            subparsers.add_parser(name, help=summary, description=description), job
        )
    return parser


def _add_options(parser: argparse.ArgumentParser, job: JobFunction) -> None:
    parser.set_defaults(job=job)
    parser.add_argument("--data", required=True, help="the folder with the input")
    parser.add_argument(
        "--out",
        required=_writes_output(job),
        help="the folder to write to"
        + ("" if _writes_output(job) else ", instead of printing"),
    )
    for param in inspect.signature(job).parameters.values():
        if param.kind is param.KEYWORD_ONLY:
            flag = "--" + param.name.replace("_", "-")
            kwargs = _ARGPARSE_KWARGS_BY_TYPE[param.annotation]
            parser.add_argument(
                flag, default=param.default, help="default: %(default)s", **kwargs
            )


def _writes_output(job: JobFunction) -> bool:
    return "out_dir" in inspect.signature(job).parameters


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, JobFunction] | None = None
) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = build_parser(jobs)
    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    data_dir = options.pop("data")
    out_dir = options.pop("out")
    spark = build_session(f"gridload {job.__name__}")
    try:
        if _writes_output(job):
            job(spark, data_dir, out_dir, **options)
        elif out_dir:
            publish_table(job(spark, data_dir, **options), out_dir, job.__name__)
        else:
            job(spark, data_dir, **options).show(truncate=40)
    except ValueError as error:
        parser.error(str(error))
