"""Command-line interface: `touchline <job> <data_dir> [options]`. Job parameters become options."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from types import UnionType
from typing import get_args, get_origin

from touchline.defaults import RUN_DATE, RUN_TIME
from touchline.jobs import JOBS
from touchline.quality.contract import ContractError
from touchline.quality.suite import DataTestError
from touchline.session import get_session
from touchline.storage.table import materialize_table

MAX_DISPLAY_ROWS = 25
DESCRIPTION = "A football data warehouse on Spark."

Jobs = Mapping[str, Callable]


def days(text: str) -> timedelta:
    return timedelta(days=float(text))


# Maps each parameter type to its argparse converter and metavar.
_OPTION_TYPES = {
    str: (str, "TEXT"),
    int: (int, "N"),
    float: (float, "X"),
    date: (date.fromisoformat, "DATE"),
    datetime: (datetime.fromisoformat, "UTC_TIME"),
    timedelta: (days, "DAYS"),
}


def _add_option(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter, now: datetime
) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    annotation = parameter.annotation
    default = parameter.default
    if annotation is bool:
        parser.add_argument(flag, action="store_true")
        return
    if default is RUN_TIME or default is RUN_DATE:
        default = now if default is RUN_TIME else now.date()
    is_sequence = get_origin(annotation) is Sequence
    converter, metavar = _OPTION_TYPES[
        (
            get_args(annotation)[0]
            if is_sequence or isinstance(annotation, UnionType)
            else annotation
        )
    ]
    required = default is parameter.empty
    display_default = (
        " ".join(map(str, default)) if is_sequence and not required else default
    )
    parser.add_argument(
        flag,
        type=converter,
        metavar=metavar,
        nargs="*" if is_sequence else None,
        required=required,
        default=default,
        help=None if required or default is None else f"default: {display_default}",
    )


def _add_job(subparsers, name: str, job: Callable, now: datetime) -> None:
    description = inspect.getdoc(job)
    parser = subparsers.add_parser(
        name, help=description.split("\n")[0], description=description
    )
    parser.add_argument(
        "data_dir", help="the folder of the input tables or landed files"
    )
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        if parameter.kind is not parameter.KEYWORD_ONLY:
            _add_option(parser, parameter, now)
    parser.add_argument(
        "--output", metavar="FOLDER", help="store the whole result as a table"
    )
    parser.add_argument(
        "--master", metavar="URL", help="the Spark master, unless spark-submit sets it"
    )


def build_parser(
    jobs: Jobs = JOBS, description: str = DESCRIPTION
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. Run dates and load times default to now (UTC)."""
    parser = argparse.ArgumentParser("touchline", description=description)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    now = datetime.now(UTC).replace(tzinfo=None)
    for name, job in jobs.items():
        _add_job(subparsers, name, job, now)
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Jobs = JOBS, description: str = DESCRIPTION
) -> int:
    """Run a job and preview its result. Return 1 if data is missing or fails validation."""
    options = vars(build_parser(jobs, description).parse_args(argv))
    job = jobs[options.pop("job")]
    output = options.pop("output")
    master = options.pop("master")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("touchline").setLevel(logging.INFO)
    try:
        result_df = job(get_session(master), **options)
    except (DataTestError, ContractError, FileNotFoundError) as error:
        print(error, file=sys.stderr)
        return 1
    if output:
        result_df = materialize_table(
            result_df, output, inspect.getdoc(job).split("\n")[0]
        )
    result_df.show(MAX_DISPLAY_ROWS, truncate=40)
    return 0
