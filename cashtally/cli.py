"""Command-line interface: one subcommand per job, with the job's parameters as options."""

import argparse
import inspect
import sys
import typing
from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal, InvalidOperation

from cashtally.books import Books
from cashtally.catalog import Job, discover_jobs
from cashtally.jobs.landing import MissingStatementError, UnreadableStatementError
from cashtally.profile import DEFAULT_PROFILE, Profile
from cashtally.session import build_session
from cashtally.sinks.catalog import publish
from cashtally.sinks.tables import overwrite_table
from cashtally.sources.archive import Archive
from cashtally.sources.statements import TEXT_SUFFIX, Layout
from cashtally.sources.tables import SchemaError
from cashtally.streaming.runner import ChangedParametersError, TriggerConfig

_USER_ERRORS = (
    MissingStatementError,
    UnreadableStatementError,
    SchemaError,
    ChangedParametersError,
)
# Jobs in these packages depend on state persisted by earlier runs.
_STATEFUL_MODULE_PREFIXES = ("cashtally.jobs.", "cashtally.streaming.")

_DAYS_AGO = {"today": 0, "yesterday": 1}

# Default dates for scheduled runs. Any other date a job requires must be passed explicitly.
_DEFAULT_DATES = {"run_date": "today", "report_date": "yesterday", "as_of": "yesterday"}


def day(text: str) -> date:
    """Parse an ISO date, or resolve `today` or `yesterday` in UTC, the tables' time zone."""
    if text in _DAYS_AGO:
        return datetime.now(UTC).date() - timedelta(days=_DAYS_AGO[text])
    return date.fromisoformat(text)


def amount(text: str) -> Decimal:
    """Parse a monetary amount."""
    try:
        return Decimal(text)
    except InvalidOperation as error:
        raise ValueError(text) from error


def seconds(text: str) -> timedelta:
    """Parse a duration in seconds."""
    return timedelta(seconds=float(text))


# Maps each job parameter type to its argparse converter and metavar.
_OPTION_TYPES = {
    date: (day, "DATE"),
    timedelta: (seconds, "SECONDS"),
    Decimal: (amount, "AMOUNT"),
    int: (int, "N"),
    float: (float, "SHARE"),
    str: (str, "NAME"),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job, optionally write its result, and print the first rows."""
    jobs = discover_jobs()
    options = _build_parser(jobs).parse_args(argv)
    job = jobs[options.job]
    parameters = _get_job_parameters(job)
    if "pace" in parameters:
        options.pace = TriggerConfig(options.max_files, options.every)

    spark = build_session()
    archive = Archive(options.archive, options.suffix) if options.archive else None
    layout = Layout(options.prefix, options.subfolder)
    books = Books(
        spark, options.source, options.profile, archive=archive, layout=layout
    )
    try:
        result_df = job(
            spark, books, **{name: getattr(options, name) for name in parameters}
        )
    except _USER_ERRORS as error:
        print(f"cashtally: {error}", file=sys.stderr)
        return 1
    if options.out_dir and "out_dir" not in parameters:
        result_df = overwrite_table(result_df, options.out_dir, options.job)
    if options.table:
        result_df = publish(result_df, options.table, append=options.append)
    result_df.show(options.show, truncate=40)
    return 0


def _build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cashtally", description="Reconcile cash deposits."
    )
    commands = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        docstring = inspect.getdoc(job)
        command = commands.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        command.add_argument(
            "source", help="folder of Parquet tables, or catalog:DATABASE"
        )
        is_stateful = job.__module__.startswith(_STATEFUL_MODULE_PREFIXES)
        command.add_argument(
            "--out",
            dest="out_dir",
            required=is_stateful,
            help="folder for the stored tables",
        )
        command.add_argument(
            "--table", metavar="NAME", help="catalog table for the result"
        )
        command.add_argument("--append", action="store_true", help="add to that table")
        command.add_argument("--archive", help="folder tree of statement files")
        command.add_argument(
            "--suffix", default=TEXT_SUFFIX, help="of those files: .txt or .xlsx"
        )
        command.add_argument("--prefix", default=Layout.prefix, help="of their names")
        command.add_argument(
            "--subfolder", default="", help="between the day's folder and them"
        )
        command.add_argument(
            "--profile",
            type=Profile.load,
            default=DEFAULT_PROFILE,
            help="TOML file of codes",
        )
        command.add_argument(
            "--show", type=int, default=20, metavar="N", help="rows to print"
        )
        for parameter in _get_job_parameters(job).values():
            _add_option(command, parameter)
    return parser


def _add_option(command: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    parameter_type, *_ = typing.get_args(parameter.annotation) or [parameter.annotation]
    if parameter_type is TriggerConfig:
        command.add_argument(
            "--max-files", type=int, metavar="N", help="per source and batch"
        )
        command.add_argument(
            "--every", type=seconds, metavar="SECONDS", help="keep running"
        )
    elif parameter_type is bool:
        command.add_argument(flag, action="store_true")
    elif parameter_type is date and parameter.default is not None:
        default = _DEFAULT_DATES.get(parameter.name)
        help_text = (
            f"default {default}" if default else "YYYY-MM-DD, today or yesterday"
        )
        command.add_argument(
            flag,
            type=day,
            default=default,
            required=not default,
            metavar="DATE",
            help=help_text,
        )
    elif parameter.name != "out_dir":
        parse, metavar = _OPTION_TYPES[parameter_type]
        command.add_argument(
            flag,
            type=parse,
            default=parameter.default,
            metavar=metavar,
            help="default %(default)s",
        )


def _get_job_parameters(job: Job) -> dict[str, inspect.Parameter]:
    return dict(list(inspect.signature(job).parameters.items())[2:])
