"""Land bank statement files as typed tables. Invalid lines are quarantined, never dropped."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashtally import defaults
from cashtally.books import Books, Source
from cashtally.functions.times import DAY, Period
from cashtally.session import materialize, resolve_output_dir, run_concurrently
from cashtally.sinks.tables import PartitionedTable, overwrite_table
from cashtally.sources.statements import (
    HEADER,
    Layout,
    parse_lines,
    get_rejected_lines,
    get_valid_lines,
)
from cashtally.sources.workbooks import parse_workbooks


class MissingStatementError(FileNotFoundError):
    """The bank statement was not found at the path expected by the daily run."""


class UnreadableStatementError(ValueError):
    """A delivered statement file cannot be decoded, so its deposits would appear to be missing."""


def statement_landing(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = defaults.RUN_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Overwrite the staging table with the previous day's statement, delivered on the run date.

    All matching files are read. If there are none, or one cannot be decoded, the job fails
    without writing anything.
    """
    return stage(
        delivered_lines(Books.open(spark, source), run_date),
        resolve_output_dir(spark, out_dir),
    )


def statement_rejects(
    spark: SparkSession, source: Source, *, out_dir: str | None = None
) -> DataFrame:
    """Validate all statement files and quarantine invalid lines with their location and reason."""
    parsed_df = parse_lines(Books.open(spark, source).statement_lines())
    return overwrite_table(get_rejected_lines(parsed_df), out_dir, "statement_rejects")


def statement_backfill(
    spark: SparkSession,
    source: Source,
    *,
    first_date: date | None = None,
    last_date: date | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Backfill archived statement files by business date, including late and corrected files.

    Only partitions for the loaded business dates are overwritten. Returns the full table.
    """
    books = Books.open(spark, source)
    in_period = Period(first_date, last_date).holds(books.layout.business_date)
    lines_df = books.layout.with_file_dates(books.statement_lines(wanted=in_period))
    return _land_by_date(lines_df, resolve_output_dir(spark, out_dir))


def land_workbooks(
    workbooks_df: DataFrame, out_dir: str | None = None, layout: Layout = Layout()
) -> DataFrame:
    """Like `statement_backfill`, for spreadsheets given as `file_path` and binary `content`."""
    lines_df = layout.with_file_dates(materialize(parse_workbooks(workbooks_df)))
    return _land_by_date(
        lines_df, resolve_output_dir(workbooks_df.sparkSession, out_dir)
    )


def delivered_lines(books: Books, run_date: date) -> DataFrame:
    """Return the statement lines due on `run_date`; raise if they are missing or unreadable."""
    lines_df = books.statement_lines(run_date)
    if not check_readable(lines_df):
        raise MissingStatementError(
            f"no statement for {run_date - DAY} came on {run_date}"
        )
    return lines_df


def check_readable(lines_df: DataFrame) -> bool:
    """Return whether any lines exist. Raise `UnreadableStatementError` for an undecodable file."""
    status_df = lines_df.select(F.isnotnull("line_text").alias("readable"), "file_path")
    first_row = status_df.orderBy("readable", "file_path").first()
    if first_row and not first_row.readable:
        raise UnreadableStatementError(f"{first_row.file_path} cannot be decoded")
    return first_row is not None


def stage(lines_df: DataFrame, out_dir: str) -> DataFrame:
    """Overwrite the staging and rejects tables from `lines_df` and return the staged rows."""
    parsed_df = parse_lines(lines_df)
    staged_df, _ = run_concurrently(
        lines_df.sparkSession,
        [
            lambda: overwrite_table(
                get_valid_lines(parsed_df), out_dir, "statement_landing"
            ),
            lambda: overwrite_table(
                get_rejected_lines(parsed_df), out_dir, "statement_landing_rejects"
            ),
        ],
    )
    return staged_df


def _land_by_date(lines_df: DataFrame, out_dir: str) -> DataFrame:
    parsed_df = parse_lines(lines_df)
    valid_df = get_valid_lines(parsed_df, "business_date", "delivery_date")
    rejected_df = get_rejected_lines(parsed_df, "business_date")
    archive_table = PartitionedTable.like(
        valid_df, out_dir, "statement_archive", "business_date"
    )
    rejects_table = PartitionedTable.like(
        rejected_df, out_dir, "statement_archive_rejects", "business_date"
    )
    run_concurrently(
        lines_df.sparkSession,
        [
            lambda: archive_table.replace_partitions(
                parsed_df, keep=F.isnull("reason")
            ),
            lambda: rejects_table.replace_partitions(
                parsed_df, keep=F.col("reason") != HEADER
            ),
        ],
    )
    return archive_table.read()
