"""Backfill history tables, partitioned by report date, in a single pass over the sources.

Each job overwrites the partitions from `first_date` to `last_date` (by default, all dates in the
sources), leaves other partitions unchanged, and returns the full history table.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cashtally import defaults
from cashtally.books import Books, Source
from cashtally.functions.times import Period
from cashtally.operators.joins import union_by_name
from cashtally.plans.reports.limits import compute_daily_min_max
from cashtally.plans.reports.summaries import (
    REQUEST_SUMMARY_COLUMNS,
    compute_bank_totals,
    compute_ledger_totals,
    compute_request_totals,
)
from cashtally.plans.reports.tracker import tracker_rows
from cashtally.session import resolve_output_dir
from cashtally.sinks.tables import PartitionedTable


def tracker_backfill(
    spark: SparkSession,
    source: Source,
    *,
    first_date: date | None = None,
    last_date: date | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Rebuild the daily tracker for every date that has a request."""
    period = Period(first_date, last_date)
    tracker_df = tracker_rows(Books.open(spark, source), period)
    history = _history(tracker_df, out_dir, "tracker_history")
    history.replace_partitions(
        tracker_df, period.days(), keep=F.col("request_count") > 0
    )
    return history.read()


def card_limit_backfill(
    spark: SparkSession,
    source: Source,
    *,
    first_date: date | None = None,
    last_date: date | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Rebuild the card limit detail for every aggregator and date."""
    books = Books.open(spark, source)
    period = Period(first_date, last_date)
    requests_df = books.table("request_log", period).filter(F.isnotnull("agg_id"))
    min_max_df = compute_daily_min_max(requests_df, books.profile)
    history = _history(min_max_df.drop("reportable"), out_dir, "card_limit_history")
    history.replace_partitions(min_max_df, period.days(), keep=F.col("reportable"))
    return history.read()


def summary_backfill(
    spark: SparkSession,
    source: Source,
    *,
    first_date: date | None = None,
    last_date: date | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Rebuild the request, ledger and bank summaries for every date as one long-format table."""
    books = Books.open(spark, source)
    period = Period(first_date, last_date)
    null_string = F.lit(None).cast("string")

    def to_long_format(
        report: str, totals_df: DataFrame, *labels: Column | str
    ) -> DataFrame:
        return totals_df.select(
            F.lit(report), "report_date", *labels, "row_count", "amount"
        ).toDF("report", "report_date", "category", "detail", "row_count", "amount")

    summary_df = union_by_name(
        to_long_format(
            "request",
            compute_request_totals(books, period),
            "processing_status",
            "processing_desc",
        ),
        to_long_format(
            "ledger", compute_ledger_totals(books, period), "comments", "trans_type"
        ),
        to_long_format(
            "bank", compute_bank_totals(books, period), null_string, null_string
        ),
    )
    history = _history(summary_df, out_dir, "summary_history")
    history.replace_partitions(summary_df, period.days())
    return history.read()


def append_request_history(
    spark: SparkSession,
    source: Source,
    *,
    first_date: date | None = None,
    last_date: date | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Add request summaries for a date range to the history, overwriting dates already loaded."""
    period = Period(first_date, last_date)
    summary_df = compute_request_totals(Books.open(spark, source), period).select(
        *REQUEST_SUMMARY_COLUMNS
    )
    history = _history(summary_df, out_dir, "request_history")
    history.replace_partitions(summary_df, period.days())
    return history.read()


def report_history_append(
    spark: SparkSession,
    source: Source,
    *,
    split_date: date = defaults.NEXT_MONTH,
    restated_date: date = defaults.REPORT_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Load the request history before `split_date`, then from it onward, then restate one date."""
    out_dir = resolve_output_dir(spark, out_dir)
    for period in (
        Period.before(split_date),
        Period(first=split_date),
        Period.day(restated_date),
    ):
        history_df = append_request_history(
            spark,
            source,
            first_date=period.first,
            last_date=period.last,
            out_dir=out_dir,
        )
    return history_df


def _history(df: DataFrame, out_dir: str | None, table_name: str) -> PartitionedTable:
    return PartitionedTable.like(df, out_dir, table_name, "report_date")
