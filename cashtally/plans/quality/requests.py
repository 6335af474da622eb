"""Internal consistency checks for the request log."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cashtally import defaults
from cashtally.books import Books, Source
from cashtally.functions.columns import first_matching_label
from cashtally.functions.times import Period


def request_lifecycle_audit(
    spark: SparkSession, source: Source, *, as_of: date = defaults.MONTH_END
) -> DataFrame:
    """List requests with an invalid status history or no terminal status.

    A request may start as pending, then succeeds or fails, and only a success can be reversed.
    Reports do not validate this, so any other sequence omits or double-counts amounts. A request
    is stuck if it was first logged before `as_of` and is still pending at the end of that day.
    """
    books = Books.open(spark, source)
    profile = books.profile
    status = F.col("processing_status")
    log_time = F.col("log_date_time")

    def get_status_time(status_code: str) -> Column:
        return F.when(status == status_code, log_time)

    terminal_codes = (profile.success, profile.failure, profile.reversed)
    succeeded_at, failed_at, reversed_at = (
        F.min(get_status_time(code)) for code in terminal_codes
    )
    completed_at = F.least(succeeded_at, failed_at)
    finding = first_matching_label(
        {
            "unknown_status": F.count_if(status.isin(*terminal_codes, profile.pending))
            < F.count("*"),
            "reversed_without_success": reversed_at.isNotNull() & succeeded_at.isNull(),
            "reversed_before_success": reversed_at < succeeded_at,
            "succeeded_and_failed": succeeded_at.isNotNull() & failed_at.isNotNull(),
            "pending_after_final": F.max(get_status_time(profile.pending))
            > completed_at,
            "stuck_pending": completed_at.isNull()
            & (F.to_date(F.min(log_time)) < as_of),
        }
    )
    return (
        books.requests(Period(last=as_of))
        .filter(F.isnotnull("log_id"))
        .groupBy("log_id")
        .agg(
            F.min(log_time).alias("first_seen"),
            F.max(log_time).alias("last_seen"),
            F.count("*").alias("log_rows"),
            F.max("amount").alias("amount"),
            finding.alias("finding"),
        )
        .filter(F.isnotnull("finding"))
    )
