"""Daily totals for each source."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashtally import defaults
from cashtally.books import Books, Source
from cashtally.functions.money import total
from cashtally.functions.times import Period
from cashtally.plans.credits.replenishments import compute_weighted_credits
from cashtally.sinks.tables import overwrite_table

REQUEST_SUMMARY_COLUMNS = (
    "report_date",
    "amount",
    "agg_id",
    "processing_status",
    "processing_desc",
)


def request_log_summary(
    spark: SparkSession,
    source: Source,
    *,
    report_date: date = defaults.REPORT_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Sum the aggregator's requests for one day by status and description."""
    totals = compute_request_totals(Books.open(spark, source), Period.day(report_date))
    return overwrite_table(
        totals.select(*REQUEST_SUMMARY_COLUMNS), out_dir, "request_log_summary"
    )


def ledger_summary(
    spark: SparkSession,
    source: Source,
    *,
    report_date: date = defaults.REPORT_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Sum one day's recharges, charges and charge reversals by comment and direction."""
    totals = compute_ledger_totals(Books.open(spark, source), Period.day(report_date))
    return overwrite_table(totals.drop("row_count"), out_dir, "ledger_summary")


def bank_statement_summary(
    spark: SparkSession,
    source: Source,
    *,
    report_date: date = defaults.REPORT_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Sum one day's bank deposits, deduplicated by card and deposit second."""
    totals = compute_bank_totals(Books.open(spark, source), Period.day(report_date))
    return overwrite_table(
        totals.select("amount", "report_date"), out_dir, "bank_statement_summary"
    )


def replenishment_summary(
    spark: SparkSession,
    source: Source,
    *,
    report_date: date = defaults.REPORT_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Sum one day's accepted limit replenishments for the aggregator's deposits.

    A credit is counted once for each pair of accept and request rows with its ID. The result is
    empty if the day has no such credits. `replenishment_reason` holds the aggregator ID.
    """
    books = Books.open(spark, source)
    summary = (
        compute_weighted_credits(
            books, Period.day(report_date), books.profile.aggregator
        )
        .filter(F.col("weight") > 0)
        .agg(total("tracked_amount").alias("amount"), F.count("*").alias("ids"))
        .filter(F.col("ids") > 0)
        .select(
            "amount",
            F.lit(books.profile.accepted).alias("replenishment_status"),
            F.lit(books.profile.aggregator).alias("replenishment_reason"),
        )
    )
    return overwrite_table(summary, out_dir, "replenishment_summary")


def compute_request_totals(books: Books, period: Period) -> DataFrame:
    """Count and sum the aggregator's requests by date, status and description."""
    group_cols = ("agg_id", "processing_status", "processing_desc")
    return _compute_daily_totals(
        books.requests(period), "log_date_time", "amount", *group_cols
    )


def compute_ledger_totals(books: Books, period: Period) -> DataFrame:
    """Count and sum the ledger's deposit entries by date, comment and direction."""
    entries = books.table("wallet_ledger", period).filter(books.profile.deposit_entry)
    return _compute_daily_totals(
        entries, "transfer_date", "amount_transferred", "comments", "trans_type"
    )


def compute_bank_totals(books: Books, period: Period) -> DataFrame:
    """Count and sum bank deposits by date."""
    return _compute_daily_totals(
        books.deposits(period), "deposit_second", "transaction_amount"
    )


def _compute_daily_totals(
    df: DataFrame, time_col: str, amount_col: str, *group_cols: str
) -> DataFrame:
    return df.groupBy(F.to_date(time_col).alias("report_date"), *group_cols).agg(
        F.count("*").alias("row_count"), total(amount_col).alias("amount")
    )
