"""Daily control totals that reconcile logged deposits with agent credits and bank deposits."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashtally import defaults
from cashtally.books import Books, Source
from cashtally.functions.money import difference, amount_or_zero, total, total_or_zero
from cashtally.functions.times import Period
from cashtally.operators.joins import union_by_name
from cashtally.plans.credits.replenishments import compute_weighted_credits
from cashtally.sinks.tables import overwrite_table


def daily_tracker(
    spark: SparkSession,
    source: Source,
    *,
    report_date: date = defaults.REPORT_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Reconcile one day's logged deposits with agent credits and bank deposits.

    Credits should equal the successful deposits. The bank total should equal successful plus failed
    deposits, because the machine may retain the cash from a failed request. The result is empty if
    the day has no requests.
    """
    tracker_df = tracker_rows(Books.open(spark, source), Period.day(report_date))
    return overwrite_table(
        tracker_df.filter(F.col("request_count") > 0), out_dir, "daily_tracker"
    )


def tracker_rows(books: Books, period: Period) -> DataFrame:
    """Return one tracker row per date with activity in any source, even if it has no requests."""
    profile = books.profile
    requests = books.requests(period)
    replenishments = compute_weighted_credits(books, period)
    totals = (
        union_by_name(
            _select_with_report_date(
                requests, "log_date_time", "agg_id", "processing_status", "amount"
            ),
            _select_with_report_date(
                books.recharges(period), "credit_time", "credit_amount"
            ),
            _select_with_report_date(
                books.deposits(period), "deposit_second", "transaction_amount"
            ),
            replenishments.select("report_date", "tracked_amount"),
        )
        .groupBy("report_date")
        .agg(
            F.count("agg_id").alias("request_count"),
            total("amount", profile.succeeded).alias("success_amount"),
            total("amount", profile.failed).alias("failed_amount"),
            total_or_zero("credit_amount").alias("ledger_amount"),
            total_or_zero("tracked_amount").alias("replenishment_amount"),
            total_or_zero("transaction_amount").alias("bank_amount"),
        )
    )
    net_amount = amount_or_zero("success_amount") + amount_or_zero("failed_amount")
    credited_amount = F.col("ledger_amount") + F.col("replenishment_amount")
    return totals.select(
        "report_date",
        "request_count",
        "success_amount",
        "failed_amount",
        net_amount.alias("net_amount"),
        "ledger_amount",
        "replenishment_amount",
        credited_amount.alias("credited_amount"),
        "bank_amount",
        difference("success_amount", credited_amount).alias("diff_credited"),
        difference(net_amount, "bank_amount").alias("diff_bank"),
    )


def _select_with_report_date(df: DataFrame, time: str, *columns: str) -> DataFrame:
    return df.select(F.to_date(time).alias("report_date"), *columns)
