"""Month-end reports for management and auditors."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cashtally.books import Books, Source
from cashtally.functions.columns import sum_counts
from cashtally.functions.money import total, total_or_zero
from cashtally.functions.times import ALL_DATES, month_of
from cashtally.operators.calendar import cumulative_total
from cashtally.operators.timeline import Running, Timeline


def request_status_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate requests by status per aggregator and day, with monthly and overall totals."""
    books = Books.open(spark, source)
    profile = books.profile
    amount_filters = {
        "success_amount": profile.succeeded,
        "failed_amount": profile.failed,
        "other_amount": ~F.coalesce(profile.concluded, F.lit(False)),
    }
    # Pre-aggregate by card and day, because the rollup expands each input row into four.
    card_days = (
        books.table("request_log", ALL_DATES)
        .groupBy("agg_id", F.to_date("log_date_time").alias("report_date"), "card_no")
        .agg(
            F.count("*").alias("requests"),
            *(
                total("amount", condition).alias(name)
                for name, condition in amount_filters.items()
            ),
        )
        .withColumn("report_month", month_of("report_date"))
    )
    rollup_columns = ("agg_id", "report_month", "report_date")
    grain = F.lit(["day", "month", "aggregator", "all"])[F.bit_count(F.grouping_id())]
    totals = card_days.rollup(*rollup_columns).agg(
        grain.alias("grain"),
        sum_counts("requests").alias("request_count"),
        *(total_or_zero(name).alias(name) for name in amount_filters),
        F.count_distinct("card_no").alias("active_cards"),
    )
    return totals.select(
        "grain", *rollup_columns, "request_count", *amount_filters, "active_cards"
    )


def audit_sample(
    spark: SparkSession,
    source: Source,
    *,
    start: Decimal = Decimal("250000.00"),
    interval: Decimal = Decimal("500000.00"),
) -> DataFrame:
    """Draw a reproducible monetary-unit sample of successful deposits.

    Amounts are accumulated in time order, with sampling points at `start` and every `interval`
    after it. A deposit is selected if its cumulative range contains a sampling point, so larger
    deposits are more likely to be selected.
    """
    if interval <= 0:
        raise ValueError(f"the sampling interval must be positive, not {interval}")
    books = Books.open(spark, source)
    deposits = (
        books.requests(ALL_DATES)
        .filter(books.profile.succeeded & (F.col("amount") > 0) & F.isnotnull("log_id"))
        .groupBy("log_id")
        .agg(
            F.min("log_date_time").alias("request_time"),
            total("amount").alias("amount"),
        )
        .withColumn("day", F.to_date("request_time"))
    )
    # One row per calendar date, so this is small enough to broadcast.
    daily_offsets = (
        deposits.groupBy("day")
        .agg(total("amount").alias("amount"))
        .select(
            "day",
            (cumulative_total("amount", "day") - F.col("amount")).alias("earlier_days"),
        )
    )
    daily_timeline = Timeline.of(
        deposits, ["day"], ["request_time", "log_id"], sample_by=["log_id"]
    )

    def count_sample_points(amount: Column) -> Column:
        full_intervals = F.call_function("div", amount - start, F.lit(interval))
        return F.when(amount >= start, full_intervals + 1).otherwise(0)

    running_total = F.col("earlier_days") + F.col("same_day")
    return (
        daily_timeline.add(same_day=Running.sum("amount"))
        .rows.join(F.broadcast(daily_offsets), "day", "left")
        .select(
            "log_id",
            "request_time",
            "amount",
            running_total.alias("cumulative_amount"),
            (
                count_sample_points(running_total)
                - count_sample_points(running_total - F.col("amount"))
            ).alias("hits"),
        )
        .filter(F.col("hits") > 0)
    )
