"""The difference between logged deposits and bank cash, over time and by cause."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cashtally.books import Books, Source
from cashtally.functions.columns import first_matching_label
from cashtally.functions.money import difference, amount_or_zero, total, total_or_zero
from cashtally.functions.times import ALL_DATES, month_of
from cashtally.operators.calendar import fill_calendar, cumulative_total
from cashtally.operators.joins import union_by_name


def settlement_position(spark: SparkSession, source: Source) -> DataFrame:
    """Compute daily and cumulative differences between log and bank to show if they clear or grow."""
    daily_totals = (
        _union_requests_and_bank_rows(Books.open(spark, source))
        .groupBy("report_date")
        .agg(total("logged").alias("logged"), total("banked").alias("banked"))
    )
    month_window = Window.partitionBy(month_of("report_date")).orderBy("report_date")
    daily_diff = difference("logged", "banked")
    return fill_calendar(daily_totals, "report_date").select(
        "report_date",
        amount_or_zero("logged").alias("net_amount"),
        amount_or_zero("banked").alias("bank_amount"),
        daily_diff.alias("diff_bank"),
        cumulative_total(daily_diff, "report_date").alias("running_diff"),
        F.sum(daily_diff).over(month_window).alias("month_to_date_diff"),
    )


def tracker_difference_bridge(spark: SparkSession, source: Source) -> DataFrame:
    """Break down each day's difference between log and bank by cause.

    An item is one reference on one date. It is a `timing` difference if the missing side has the
    reference on another date. The differences by cause sum to the day's total difference.
    """
    items = (
        _union_requests_and_bank_rows(Books.open(spark, source))
        .groupBy("reference", "report_date")
        .agg(
            F.bool_or(~F.col("from_bank")).alias("in_log"),
            F.bool_or("from_bank").alias("at_bank"),
            difference(total("logged"), total("banked")).alias("difference"),
        )
    )
    # After aggregation, even a hot reference has only one row per date, which limits window skew.
    reference_window = Window.partitionBy("reference")
    in_both_sources = F.col("in_log") & F.col("at_bank")
    cause = first_matching_label(
        {
            "no_reference": F.isnull("reference"),
            "matched": in_both_sources & (F.col("difference") == 0),
            "amount": in_both_sources,
            "timing": F.bool_or("in_log").over(reference_window)
            & F.bool_or("at_bank").over(reference_window),
            "missing_at_bank": F.col("in_log"),
        },
        "missing_in_log",
    )
    return (
        items.withColumn("cause", cause)
        .groupBy("report_date", "cause")
        .agg(F.count("*").alias("item_count"), total("difference").alias("difference"))
    )


def posting_lag(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate each day's bank deposits by posting lag in days; unposted deposits have a null lag."""
    totals_by_lag = (
        Books.open(spark, source)
        .deposits(ALL_DATES, "request_id", "transaction_date", "fncl_posted_date")
        .groupBy(
            F.to_date("deposit_second").alias("deposit_date"),
            F.datediff("fncl_posted_date", "deposit_second").alias("lag_days"),
        )
        .agg(
            F.count("*").alias("deposits"),
            total_or_zero("transaction_amount").alias("amount"),
        )
    )
    lag_window = Window.partitionBy("deposit_date").orderBy(
        F.asc_nulls_last("lag_days")
    )
    return totals_by_lag.withColumn(
        "cumulative_amount", F.sum("amount").over(lag_window)
    )


def _union_requests_and_bank_rows(books: Books) -> DataFrame:
    """Union concluded requests and eligible bank rows, with common date and reference columns."""
    requests = books.requests(ALL_DATES).filter(books.profile.concluded)
    return union_by_name(
        requests.selectExpr(
            "to_date(log_date_time) AS report_date",
            "ref_no AS reference",
            "amount AS logged",
            "false AS from_bank",
        ),
        books.deposits().selectExpr(
            "to_date(deposit_second) AS report_date",
            "transaction_id AS reference",
            "transaction_amount AS banked",
            "true AS from_bank",
        ),
    )
