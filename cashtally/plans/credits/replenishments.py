"""Limit replenishment audits: decision-to-credit matching and join fan-out in the tracker."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashtally.books import Books, Source
from cashtally.functions.columns import first_matching_label, sum_counts
from cashtally.functions.money import multiply_amount, total, total_or_zero
from cashtally.functions.times import ALL_DATES, Period
from cashtally.operators.joins import union_by_name


def accept_credit_match(spark: SparkSession, source: Source) -> DataFrame:
    """Match limit decisions to limit credits to find unpaid accepts and unaccepted credits."""
    books = Books.open(spark, source)
    is_accepted = F.col("status").eqNullSafe(books.profile.accepted)
    decisions = (
        books.decisions().distinct().select("log_id", is_accepted.alias("accepted"))
    )
    accept_count = F.col("accepts")
    is_paid = F.col("credit_rows") > 0
    outcome = first_matching_label(
        {
            "paid": is_paid & (accept_count == 1),
            "paid_after_repeated_accept": is_paid & (accept_count > 1),
            "paid_unaccepted": is_paid,
            "accepted_unpaid": accept_count > 0,
        },
        "not_accepted",
    )
    return (
        union_by_name(decisions, books.limit_credits().filter(books.profile.service_id))
        .groupBy(F.col("log_id").alias("txn_id"))
        .agg(
            F.count_if("accepted").alias("accepts"),
            F.count_if(~F.col("accepted")).alias("other_decisions"),
            F.count("route").alias("credit_rows"),
            total_or_zero("credit_amount").alias("credit_amount"),
        )
        .withColumn("outcome", outcome)
    )


def replenishment_fanout_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Measure how much repeated accepts and request rows inflate the tracker's daily total."""
    books = Books.open(spark, source)
    weight = F.col("weight")
    return (
        compute_weighted_credits(books, ALL_DATES)
        .groupBy("report_date")
        .agg(
            sum_counts("credit_rows").alias("credit_rows"),
            total_or_zero("amount").alias("ledger_amount"),
            total_or_zero("amount", weight == 0).alias("unmatched_amount"),
            total_or_zero("tracked_amount").alias("tracked_amount"),
            sum_counts(F.when(weight > 1, F.col("credit_rows"))).alias("inflated_rows"),
        )
        .withColumn(
            "inflation", F.expr("tracked_amount - ledger_amount + unmatched_amount")
        )
    )


def compute_weighted_credits(
    books: Books, period: Period, aggregator: str | None = None
) -> DataFrame:
    """Aggregate deposit limit credits by id and `report_date`, weighted by join fan-out.

    `tracked_amount` is the amount shown in reports, which count a credit once per combination of
    same-day accept and request row, optionally filtered to one `aggregator`. This `weight` is
    computed as a product of counts, without generating the combinations.
    """
    credits = books.limit_credits(period).withColumn(
        "report_date", F.to_date("credit_time")
    )
    accepts = (
        books.accepts(period)
        .distinct()
        .withColumn("report_date", F.to_date("txn_date_time"))
    )
    daily_credits = (
        union_by_name(credits.filter(books.profile.service_id), accepts)
        .groupBy("log_id", "report_date")
        .agg(
            F.count("route").alias("credit_rows"),
            total("credit_amount").alias("amount"),
            F.count("status").alias("accepts"),
        )
        .filter(F.col("credit_rows") > 0)
    )
    # Reuse shared counts from a covering period. Otherwise use raw rows to save an aggregation.
    if covering_period := next(filter(period.lies_in, books.counted), None):
        request_counts = books.request_counts(covering_period)
    else:
        request_counts = books.credited_requests(period, books.table("request_log"))
        request_counts = request_counts.withColumn("count", F.lit(1))
    if aggregator is not None:
        request_counts = request_counts.filter(F.col("agg_id") == aggregator)
    request_counts = request_counts.groupBy("log_id").agg(F.sum("count").alias("count"))
    weight = F.col("accepts").cast("decimal(19,0)") * F.coalesce("count", F.lit(0))
    # No skew handling needed: after aggregation, even a hot key has only one row per date.
    return (
        daily_credits.join(request_counts, "log_id", "left")
        .withColumn("weight", weight)
        .withColumn("tracked_amount", multiply_amount("amount", "weight"))
    )
