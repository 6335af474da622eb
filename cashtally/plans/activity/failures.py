"""Retry and outage analysis for failed deposits."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cashtally.books import Books, Source
from cashtally.functions.columns import first_matching_label, present, sum_counts
from cashtally.functions.money import total, total_or_zero
from cashtally.functions.times import ALL_DATES, HOUR, floor_time
from cashtally.operators.joins import skew_join
from cashtally.operators.timeline import Running, Timeline


def retry_chains(
    spark: SparkSession, source: Source, *, max_pause: timedelta = timedelta(minutes=15)
) -> DataFrame:
    """Sessionize repeated deposit attempts into retry chains and count their successes.

    Rows with the same card and amount form a chain as long as consecutive rows are at most
    `max_pause` apart. Multiple successes suggest that the agent received a duplicate credit.
    """
    books = Books.open(spark, source)
    deposit_key = ("card_no", "amount")
    status_events = (
        books.table("request_log", ALL_DATES)
        .filter(present("log_id", *deposit_key))
        .groupBy(*deposit_key, F.col("log_date_time").alias("time"), "log_id")
        .agg(
            F.bool_or(books.profile.failed).alias("failed"),
            F.bool_or(books.profile.succeeded).alias("succeeded"),
        )
    )
    is_chain_start = F.isnull("previous") | (
        F.col("time") - F.col("previous") > max_pause
    )
    attempts = (
        Timeline.of(status_events, deposit_key, ["time", "log_id"])
        .add(previous=Running.max("time", "before"))
        .add(started_at=Running.max(F.when(is_chain_start, F.col("time"))))
        .rows.groupBy(*deposit_key, "started_at", "log_id")
        .agg(*(F.max(name).alias(name) for name in ("time", "failed", "succeeded")))
    )
    successes = F.col("successes")
    outcome = first_matching_label(
        {"abandoned": successes == 0, "recovered": successes == 1}, "multiple_successes"
    )
    return (
        attempts.groupBy(*deposit_key, "started_at")
        .agg(
            F.max("time").alias("ended_at"),
            F.count("*").alias("attempts"),
            F.count_if("failed").alias("failures"),
            F.count_if("succeeded").alias("successes"),
        )
        .filter((F.col("attempts") > 1) & (F.col("failures") > 0))
        .withColumn("outcome", outcome)
    )


def failure_outages(
    spark: SparkSession, source: Source, *, min_requests: int = 3
) -> DataFrame:
    """Find runs of consecutive clock hours in which an aggregator's failure rate is at least 50%."""
    books = Books.open(spark, source)
    is_failed = books.profile.failed
    hourly_by_reason = (
        books.table("request_log", ALL_DATES)
        .filter(F.isnotnull("agg_id"))
        .groupBy(
            "agg_id",
            floor_time("log_date_time", HOUR).alias("hour"),
            F.when(is_failed, F.col("processing_desc")).alias("reason"),
        )
        .agg(
            F.count("*").alias("requests"),
            F.count_if(is_failed).alias("failures"),
            total("amount", is_failed).alias("amount"),
        )
    )
    # Window partitions stay small: at most one row per calendar hour.
    hourly_window = Window.partitionBy("agg_id").orderBy("hour")
    is_consecutive = F.lag("hour").over(hourly_window).eqNullSafe(F.col("hour") - HOUR)
    outage_hours = (
        hourly_by_reason.groupBy("agg_id", "hour")
        .agg(
            sum_counts("requests").alias("requests"),
            sum_counts("failures").alias("failures"),
        )
        .filter(
            (F.col("requests") >= min_requests)
            & (F.col("failures") * 2 >= F.col("requests"))
        )
        .withColumn("start", F.when(~is_consecutive, F.col("hour")))
        .select(
            "agg_id", "hour", F.max("start").over(hourly_window).alias("started_at")
        )
    )
    reason_sort_key = F.when(
        F.isnotnull("reason"), F.struct(-F.col("failures"), "reason")
    )
    return (
        skew_join(hourly_by_reason, outage_hours, ["agg_id", "hour"])
        .groupBy("agg_id", "started_at", "reason")
        .agg(
            F.max("hour").alias("hour"),
            *(F.sum(name).alias(name) for name in ("requests", "failures", "amount")),
        )
        .groupBy("agg_id", "started_at")
        .agg(
            (F.max("hour") + HOUR).alias("ended_at"),
            sum_counts("requests").alias("request_count"),
            sum_counts("failures").alias("failed_count"),
            total_or_zero("amount").alias("failed_amount"),
            F.min(reason_sort_key)["reason"].alias("top_reason"),
        )
    )
