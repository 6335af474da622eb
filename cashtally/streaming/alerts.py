"""Event-time alerts that are updated or retracted when late data arrives."""

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashtally import defaults
from cashtally.books import Books, Source
from cashtally.functions.money import total
from cashtally.functions.times import ALL_DATES
from cashtally.operators.joins import union_by_name
from cashtally.operators.neighbours import with_counterpart
from cashtally.operators.timeline import Running, Timeline
from cashtally.session import resolve_output_dir
from cashtally.streaming.journal import to_events, maintain_derived_table
from cashtally.streaming.runner import AVAILABLE_NOW, TriggerConfig


def stream_uncredited_alerts(
    spark: SparkSession,
    source: Source,
    *,
    grace: timedelta = timedelta(minutes=30),
    pace: TriggerConfig = AVAILABLE_NOW,
    out_dir: str | None = None,
) -> DataFrame:
    """Maintain an alert for every successful deposit that has no credit within the grace period.

    An alert is written as soon as its deposit is processed and retracted when a credit timestamped
    within the grace period arrives. Alerts still open after `due_by` require action.
    """
    table_names = ("request_log", "wallet_ledger", "limit_credit_ledger")
    books = pace.streaming(Books.open(spark, source), *table_names)
    deposits_df = (
        books.requests(ALL_DATES)
        .filter(books.profile.succeeded)
        .selectExpr("log_id", "log_date_time AS time", "false AS is_credit")
    )
    credits_df = books.credits(ALL_DATES).selectExpr(
        "log_id", "credit_time AS time", "true AS is_credit"
    )

    def build_alerts(events_df: DataFrame) -> DataFrame:
        flagged_df = with_counterpart(
            events_df, ["log_id"], "time", "is_credit", grace, "serial"
        )
        uncredited_df = flagged_df.filter("NOT is_credit AND NOT has_counterpart")
        event_time = F.col("time")
        time_columns = (
            event_time.alias("request_time"),
            (event_time + grace).alias("due_by"),
        )
        return uncredited_df.select("log_id", *time_columns, "report_date").distinct()

    return maintain_derived_table(
        to_events(union_by_name(deposits_df, credits_df), "log_id"),
        build_alerts,
        ["log_id"],
        name="uncredited_alerts",
        out_dir=resolve_output_dir(spark, out_dir),
        pace=pace,
        books=books,
        reach=grace,
    ).drop("report_date")


def stream_card_limit_alerts(
    spark: SparkSession,
    source: Source,
    *,
    amount_limit: Decimal = defaults.DAILY_AMOUNT_LIMIT,
    pace: TriggerConfig = AVAILABLE_NOW,
    out_dir: str | None = None,
) -> DataFrame:
    """Maintain one alert per card and day whose successful deposit total exceeds `amount_limit`."""
    books = pace.streaming(Books.open(spark, source), "request_log")
    deposits_df = (
        books.requests(ALL_DATES)
        .filter(books.profile.succeeded & (F.col("amount") > 0))
        .selectExpr("card_no", "log_date_time AS time", "amount")
    )
    group_keys = ["card_no", "report_date"]

    def build_alerts(events_df: DataFrame) -> DataFrame:
        totals_by_time_df = events_df.groupBy(*group_keys, "time").agg(
            total("amount").alias("amount")
        )
        return (
            Timeline.of(totals_by_time_df, group_keys, ["time"])
            .add(running=Running.sum("amount"))
            .rows.filter(F.col("running") > amount_limit)
            .groupBy(*group_keys)
            .agg(
                F.min("time").alias("crossed_at"),
                F.min("running").alias("total_at_crossing"),
                F.max("running").alias("day_total"),
            )
        )

    return maintain_derived_table(
        to_events(deposits_df, "card_no"),
        build_alerts,
        group_keys,
        name="card_limit_alerts",
        out_dir=resolve_output_dir(spark, out_dir),
        pace=pace,
        books=books,
        amount_limit=amount_limit,
    )
