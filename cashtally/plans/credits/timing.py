"""Latency from a request to its decision, credit and bank row."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cashtally.books import Books, Source
from cashtally.functions.times import ALL_DATES, HOUR, to_micros
from cashtally.operators.calendar import fill_calendar, cumulative_total
from cashtally.operators.joins import skew_join
from cashtally.operators.quantiles import exact_percentiles
from cashtally.plans.credits.breaks import union_requests_and_credits
from cashtally.session import materialize

ROUTES = ["wallet", "limit"]
LATENCY_PERCENTILES = {"p50_us": 50, "p95_us": 95, "p99_us": 99, "max_us": 100}


def cross_day_matches(spark: SparkSession, source: Source) -> DataFrame:
    """List requests whose credit or bank row falls on a different date.

    A single-day report shows each of these as two false-positive reconciliation breaks.
    """
    books = Books.open(spark, source)
    bank_times = (
        books.table("bank_statement")
        .groupBy(F.col("transaction_id").alias("ref_no"))
        .agg(F.min("transaction_date").alias("bank_time"))
    )
    first_log_time = F.min("log_date_time").alias("log_date_time")
    references = (
        books.requests(ALL_DATES).groupBy("log_id", "ref_no").agg(first_log_time)
    )
    requests = skew_join(references, bank_times, "ref_no", "left")
    time_diff = F.abs(F.col("counterpart_time") - F.col("request_time"))
    return (
        _get_earliest_times(requests, books.credits(), F.min("bank_time").alias("bank"))
        .unpivot(
            ["log_id", "request_time"],
            [*ROUTES, "bank"],
            "counterpart",
            "counterpart_time",
        )
        .select(
            "log_id",
            "counterpart",
            "request_time",
            "counterpart_time",
            F.datediff("counterpart_time", "request_time").alias("days_apart"),
            (time_diff <= HOUR).alias("near_midnight"),
        )
        .filter(F.col("days_apart") != 0)
    )


def credit_latency(spark: SparkSession, source: Source) -> DataFrame:
    """Compute exact deposit-to-credit latency percentiles in microseconds, by day and route."""
    books = Books.open(spark, source)
    deposits = books.requests(ALL_DATES).filter(books.profile.succeeded)
    latency_counts = (
        _get_earliest_times(deposits, books.credits())
        .unpivot("request_time", ROUTES, "route", "credit_time")
        .filter(F.isnotnull("credit_time"))
        .groupBy(
            F.to_date("request_time").alias("request_date"),
            "route",
            (to_micros("credit_time") - to_micros("request_time")).alias("latency"),
        )
        .count()
    )
    return exact_percentiles(
        materialize(latency_counts),
        ["request_date", "route"],
        "latency",
        LATENCY_PERCENTILES,
    ).withColumnRenamed("count", "credited")


def limit_decision_backlog(
    spark: SparkSession, source: Source, *, target: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Count requested, decided, late and pending limit replenishments per day.

    A replenishment is pending from its first log row until its first timestamped accept or reject,
    and the agent cannot use the deposit until then. A decision is late if it took longer than
    `target`. If no decision has a timestamp, the first one counts as `decided_untimed` on the date
    of its log row.
    """
    books = Books.open(spark, source)
    is_final = F.col("status").isin(books.profile.accepted, books.profile.rejected)
    requested_at = F.min("txn_date_time")
    decided_at = F.min(F.when(is_final, F.col("accept_date_time")))
    fallback_time = F.when(
        decided_at.isNull(), F.min(F.when(is_final, F.col("txn_date_time")))
    )
    step = F.col("step")
    daily_counts = (
        books.decisions(ALL_DATES)
        .groupBy("log_id")
        .agg(
            requested_at.alias("asked"),
            # The timestamps come from different clocks, so clamp to avoid a negative wait.
            F.when(decided_at.isNotNull(), F.greatest(requested_at, decided_at)).alias(
                "decided"
            ),
            fallback_time.alias("untimed"),
            (decided_at - requested_at > target).alias("late"),
        )
        .unpivot("late", ["asked", "decided", "untimed"], "step", "time")
        .filter(F.isnotnull("time"))
        .groupBy(F.to_date("time").alias("report_date"))
        .agg(
            F.count_if(step == "asked").alias("asked"),
            F.count_if(step == "decided").alias("decided"),
            F.count_if((step == "decided") & F.col("late")).alias("decided_late"),
            F.count_if(step == "untimed").alias("decided_untimed"),
        )
    )
    backlog = cumulative_total(
        F.expr("asked - decided - decided_untimed"), "report_date"
    )
    return (
        fill_calendar(daily_counts, "report_date")
        .fillna(0)
        .withColumn("waiting", backlog)
    )


def _get_earliest_times(
    requests: DataFrame, credits: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Return each request id's earliest `request_time` and earliest credit time per route."""
    route = F.col("route")
    credit_time = F.col("credit_time")
    first_credit_times = (
        F.min(F.when(route == name, credit_time)).alias(name) for name in ROUTES
    )
    return (
        union_requests_and_credits(requests, credits)
        .groupBy("log_id")
        .agg(
            F.min("log_date_time").alias("request_time"),
            *first_credit_times,
            *extra_aggs
        )
        .filter(F.isnotnull("request_time"))
    )
