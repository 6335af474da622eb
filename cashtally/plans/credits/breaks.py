"""Reconciliation breaks: requests whose credits differ from the successfully deposited amount."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cashtally import defaults
from cashtally.books import Books, Source
from cashtally.functions.columns import first_matching_label
from cashtally.functions.money import difference, shortfall_status, total, total_or_zero
from cashtally.functions.times import ALL_DATES, Period, month_of
from cashtally.operators.joins import skew_join, union_by_name
from cashtally.operators.quantiles import with_rank
from cashtally.profile import Profile
from cashtally.session import materialize

# Inclusive upper bound in days for each age band except the last.
AGE_BANDS = {"0-1": 1, "2-7": 7, "8-30": 30}
OLDEST_BAND = "31+"


def request_break_status(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per request with its credit and bank reconciliation statuses."""
    books = Books.open(spark, source)
    reference_totals = (
        books.requests()
        .groupBy("log_id", "ref_no")
        .agg(
            total_or_zero("amount", books.profile.succeeded).alias("successful"),
            total_or_zero("amount", books.profile.concluded).alias("concluded"),
        )
    )
    with_bank_amounts = skew_join(
        reference_totals, books.cash_per_reference(), "ref_no", "left"
    )
    return (
        union_requests_and_credits(with_bank_amounts, books.credits())
        .groupBy("log_id")
        .agg(
            total("successful").alias("success_amount"),
            total("concluded").alias("net_amount"),
            total_or_zero("credit_amount").alias("credited_amount"),
            total_or_zero("bank_amount").alias("bank_amount"),
        )
        .filter(F.isnotnull("success_amount"))
        .withColumns(
            {
                "credit_status": shortfall_status("credited_amount", "success_amount"),
                "bank_status": shortfall_status("bank_amount", "net_amount"),
            }
        )
    )


def uncredited_deposit_ageing(
    spark: SparkSession, source: Source, *, as_of: date = defaults.MONTH_END
) -> DataFrame:
    """Aggregate successful deposits not fully credited at the end of `as_of` by agent and age band."""
    books = Books.open(spark, source)
    period = Period(last=as_of)
    deposits = books.requests(period).filter(books.profile.succeeded)
    age_days = F.datediff(F.lit(as_of), "request_time")
    age_band = first_matching_label(
        {name: age_days <= max_days for name, max_days in AGE_BANDS.items()},
        OLDEST_BAND,
    )
    return (
        compute_request_gaps(deposits, books.credits(period), books.profile)
        .filter(F.col("gap") > 0)
        .groupBy("client_id", age_band.alias("age_band"))
        .agg(
            F.count("*").alias("open_deposits"),
            total("gap").alias("open_amount"),
            F.to_date(F.min("request_time")).alias("oldest_date"),
        )
    )


def client_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each agent's monthly deposits with their credits, and rank agents by absolute gap.

    A credit is attributed to the month of its request, regardless of when it arrived.
    """
    books = Books.open(spark, source)
    client_totals = (
        compute_request_gaps(books.requests(ALL_DATES), books.credits(), books.profile)
        .groupBy(month_of("request_time").alias("report_month"), "client_id")
        .agg(
            F.count("*").alias("requests"),
            *(
                total(name).alias(name)
                for name in ("success_amount", "credited_amount", "gap")
            ),
            F.count_if(F.col("gap") != 0).alias("broken_requests"),
        )
    )
    return with_rank(
        materialize(client_totals),
        ["report_month"],
        "client_id",
        -F.abs("gap"),
        "gap_rank",
    )


def compute_request_gaps(
    requests: DataFrame, credits: DataFrame, profile: Profile
) -> DataFrame:
    """Return the earliest time, agent and gap (deposits minus credits) for each dated request ID."""
    return (
        union_requests_and_credits(requests, credits)
        .groupBy("log_id")
        .agg(
            F.min("log_date_time").alias("request_time"),
            F.min("client_id").alias("client_id"),
            total_or_zero("amount", profile.succeeded).alias("success_amount"),
            total_or_zero("credit_amount").alias("credited_amount"),
            credit_gap(profile).alias("gap"),
        )
        .filter(F.isnotnull("request_time"))
    )


def union_requests_and_credits(requests: DataFrame, credits: DataFrame) -> DataFrame:
    """Union requests and credits with a non-null `log_id` so that one `groupBy` can match them."""
    return union_by_name(requests, credits).filter(F.isnotnull("log_id"))


def credit_gap(profile: Profile) -> Column:
    """Aggregate `union_requests_and_credits` rows into successful deposits minus credits."""
    return difference(total("amount", profile.succeeded), total("credit_amount"))
