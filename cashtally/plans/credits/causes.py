"""Root causes of breaks, based on analyst verdicts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cashtally.books import Books, Source
from cashtally.functions.money import total_or_zero
from cashtally.functions.times import ALL_DATES, month_of
from cashtally.operators.joins import bloom_prefilter, union_by_name
from cashtally.plans.credits.breaks import credit_gap, union_requests_and_credits


def break_cause_report(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate breaks that have a verdict by month and cause, with their outstanding amounts.

    Each request counts once, under the cause from `get_latest_verdict`, and is `disputed` if its
    verdicts differ. The month is the request month, or null if the ID has no dated request.
    """
    books = Books.open(spark, source)
    verdicts, gap = books.verdicts(), F.col("gap")
    transactions = bloom_prefilter(
        union_requests_and_credits(books.requests(ALL_DATES), books.credits()),
        verdicts,
        "log_id",
    )
    return (
        union_by_name(transactions, verdicts)
        .groupBy("log_id")
        .agg(
            month_of(F.min("log_date_time")).alias("report_month"),
            get_latest_verdict().alias("confirmed_cause"),
            (F.min("cause") != F.max("cause")).alias("disputed"),
            credit_gap(books.profile).alias("gap"),
            F.datediff(F.min("reviewed_at"), F.min("log_date_time")).alias("days"),
        )
        .filter(F.isnotnull("confirmed_cause"))
        .groupBy("report_month", "confirmed_cause")
        .agg(
            F.count("*").alias("breaks"),
            F.count_if("disputed").alias("disputed"),
            total_or_zero(gap, gap > 0).alias("owed_to_agents"),
            total_or_zero(-gap, gap < 0).alias("owed_by_agents"),
            F.avg("days").alias("mean_days_to_verdict"),
        )
    )


def get_latest_verdict(condition: Column | None = None) -> Column:
    """Return an aggregate for the latest cause in `Books.verdicts`, optionally filtered by `condition`.

    Undated verdicts sort as the oldest. Ties go to the cause that sorts last by name.
    """
    is_eligible = (
        F.isnotnull("cause") if condition is None else F.isnotnull("cause") & condition
    )
    return F.max(F.when(is_eligible, F.struct("reviewed_at", "cause")))["cause"]
