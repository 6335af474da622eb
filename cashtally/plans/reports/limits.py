"""Daily minimums and maximums, used to check that the bank enforces its per-card limits."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cashtally import defaults
from cashtally.books import Books, Source
from cashtally.functions.columns import nulls_last
from cashtally.functions.money import total
from cashtally.functions.times import Period
from cashtally.profile import Profile
from cashtally.sinks.tables import overwrite_table

DAY_KEY = ("agg_id", "report_date")
MIN_MAX_COLUMNS = (
    "min_log_id",
    "min_amount",
    "max_log_id",
    "max_amount",
    "max_card_count",
    "max_card_amount",
)


def card_limit_detail(
    spark: SparkSession,
    source: Source,
    *,
    report_date: date = defaults.REPORT_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Report a day's minimum and maximum deposit and the highest per-card count and total.

    The minimum and maximum are computed across all statuses. The day is reported only if each
    belongs to a successful request. Ties are broken by smallest id.
    """
    books = Books.open(spark, source)
    report = (
        compute_daily_min_max(books.requests(Period.day(report_date)), books.profile)
        .filter("reportable")
        .select(
            F.lit(books.profile.service).alias("service"),
            F.col("agg_id").alias("aggregator"),
            *MIN_MAX_COLUMNS,
        )
    )
    return overwrite_table(report, out_dir, "card_limit_detail")


def compute_daily_min_max(requests: DataFrame, profile: Profile) -> DataFrame:
    """Compute `MIN_MAX_COLUMNS` per aggregator and date.

    `reportable` is true if both the minimum and maximum amounts belong to successful requests.
    """
    is_unsuccessful = ~F.coalesce(profile.succeeded, F.lit(False))

    def build_sort_key(sort_value: Column) -> Column:
        """Build a struct that orders by `sort_value`, then successful requests first, then id."""
        fields = (
            sort_value.alias("rank"),
            is_unsuccessful.alias("unsuccessful"),
            *nulls_last("log_id"),
        )
        return F.when(F.isnotnull("amount"), F.struct(*fields))

    card_stats = (
        requests.withColumn("report_date", F.to_date("log_date_time"))
        .groupBy(*DAY_KEY, "card_no")
        .agg(
            F.count("*").alias("requests"),
            total("amount").alias("amount"),
            F.min(build_sort_key(F.col("amount"))).alias("low"),
            F.min(build_sort_key(-F.col("amount"))).alias("high"),
        )
    )
    min_request = F.min("low")
    max_request = F.min("high")
    return card_stats.groupBy(*DAY_KEY).agg(
        min_request["log_id"].alias("min_log_id"),
        min_request["rank"].alias("min_amount"),
        max_request["log_id"].alias("max_log_id"),
        (-max_request["rank"]).alias("max_amount"),
        F.max("requests").alias("max_card_count"),
        F.max("amount").alias("max_card_amount"),
        (~min_request["unsuccessful"] & ~max_request["unsuccessful"]).alias(
            "reportable"
        ),
    )
