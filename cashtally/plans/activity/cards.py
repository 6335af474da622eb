"""Card usage reports: limit breaches, rolling peaks and outliers."""

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cashtally import defaults
from cashtally.books import Books, Source
from cashtally.functions.columns import first_matching_label, present
from cashtally.functions.money import TOTAL_TYPE, total, total_or_zero
from cashtally.functions.times import ALL_DATES, DAY
from cashtally.operators.joins import bloom_prefilter, skew_join
from cashtally.operators.quantiles import with_median_and_mad
from cashtally.operators.timeline import Running, Timeline
from cashtally.session import materialize


def card_limit_breaches(
    spark: SparkSession,
    source: Source,
    *,
    count_limit: int = defaults.DAILY_COUNT_LIMIT,
    amount_limit: Decimal = defaults.DAILY_AMOUNT_LIMIT,
) -> DataFrame:
    """List the cards that exceeded a daily count or amount limit with an aggregator."""
    count_exceeded = F.col("request_count") > count_limit
    amount_exceeded = F.col("amount") > amount_limit
    return (
        Books.open(spark, source)
        .table("request_log", ALL_DATES)
        .filter(present("agg_id", "card_no"))
        .groupBy("agg_id", "card_no", F.to_date("log_date_time").alias("report_date"))
        .agg(
            F.count("*").alias("request_count"),
            total_or_zero("amount").alias("amount"),
            F.count_distinct("client_id").alias("client_count"),
        )
        .filter(count_exceeded | amount_exceeded)
        .withColumn(
            "breach",
            first_matching_label(
                {"both": count_exceeded & amount_exceeded, "count": count_exceeded},
                "amount",
            ),
        )
    )


def limit_splitting_alerts(
    spark: SparkSession,
    source: Source,
    *,
    amount_limit: Decimal = defaults.DAILY_AMOUNT_LIMIT,
) -> DataFrame:
    """Find agents who bypassed the daily amount limit by splitting deposits (structuring).

    The limit applies per channel (card and aggregator). On the days listed, an agent's successful
    deposits were within the limit on each channel but exceeded it in total, so no card shows a
    breach.
    """
    books = Books.open(spark, source)
    return (
        books.table("request_log", ALL_DATES)
        .filter(books.profile.succeeded & (F.col("amount") > 0))
        .filter(present("client_id", "card_no", "agg_id"))
        .groupBy(
            "client_id",
            F.to_date("log_date_time").alias("report_date"),
            "card_no",
            "agg_id",
        )
        .agg(F.count("*").alias("deposits"), total("amount").alias("amount"))
        .groupBy("client_id", "report_date")
        .agg(
            F.count("*").alias("channels"),
            F.sum("deposits").alias("deposits"),
            total("amount").alias("amount"),
            F.max("amount").alias("max_channel_amount"),
        )
        .filter(
            (F.col("amount") > amount_limit)
            & (F.col("max_channel_amount") <= amount_limit)
        )
    )


def card_rolling_peaks(
    spark: SparkSession, source: Source, *, span: timedelta = DAY
) -> DataFrame:
    """Find each card's peak deposit count and amount over a rolling `span` (default 24 hours).

    This catches bursts across midnight that daily limits miss. Each deposit is added to a running
    total at its timestamp and subtracted one `span` later. This takes linear time, whereas a
    sliding window would re-aggregate its entire frame for every row.
    """
    books = Books.open(spark, source)
    enters_window = F.col("enters")
    timestamp = F.col("log_date_time")

    def to_delta(value: Column) -> Column:
        return F.when(enters_window, value).otherwise(-value)

    deltas = (
        books.table("request_log", ALL_DATES)
        .filter(books.profile.succeeded & F.isnotnull("card_no"))
        .withColumn("enters", F.explode(F.lit([True, False])))
        .groupBy(
            "card_no",
            F.when(enters_window, timestamp).otherwise(timestamp + span).alias("time"),
        )
        .agg(
            F.sum(to_delta(F.lit(1))).alias("count_change"),
            total_or_zero(to_delta(F.col("amount"))).alias("amount_change"),
            F.bool_or(enters_window).alias("has_deposit"),
        )
    )
    rolling_totals = Timeline.of(deltas, ["card_no"], ["time"]).add(
        count=Running.sum("count_change"), amount=Running.sum("amount_change")
    )

    def build_peak_aggs(metric: str) -> tuple[Column, Column]:
        peak = F.min(F.struct((-F.col(metric)).alias("negated"), "time"))
        return (-peak["negated"]).alias(f"peak_{metric}"), peak["time"].alias(
            f"peak_{metric}_at"
        )

    return (
        rolling_totals.rows.filter("has_deposit")
        .groupBy("card_no")
        .agg(*build_peak_aggs("count"), *build_peak_aggs("amount"))
    )


def deposit_outliers(
    spark: SparkSession, source: Source, *, min_history: int = 10, threshold: int = 10
) -> DataFrame:
    """Flag deposits whose amount is an outlier for their card, such as typing errors or misuse.

    `score` is the signed distance from the card's median in median absolute deviations (MAD).
    Both statistics are robust to outliers.
    """
    requests = (
        Books.open(spark, source)
        .table("request_log")
        .filter(present("card_no", "amount"))
    )
    deposit_keys = ("card_no", "amount")
    distance = F.col("amount") - F.col("median")
    outliers = materialize(
        with_median_and_mad(
            requests.groupBy(*deposit_keys).count(), ["card_no"], "amount"
        )
        .filter((F.col("size") >= min_history) & (F.col("deviation") > 0))
        .filter(F.abs(distance) > F.col("deviation") * threshold)
    )
    return skew_join(
        bloom_prefilter(requests, outliers, deposit_keys), outliers, deposit_keys
    ).select(
        "log_id",
        "card_no",
        "amount",
        F.col("median").alias("median_amount"),
        F.col("deviation").cast(TOTAL_TYPE),
        (distance.cast("double") / F.col("deviation").cast("double")).alias("score"),
    )
