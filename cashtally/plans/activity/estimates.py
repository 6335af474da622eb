"""Approximate metrics from mergeable sketches: one scan, with a shuffle size independent of row count."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cashtally.books import Books, Source
from cashtally.functions.columns import present
from cashtally.functions.money import from_cents, to_cents
from cashtally.functions.times import ALL_DATES, month_of
from cashtally.operators.joins import union_by_name

_HLL_BITS = 14  # standard error 0.8%
_THETA_BITS = 16  # standard error 0.4% of the union
_KLL_K = 16_384  # rank error 0.02%
_MAX_TRACKED_CARDS = 10_000  # count error at most 0.03% of all rows

_DAYS_PER_WEEK = 7
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_active_cards(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each aggregator's distinct cards and agents per day and trailing seven days.

    The seven-day estimate merges the daily HyperLogLog sketches, so each request is read once.
    """
    metric_columns = {"cards": "card_no", "agents": "client_id"}
    daily_sketches = (
        Books.open(spark, source)
        .table("request_log", ALL_DATES)
        .filter(F.isnotnull("agg_id"))
        .groupBy("agg_id", F.to_date("log_date_time").alias("day"))
        .agg(
            F.count("*").alias("requests"),
            *(
                F.hll_sketch_agg(_hash_text(column), _HLL_BITS).alias(name)
                for name, column in metric_columns.items()
            ),
        )
        .withColumn("age", F.explode(F.lit(list(range(_DAYS_PER_WEEK)))))
    )
    is_report_date = F.col("age") == 0
    return (
        daily_sketches.groupBy("agg_id", F.date_add("day", "age").alias("report_date"))
        .agg(
            F.max(F.when(is_report_date, F.col("requests"))).alias("request_count"),
            *(
                F.max(F.when(is_report_date, F.hll_sketch_estimate(name))).alias(name)
                for name in metric_columns
            ),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"{name}_7d")
                for name in metric_columns
            ),
        )
        .filter(F.isnotnull("request_count"))
    )


def approx_amount_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the median and upper quantiles of amounts per aggregator, month and status.

    The KLL sketch stores integer cents, so every estimate is an actual deposit amount.
    """
    sketch = F.kll_sketch_agg_bigint(to_cents("amount"), _KLL_K)
    return (
        Books.open(spark, source)
        .table("request_log", ALL_DATES)
        .filter(F.isnotnull("amount"))
        .groupBy(
            "agg_id",
            month_of("log_date_time").alias("report_month"),
            "processing_status",
        )
        .agg(
            F.count("*").alias("request_count"),
            F.min("amount").alias("min_amount"),
            *(
                from_cents(
                    F.kll_sketch_get_quantile_bigint(sketch, F.lit(quantile))
                ).alias(name)
                for name, quantile in _QUANTILES.items()
            ),
            F.max("amount").alias("max_amount"),
        )
    )


def approx_heavy_cards(
    spark: SparkSession, source: Source, *, share: float = 0.005
) -> DataFrame:
    """Find heavy hitters: cards that account for at least `share` of an aggregator's requests.

    The threshold is set 10% below `share` so that sketch error causes no false negatives.
    """
    if not 0.003 <= share <= 1:
        raise ValueError(
            f"the sketch is accurate for shares from 0.003 to 1, not {share}"
        )
    threshold = share * 0.9
    max_heavy_hitters = int(1 / threshold) + 1
    return (
        Books.open(spark, source)
        .table("request_log")
        .filter(present("agg_id", "card_no"))
        .groupBy("agg_id")
        .agg(
            F.expr(
                f"approx_top_k(card_no, {2 * max_heavy_hitters}, {_MAX_TRACKED_CARDS})"
            ).alias("top"),
            F.count("*").alias("total_requests"),
        )
        .select(
            "agg_id",
            F.inline("top").alias("card_no", "estimated_requests"),
            "total_requests",
        )
        .filter(F.col("estimated_requests") >= F.col("total_requests") * threshold)
    )


def approx_reference_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the daily overlap between log and bank references without running a full match."""
    books = Books.open(spark, source)
    references = union_by_name(
        books.requests(ALL_DATES).selectExpr("log_date_time AS time", "ref_no AS log"),
        books.table("bank_statement", ALL_DATES).selectExpr(
            "transaction_date AS time", "transaction_id AS bank"
        ),
    )
    sketches = (
        references.filter(F.isnotnull("log") | F.isnotnull("bank"))
        .groupBy(F.to_date("time").alias("report_date"))
        .agg(
            F.theta_sketch_agg(_hash_text("log"), _THETA_BITS).alias("log"),
            F.theta_sketch_agg(_hash_text("bank"), _THETA_BITS).alias("bank"),
        )
    )
    log_count = F.theta_sketch_estimate("log")
    bank_count = F.theta_sketch_estimate("bank")
    overlap_count = F.theta_sketch_estimate(F.theta_intersection("log", "bank"))
    return sketches.select(
        "report_date",
        log_count.alias("log_references"),
        bank_count.alias("bank_references"),
        F.least(overlap_count, log_count, bank_count).alias("shared_references"),
    )


def _hash_text(column: str) -> Column:
    """Hash non-null values so that sketches count empty strings, which they otherwise skip."""
    return F.when(F.isnotnull(column), F.xxhash64(column))
