"""Waterfall matching: apply the matching rules in order of decreasing confidence."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cashtally import defaults
from cashtally.books import Books, Source
from cashtally.functions.columns import first_matching_label
from cashtally.functions.identifiers import PLACEHOLDER_VALUES, normal_form
from cashtally.functions.money import total_or_zero
from cashtally.functions.times import ALL_DATES
from cashtally.operators.joins import bloom_prefilter, skew_join, union_by_name
from cashtally.operators.pairing import pair_closest
from cashtally.operators.timeline import Running, Timeline
from cashtally.plans.matching.open_items import BANK_COLUMNS
from cashtally.session import materialize

_CARD_AMOUNT_KEY = ("card_no", "amount")
_CARD_AMOUNT_TIME_KEY = (*_CARD_AMOUNT_KEY, "time")


def match_waterfall(
    spark: SparkSession,
    source: Source,
    *,
    tolerance: timedelta = defaults.MATCH_TOLERANCE
) -> DataFrame:
    """Compute the share of each day's bank deposits matched by each rule.

    A deposit matches by `reference` if any of the aggregator's requests has the same reference.
    Each later rule pairs the remaining deposits and requests one-to-one: by `repaired_reference`
    in time order, then by card and amount, closest in time first. `unmatched` deposits need manual
    review, and a shift in the distribution across rules indicates a change in a source feed.
    """
    books = Books.open(spark, source)
    deposits = books.deposits(ALL_DATES, "transaction_date").select(*BANK_COLUMNS)
    deposits = deposits.toDF("ref_no", *_CARD_AMOUNT_TIME_KEY)
    references = books.requests().filter(books.profile.has_reference).select("ref_no")
    deposits = materialize(_flag_exact_matches(deposits, references))
    exact_matches = deposits.filter("exact")
    unmatched = deposits.filter(F.isnull("exact"))

    items = union_by_name(
        unmatched.withColumn("at_bank", F.lit(True)),
        _get_open_requests(books, exact_matches),
    )
    items = materialize(_flag_repaired_matches(materialize(items)))
    remaining = items.filter(~F.col("repaired")).dropna(subset=_CARD_AMOUNT_TIME_KEY)
    bank_rows, requests = (
        remaining.filter(predicate).select(*_CARD_AMOUNT_TIME_KEY)
        for predicate in ("at_bank", "NOT at_bank")
    )
    pairs = pair_closest(
        bank_rows,
        bloom_prefilter(requests, bank_rows, _CARD_AMOUNT_KEY),
        _CARD_AMOUNT_KEY,
        tolerance,
    )

    rules = {
        "reference": F.col("exact"),
        "repaired_reference": F.col("repaired"),
        "card_amount_time": F.isnotnull("partner"),
    }
    daily_deposit_count = F.sum("deposits").over(Window.partitionBy("deposit_date"))
    return (
        union_by_name(
            exact_matches,
            skew_join(items.filter("at_bank"), pairs, _CARD_AMOUNT_TIME_KEY, "left"),
        )
        .withColumns(
            {
                "deposit_date": F.to_date("time"),
                "rule": first_matching_label(rules, "unmatched"),
            }
        )
        .groupBy("deposit_date", "rule")
        .agg(F.count("*").alias("deposits"), total_or_zero("amount").alias("amount"))
        .withColumn("share", F.col("deposits") / daily_deposit_count)
    )


def _flag_exact_matches(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Add an `exact` column: true if the row's `ref_no` is in `lookup_df`, otherwise null."""
    references = lookup_df.select("ref_no").distinct().withColumn("exact", F.lit(True))
    return skew_join(df, references, "ref_no", "left")


def _get_open_requests(books: Books, matched_deposits: DataFrame) -> DataFrame:
    """Return the earliest row of each request that has no reference in `matched_deposits`."""
    requests = books.requests(ALL_DATES).filter(F.isnotnull("log_id"))
    requests = requests.selectExpr(
        "log_id", "log_date_time AS time", "ref_no", *_CARD_AMOUNT_KEY
    ).distinct()
    return (
        _flag_exact_matches(requests, matched_deposits)
        .groupBy("log_id")
        .agg(
            F.min(F.struct("time", "ref_no", *_CARD_AMOUNT_KEY)).alias("first"),
            F.count("exact").alias("used"),
        )
        .filter(F.col("used") == 0)
        .select("log_id", "first.*", F.lit(False).alias("at_bank"))
    )


def _flag_repaired_matches(items: DataFrame) -> DataFrame:
    """Add a `repaired` flag for items paired one-to-one by normalized reference, in time order."""
    items = items.withColumn("form", normal_form("ref_no"))
    has_valid_ref = F.coalesce(~F.col("form").isin(*PLACEHOLDER_VALUES), F.lit(False))
    deposit_flag = F.col("at_bank").cast("int")
    timeline = Timeline.of(
        items.filter(has_valid_ref), ["form"], ["time", "log_id", "card_no"]
    ).add(
        deposits_so_far=Running.sum(deposit_flag),
        requests_so_far=Running.sum(1 - deposit_flag),
        deposits=Running.sum(deposit_flag, "whole"),
        requests=Running.sum(1 - deposit_flag, "whole"),
    )
    is_repaired = F.expr(
        "if(at_bank, deposits_so_far <= requests, requests_so_far <= deposits)"
    )
    return union_by_name(
        timeline.rows.select(*items.columns, is_repaired.alias("repaired")),
        items.filter(~has_valid_ref).withColumn("repaired", F.lit(False)),
    )
