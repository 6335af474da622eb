"""Matching by card, amount and time for rows that cannot be matched by reference."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashtally import defaults
from cashtally.books import Books, Source
from cashtally.functions.money import to_cents
from cashtally.operators.neighbours import as_of_join
from cashtally.operators.pairing import pair_closest
from cashtally.operators.subsets import match_subset_sums
from cashtally.plans.matching.open_items import (
    BANK_COLUMNS,
    ITEM_COLUMNS,
    REQUEST_COLUMNS,
    as_bank_rows,
    get_open_items,
)
from cashtally.session import materialize


def nearest_time_match(
    spark: SparkSession,
    source: Source,
    *,
    tolerance: timedelta = defaults.MATCH_TOLERANCE
) -> DataFrame:
    """Suggest the nearest open request with the same card and amount for each unmatched bank row.

    Ties are broken by earliest request time, then smallest id. `candidates` counts all requests
    within the tolerance. The same request may be suggested for multiple bank rows.
    """
    items = materialize(get_open_items(Books.open(spark, source)))
    joined = as_of_join(
        items.filter("NOT is_request").select(*ITEM_COLUMNS),
        items.filter("is_request").select(*ITEM_COLUMNS),
        ["card", "amount"],
        "time",
        count_within=tolerance,
    )
    is_next_closer = F.isnull("before") | F.expr(
        "after.time - time < time - before.time"
    )
    nearest_request = F.when(is_next_closer, F.col("after")).otherwise(F.col("before"))
    suggested_request = F.when(F.col("nearby") > 0, nearest_request)
    return joined.select(
        *ITEM_COLUMNS,
        suggested_request["id"].alias("log_id"),
        suggested_request["time"].alias("request_time"),
        F.col("nearby").alias("candidates"),
    ).transform(as_bank_rows)


def one_to_one_match(
    spark: SparkSession,
    source: Source,
    *,
    tolerance: timedelta = defaults.MATCH_TOLERANCE
) -> DataFrame:
    """Pair bank deposits with requests on card and amount, closest in time first.

    Each is matched at most once. References are ignored, which makes this an independent check.
    """
    books = Books.open(spark, source)
    columns = ("card_no", "amount", "time")
    bank_rows = (
        books.table("bank_statement").select(*BANK_COLUMNS[1:]).toDF(*columns).dropna()
    )
    requests = books.requests().select(*REQUEST_COLUMNS[1:]).toDF(*columns).dropna()
    pairs = pair_closest(bank_rows, requests, ["card_no", "amount"], tolerance)
    return pairs.withColumnsRenamed({"time": "bank_time", "partner": "request_time"})


def split_deposit_match(
    spark: SparkSession,
    source: Source,
    *,
    tolerance: timedelta = defaults.MATCH_TOLERANCE
) -> DataFrame:
    """Match open requests to two or three open bank rows on the same card with an equal total.

    Returns each group's bank rows together with the matched request. No row is used twice, and no
    additional group can be formed from the remaining rows.
    """
    items = (
        get_open_items(Books.open(spark, source))
        .filter(F.col("amount") > 0)
        .select(
            F.col("card").alias("key"),
            "time",
            to_cents("amount").alias("size"),
            F.col("is_request").alias("is_whole"),
            F.struct("id", "amount", "time").alias("item"),
        )
    )
    split_deposits = match_subset_sums(items, tolerance).selectExpr(
        "item.id",
        "key AS card",
        "item.amount",
        "time",
        "whole.id AS log_id",
        "whole.amount AS request_amount",
        "whole.time AS request_time",
    )
    return as_bank_rows(split_deposits)
