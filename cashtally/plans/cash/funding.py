"""First-in, first-out (FIFO) allocation of each card's bank cash to its requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashtally.books import Books, Source
from cashtally.functions.money import TOTAL_TYPE, difference, total
from cashtally.functions.times import ALL_DATES
from cashtally.operators.joins import union_by_name
from cashtally.operators.timeline import Running, Timeline


def fifo_cash_allocation(spark: SparkSession, source: Source) -> DataFrame:
    """Allocate each card's bank cash to its successful requests, oldest first.

    Returns the funded part of each amount due and when it became fully funded. Instead of being
    joined, amounts due and payments are sorted together by their running totals. An amount due is
    fully funded by the first payment whose running total is at least its own.
    """
    books = Books.open(spark, source)
    amounts_due = (
        books.requests(ALL_DATES)
        .filter(books.profile.succeeded & (F.col("amount") > 0))
        .groupBy("card_no", F.col("log_date_time").alias("time"))
        .agg(total("amount").alias("due_amount"), F.lit(False).alias("is_cash"))
    )
    payments = (
        books.deposits(ALL_DATES, "transaction_date")
        .filter(F.col("transaction_amount") > 0)
        .selectExpr(
            "cdm_card_num AS card_no",
            "deposit_second AS time",
            "transaction_date AS paid_at",
            "transaction_amount AS paid",
            "true AS is_cash",
        )
    )
    transactions = union_by_name(amounts_due, payments).filter(F.isnotnull("card_no"))
    running_totals = (
        Timeline.of(transactions, ["card_no"], ["time", "is_cash"])
        .add(dues=Running.sum("due_amount"), cash=Running.sum("paid"))
        .with_columns(
            level=F.when(F.col("is_cash"), F.col("cash")).otherwise(F.col("dues"))
        )
        .reorder("level", "is_cash")
        .add(
            funded_at=Running.min("paid_at", "from_here"),
            all_cash=Running.sum("paid", "whole"),
        )
    )
    available_cash = difference("all_cash", F.col("level") - F.col("due_amount"))
    return running_totals.rows.filter(~F.col("is_cash")).select(
        "card_no",
        F.col("time").alias("due_time"),
        "due_amount",
        F.greatest(F.least(available_cash, "due_amount"), F.lit(0))
        .cast(TOTAL_TYPE)
        .alias("funded_amount"),
        "funded_at",
    )
