"""Running balances for each wallet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashtally.books import Books, Source
from cashtally.functions.money import total_or_zero
from cashtally.functions.times import ALL_DATES
from cashtally.operators.timeline import Running, Timeline


def wallet_running_balance(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each wallet's running balance and running minimum balance from the full ledger.

    Entries with the same timestamp are aggregated into one row, so no tiebreaker is needed.
    """
    books = Books.open(spark, source)
    direction = F.col("trans_type")
    amount = F.col("amount_transferred")
    signed_amount = F.when(direction == books.profile.credit, amount).otherwise(-amount)
    movements = (
        books.table("wallet_ledger", ALL_DATES)
        .withColumnRenamed("retailer_wallet_id", "wallet_id")
        .filter(
            F.isnotnull("wallet_id")
            & direction.isin(books.profile.credit, books.profile.debit)
        )
        .groupBy("wallet_id", "transfer_date")
        .agg(
            F.count("*").alias("entries"),
            total_or_zero(signed_amount).alias("movement"),
        )
    )
    return (
        Timeline.of(movements, ["wallet_id"], ["transfer_date"])
        .add(balance=Running.sum("movement"))
        .add(lowest_balance=Running.min("balance"))
        .rows
    )
