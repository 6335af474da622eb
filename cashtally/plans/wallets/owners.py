"""Per-agent ledger statements and data quality checks on the wallet-to-agent mapping."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cashtally.books import Books, Source
from cashtally.functions.columns import first_matching_label, sum_counts
from cashtally.functions.money import multiply_amount, total, total_or_zero
from cashtally.functions.times import ALL_DATES
from cashtally.operators.joins import union_by_name
from cashtally.operators.salting import salted_join


def client_ledger_statement(spark: SparkSession, source: Source) -> DataFrame:
    """Sum each agent's daily recharges, charges and reversals across all of their wallets."""
    books = Books.open(spark, source)
    profile = books.profile
    wallet_totals = (
        books.table("wallet_ledger", ALL_DATES)
        .filter(profile.deposit_entry)
        .groupBy(
            F.col("retailer_wallet_id").alias("wallet_id"),
            F.to_date("transfer_date").alias("statement_date"),
            "comments",
        )
        .agg(F.count("*").alias("entries"), total("amount_transferred").alias("amount"))
    )

    def sum_for_comment(comment: str) -> Column:
        return total_or_zero("amount", F.col("comments") == comment)

    return (
        join_wallet_owners(wallet_totals, books)
        .groupBy("retailer_id", "statement_date")
        .agg(
            sum_counts("entries").alias("entries"),
            sum_for_comment(profile.recharge).alias("recharge_amount"),
            sum_for_comment(profile.charge).alias("charge_amount"),
            sum_for_comment(profile.reversal).alias("reversed_amount"),
        )
        .withColumn(
            "net_amount", F.expr("recharge_amount - charge_amount + reversed_amount")
        )
    )


def wallet_mapping_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """List recharged wallets that are missing from or duplicated in the client table.

    `misstatement` is the amount by which joining to that table overstates or understates recharges.
    """
    books = Books.open(spark, source)
    mappings = books.wallet_listings().filter(F.isnotnull("wallet_id"))
    problem = first_matching_label(
        {"unmapped": F.col("mapping_rows") == 0, "shared": F.col("owners") > 1},
        "repeated",
    )
    return (
        union_by_name(
            books.recharges(), mappings.groupBy("wallet_id", "retailer_id").count()
        )
        .groupBy("wallet_id")
        .agg(
            sum_counts("count").alias("mapping_rows"),
            F.count("retailer_id").alias("owners"),
            F.count("route").alias("recharge_rows"),
            total_or_zero("credit_amount").alias("recharge_amount"),
        )
        .filter((F.col("recharge_rows") > 0) & (F.col("mapping_rows") != 1))
        .withColumn(
            "misstatement",
            multiply_amount("recharge_amount", F.col("mapping_rows") - 1),
        )
        .withColumn("problem", problem)
    )


def join_wallet_owners(df: DataFrame, books: Books) -> DataFrame:
    """Left join each row to every owner of its `wallet_id`; `retailer_id` is null if unmatched."""
    owners = books.wallet_owners()
    return salted_join(df, owners, ["wallet_id"], "left", right_by=owners.columns)
