"""Credit exception reports: orphan, excess and misdirected credits, and reversal clawbacks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashtally.books import Books, Source
from cashtally.functions.columns import first_matching_label, present
from cashtally.functions.money import amount_or_zero, total_or_zero
from cashtally.operators.joins import bloom_prefilter, skew_join, union_by_name
from cashtally.plans.credits.breaks import union_requests_and_credits
from cashtally.session import materialize


def orphan_credits(spark: SparkSession, source: Source) -> DataFrame:
    """List deposit credits that have no matching logged request, with their IDs and wallets."""
    books = Books.open(spark, source)
    credits = union_by_name(
        books.recharges(), books.limit_credits().filter(books.profile.service_id)
    )
    totals = credits.groupBy("route", F.col("log_id").alias("txn_id"), "wallet_id").agg(
        F.count("*").alias("credit_rows"),
        total_or_zero("credit_amount").alias("amount"),
        F.min("credit_time").alias("first_credit"),
        F.max("credit_time").alias("last_credit"),
    )
    logged_ids = books.table("request_log").selectExpr("log_id AS txn_id").distinct()
    return skew_join(totals, logged_ids, "txn_id", "anti").select(*totals.columns)


def excess_credits(spark: SparkSession, source: Source) -> DataFrame:
    """List requests whose credits exceed the deposited amount, with the likely cause.

    Identical log rows are deduplicated so that they cannot mask a duplicate credit.
    """
    books = Books.open(spark, source)
    is_wallet = F.col("route") == "wallet"
    is_limit = F.col("route") == "limit"
    success_amount = total_or_zero("amount", books.profile.succeeded)
    wallet_amount, limit_amount = (
        total_or_zero("credit_amount", condition) for condition in (is_wallet, is_limit)
    )
    cause = first_matching_label(
        {
            "not_successful": F.count_if(books.profile.succeeded) == 0,
            "both_routes": F.bool_or(is_wallet) & F.bool_or(is_limit),
            "several_credits": F.count("route") > 1,
        },
        "wrong_amount",
    )
    return (
        union_requests_and_credits(books.requests().distinct(), books.credits())
        .groupBy("log_id")
        .agg(
            F.min("client_id").alias("client_id"),
            success_amount.alias("success_amount"),
            wallet_amount.alias("wallet_amount"),
            limit_amount.alias("limit_amount"),
            (wallet_amount + limit_amount - success_amount).alias("excess"),
            cause.alias("cause"),
            (F.least(F.count("agg_id"), F.count("route")) > 0).alias("two_sided"),
        )
        .filter(F.col("two_sided") & (F.col("excess") > 0))
        .drop("two_sided")
    )


def reversal_clawbacks(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the outstanding credit to claw back for each reversed deposit.

    A reversal is logged in addition to the success row and does not replace it, so reconciliation
    still reports the request as matched. The agent is entitled to the unreversed amount.
    Identical log rows are deduplicated.
    """
    books = Books.open(spark, source)
    is_reversal = F.col("processing_status") == books.profile.reversed
    reversals = books.requests().filter(is_reversal)
    requests = bloom_prefilter(books.requests(), reversals, "log_id").distinct()
    unreversed_amount = F.greatest(
        F.col("success_amount") - F.col("reversed_amount"), F.lit(0)
    )
    return (
        union_requests_and_credits(
            requests, bloom_prefilter(books.credits(), reversals, "log_id")
        )
        .groupBy("log_id")
        .agg(
            F.min("client_id").alias("client_id"),
            F.count_if(is_reversal).alias("reversal_rows"),
            total_or_zero("amount", books.profile.succeeded).alias("success_amount"),
            total_or_zero(F.abs("amount"), is_reversal).alias("reversed_amount"),
            total_or_zero("credit_amount").alias("credited_amount"),
        )
        .filter(F.col("reversal_rows") > 0)
        .withColumn(
            "clawback",
            amount_or_zero(
                F.greatest(F.col("credited_amount") - unreversed_amount, F.lit(0))
            ),
        )
    )


def misdirected_credits(spark: SparkSession, source: Source) -> DataFrame:
    """Find recharges credited to a wallet that none of the depositing agents owns."""
    books = Books.open(spark, source)
    owners = books.wallet_listings().withColumnRenamed("retailer_id", "agent").dropna()
    depositors = (
        books.table("request_log").selectExpr("log_id", "client_id AS agent").dropna()
    )
    credits = (
        books.recharges()
        .filter(present("log_id", "wallet_id"))
        .groupBy("log_id", "wallet_id")
        .agg(
            F.count("*").alias("credit_rows"),
            total_or_zero("credit_amount").alias("amount"),
        )
    )
    credits = skew_join(
        credits, _aggregate_agents(owners, "wallet_id", "owner"), "wallet_id"
    )
    credits = skew_join(
        credits, _aggregate_agents(depositors, "log_id", "depositor"), "log_id"
    )
    candidates = materialize(credits.filter(F.col("owner_id") != F.col("depositor_id")))

    # Another agent may still be both owner and depositor. To limit fan-out, join the side with
    # fewer rows first, then semi-join against the other.
    has_fewer_owners = F.col("owner_rows") <= F.col("depositor_rows")
    owner_lookup = (owners.distinct(), "wallet_id")
    depositor_lookup = (depositors.distinct(), "log_id")
    valid_credits = union_by_name(
        _find_credits_with_common_agent(
            candidates.filter(has_fewer_owners), *owner_lookup, *depositor_lookup
        ),
        _find_credits_with_common_agent(
            candidates.filter(~has_fewer_owners), *depositor_lookup, *owner_lookup
        ),
    )
    return candidates.join(
        valid_credits.distinct(), ["log_id", "wallet_id"], "anti"
    ).select("log_id", "wallet_id", "owner_id", "depositor_id", "credit_rows", "amount")


def _aggregate_agents(agents: DataFrame, key: str, role: str) -> DataFrame:
    return agents.groupBy(key).agg(
        F.min("agent").alias(f"{role}_id"), F.count("*").alias(f"{role}_rows")
    )


def _find_credits_with_common_agent(
    credits: DataFrame,
    small_side: DataFrame,
    small_key: str,
    large_side: DataFrame,
    large_key: str,
) -> DataFrame:
    candidates = skew_join(credits, small_side, small_key)
    matched = skew_join(candidates, large_side, [large_key, "agent"], "semi")
    return matched.select("log_id", "wallet_id")
