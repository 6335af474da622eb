"""Unclaimed and refundable bank cash that may be owed to agents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashtally.books import Books, Source
from cashtally.functions.columns import present
from cashtally.functions.money import difference, total, total_or_zero
from cashtally.functions.times import ALL_DATES
from cashtally.operators.joins import bloom_prefilter, skew_join, union_by_name
from cashtally.operators.neighbours import as_of_join
from cashtally.plans.matching.open_items import BANK_COLUMNS
from cashtally.session import materialize


def unclaimed_cash_owners(spark: SparkSession, source: Source) -> DataFrame:
    """Attribute each bank deposit with no matching request to its likely owner, the card's last user."""
    books = Books.open(spark, source)
    deposits = books.deposits(ALL_DATES, "transaction_date").select(*BANK_COLUMNS)
    logged_references = (
        books.table("request_log").selectExpr("ref_no AS transaction_id").distinct()
    )
    unclaimed = skew_join(deposits, logged_references, "transaction_id", "anti")
    card_usage = (
        books.table("request_log", ALL_DATES)
        .filter(present("card_no", "client_id"))
        .selectExpr(
            "card_no AS cdm_card_num", "log_date_time AS transaction_date", "client_id"
        )
        .distinct()
    )
    with_owners = as_of_join(
        materialize(unclaimed), card_usage, ["cdm_card_num"], "transaction_date"
    )
    return with_owners.select(
        *BANK_COLUMNS,
        "before.client_id",
        F.col("before.transaction_date").alias("last_used")
    )


def failed_deposit_refunds(spark: SparkSession, source: Source) -> DataFrame:
    """List failed deposits received by the bank but neither retried successfully nor fully credited."""
    books = Books.open(spark, source)
    profile = books.profile
    requests_with_ref = books.requests().filter(profile.has_reference)
    # Failures are rare, so prefiltering drops most rows from every source before the shuffles.
    failures = requests_with_ref.filter(profile.failed)
    candidates = bloom_prefilter(requests_with_ref, failures, "ref_no")
    attempts = candidates.groupBy("ref_no", "log_id").agg(
        F.count_if(profile.failed).alias("failures"),
        F.count_if(profile.succeeded).alias("successes"),
        F.min("client_id").alias("client_id"),
    )
    credit_totals = (
        bloom_prefilter(books.credits(), candidates, "log_id")
        .groupBy("log_id")
        .agg(total("credit_amount").alias("credited"))
    )
    bank_deposits = (
        books.around(failures).deposits().withColumnRenamed("transaction_id", "ref_no")
    )
    is_refundable = (F.sum("failures") > 0) & (F.sum("successes") == 0)
    return (
        union_by_name(
            skew_join(attempts, credit_totals, "log_id", "left"), bank_deposits
        )
        .groupBy("ref_no")
        .agg(
            F.min("client_id").alias("client_id"),
            total_or_zero("transaction_amount").alias("bank_amount"),
            total_or_zero("credited").alias("credited_amount"),
            (is_refundable & (F.count("deposit_second") > 0)).alias("refundable"),
        )
        .withColumn("refund_due", difference("bank_amount", "credited_amount"))
        .filter(F.col("refundable") & (F.col("refund_due") > 0))
        .drop("refundable")
    )
