"""Audits of the deposit fees charged to agents."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashtally import defaults
from cashtally.books import Books, Source
from cashtally.functions.columns import first_matching_label
from cashtally.functions.money import difference, amount_or_zero, total, total_or_zero
from cashtally.operators.joins import union_by_name


def charge_reversal_match(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile each request's charge reversals with its original charges."""
    books = Books.open(spark, source)
    is_charge = F.col("comments") == books.profile.charge
    is_reversal = F.col("comments") == books.profile.reversal
    outcome = first_matching_label(
        {
            "no_charge": F.col("charge_rows") == 0,
            "full": F.col("reversed") == F.col("charged"),
            "under": F.col("reversed") < F.col("charged"),
        },
        "over",
    )
    return (
        _get_fee_entries(books)
        .groupBy("log_id")
        .agg(
            F.count_if(is_charge).alias("charge_rows"),
            F.count_if(is_reversal).alias("reversal_rows"),
            total_or_zero("amount_transferred", is_charge).alias("charged"),
            total_or_zero("amount_transferred", is_reversal).alias("reversed"),
            F.min(F.when(is_charge, F.col("transfer_date"))).alias("first_charge"),
            F.min(F.when(is_reversal, F.col("transfer_date"))).alias("first_reversal"),
        )
        .filter(F.col("reversal_rows") > 0)
        .withColumn("outcome", outcome)
    )


def charge_tariff_audit(
    spark: SparkSession,
    source: Source,
    *,
    rate: Decimal = defaults.CHARGE_RATE,
    minimum: Decimal = defaults.MINIMUM_CHARGE,
) -> DataFrame:
    """List the deposit charges that differ from the tariff, with the amount to refund.

    The tariff is `rate` times the successful amount, but at least `minimum`. Requests with a zero
    net charge are treated as waived and excluded. If reversals reduce a sufficient charge below the
    tariff, the finding is `partly_waived` and nothing is owed. If they exceed the charge, it is
    `over_reversed` and the agent owes only the excess. Duplicate log rows are counted once.
    """
    books = Books.open(spark, source)
    successful_requests = books.requests().filter(books.profile.succeeded)
    deposits = successful_requests.select(
        "log_id", "log_date_time", "amount"
    ).distinct()
    is_charge = F.col("comments") == books.profile.charge
    gross_charge = total_or_zero("amount_transferred", is_charge)
    net_charge = difference(gross_charge, total("amount_transferred", ~is_charge))
    deposited = total_or_zero("amount")
    tariff = amount_or_zero(
        F.when(deposited > 0, F.greatest(F.round(deposited * rate, 2), F.lit(minimum)))
    )
    finding = first_matching_label(
        {
            "over_reversed": net_charge < F.least(gross_charge, F.lit(0)),
            "no_deposit": deposited <= 0,
            "undercharged": F.greatest(gross_charge, net_charge) < tariff,
            "partly_waived": net_charge < tariff,
            "charged_repeatedly": F.count_if(is_charge) > 1,
        },
        "overcharged",
    )
    overcharge = (
        F.when(finding == "over_reversed", net_charge)
        .when(net_charge < tariff, F.least(gross_charge - tariff, F.lit(0)))
        .otherwise(net_charge - tariff)
    )
    return (
        union_by_name(_get_fee_entries(books), deposits)
        .groupBy("log_id")
        .agg(
            deposited.alias("success_amount"),
            tariff.alias("tariff"),
            net_charge.alias("net_charge"),
            amount_or_zero(overcharge).alias("overcharge"),
            finding.alias("finding"),
        )
        .filter((F.col("net_charge") != 0) & (F.col("net_charge") != F.col("tariff")))
    )


def _get_fee_entries(books: Books) -> DataFrame:
    """Return the charge and reversal entries that have a request ID."""
    is_fee = F.col("comments").isin(books.profile.charge, books.profile.reversal)
    ledger = books.table("wallet_ledger").withColumnRenamed(
        "unique_identification_no", "log_id"
    )
    return ledger.filter(is_fee & F.isnotnull("log_id"))
