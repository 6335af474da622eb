"""Predict the verdict that an analyst would give on a break.

Analysts review only a subset of breaks. Their verdicts are the labels for a decision tree trained
on the break symptoms and on the supplementary signals that an analyst would check.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashtally import defaults
from cashtally.books import Books, Source
from cashtally.functions.identifiers import PLACEHOLDER_VALUES, normal_form
from cashtally.models.symptoms import (
    statement_covers_date,
    compute_daily_totals,
    predict_break_causes,
    sum_daily_totals,
    extract_symptoms,
)
from cashtally.operators.joins import skew_join, union_by_name
from cashtally.plans.credits.causes import get_latest_verdict
from cashtally.plans.matching.open_items import get_open_items
from cashtally.session import materialize


def break_verdict_model(
    spark: SparkSession,
    source: Source,
    *,
    learn_before: date = defaults.UNREVIEWED_FROM
) -> DataFrame:
    """Train on analyst verdicts before `learn_before` and predict one for every other open break.

    A break is open while its credit, or its cash on a day that the bank has reported, differs from
    its successful amount. `confidence` is the share of earlier verdicts on its `kind` that named
    the `likely_cause`; all three are null without training verdicts. `confirmed_cause` is the
    latest verdict given since the cutoff, if any, and is not used for prediction.
    """
    books = Books.open(spark, source)
    current_totals = F.col("now")
    daily_totals = compute_daily_totals(books)
    signals = _find_supplementary_signals(books)
    signal_dfs = (
        df.select("log_id", F.lit(name).alias("clue")) for name, df in signals.items()
    )
    gaps = {
        "credit_gap": current_totals.deposited - current_totals.credited,
        "bank_gap": F.when(
            F.col("bank_reported"), current_totals.deposited - current_totals.cash
        ),
    }
    breaks = materialize(
        union_by_name(daily_totals, books.verdicts(), *signal_dfs)
        .groupBy("log_id")
        .agg(
            F.min("logged_at").alias("logged_at"),
            sum_daily_totals(daily_totals, F.isnotnull("day")).alias("now"),
            get_latest_verdict(F.to_date("reviewed_at") < learn_before).alias("cause"),
            get_latest_verdict().alias("confirmed_cause"),
            *(
                F.bool_or(F.col("clue").eqNullSafe(name)).alias(name)
                for name in signals
            ),
        )
        .filter(F.isnotnull("logged_at"))
        .withColumn(
            "bank_reported", statement_covers_date(books, F.to_date("logged_at"))
        )
        .withColumns(gaps)
        .filter("cause IS NOT NULL OR credit_gap != 0 OR bank_gap != 0")
    )
    symptoms = extract_symptoms(current_totals) | {
        name: F.col(name) for name in signals
    }
    symptoms["statement_awaited"] = ~F.col("bank_reported")
    return predict_break_causes(
        breaks.filter(F.isnull("cause")), breaks, symptoms, books.profile.causes
    ).select(
        "log_id",
        F.to_date("logged_at").alias("request_date"),
        *gaps,
        "symptoms",
        "kind",
        "likely_cause",
        "confidence",
        "confirmed_cause",
    )


def _find_supplementary_signals(books: Books) -> dict[str, DataFrame]:
    """Map each signal not captured by the daily totals to rows with the affected `log_id`s."""
    profile = books.profile
    ledger = books.table("wallet_ledger").withColumnRenamed(
        "unique_identification_no", "log_id"
    )
    ledger = ledger.filter(profile.service_id)
    statuses = (profile.success, profile.failure, profile.pending, profile.reversed)
    is_valid = F.col("processing_status").isin(*statuses) & (F.col("amount") > 0)
    references = (
        books.requests()
        .filter(profile.has_reference)
        .select("log_id", "ref_no")
        .distinct()
    )
    return {
        "malformed_row": books.requests().filter(~is_valid.eqNullSafe(True)),
        "charged": ledger.filter(F.col("comments") == profile.charge),
        "booked_as_other_business": ledger.filter(
            ~profile.deposit_entry.eqNullSafe(True)
        ),
        "shared_reference": _shared(references),
        "respelt_reference": _find_mangled_references(
            references, books.table("bank_statement")
        ),
        "unclaimed_lookalike": _find_probable_matches(books),
    }


def _shared(references: DataFrame) -> DataFrame:
    """Filter distinct (`log_id`, `ref_no`) pairs to references used by more than one request."""
    shared_references = references.groupBy("ref_no").count().filter(F.col("count") > 1)
    return skew_join(references, shared_references, "ref_no", "semi")


def _find_mangled_references(references: DataFrame, statement: DataFrame) -> DataFrame:
    """Find references with a variant in the statement, possibly from spreadsheet formatting."""
    variants = (
        statement.groupBy(normal_form("transaction_id").alias("form"))
        .agg(
            F.min("transaction_id").alias("first"),
            F.max("transaction_id").alias("last"),
        )
        .filter(~F.col("form").isin(*PLACEHOLDER_VALUES))
    )
    matched = skew_join(
        references.withColumn("form", normal_form("ref_no")), variants, "form"
    )
    return matched.filter("ref_no != first OR ref_no != last")


def _find_probable_matches(books: Books) -> DataFrame:
    """Find unmatched requests with the same card, amount and day as an unmatched bank row."""
    match_key = F.struct(
        normal_form("card").alias("card"), "amount", F.to_date("time").alias("day")
    )
    open_items = materialize(
        get_open_items(books).select(
            F.col("id").alias("log_id"), "is_request", match_key.alias("look")
        )
    )
    unmatched_bank_keys = open_items.filter("NOT is_request").select("look").distinct()
    return skew_join(
        open_items.filter("is_request"), unmatched_bank_keys, "look", "semi"
    )
