"""Predict the likely cause of each break at the end of the day it appears.

At that point a late credit looks much like a missing one; only later rows distinguish them. Those
rows are available for historical breaks, so their causes can be labelled retrospectively. A
decision tree is trained to predict these labels from first-day symptoms. Its leaves represent
the recurring kinds of break.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cashtally import defaults
from cashtally.books import Books, Source
from cashtally.functions.columns import first_matching_label
from cashtally.models.symptoms import (
    statement_covers_date,
    compute_daily_totals,
    predict_break_causes,
    sum_daily_totals,
    extract_symptoms,
)
from cashtally.session import materialize


def break_cause_triage(
    spark: SparkSession, source: Source, *, triage_from: date = defaults.UNREVIEWED_FROM
) -> DataFrame:
    """Train on breaks before `triage_from` and predict the likely cause of the rest.

    A break is a request whose credit or bank cash differs from its successful amount at the end
    of its first day. `confidence` is the share of earlier breaks of its `kind` that had the
    `likely_cause`. `cause_so_far` is derived from all rows to date and is not used for
    prediction. Without any history, the cause rules are applied directly to the first-day totals.
    """
    breaks = materialize(_find_breaks(Books.open(spark, source), triage_from))
    breaks = breaks.withColumn(
        "cause", first_matching_label(_build_cause_conditions("hindsight"))
    )
    first_day_totals = F.col("evening")
    is_history = F.col("request_date") < triage_from
    new_breaks = breaks.filter(~is_history)
    history = breaks.filter(is_history)
    return predict_break_causes(
        new_breaks,
        history,
        extract_symptoms(first_day_totals),
        list(_build_cause_conditions("hindsight")),
    ).select(
        "log_id",
        "request_date",
        (first_day_totals.deposited - first_day_totals.credited).alias("credit_gap"),
        F.when(
            F.col("bank_reported"), first_day_totals.deposited - first_day_totals.cash
        ).alias("bank_gap"),
        "symptoms",
        "kind",
        F.coalesce(
            "likely_cause", first_matching_label(_build_cause_conditions("evening"))
        ).alias("likely_cause"),
        "confidence",
        F.col("cause").alias("cause_so_far"),
    )


def _find_breaks(books: Books, triage_from: date) -> DataFrame:
    """Return each break with its first-day (`evening`) and cumulative (`hindsight`) totals.

    For historical breaks, `hindsight` ends before `triage_from` to avoid leaking future data.
    """
    daily_totals = compute_daily_totals(books)
    day = F.col("day")
    first_day = F.to_date("logged_at")
    in_label_period = (day < triage_from) | (first_day >= triage_from)
    # Each window partition holds one row per date, even for a hot key.
    return (
        daily_totals.withColumn(
            "logged_at", F.min("logged_at").over(Window.partitionBy("log_id"))
        )
        .filter(F.isnotnull("logged_at"))
        .groupBy("log_id", "logged_at")
        .agg(
            first_day.alias("request_date"),
            statement_covers_date(books, first_day).alias("bank_reported"),
            sum_daily_totals(daily_totals, day <= first_day).alias("evening"),
            sum_daily_totals(daily_totals, in_label_period).alias("hindsight"),
        )
        .filter(~_build_cause_conditions("evening")["timing"])
    )


def _build_cause_conditions(totals_col: str) -> dict[str, Column]:
    """Map each cause to its condition on `totals_col`, in order of precedence."""
    totals = F.col(totals_col)
    credit_matches = totals.credited == totals.deposited
    cash_matches = ~F.col("bank_reported") | (totals.cash == totals.deposited)
    is_uncredited = ~credit_matches & (totals.credits == 0)
    return {
        "timing": credit_matches & cash_matches,
        "credited_without_success": (totals.successes == 0) & ~credit_matches,
        "cash_kept_on_failure": (totals.successes == 0) & (totals.failures > 0),
        "request_not_concluded": totals.successes == 0,
        "logged_repeatedly": (totals.successes > 1)
        & (totals.credited < totals.deposited),
        "accepted_but_unpaid": is_uncredited & (totals.accepts > 0),
        "limit_rejected": is_uncredited & (totals.rejects > 0),
        "limit_undecided": is_uncredited & (totals.limit_requests > 0),
        "never_credited": is_uncredited,
        "credited_repeatedly": (totals.credits > 1)
        & (totals.credited > totals.deposited),
        "wrong_credit_amount": ~credit_matches,
        "no_reference": totals.referenced == 0,
        "missing_at_bank": totals.bank_rows == 0,
        "wrong_bank_amount": ~cash_matches,
    }
