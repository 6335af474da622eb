"""Extract symptom flags for reconciliation breaks and predict their causes with a decision tree."""

from collections.abc import Mapping, Sequence

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cashtally.books import Books
from cashtally.functions.columns import sum_counts
from cashtally.functions.money import total
from cashtally.functions.times import ALL_DATES
from cashtally.operators.joins import skew_join, union_by_name
from cashtally.session import materialize_with_count

_LATE_HOUR = 23


def compute_daily_totals(books: Books) -> DataFrame:
    """Aggregate the counts and amounts from each source by request and day."""
    profile = books.profile
    requests = books.requests(ALL_DATES)
    bank_totals = (
        books.deposits()
        .groupBy(
            F.col("transaction_id").alias("ref_no"),
            F.to_date("deposit_second").alias("day"),
        )
        .agg(F.count("*").alias("bank_rows"), total("transaction_amount").alias("cash"))
    )
    references = (
        requests.filter(profile.has_reference).select("log_id", "ref_no").distinct()
    )
    event_time = F.coalesce("log_date_time", "credit_time", "txn_date_time")
    # Count a decision on the day it was made, so that the request shows as pending until then.
    decision_date = F.to_date(F.coalesce("accept_date_time", "txn_date_time"))
    decisions = books.decisions(ALL_DATES)
    return (
        union_by_name(
            requests,
            books.credits(ALL_DATES),
            decisions.select("log_id", "txn_date_time"),
            decisions.select("log_id", "status", decision_date.alias("day")),
            skew_join(references, bank_totals, "ref_no").drop("ref_no"),
        )
        .filter(F.isnotnull("log_id"))
        .groupBy("log_id", F.coalesce("day", F.to_date(event_time)).alias("day"))
        .agg(
            F.min("log_date_time").alias("logged_at"),
            F.count_if(profile.succeeded).alias("successes"),
            F.count_if(profile.failed).alias("failures"),
            F.count_if(profile.has_reference).alias("referenced"),
            total("amount", profile.succeeded).alias("deposited"),
            F.count("route").alias("credits"),
            total("credit_amount").alias("credited"),
            F.count("txn_date_time").alias("limit_requests"),
            F.count_if(F.col("status") == profile.accepted).alias("accepts"),
            F.count_if(F.col("status") == profile.rejected).alias("rejects"),
            F.sum("bank_rows").alias("bank_rows"),
            total("cash").alias("cash"),
        )
    )


def sum_daily_totals(daily_totals: DataFrame, condition: Column) -> Column:
    """Sum the `compute_daily_totals` metrics into a struct, over rows that match `condition`."""
    metric_cols = [
        name
        for name in daily_totals.columns
        if name not in ("log_id", "day", "logged_at")
    ]
    return F.struct(
        *(
            sum_counts(F.when(condition, F.col(name))).alias(name)
            for name in metric_cols
        )
    )


def statement_covers_date(books: Books, day: Column) -> Column:
    """Return whether `day` is on or before the last date in the staged bank statement."""
    (last_day,) = (
        books.table("bank_statement").agg(F.max(F.to_date("transaction_date"))).first()
    )
    return F.coalesce(day <= last_day, F.lit(False))


def extract_symptoms(totals: Column) -> dict[str, Column]:
    """Build symptom flags from a `sum_daily_totals` struct, `logged_at` and `bank_reported`."""
    bank_reported = F.col("bank_reported")
    return {
        "logged_late": F.hour("logged_at") >= _LATE_HOUR,
        "no_success": totals.successes == 0,
        "several_successes": totals.successes > 1,
        "failed": totals.failures > 0,
        "no_reference": totals.referenced == 0,
        "no_credit": totals.credits == 0,
        "several_credits": totals.credits > 1,
        "credit_short": totals.credited < totals.deposited,
        "credit_over": totals.credited > totals.deposited,
        "limit_requested": totals.limit_requests > 0,
        "limit_accepted": totals.accepts > 0,
        "limit_rejected": totals.rejects > 0,
        "no_bank_row": bank_reported & (totals.bank_rows == 0),
        "cash_short": bank_reported & (totals.cash < totals.deposited),
        "cash_over": bank_reported & (totals.cash > totals.deposited),
    }


def predict_break_causes(
    new_breaks: DataFrame,
    history: DataFrame,
    symptoms: Mapping[str, Column],
    causes: Sequence[str],
) -> DataFrame:
    """Add `symptoms` (as names), `kind`, `likely_cause` and `confidence` to `new_breaks`.

    A decision tree is trained on the rows of `history` whose `cause` is in `causes`, and `kind` is
    the leaf index. Without training rows, the last three columns are null.
    """
    cause_names = F.lit(list(causes))
    flags = F.array(*(symptom.cast("double") for symptom in symptoms.values()))
    label = F.array_position(cause_names, F.col("cause")) - 1
    # Aggregate the history to one weighted row per combination of symptoms and cause.
    training_df, training_count = materialize_with_count(
        history.filter(label >= 0)
        .groupBy(flags.alias("flags"), label.alias("label"))
        .count()
    )
    scored_df = new_breaks
    kind = F.lit(None)
    likely_cause = F.lit(None)
    confidence = F.lit(None)
    if training_count:
        tree = DecisionTreeClassifier(
            weightCol="count",
            leafCol="kind",
            maxDepth=10,
            minWeightFractionPerNode=0.001,
            seed=0,
        ).fit(training_df.withColumn("features", array_to_vector("flags")))
        scored_df = tree.transform(
            new_breaks.withColumn("features", array_to_vector(flags))
        )
        kind = F.col("kind")
        likely_cause = cause_names[F.col("prediction").cast("int")]
        confidence = F.array_max(vector_to_array("probability"))
    symptom_names = (F.when(is_present, name) for name, is_present in symptoms.items())
    return scored_df.select(
        *new_breaks.columns,
        F.concat_ws(",", *symptom_names).alias("symptoms"),
        kind.cast("int").alias("kind"),
        likely_cause.cast("string").alias("likely_cause"),
        confidence.cast("double").alias("confidence"),
    )
