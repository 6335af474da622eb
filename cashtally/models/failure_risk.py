"""Predict deposit failure risk from historical requests."""

import math
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cashtally import defaults
from cashtally.books import Books, Source
from cashtally.functions.times import ALL_DATES, Period
from cashtally.models.logistic import Logistic
from cashtally.operators.joins import skew_join
from cashtally.session import materialize

# Columns to target-encode. Each encoding is smoothed towards the base rate with `_PRIOR_REQUESTS`
# pseudo-observations, so an unseen or rare value is treated as average.
_FEATURE_COLUMNS = ("size", "hour", "agg_id", "client_id", "card_no")
_LOW_CARDINALITY_FEATURES = (
    "size",
    "hour",
)  # at most 62 powers of two and 24 hours, so safe to broadcast
_PRIOR_REQUESTS = 25
_FOLDS = 5


def failure_risk_model(
    spark: SparkSession, source: Source, *, score_from: date = defaults.NEXT_MONTH
) -> DataFrame:
    """Train on requests before `score_from` and predict the failure probability of the rest.

    The model is a logistic regression on target-encoded size, hour, aggregator, agent and card.
    Training rows use out-of-fold encodings to avoid target leakage.
    """
    books = Books.open(spark, source)
    input_cols = ("log_id", "log_date_time", "amount", "client_id", "card_no", "agg_id")
    is_history = Period.before(score_from).holds("log_date_time")
    examples = materialize(
        books.table("request_log", ALL_DATES)
        .filter(books.profile.concluded & F.isnotnull("log_id"))
        .select(*input_cols, books.profile.failed.alias("failed"))
        .distinct()
        .withColumns(
            {
                "size": F.floor(F.log2("amount")),
                "hour": F.hour("log_date_time"),
                "fold": F.when(is_history, F.pmod(F.hash("log_id"), _FOLDS)).otherwise(
                    _FOLDS
                ),
            }
        )
    )
    history = examples.filter(is_history)
    failure_count, request_count = history.agg(
        F.count_if("failed"), F.count("*")
    ).first()
    base_rate = (failure_count + 1) / (request_count + 2)
    for feature_col in _FEATURE_COLUMNS:
        encodings = history.groupBy(feature_col).agg(
            _out_of_fold_log_odds(base_rate).alias("records")
        )
        if feature_col in _LOW_CARDINALITY_FEATURES:
            encodings = F.broadcast(encodings)
        encoding = F.coalesce(F.col("records")[F.col("fold")], F.lit(0.0))
        examples = skew_join(examples, encodings, feature_col, "left", nulls_match=True)
        examples = examples.withColumn(f"{feature_col}_record", encoding).drop(
            "records"
        )

    features = [F.col(f"{feature_col}_record") for feature_col in _FEATURE_COLUMNS]
    binned_features = [F.rint(feature * 4) / 4 for feature in features]
    model = Logistic.fit(examples.filter(is_history), binned_features, F.col("failed"))
    return examples.filter(~is_history).select(
        "log_id",
        F.col("log_date_time").alias("request_time"),
        "failed",
        model.probability(features).alias("failure_probability"),
    )


def _out_of_fold_log_odds(base_rate: float) -> Column:
    """Aggregate the smoothed log odds of failure, relative to the base rate, into an array.

    Element `i` excludes fold `i`; the last element uses all folds.
    """

    def log_odds_excluding(fold: int) -> Column:
        is_out_of_fold = F.col("fold") != fold
        failures = (
            F.count_if(is_out_of_fold & F.col("failed")) + _PRIOR_REQUESTS * base_rate
        )
        successes = F.count_if(is_out_of_fold & ~F.col("failed")) + _PRIOR_REQUESTS * (
            1 - base_rate
        )
        return F.log(failures / successes) - math.log(base_rate / (1 - base_rate))

    return F.array(*map(log_odds_excluding, range(_FOLDS + 1)))
