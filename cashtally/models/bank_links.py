"""Link bank rows to requests without using references, trained on rows matched by reference.

A pair is scored on whether card and amount match and on how far the request deviates from the
typical delay after the deposit. The score never decreases with a match and never increases with
time distance, so among requests that match on the same columns the nearest scores highest. As-of
joins find it without generating all pairs. Looser blocking keys are only tried for the few rows
that remain unresolved.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cashtally import defaults
from cashtally.books import Books, Source
from cashtally.functions.columns import present
from cashtally.functions.identifiers import PLACEHOLDER_VALUES, normal_form
from cashtally.functions.times import ALL_DATES, SECOND, Period
from cashtally.models.logistic import Logistic
from cashtally.operators.joins import bloom_prefilter, skew_join, union_by_name
from cashtally.operators.neighbours import as_of_join
from cashtally.plans.matching.open_items import BANK_COLUMNS
from cashtally.session import materialize, materialize_all

# Blocking keys, tried in order until a candidate falls within the time tolerance.
_BLOCKING_KEYS = (("card", "amount"), ("card", "day"), ("amount", "day"))
_MATCH_TOLERANCE = defaults.MATCH_TOLERANCE


def bank_match_model(
    spark: SparkSession,
    source: Source,
    *,
    link_from: date = defaults.UNREVIEWED_FROM,
    min_confidence: float = 0.1,
) -> DataFrame:
    """Train on historical matches and link bank rows from `link_from` onwards to requests.

    The references of the scored rows are returned but not used for matching. A row whose best
    candidate scores below `min_confidence` stays unlinked.
    """
    books = Books.open(spark, source)
    requests = books.requests(ALL_DATES).filter(F.isnotnull("log_id"))
    bank_rows = (
        books.table("bank_statement", ALL_DATES).select(*BANK_COLUMNS).distinct()
    )
    is_history = Period.before(link_from).holds("transaction_date")
    delay = _compute_median_delay(bank_rows.filter(is_history), requests)
    with_candidates = _find_candidate_requests(bank_rows, requests, delay)

    pairs = with_candidates.filter(is_history).select(
        "*", F.explode("candidates").alias("request")
    )
    true_matches = requests.selectExpr(
        "ref_no AS transaction_id", "log_id", "true AS partners"
    )
    training_df = skew_join(
        pairs.select("*", "request.log_id"),
        true_matches.distinct(),
        true_matches.columns[:2],
        "left",
    )
    *match_flags, time_proximity = _build_match_features(F.col("request"))
    binned_features = [*match_flags, F.rint(time_proximity * 10) / 10]
    model = Logistic.fit(training_df, binned_features, F.isnotnull("partners"))

    def score_candidate(request: Column) -> Column:
        features = _build_match_features(request)
        confidence = model.probability(features).alias("confidence")
        return F.struct(confidence, *features, request["log_id"].alias("log_id"))

    link = F.when(F.col("best.confidence") >= min_confidence, F.col("best"))
    return (
        with_candidates.filter(~is_history)
        .withColumn("best", F.array_max(F.transform("candidates", score_candidate)))
        .select(
            *BANK_COLUMNS,
            link["log_id"].alias("log_id"),
            link["confidence"].alias("confidence"),
        )
    )


def _compute_median_delay(bank_rows: DataFrame, requests: DataFrame) -> timedelta:
    """Return the median delay, in whole seconds, from a deposit to its first matching request."""
    first_requests = requests.groupBy(F.col("ref_no").alias("transaction_id")).agg(
        F.min("log_date_time").alias("logged_at")
    )
    seconds = F.call_function(
        "div", F.col("logged_at") - F.col("transaction_date"), F.lit(SECOND)
    )
    pairs = skew_join(bank_rows, first_requests, "transaction_id")
    (median,) = pairs.agg(F.percentile_approx(seconds, 0.5)).first()
    return int(median or 0) * SECOND


def _find_candidate_requests(
    bank_rows: DataFrame, requests: DataFrame, delay: timedelta
) -> DataFrame:
    """Add `candidates` to each bank row: the nearest earlier and later requests by blocking key."""
    expected_time = F.col("transaction_date") + delay
    probes = bank_rows.select(
        *BANK_COLUMNS,
        *_comparison_columns("cdm_card_num", "transaction_amount", expected_time),
    )
    events = requests.select(
        "log_id", *_comparison_columns("card_no", "amount", F.col("log_date_time"))
    )
    probes, events = materialize_all(probes, events.distinct())
    pending = probes.withColumn("candidates", F.array())
    events = events.withColumn("request", F.struct("log_id", "card", "amount", "time"))

    nearest = F.array_compact(F.array("before.request", "after.request"))
    is_resolved = F.exists(
        "candidates", lambda request: _distance(request) <= _MATCH_TOLERANCE
    )
    resolved_dfs = []
    for keys in _BLOCKING_KEYS:
        eligible_events = events.filter(present(*keys)).select(*keys, "time", "request")
        if resolved_dfs:
            eligible_events = bloom_prefilter(eligible_events, pending, keys)
        joined = as_of_join(pending, eligible_events, keys, "time")
        joined = joined.withColumn("candidates", F.array_union("candidates", nearest))
        joined = materialize(
            joined.drop("before", "after").withColumn("settled", is_resolved)
        )
        resolved_dfs.append(joined.filter("settled"))
        pending = joined.filter("NOT settled")
    return union_by_name(*resolved_dfs, pending)


def _comparison_columns(card_col: str, amount_col: str, time: Column) -> list[Column]:
    """Return the columns to compare, with card numbers normalised and placeholders set to null."""
    normalised_card = normal_form(card_col)
    return [
        F.when(~normalised_card.isin(*PLACEHOLDER_VALUES), normalised_card).alias(
            "card"
        ),
        F.col(amount_col).alias("amount"),
        time.alias("time"),
        F.to_date(time).alias("day"),
    ]


def _build_match_features(request: Column) -> list[Column]:
    """Build the card match, amount match and time proximity features."""
    same_card, same_amount = (
        F.coalesce(F.col(name) == request[name], F.lit(False)).cast("double")
        for name in ("card", "amount")
    )
    seconds = _distance(request).cast("decimal(20,6)").cast("double")
    return [same_card, same_amount, -F.log1p(seconds / 60)]


def _distance(request: Column) -> Column:
    return F.abs(request["time"] - F.col("time"))
