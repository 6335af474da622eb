"""Test reporting of the latest analyst verdicts and verdict prediction without label leakage."""

from collections import Counter
from datetime import date
from statistics import mean

from cashtally.models.verdicts import break_verdict_model
from cashtally.plans.credits.causes import break_cause_report
from tests.support.compare import collect_sorted_rows
from tests.support.tables import (
    at,
    bank_row,
    ledger_entry,
    request,
    get_sample_dir,
    verdict,
)

JULY = date(2022, 7, 1)


def test_cause_report_counts_each_request_once_by_latest_verdict(spark, source):
    location = source(
        request_log=[request(log_id) for log_id in "ABCD"],
        wallet_ledger=[ledger_entry("B", 30), *[ledger_entry("C")] * 2],
        break_reviews=[
            verdict("A", "no_cash", at(days=1)),
            *[verdict(" A ", "CREDIT_NOT_SENT", at(days=2))] * 2,
            verdict("B", "credit_not_sent", at(days=4)),
            verdict("B", None, at(days=5)),
            verdict("C", "no_fault", None),
            verdict("C", "credit_misposted", at(days=3)),
            verdict("C", "double_credit", at(days=3)),
            verdict("unlogged", "no_fault"),
            verdict(None),
        ],
    )
    assert collect_sorted_rows(break_cause_report(spark, location)) == [
        (None, "no_fault", 1, 0, 0, 0, None),
        (JULY, "credit_not_sent", 2, 1, 170, 0, 2.5),
        (JULY, "double_credit", 1, 1, 0, 100, 3.0),
    ]


def test_model_predicts_causes_from_features_without_label_leakage(spark, source):
    train_ids = ["lost1", "none1", "twin1"]
    holdout_ids = ["lost2", "none2", "twin2"]
    columns_by_id = {
        log_id: {"card_no": log_id, "ref_no": log_id}
        for log_id in [*train_ids, *holdout_ids, "fine"]
    }
    columns_by_id["twin2"]["ref_no"] = "twin1"
    location = source(
        request_log=[
            request(log_id, **columns) for log_id, columns in columns_by_id.items()
        ],
        wallet_ledger=list(map(ledger_entry, columns_by_id)),
        bank_statement=[
            bank_row("nan", card="lost1"),
            bank_row("nan", card="00LOST2"),
            bank_row("fine", card="fine"),
        ],
        break_reviews=[
            *map(verdict, train_ids, ["reference_lost", "no_cash", "reference_reused"]),
            *(verdict(log_id, "log_error", at(days=7)) for log_id in holdout_ids),
        ],
    )
    predictions_df = break_verdict_model(spark, location)
    assert collect_sorted_rows(
        predictions_df, "log_id", "likely_cause", "confidence", "confirmed_cause"
    ) == [
        ("lost2", "reference_lost", 1.0, "log_error"),
        ("none2", "no_cash", 1.0, "log_error"),
        ("twin2", "reference_reused", 1.0, "log_error"),
    ]


def test_predicted_cause_is_null_without_training_labels(spark, source):
    location = source(
        request_log=[request("A"), request("B")], break_reviews=[verdict("B", "?")]
    )
    predictions_df = break_verdict_model(spark, location)
    assert collect_sorted_rows(
        predictions_df, "log_id", "credit_gap", "likely_cause"
    ) == [("A", 100, None)]


def test_predictions_are_accurate_and_calibrated_on_holdout_verdicts(spark):
    predictions_df = break_verdict_model(spark, get_sample_dir("sf0.1")).dropna(
        subset="confirmed_cause"
    )
    labeled_rows = collect_sorted_rows(
        predictions_df, "likely_cause", "confirmed_cause", "confidence"
    )
    ((_, majority_class_count),) = Counter(
        actual for _, actual, _ in labeled_rows
    ).most_common(1)
    accuracy = mean(predicted == actual for predicted, actual, _ in labeled_rows)
    assert majority_class_count / len(labeled_rows) < 0.3
    assert accuracy > 0.75
    assert abs(mean(confidence for *_, confidence in labeled_rows) - accuracy) < 0.05
