"""Test the models for holdout accuracy, data leakage and edge-case handling."""

from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from cashtally import defaults
from cashtally.books import Books
from cashtally.models.bank_links import bank_match_model
from cashtally.models.failure_risk import failure_risk_model
from cashtally.models.forecast import deposit_forecast
from cashtally.models.segments import client_segments
from cashtally.models.triage import break_cause_triage
from tests.support.compare import collect_sorted_rows, run_sql
from tests.support.tables import (
    at,
    bank_row,
    decision,
    ledger_entry,
    request,
    get_sample_dir,
)


def make_modified_books(spark, source_dir, table_name, condition, **columns):
    """Return Books with the given columns of one table overwritten where the condition holds."""
    books = Books(spark, source_dir)
    updates = {
        name: F.when(condition, value).otherwise(F.col(name))
        for name, value in columns.items()
    }
    return books.with_tables(
        **{table_name: books.table(table_name).withColumns(updates)}
    )


def test_failure_scores_meet_holdout_auc_and_calibration_thresholds(spark):
    scores = failure_risk_model(spark, get_sample_dir("sf0.01")).toArrow()
    failed = scores["failed"].to_numpy()
    risk = scores["failure_probability"].to_numpy()
    roc_auc = np.mean(np.sign(risk[failed][:, None] - risk[~failed]) + 1) / 2
    assert roc_auc > 0.67
    assert risk.mean() == pytest.approx(failed.mean(), abs=0.04)


def test_failure_scores_ignore_holdout_labels(spark, messy):
    is_holdout = F.to_date("log_date_time") >= defaults.NEXT_MONTH
    flipped_status = F.translate("processing_status", "SF", "FS")
    books = make_modified_books(
        spark, messy, "request_log", is_holdout, processing_status=flipped_status
    )
    columns = ("log_id", "request_time", "failure_probability")
    scores = collect_sorted_rows(failure_risk_model(spark, messy), *columns)
    assert scores == collect_sorted_rows(failure_risk_model(spark, books), *columns)
    assert scores and all(0 < score < 1 for *_, score in scores)


def test_failure_scores_fall_back_to_base_rate_without_training_failures(spark, source):
    history = [request(f"CDM{n}") for n in range(8)]
    source_dir = source(
        request_log=[*history, request(amount=None, time=at(days=20), card_no=None)]
    )
    (prediction,) = failure_risk_model(spark, source_dir).collect()
    assert prediction.failure_probability == pytest.approx(0.1)


@pytest.mark.parametrize("hours_ahead", [0, 5.5])
def test_bank_match_is_accurate_regardless_of_clock_offset(spark, hours_ahead):
    source_dir = get_sample_dir("sf0.01")
    shifted_time = F.col("transaction_date") + timedelta(hours=hours_ahead)
    books = make_modified_books(
        spark, source_dir, "bank_statement", F.lit(True), transaction_date=shifted_time
    )
    ground_truth_sql = "SELECT ref_no, log_id FROM request_log WHERE agg_id = 'AGG_A'"
    true_matches = {
        pair
        for pair in collect_sorted_rows(run_sql(source_dir, ground_truth_sql))
        if None not in pair
    }
    known_refs = {reference for reference, _ in true_matches}
    matches = collect_sorted_rows(
        bank_match_model(spark, books), "transaction_id", "log_id"
    )
    assert (
        np.mean([pair in true_matches for pair in matches if pair[0] in known_refs])
        > 0.96
    )


def test_bank_match_ignores_holdout_references(spark, messy):
    is_holdout = F.to_date("transaction_date") >= defaults.UNREVIEWED_FROM
    scrambled_id = F.concat(F.lit("x"), F.reverse("transaction_id"))
    books = make_modified_books(
        spark, messy, "bank_statement", is_holdout, transaction_id=scrambled_id
    )
    matches = collect_sorted_rows(bank_match_model(spark, messy).drop("transaction_id"))
    assert matches == collect_sorted_rows(
        bank_match_model(spark, books).drop("transaction_id")
    )
    assert all(
        (log_id is None) == (confidence is None) for *_, log_id, confidence in matches
    )


def test_bank_match_tolerates_malformed_card_number_or_wrong_amount(spark, source):
    train_times = [at(3600 * hour) for hour in range(-100, 100)]
    holdout_times = at(days=10), at(days=11), at(days=12)
    source_dir = source(
        request_log=[
            request(f"CDM{n}", 100 + n % 7, time, ref_no=f"R{n}", card_no="007")
            for n, time in enumerate([*train_times, *holdout_times[:2]])
        ],
        bank_statement=[
            *(
                bank_row(f"R{n}", 100 + n % 7 * (n % 4 > 0), t, "007")
                for n, t in enumerate(train_times)
            ),
            bank_row("a", 104, holdout_times[0], "7.0"),
            bank_row("b", 999, holdout_times[1], "007"),
            bank_row("c", None, holdout_times[2], None),
        ],
    )
    matches = collect_sorted_rows(
        bank_match_model(spark, source_dir), "transaction_id", "log_id"
    )
    assert matches == [("a", "CDM200"), ("b", "CDM201"), ("c", None)]


def test_segments_are_compact_and_assign_clients_to_nearest_centroid(spark):
    clients = client_segments(spark, get_sample_dir("sf0.01")).toPandas()
    features = np.c_[
        np.log(clients[["request_count", "mean_amount"]]), clients.failure_share
    ]
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[clients.segment == segment].mean(axis=0) for segment in range(4)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(squared_distances.argmin(axis=1) == clients.segment) > 0.95
    assert (
        squared_distances[clients.index, clients.segment].sum()
        < 0.55 * (features**2).sum()
    )


@pytest.mark.parametrize("amounts", [[100], [100, 200], [100, 101, 102, 9_000_000]])
def test_segment_count_equals_distinct_feature_vector_count(spark, source, amounts):
    client_amounts = [*amounts, *amounts[:1] * 200]
    rows = [
        request(amount=amount, client_id=f"C{n}")
        for n, amount in enumerate(client_amounts)
    ]
    segments = collect_sorted_rows(
        client_segments(spark, source(request_log=rows)), "segment"
    )
    assert set(segments) == {(segment,) for segment in range(len(amounts))}


@pytest.mark.parametrize("weeks", [2, 5])
def test_forecast_matches_numpy_least_squares_fit(spark, source, weeks):
    days = np.arange(-7 * weeks, 7)
    amounts = np.random.default_rng(weeks).integers(-200, 900, 7 * weeks).clip(0)
    rows = [
        request(amount=a, time=at(days=int(day))) for day, a in zip(days, amounts) if a
    ]
    design_matrix = np.c_[np.eye(7)[days % 7], days]
    expected = design_matrix[-7:] @ np.linalg.lstsq(design_matrix[:-7], amounts)[0]
    source_dir = source(request_log=[*rows, request(amount=10**6)])
    forecast_df = deposit_forecast(
        spark, source_dir, first_date=date(2022, 7, 15), weeks=weeks
    )
    actual = [
        amount
        for _, amount in collect_sorted_rows(
            forecast_df, "forecast_date", "forecast_amount"
        )
    ]
    assert actual == pytest.approx(expected.clip(0))


def test_triage_predicts_eventual_break_cause(spark):
    breaks_df = break_cause_triage(spark, get_sample_dir("sf0.01"))
    predictions = collect_sorted_rows(breaks_df, "likely_cause", "cause_so_far")
    ((_, majority_class_count),) = Counter(
        cause for _, cause in predictions
    ).most_common(1)
    assert majority_class_count / len(predictions) < 0.5
    assert np.mean([predicted == actual for predicted, actual in predictions]) > 0.8


def test_triage_classifies_missing_credit_near_midnight_as_timing_break(spark, source):
    near_midnight_offset = 11.9 * 3600
    history_days = range(10)
    source_dir = source(
        request_log=[
            *(
                request(f"CDM-late{n}", time=at(near_midnight_offset, days=-n))
                for n in history_days
            ),
            *(request(f"CDM-lost{n}", time=at(days=-n)) for n in history_days),
            *(request(f"CDM-no{n}", time=at(days=-n)) for n in history_days),
            request("CDM-a", time=at(near_midnight_offset, days=10)),
            request("CDM-b", time=at(days=10)),
            request("CDM-c", time=at(days=10)),
            request("CDM-fine", time=at(days=10)),
        ],
        wallet_ledger=[
            *(ledger_entry(f"CDM-late{n}", time=at(days=1 - n)) for n in history_days),
            ledger_entry("CDM-fine", time=at(days=10)),
        ],
        limit_accept_log=[
            *(decision(f"CDM-no{n}", at(days=-n), "Reject") for n in history_days),
            decision("CDM-c", at(days=10), "Reject"),
        ],
    )
    assert collect_sorted_rows(
        break_cause_triage(spark, source_dir), "log_id", "likely_cause"
    ) == [
        ("CDM-a", "timing"),
        ("CDM-b", "never_credited"),
        ("CDM-c", "limit_rejected"),
    ]
