"""Tests for card limits, audit sampling and approximate aggregations on the request log."""

import random
from bisect import bisect_left, bisect_right
from datetime import timedelta
from decimal import Decimal

import pytest

from cashtally.books import Books
from cashtally.plans.activity import estimates
from cashtally.plans.activity.cards import card_limit_breaches, card_rolling_peaks
from cashtally.plans.activity.failures import retry_chains
from cashtally.plans.activity.replay import card_limit_replay
from cashtally.plans.activity.review import audit_sample
from tests.support.compare import (
    assert_matches_sql_definition,
    collect_sorted_rows,
    run_sql,
)
from tests.support.tables import DAY, at, request, get_sample_dir


def test_multi_pass_replay_matches_sql_definition(strained, source):
    rng = random.Random(1)
    amounts_by_card = {
        "all fit": [1] * 200,
        "any size": [round(10 ** rng.uniform(-2, 5.5), 2) for _ in range(300)],
        "near misses": [amount for n in range(100) for amount in (1, 200_000 - n)],
        "halving": [max(100_001 >> (n // 20), 1) for n in range(120)],
    }
    rows = [
        request(amount=amount, time=at(second), card_no=card)
        for card, amounts in amounts_by_card.items()
        for second, amount in enumerate(amounts)
    ]
    location = source(
        request_log=[*rows, *[request(amount=700, card_no="copies")] * 400]
    )
    assert_matches_sql_definition(
        card_limit_replay(strained, location), "card_limit_replay", location
    )


def test_rejected_deposit_does_not_count_toward_limit(spark, source):
    rows = [
        request(amount=amount, time=at(n)) for n, amount in enumerate([60, 50, 40, 1])
    ]
    replay_df = card_limit_replay(
        spark, source(request_log=rows), amount_limit=Decimal(100)
    )
    assert collect_sorted_rows(replay_df) == [("K1", DAY, 2, 100, 2, 51, at(1))]


def test_reaching_limit_exactly_is_not_a_breach(spark, source):
    location = source(
        request_log=[request(), request(), request(amount="200.01", card_no="K2")]
    )
    breaches_df = card_limit_breaches(
        spark, location, count_limit=2, amount_limit=Decimal(200)
    )
    assert collect_sorted_rows(breaches_df, "card_no", "breach") == [("K2", "amount")]


def test_rolling_window_excludes_deposit_exactly_one_day_earlier(spark, source):
    location = source(request_log=[request(), request(time=at(days=1))])
    assert collect_sorted_rows(card_rolling_peaks(spark, location)) == [
        ("K1", 1, at(), 100, at())
    ]


def test_retry_chain_spans_time_buckets_and_ends_when_max_gap_is_exceeded(
    strained, source
):
    chain = [request(f"CDM{n}", time=at(900 * n), status="F") for n in range(200)]
    request_after_gap = request(
        "CDM200", time=chain[-1]["log_date_time"] + timedelta(seconds=900.001)
    )
    chains_df = retry_chains(strained, source(request_log=[*chain, request_after_gap]))
    assert collect_sorted_rows(chains_df, "attempts", "outcome") == [(200, "abandoned")]


def test_sampling_includes_deposit_upper_bound(spark, source):
    rows = [
        request(f"CDM{n}", amount, at(n)) for n, amount in enumerate([5, "9.99", 25, 1])
    ]
    sample_df = audit_sample(
        spark, source(request_log=rows), start=Decimal(5), interval=Decimal(10)
    )
    assert collect_sorted_rows(sample_df, "log_id", "hits") == [
        ("CDM0", 1),
        ("CDM2", 3),
    ]


@pytest.fixture(params=["sample", "messy"])
def location(request, messy):
    return messy if request.param == "messy" else get_sample_dir("sf0.1")


def test_approx_active_cards_are_within_five_percent(spark, location):
    exact_sql = """
        WITH log AS (SELECT *, log_date_time::DATE AS day FROM request_log)
        SELECT agg_id, today, count(*) FILTER (day = today),
               count(DISTINCT card_no) FILTER (day = today),
               count(DISTINCT client_id) FILTER (day = today),
               count(DISTINCT card_no), count(DISTINCT client_id)
        FROM (SELECT DISTINCT agg_id, day AS today FROM log) JOIN log USING (agg_id)
        WHERE day BETWEEN today - 6 AND today
        GROUP BY ALL
    """
    actual_rows = collect_sorted_rows(estimates.approx_active_cards(spark, location))
    for row, expected_row in zip(
        actual_rows, collect_sorted_rows(run_sql(location, exact_sql)), strict=True
    ):
        assert row[:3] == expected_row[:3]
        assert row[3:] == pytest.approx(expected_row[3:], rel=0.05)


def test_approx_quantiles_are_observed_amounts_within_rank_tolerance(spark, location):
    exact_sql = """
        SELECT agg_id, date_trunc('month', log_date_time)::DATE, processing_status,
               list_sort(list(amount))
        FROM request_log WHERE amount IS NOT NULL AND log_date_time IS NOT NULL GROUP BY ALL
    """
    actual_rows = collect_sorted_rows(
        estimates.approx_amount_quantiles(spark, location)
    )
    for row, (*group_key, amounts) in zip(
        actual_rows, collect_sorted_rows(run_sql(location, exact_sql)), strict=True
    ):
        assert [*row[:5], row[-1]] == [
            *group_key,
            len(amounts),
            amounts[0],
            amounts[-1],
        ]
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[5:8]):
            lower_rank = bisect_left(amounts, estimate)
            upper_rank = bisect_right(amounts, estimate)
            assert lower_rank < upper_rank
            assert (
                lower_rank / len(amounts) <= quantile + 0.001
                and upper_rank / len(amounts) >= quantile - 0.001
            )


def test_heavy_hitters_include_all_frequent_cards_and_exclude_infrequent_cards(
    spark, location
):
    exact_sql = """
        SELECT agg_id, card_no, count(*), sum(count(*)) OVER (PARTITION BY agg_id)::BIGINT
        FROM request_log WHERE agg_id IS NOT NULL AND card_no IS NOT NULL GROUP BY 1, 2
    """
    heavy_hitters = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(estimates.approx_heavy_cards(spark, location))
    }
    for aggregator, card, count, total in collect_sorted_rows(
        run_sql(location, exact_sql)
    ):
        if (aggregator, card) in heavy_hitters:
            assert count >= 0.004 * total
            assert heavy_hitters[aggregator, card] == (
                pytest.approx(count, abs=0.001 * total),
                total,
            )
        else:
            assert count < 0.005 * total


def test_reference_overlap_is_exact_for_small_sets(spark, location):
    exact_sql = """
        SELECT day, count(in_log), count(at_bank), count(in_log + at_bank)
        FROM (SELECT DISTINCT log_date_time::DATE AS day, ref_no, 1 AS in_log
              FROM request_log WHERE agg_id = 'AGG_A')
        FULL JOIN (SELECT DISTINCT transaction_date::DATE AS day, transaction_id AS ref_no,
                          1 AS at_bank FROM bank_statement) USING (day, ref_no)
        WHERE day IS NOT NULL AND ref_no IS NOT NULL
        GROUP BY ALL
    """
    overlap_df = estimates.approx_reference_overlap(spark, location)
    assert collect_sorted_rows(overlap_df) == collect_sorted_rows(
        run_sql(location, exact_sql)
    )


def test_estimates_stay_within_tolerance_beyond_sketch_capacity(spark):
    num_rows = 600_000
    noon = "TIMESTAMP_NTZ '2022-07-15 12:00:00'"
    log_df = spark.range(num_rows).selectExpr(
        "'AGG_A' AS agg_id",
        "'S' AS processing_status",
        f"{noon} AS log_date_time",
        "CAST(id AS string) AS ref_no",
        "CAST(id AS string) AS client_id",
        "CAST(id AS decimal(18, 2)) AS amount",
        "if(id % 200 = 0, 'heavy', if(id % 256 = 1, 'light', CAST(id AS string))) AS card_no",
    )
    statement_df = spark.range(num_rows // 2, num_rows * 2).selectExpr(
        f"{noon} AS transaction_date", "CAST(id AS string) AS transaction_id"
    )
    books = Books(spark, tables={"request_log": log_df, "bank_statement": statement_df})

    assert estimates.approx_active_cards(spark, books).first().agents == pytest.approx(
        num_rows, 0.05
    )
    quantiles = estimates.approx_amount_quantiles(spark, books).first()
    assert float(quantiles.p90) == pytest.approx(0.9 * num_rows, abs=0.001 * num_rows)
    (heavy_hitter,) = estimates.approx_heavy_cards(spark, books).collect()
    assert heavy_hitter[1:3] == (
        "heavy",
        pytest.approx(num_rows / 200, abs=0.001 * num_rows),
    )
    overlap = estimates.approx_reference_overlap(spark, books).first()
    assert overlap[1:] == pytest.approx(
        (num_rows, 1.5 * num_rows, 0.5 * num_rows), abs=0.03 * 2 * num_rows
    )
