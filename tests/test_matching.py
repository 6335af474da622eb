"""Test greedy matching, which SQL cannot express, against brute-force implementations."""

import random
from collections import defaultdict
from datetime import timedelta
from itertools import accumulate, combinations

import pytest

from cashtally.definitions import render_sql_definition
from cashtally.plans.matching.by_time import (
    nearest_time_match,
    one_to_one_match,
    split_deposit_match,
)
from tests.support.compare import assert_tables_equal, collect_sorted_rows, run_sql
from tests.support.tables import at, bank_row, request, get_sample_dir

TOLERANCE = timedelta(seconds=300)


@pytest.fixture
def small_lanes(monkeypatch):
    monkeypatch.setattr("cashtally.operators.subsets.LANE_ITEMS", 40)


def brute_force_pairs(source_dir):
    def query_non_null_rows(query):
        return [
            row
            for row in collect_sorted_rows(run_sql(source_dir, query))
            if None not in row
        ]

    bank_rows = query_non_null_rows(
        "SELECT DISTINCT cdm_card_num, transaction_amount, transaction_date FROM bank_statement"
    )
    requests_by_key = defaultdict(list)
    for row in query_non_null_rows(
        "SELECT DISTINCT card_no, amount, log_date_time FROM request_log WHERE agg_id = 'AGG_A'"
    ):
        requests_by_key[row[:2]].append(row)

    matches, matched_requests = {}, set()
    for gap, b, r in sorted(
        (abs(b[2] - r[2]), b, r) for b in bank_rows for r in requests_by_key[b[:2]]
    ):
        if gap <= TOLERANCE and b not in matches and r not in matched_requests:
            matches[b] = r[2]
            matched_requests.add(r)
    return [(*row, matches.get(row)) for row in bank_rows]


def assert_valid_and_maximal_splits(result, source_dir):
    unmatched_rows = set(
        collect_sorted_rows(
            run_sql(source_dir, render_sql_definition("open_bank_rows"))
        )
    )
    unmatched_requests = set(
        collect_sorted_rows(run_sql(source_dir, render_sql_definition("open_requests")))
    )

    def is_candidate(row, request_row):
        return (
            row[1] == request_row[1]
            and row[2] > 0
            and abs(row[3] - request_row[3]) <= TOLERANCE
        )

    rows_by_request = defaultdict(list)
    for *row, log_id, amount, time in collect_sorted_rows(result):
        rows_by_request[log_id, row[1], amount, time].append(tuple(row))
        unmatched_rows.remove(tuple(row))
    for matched_request, rows in rows_by_request.items():
        unmatched_requests.remove(matched_request)
        assert len(rows) in (2, 3) and all(
            is_candidate(row, matched_request) for row in rows
        )
        assert sum(row[2] for row in rows) == matched_request[2]
    for unmatched_request in unmatched_requests:
        amounts = [
            row[2] for row in unmatched_rows if is_candidate(row, unmatched_request)
        ]
        subset_sums = {
            sum(parts) for size in (2, 3) for parts in combinations(amounts, size)
        }
        assert unmatched_request[2] not in subset_sums
    return len(rows_by_request)


def test_one_to_one_match_on_sample_data(spark):
    source_dir = get_sample_dir("sf0.01")
    assert collect_sorted_rows(
        one_to_one_match(spark, source_dir)
    ) == brute_force_pairs(source_dir)


def test_one_to_one_match_on_messy_data(strained, messy):
    assert collect_sorted_rows(one_to_one_match(strained, messy)) == brute_force_pairs(
        messy
    )


def test_one_to_one_match_on_groups_spanning_many_slices(strained, source):
    rng = random.Random(1)
    widening_offsets = list(accumulate(range(120)))
    offsets_by_card = {
        "dense": (rng.sample(range(900), 150), rng.sample(range(900), 200)),
        "sparse": (rng.sample(range(60_000), 150), rng.sample(range(60_000), 150)),
        "nested": (range(50), range(100, 150)),
        "even": (range(0, 120, 2), range(1, 120, 2)),
        "widening": (widening_offsets[::2], widening_offsets[1::2]),
    }
    source_dir = source(
        bank_statement=[
            bank_row(card=card, time=at(s))
            for card, (bank, _) in offsets_by_card.items()
            for s in bank
        ],
        request_log=[
            request(card_no=card, time=at(s))
            for card, (_, log) in offsets_by_card.items()
            for s in log
        ],
    )
    assert collect_sorted_rows(
        one_to_one_match(strained, source_dir)
    ) == brute_force_pairs(source_dir)


def test_split_match_on_sample_data(spark):
    source_dir = get_sample_dir("sf0.01")
    assert (
        assert_valid_and_maximal_splits(
            split_deposit_match(spark, source_dir), source_dir
        )
        > 0
    )


def test_split_match_is_deterministic_on_messy_data(strained, messy):
    result = split_deposit_match(strained, messy).toArrow()
    assert assert_valid_and_maximal_splits(result, messy) > 0
    assert_tables_equal(split_deposit_match(strained, messy), result)


@pytest.mark.parametrize("span", [1, 20, 400], ids=["one moment", "burst", "spread"])
def test_split_match_on_hot_card_key(strained, source, small_lanes, span):
    rng = random.Random(span)

    def random_timestamp():
        return at(50 * rng.randrange(span))

    source_dir = source(
        bank_statement=[
            bank_row(f"B{n}", rng.randint(-1, 40), random_timestamp())
            for n in range(300)
        ],
        request_log=[
            request(f"CDM{n}", rng.randint(0, 130), random_timestamp())
            for n in range(150)
        ],
    )
    assert (
        assert_valid_and_maximal_splits(
            split_deposit_match(strained, source_dir), source_dir
        )
        > 30
    )


def test_split_match_on_burst_spanning_many_buckets(strained, source, small_lanes):
    """The rare deposits match only the middle large request, which is in a different bucket."""
    rng = random.Random(1)
    common_deposits = [
        (f"B{n}", rng.choice([10, 20]), at(rng.uniform(0, 500))) for n in range(250)
    ]
    small_requests = [
        (f"CDM{n}", rng.choice([30, 40, 7]), at(rng.uniform(0, 500)))
        for n in range(150)
    ]
    rare_deposits = [("early", 1000, at(-200)), ("late", 2000, at(400))]
    large_requests = [(f"CDM-large{n}", 3000, at(n)) for n in range(60, 141)]
    source_dir = source(
        bank_statement=[bank_row(*row) for row in common_deposits + rare_deposits],
        request_log=[request(*row) for row in small_requests + large_requests],
    )
    result = split_deposit_match(strained, source_dir).toArrow()
    assert assert_valid_and_maximal_splits(result, source_dir) > 80
    assert ("late", "CDM-large100") in collect_sorted_rows(
        result, "transaction_id", "log_id"
    )


def test_split_match_on_distinct_amounts_is_config_independent(
    spark, strained, source, small_lanes
):
    source_dir = source(
        bank_statement=[bank_row(f"B{n}", 1 + n, at(n / 10)) for n in range(120)],
        request_log=[request(f"CDM{n}", 50 + 3 * n, at(n / 10)) for n in range(60)],
    )
    result = split_deposit_match(spark, source_dir).toArrow()
    assert assert_valid_and_maximal_splits(result, source_dir) > 30
    assert_tables_equal(split_deposit_match(strained, source_dir), result)


def test_split_match_allows_equal_amounts_at_both_tolerance_bounds(spark, source):
    deposits = [
        bank_row("A", 50, at(-300)),
        bank_row("B", 50, at(300)),
        bank_row(None, 50, at(300)),
    ]
    source_dir = source(
        bank_statement=[*deposits, bank_row("too late", 100, at(300.000001))],
        request_log=[request(amount=150)],
    )
    assert collect_sorted_rows(
        split_deposit_match(spark, source_dir), "transaction_id", "log_id"
    ) == [
        (None, "CDM1"),
        ("A", "CDM1"),
        ("B", "CDM1"),
    ]


def test_nearest_match_breaks_ties_by_earliest_time_then_smallest_id(spark, source):
    offsets = {"CDM3": -300, "CDM2": -300, "CDM1": 300, "CDM0": 300.000001}
    source_dir = source(
        bank_statement=[bank_row("unknown")],
        request_log=[
            request(log_id, time=at(offset)) for log_id, offset in offsets.items()
        ],
    )
    assert collect_sorted_rows(
        nearest_time_match(spark, source_dir), "log_id", "candidates"
    ) == [("CDM2", 3)]
