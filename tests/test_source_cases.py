"""Test data quality checks and activity reports against hand-calculated results."""

from datetime import date

from cashtally.jobs.backfill import report_history_append
from cashtally.plans.activity.cards import deposit_outliers
from cashtally.plans.activity.clients import linked_client_groups
from cashtally.plans.activity.failures import failure_outages
from cashtally.plans.activity.review import request_status_rollup
from cashtally.plans.quality.sources import source_key_audit, source_quality_profile
from cashtally.plans.quality.statements import (
    statement_delivery_check,
    statement_duplicate_audit,
)
from tests.support.compare import collect_sorted_rows
from tests.support.tables import (
    DAY,
    at,
    bank_row,
    listing,
    request,
    make_statement_rows,
)

SECONDS_PER_HOUR = 3600


def test_quality_profile_distinguishes_blank_and_padded_strings(spark, source):
    agent_ids = [None, "", "  ", " C1", "C1", "C1", "\tC1"]
    profile = collect_sorted_rows(
        source_quality_profile(spark, source(client_dim=list(map(listing, agent_ids))))
    )
    assert len(profile) == 35
    assert ("client_dim", "retailer_id", 7, 1, 2, 1, 5) in profile
    assert ("request_log", "amount", 0, 0, 0, 0, 0) in profile


def test_key_audit_counts_distinct_rows_per_duplicate_key(spark, source):
    agent_wallets = (
        [("C1", "W1")] * 2
        + [("C1", "W2"), (None, "W2"), ("C1", "W3")]
        + [("C1", None)] * 2
    )
    location = source(client_dim=[listing(*pair) for pair in agent_wallets])
    assert collect_sorted_rows(source_key_audit(spark, location)) == [
        ("client_dim", "ret_wallet_id", "W1", 2, 1),
        ("client_dim", "ret_wallet_id", "W2", 2, 2),
    ]


def test_duplicate_audit_flags_possible_false_duplicates_when_id_and_amount_differ(
    spark, source
):
    conflicting_rows = [
        bank_row("B", 5),
        bank_row("A", 70, at(0.999999)),
        bank_row(None, None),
    ]
    bank_rows = [
        *conflicting_rows,
        bank_row(time=at(1)),
        bank_row("A", card=None),
        bank_row("B", card=None),
    ]
    assert collect_sorted_rows(
        statement_duplicate_audit(spark, source(bank_statement=bank_rows))
    ) == [
        (None, at(), 2, "A", 100, 100, 2, 1, False),
        ("K1", at(), 3, "A", 70, 5, 2, 2, True),
    ]


def test_delivery_check_reports_on_time_missing_and_off_schedule(spark, source):
    lines = [
        *make_statement_rows("2022/08/02/statement_20220801.txt"),
        *make_statement_rows("2022/08/05/statement_20220803_late.txt", "one", ""),
        *make_statement_rows("2022/08/03/statement_20220802.tmp"),
        *make_statement_rows("2022/08/32/statement_20220802.txt"),
    ]
    assert collect_sorted_rows(
        statement_delivery_check(spark, source(statement_lines=lines))
    ) == [
        (date(2022, 8, 1), 1, 0, 0, 0, date(2022, 8, 2), "on_time"),
        (date(2022, 8, 2), 0, 0, 0, 0, None, "missing"),
        (date(2022, 8, 3), 0, 1, 0, 2, date(2022, 8, 5), "off_schedule"),
    ]


def test_history_has_one_row_per_report_date(spark, source):
    requests = [
        request(),
        request(),
        request(amount=None, time=at(days=17)),
        request(time=None),
    ]
    history_df = report_history_append(spark, source(request_log=requests))
    assert collect_sorted_rows(history_df, "report_date", "amount") == [
        (DAY, 200),
        (date(2022, 8, 1), None),
    ]


def test_outlier_is_more_than_ten_deviations_from_the_median(spark, source):
    amounts_by_card = {
        "K1": [79, 98, 99, 100, 100, 101, 102, 102, 120, 150],
        "too few": [98, 99, 100, 100, 101, 102, 102, 120, 150],
        "no spread": [100] * 9 + [9000],
    }
    requests = [
        request(amount=amount, card_no=card)
        for card in amounts_by_card
        for amount in amounts_by_card[card]
    ]
    assert collect_sorted_rows(
        deposit_outliers(spark, source(request_log=requests))
    ) == [
        ("CDM1", "K1", 79, 100, 2, -10.5),
        ("CDM1", "K1", 150, 100, 2, 25),
    ]


def test_agents_are_linked_by_shared_card_or_wallet_but_not_across_id_types(
    spark, source
):
    agent_cards = [("C3", "K1"), ("C2", "K1"), ("C4", "W1"), ("C4", None), ("C5", None)]
    location = source(
        request_log=[
            request(client_id=agent, card_no=card) for agent, card in agent_cards
        ],
        client_dim=[listing("C3"), listing("C1")],
    )
    linked_rows = [(agent, "C1", 3) for agent in ("C1", "C2", "C3")]
    unlinked_rows = [(agent, agent, 1) for agent in ("C4", "C5")]
    assert (
        collect_sorted_rows(linked_client_groups(spark, location))
        == linked_rows + unlinked_rows
    )


def test_outage_requires_three_requests_per_hour_with_at_least_half_failed(
    spark, source
):
    hourly_statuses = ["FFSS", "FFS", "FF", "FFF", "FSS"]
    requests = [
        request(
            time=at(hour * SECONDS_PER_HOUR),
            status=status,
            processing_desc=f"reason {9 - hour}",
        )
        for hour, statuses in enumerate(hourly_statuses)
        for status in statuses
    ]
    assert collect_sorted_rows(
        failure_outages(spark, source(request_log=requests))
    ) == [
        ("AGG_A", at(0), at(2 * SECONDS_PER_HOUR), 7, 4, 400, "reason 8"),
        (
            "AGG_A",
            at(3 * SECONDS_PER_HOUR),
            at(4 * SECONDS_PER_HOUR),
            3,
            3,
            300,
            "reason 6",
        ),
    ]


def test_rollup_sums_amounts_and_counts_distinct_cards_at_each_level(spark, source):
    requests = [
        request(),
        request("B", 20, at(days=1), "F"),
        request("C", 3, at(days=17), None),
    ]
    july, august = date(2022, 7, 1), date(2022, 8, 1)
    assert collect_sorted_rows(
        request_status_rollup(spark, source(request_log=requests))
    ) == [
        ("aggregator", "AGG_A", None, None, 3, 100, 20, 3, 1),
        ("all", None, None, None, 3, 100, 20, 3, 1),
        ("day", "AGG_A", july, DAY, 1, 100, 0, 0, 1),
        ("day", "AGG_A", july, date(2022, 7, 16), 1, 0, 20, 0, 1),
        ("day", "AGG_A", august, august, 1, 0, 0, 3, 1),
        ("month", "AGG_A", july, None, 2, 100, 20, 0, 1),
        ("month", "AGG_A", august, None, 1, 0, 0, 3, 1),
    ]
