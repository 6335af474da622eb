"""Tests for bank cash reconciliation and matching, using hand-calculated expected results."""

from datetime import date, timedelta

from cashtally.plans.cash.claims import failed_deposit_refunds, unclaimed_cash_owners
from cashtally.plans.cash.funding import fifo_cash_allocation
from cashtally.plans.cash.position import (
    posting_lag,
    settlement_position,
    tracker_difference_bridge,
)
from cashtally.plans.matching.by_reference import (
    match_groups,
    reference_repair_match,
    request_bank_match,
)
from tests.support.compare import collect_sorted_rows
from tests.support.tables import DAY, at, bank_row, ledger_entry, limit_credit, request


def deposits(*references_and_amounts):
    """Build bank rows one second apart so that none are dropped as duplicates."""
    return [
        bank_row(*args, at(second))
        for second, args in enumerate(references_and_amounts)
    ]


def test_reference_match_classifies_each_outcome(spark, source):
    requests = [
        request(ref_no=ref_no) for ref_no in ("NA", "twice", "twice", "007", None)
    ]
    requests += [
        request(ref_no="card", status="F", card_no=None),
        request(ref_no="7", status="P"),
    ]
    bank_rows = deposits(
        ("NA", 100), ("twice", 100), ("7", 100), ("card", 100), (None, 100)
    )
    assert collect_sorted_rows(
        request_bank_match(
            spark, source(request_log=requests, bank_statement=bank_rows)
        )
    ) == [
        ("007", 1, 0, 100, 0, 100, "missing_at_bank"),
        ("7", 0, 1, 0, 100, -100, "missing_in_log"),
        ("NA", 1, 1, 100, 100, 0, "matched"),
        ("card", 1, 1, 100, 100, 0, "card_differs"),
        ("twice", 2, 1, 200, 100, 100, "amount_differs"),
    ]


def test_failed_deposit_refund_is_due_unless_retried_or_fully_credited(spark, source):
    failed_refs = ["due", "part", "credited", "retried", "NA", "no cash"]
    requests = [
        request(f"CDM {ref_no}", status="F", ref_no=ref_no) for ref_no in failed_refs
    ]
    location = source(
        request_log=[*requests * 2, request(ref_no="retried")],
        bank_statement=deposits(*((ref_no, 100) for ref_no in failed_refs[:-1])),
        wallet_ledger=[ledger_entry("CDM part", 30)] * 2,
        limit_credit_ledger=[limit_credit("CDM credited")],
    )
    assert collect_sorted_rows(failed_deposit_refunds(spark, location)) == [
        ("due", "C1", 100, 0, 100),
        ("part", "C1", 100, 60, 40),
    ]


def test_cash_is_allocated_fifo_regardless_of_arrival_time(spark, source):
    amounts_due = [(50, 10), (50, 10), (30, 20), (-5, 25), (100, 30), (10, 40)]
    location = source(
        request_log=[
            request("CDM1", amount, at(second)) for amount, second in amounts_due
        ],
        bank_statement=[
            *deposits(("R1", 100), ("R2", -20)),
            bank_row("R3", 70, at(99)),
        ],
    )
    assert collect_sorted_rows(fifo_cash_allocation(spark, location)) == [
        ("K1", at(10), 100, 100, at(0)),
        ("K1", at(20), 30, 30, at(99)),
        ("K1", at(30), 100, 40, None),
        ("K1", at(40), 10, 0, None),
    ]


def test_unclaimed_cash_is_attributed_to_most_recent_card_user(spark, source):
    card_uses = [("C1", 1), ("C3", 2), ("C2", 2), (None, 3), ("C4", 4)]
    location = source(
        request_log=[
            request(time=at(s), client_id=agent, agg_id="AGG_B")
            for agent, s in card_uses
        ],
        bank_statement=deposits(
            ("too early", 1), ("R1", 2), ("same moment", 3), (None, 4)
        ),
    )
    assert collect_sorted_rows(unclaimed_cash_owners(spark, location)) == [
        (None, "K1", 4, at(3), "C2", at(2)),
        ("same moment", "K1", 3, at(2), "C2", at(2)),
        ("too early", "K1", 1, at(0), None, None),
    ]


def test_settlement_position_carries_forward_across_month_end(spark, source):
    requests = [request(time=at(days=15), status=status) for status in "SFP"]
    location = source(
        request_log=requests, bank_statement=[bank_row(amount=150, time=at(days=17))]
    )
    assert collect_sorted_rows(settlement_position(spark, location)) == [
        (date(2022, 7, 30), 200, 0, 200, 200, 200),
        (date(2022, 7, 31), 0, 0, 0, 200, 200),
        (date(2022, 8, 1), 0, 150, -150, 50, -150),
    ]


def test_bridge_breaks_down_daily_difference_by_cause(spark, source):
    bank_rows = deposits(("same", 100), ("less", 90), ("unlogged", 7), (None, 1))
    location = source(
        request_log=[
            request(ref_no=ref_no) for ref_no in ("same", "less", "late", "lost", None)
        ],
        bank_statement=[*bank_rows, bank_row("late", time=at(days=1))],
    )
    assert collect_sorted_rows(tracker_difference_bridge(spark, location)) == [
        (DAY, "amount", 1, 10),
        (DAY, "matched", 1, 0),
        (DAY, "missing_at_bank", 1, 100),
        (DAY, "missing_in_log", 1, -7),
        (DAY, "no_reference", 1, 99),
        (DAY, "timing", 1, 100),
        (DAY + timedelta(1), "timing", 1, -100),
    ]


def test_posting_lag_orders_unposted_cash_last_in_cumulative_amount(spark, source):
    postings = [(1, None), (20, at(days=2)), (None, at(days=2)), (300, at(days=-1))]
    bank_rows = [
        bank_row("R1", amount, at(second), fncl_posted_date=posted_at)
        for second, (amount, posted_at) in enumerate(postings)
    ]
    assert collect_sorted_rows(
        posting_lag(spark, source(bank_statement=bank_rows))
    ) == [
        (DAY, None, 1, 1, 321),
        (DAY, -1, 1, 300, 300),
        (DAY, 2, 2, 20, 320),
    ]


def test_only_references_without_exact_match_are_repaired(spark, source):
    location = source(
        request_log=[
            request(ref_no=ref_no) for ref_no in ("007", "07", "TR5", "08", "NAN", "0")
        ],
        bank_statement=[
            bank_row(ref) for ref in ("7.0", "7.0", " tr5 ", "08", "8", "nan", "0.0")
        ],
    )
    assert collect_sorted_rows(reference_repair_match(spark, location)) == [
        (" tr5 ", "TR5", "TR5", 1, 1),
        ("7.0", "7", "007", 2, 2),
    ]


def test_connected_ids_and_references_are_netted_as_one_group(spark, source):
    edges = [
        ("B", "R1"),
        ("A", "R1"),
        ("A", "R2"),
        ("C", "R2"),
        ("R1", "NA"),
        ("D", "NA"),
    ]
    location = source(
        request_log=[request(log_id, ref_no=ref_no) for log_id, ref_no in edges],
        bank_statement=deposits(("R1", 100), ("R2", 250), ("NA", 9)),
    )
    assert collect_sorted_rows(match_groups(spark, location)) == [
        ("A", 3, 2, 400, 350, 50)
    ]
