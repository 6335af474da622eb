"""Tests for audits outside the daily reports, using hand-calculated expected results."""

from datetime import timedelta

import pytest

from cashtally.jobs.accruals import break_accrual_journal
from cashtally.plans.activity.cards import limit_splitting_alerts
from cashtally.plans.credits.clearance import break_clearance_curve
from cashtally.plans.credits.exceptions import reversal_clawbacks
from cashtally.plans.credits.timing import limit_decision_backlog
from cashtally.plans.matching.waterfall import match_waterfall
from cashtally.plans.quality.requests import request_lifecycle_audit
from cashtally.plans.quality.statements import (
    statement_corrections,
    statement_trailer_check,
)
from cashtally.plans.wallets.charges import charge_tariff_audit
from tests.support.compare import collect_sorted_rows
from tests.support.tables import (
    DAY,
    at,
    bank_row,
    decision,
    ledger_entry,
    limit_credit,
    money,
    request,
    make_statement_rows,
)


def test_tariff_audit_checks_rate_and_minimum_unless_waived(spark, source):
    deposits = {
        "right": 10_030,
        "minimum": 100,
        "waived": 100,
        "twice": 100,
        "low": 10_030,
    }
    charges = [
        ("right", "15.05"),
        ("minimum", 5),
        ("waived", 9),
        ("low", "15.04"),
        ("stray", 5),
    ]
    location = source(
        request_log=[request(log_id, amount) for log_id, amount in deposits.items()]
        * 2,
        wallet_ledger=[
            *(
                ledger_entry(*args, comments="charge")
                for args in charges + [("twice", 5)] * 2
            ),
            ledger_entry("waived", 9, comments="charge-reversed"),
        ],
    )
    assert collect_sorted_rows(
        charge_tariff_audit(spark, location), "log_id", "overcharge", "finding"
    ) == [
        ("low", money("-0.01"), "undercharged"),
        ("stray", 5, "no_deposit"),
        ("twice", 5, "charged_repeatedly"),
    ]


def test_tariff_audit_does_not_count_refunds_as_undercharges(spark, source):
    fees = {"part": (5, 2), "excess": (5, 7), "low": (4, 1), "high": (9, 1)}
    location = source(
        request_log=[request(log_id) for log_id in fees],
        wallet_ledger=[
            ledger_entry(log_id, amount, comments=comment)
            for log_id, amounts in fees.items()
            for amount, comment in zip(amounts, ["charge", "charge-reversed"])
        ],
    )
    assert collect_sorted_rows(
        charge_tariff_audit(spark, location), "log_id", "overcharge", "finding"
    ) == [
        ("excess", -2, "over_reversed"),
        ("high", 3, "overcharged"),
        ("low", -1, "undercharged"),
        ("part", 0, "partly_waived"),
    ]


def test_lifecycle_audit_flags_only_invalid_or_incomplete_status_sequences(
    spark, source
):
    status_sequences = ["PS", "PF", "PSR", "P", "SP", "SF", "FR", "RS", "Ps"]
    rows = [
        request(sequence, time=at(step, days=-1), status=status)
        for sequence in status_sequences
        for step, status in enumerate(sequence)
    ]
    location = source(request_log=[*rows, request("still young", status="P")])
    assert collect_sorted_rows(
        request_lifecycle_audit(spark, location, as_of=DAY), "log_id", "finding"
    ) == [
        ("FR", "reversed_without_success"),
        ("P", "stuck_pending"),
        ("Ps", "unknown_status"),
        ("RS", "reversed_before_success"),
        ("SF", "succeeded_and_failed"),
        ("SP", "pending_after_final"),
    ]


def test_clawback_is_credit_in_excess_of_unreversed_amount(spark, source):
    reversals = {"whole": 100, "part": -30, "taken back": 100}
    location = source(
        request_log=[
            *(request(log_id) for log_id in [*reversals, "not reversed"]),
            *(
                request(log_id, amount, status="R")
                for log_id, amount in reversals.items()
            ),
        ],
        wallet_ledger=[
            ledger_entry("whole"),
            ledger_entry("part"),
            ledger_entry("not reversed"),
        ],
        limit_credit_ledger=[
            limit_credit("taken back"),
            limit_credit("taken back", -100),
        ],
    )
    clawbacks = collect_sorted_rows(
        reversal_clawbacks(spark, location), "log_id", "clawback"
    )
    assert clawbacks == [("part", 30), ("taken back", 0), ("whole", 100)]


def test_duplicate_log_row_does_not_mask_clawback(spark, source):
    requests = [request(), request(), request(status="R")]
    location = source(request_log=requests, wallet_ledger=[ledger_entry()])
    assert collect_sorted_rows(reversal_clawbacks(spark, location), "clawback") == [
        (100,)
    ]


def test_backlog_carries_forward_on_days_without_decisions(spark, source):
    decisions = [
        decision("CDM1", accept_date_time=at(1800)),
        decision("CDM2", status="Reject", accept_date_time=at(days=2)),
        decision("CDM3", status="Pending", accept_date_time=None),
        decision("CDM4", accept_date_time=at(days=-1)),
        decision("CDM5", status="Pending", accept_date_time=None),
        decision("CDM5", at(days=2), accept_date_time=None),
    ]
    assert collect_sorted_rows(
        limit_decision_backlog(spark, source(limit_accept_log=decisions))
    ) == [
        (DAY, 5, 2, 0, 0, 3),
        (DAY + timedelta(1), 0, 0, 0, 0, 3),
        (DAY + timedelta(2), 0, 1, 1, 1, 1),
    ]


def test_clearance_curve_censors_open_breaks_at_current_age(spark, source):
    ages = {"quick": 5, "slow": 5, "stuck": 5, "young": 1}
    location = source(
        request_log=[
            request(log_id, time=at(days=-age)) for log_id, age in ages.items()
        ],
        wallet_ledger=[ledger_entry("quick", time=at(days=-4))],
        limit_credit_ledger=[limit_credit("slow", time=at(days=-2))],
    )
    assert collect_sorted_rows(break_clearance_curve(spark, location, as_of=DAY)) == [
        ("under_credited", 1, 4, 1, 0.75),
        ("under_credited", 3, 2, 1, 0.375),
        ("under_credited", 5, 1, 0, 0.375),
    ]


def test_accruals_balance_and_never_write_off_agent_payables(spark, source, out_dir):
    credited = {"owed": 99, "small": 110, "large": 111, "fine": 100}
    location = source(
        request_log=[request(log_id) for log_id in credited],
        wallet_ledger=[ledger_entry(*args) for args in credited.items()],
    )
    break_accrual_journal(spark, location, out_dir=out_dir)
    journal_df = break_accrual_journal(spark, location, out_dir=out_dir)
    assert collect_sorted_rows(journal_df, "log_id", "account", "debit", "credit") == [
        ("large", "agent_receivable", 11, 0),
        ("large", "deposit_clearing", 0, 11),
        ("owed", "agent_payable", 0, 1),
        ("owed", "deposit_clearing", 1, 0),
        ("small", "deposit_clearing", 0, 10),
        ("small", "write_off", 10, 0),
    ]


def test_duplicate_log_rows_post_to_suspense_instead_of_payables(spark, source):
    credited = {"paid": 100, "part": 60, "twice": 200}
    location = source(
        request_log=[request(log_id) for log_id in credited] * 2,
        wallet_ledger=[ledger_entry(*args) for args in credited.items()],
    )
    journal_df = break_accrual_journal(spark, location)
    assert collect_sorted_rows(journal_df, "log_id", "account", "debit", "credit") == [
        ("paid", "deposit_clearing", 100, 0),
        ("paid", "log_suspense", 0, 100),
        ("part", "agent_payable", 0, 40),
        ("part", "deposit_clearing", 140, 0),
        ("part", "log_suspense", 0, 100),
        ("twice", "agent_receivable", 100, 0),
        ("twice", "log_suspense", 0, 100),
    ]


def test_splitting_alert_requires_every_channel_within_limit(spark, source):
    rows = [
        request(amount=200_000),
        request(amount=1, agg_id="AGG_B"),
        request(amount=200_001, client_id="open breach"),
        request(amount=1, client_id="open breach", card_no="K2"),
    ]
    alerts_df = limit_splitting_alerts(spark, source(request_log=rows))
    assert collect_sorted_rows(alerts_df) == [("C1", DAY, 2, 2, 200_001, 200_000)]


def test_trailer_check_detects_missing_line(spark, source):
    row = "Q1|K1|R1|100|||"
    header = "Id|Card|Txn|Amount|Date|Posted|Time"
    bodies = {
        "a": [row, "", header, row, "Rows in file|2"],
        "b": [row, "Rows in file|2"],
        "c": [row],
    }
    lines = [
        line
        for suffix, body in bodies.items()
        for line in make_statement_rows(
            f"2022/07/16/statement_20220715{suffix}.txt", *body
        )
    ]
    results = collect_sorted_rows(
        statement_trailer_check(spark, source(statement_lines=lines))
    )
    assert [result[1:] for result in results] == [
        (2, 2, "complete"),
        (1, 2, "short"),
        (1, None, "no_trailer"),
    ]


def test_corrections_use_only_latest_file(spark, source):
    def make_statement(day, *amounts):
        lines = (f"Q1|K{n}|R1|{amount}|{at()}||" for n, amount in enumerate(amounts))
        return make_statement_rows(f"2022/07/{day}/statement_20220715.txt", *lines)

    location = source(
        bank_statement=[bank_row(card="K0"), bank_row(card="K1")],
        statement_lines=make_statement(17, 70, 70) + make_statement(18, 100, 90, 55),
    )
    corrections_df = statement_corrections(spark, location)
    assert collect_sorted_rows(corrections_df, "cdm_card_num", "restatement") == [
        ("K1", -10)
    ]


def test_waterfall_assigns_each_deposit_to_highest_priority_matching_rule(
    spark, source
):
    offsets = {"007": 0, "7.0": 1, "other": 300, "nan": 301}
    location = source(
        request_log=[
            request(f"CDM{ref_no}", ref_no=ref_no) for ref_no in ("007", "07", "NAN")
        ],
        bank_statement=[
            bank_row(ref_no, time=at(offset)) for ref_no, offset in offsets.items()
        ],
    )
    rules = ["card_amount_time", "reference", "repaired_reference", "unmatched"]
    assert collect_sorted_rows(match_waterfall(spark, location)) == [
        (DAY, r, 1, 100, 0.25) for r in rules
    ]


@pytest.mark.parametrize(
    ("references", "rule"),
    [
        (["07", "7", "other"], "reference"),
        (["7", "7.0", "other"], "repaired_reference"),
        (["one", "two", "three"], "card_amount_time"),
    ],
)
def test_request_matches_only_one_of_three_candidate_deposits(
    spark, source, references, rule
):
    bank_rows = [
        bank_row(ref_no, time=at(second)) for second, ref_no in enumerate(references)
    ]
    location = source(request_log=[request(ref_no="07")] * 2, bank_statement=bank_rows)
    counts = collect_sorted_rows(match_waterfall(spark, location), "rule", "deposits")
    assert counts == [(rule, 1), ("unmatched", 2)]
