"""Tests for agent credit reconciliation, using hand-calculated expected results."""

from datetime import date, timedelta

from cashtally.plans.credits.breaks import (
    client_reconciliation,
    request_break_status,
    uncredited_deposit_ageing,
)
from cashtally.plans.credits.clearance import break_roll_forward
from cashtally.plans.credits.exceptions import (
    excess_credits,
    misdirected_credits,
    orphan_credits,
)
from cashtally.plans.credits.replenishments import (
    accept_credit_match,
    replenishment_fanout_audit,
)
from cashtally.plans.credits.timing import credit_latency, cross_day_matches
from cashtally.plans.wallets.balances import wallet_running_balance
from cashtally.plans.wallets.charges import charge_reversal_match
from cashtally.plans.wallets.owners import client_ledger_statement, wallet_mapping_gaps
from tests.support.compare import collect_sorted_rows
from tests.support.tables import (
    DAY,
    at,
    bank_row,
    decision,
    ledger_entry,
    limit_credit,
    listing,
    request,
)

SECONDS_PER_HOUR = 3600


def test_break_status_classifies_each_credit_and_cash_outcome(spark, source):
    statuses = {"A": "S", "B": "S", "C": "F", "D": "S", "E": "S", "F": "P"}
    bank_amounts = {"A": 100, "C": 100, "D": 101, "E": 99, "F": 5}
    location = source(
        request_log=[
            *(request(i, status=s, ref_no=i) for i, s in statuses.items()),
            request(None),
        ],
        wallet_ledger=[
            ledger_entry(*args) for args in [("A", 60), ("B", None), ("D", 99)]
        ],
        limit_credit_ledger=[
            limit_credit("A", 40),
            limit_credit("C"),
            *[limit_credit("E")] * 2,
        ],
        bank_statement=[
            *(
                bank_row(ref_no, amount, card=ref_no)
                for ref_no, amount in bank_amounts.items()
            ),
            bank_row("B", time=at(0.9), card="A"),
            bank_row("B", time=None),
        ],
    )
    assert collect_sorted_rows(request_break_status(spark, location)) == [
        ("A", 100, 100, 100, 100, "matched", "matched"),
        ("B", 100, 100, 0, 0, "missing", "missing"),
        ("C", 0, 100, 100, 100, "unexpected", "matched"),
        ("D", 100, 100, 99, 101, "short", "over"),
        ("E", 100, 100, 200, 99, "over", "short"),
        ("F", 0, 0, 0, 5, "matched", "unexpected"),
    ]


def test_excess_credits_are_classified_by_cause(spark, source):
    credits = [
        ("failed", 5),
        ("both", 100),
        ("twice", 100),
        ("twice", 100),
        ("wrong", 101),
    ]
    requests = [
        request(log_id) for log_id in ("both", "twice", "twice", "wrong", "exact")
    ]
    location = source(
        request_log=[
            *requests,
            request("failed", status="F", client_id=None),
            request("minus", -5),
        ],
        wallet_ledger=[
            *(ledger_entry(*args) for args in credits),
            ledger_entry("exact"),
        ],
        limit_credit_ledger=[limit_credit("both", 30)],
    )
    assert collect_sorted_rows(excess_credits(spark, location)) == [
        ("both", "C1", 100, 100, 30, 30, "both_routes"),
        ("failed", None, 0, 5, 0, 5, "not_successful"),
        ("twice", "C1", 100, 200, 0, 100, "several_credits"),
        ("wrong", "C1", 100, 101, 0, 1, "wrong_amount"),
    ]


def test_ageing_band_upper_bounds_are_inclusive(spark, source):
    ages = [-1, 0, 1, 2, 7, 8, 30, 31]
    location = source(
        request_log=[request(f"age {age}", time=at(days=16 - age)) for age in ages],
        wallet_ledger=[
            ledger_entry("age 7", 30),
            ledger_entry("age 31", time=at(days=17)),
        ],
        limit_credit_ledger=[limit_credit("age 0")],
    )
    assert collect_sorted_rows(uncredited_deposit_ageing(spark, location)) == [
        ("C1", "0-1", 1, 100, date(2022, 7, 30)),
        ("C1", "2-7", 2, 170, date(2022, 7, 24)),
        ("C1", "31+", 1, 100, date(2022, 6, 30)),
        ("C1", "8-30", 2, 200, date(2022, 7, 1)),
    ]


def test_agents_with_equal_absolute_differences_share_a_rank(spark, source):
    agents = {"A": "C1", "B": "C2", "C": None, "D": None}
    credited = {"A": 70, "B": 130, "C": 90, "D": 110}
    location = source(
        request_log=[
            request(log_id, client_id=agent) for log_id, agent in agents.items()
        ],
        wallet_ledger=[
            ledger_entry(*args, time=at(days=40)) for args in credited.items()
        ],
    )
    assert [
        row[1:] for row in collect_sorted_rows(client_reconciliation(spark, location))
    ] == [
        (None, 2, 200, 200, 0, 2, 3),
        ("C1", 1, 100, 70, 30, 1, 1),
        ("C2", 1, 100, 130, -30, 1, 1),
    ]


def test_breaks_roll_forward_on_days_without_activity(spark, source):
    location = source(
        request_log=[
            request("late"),
            request("early", time=at(days=2)),
            request("never"),
        ],
        wallet_ledger=[
            ledger_entry("late", time=at(days=2)),
            ledger_entry("no request"),
        ],
        limit_credit_ledger=[limit_credit("early"), limit_credit("never", time=None)],
    )
    assert collect_sorted_rows(break_roll_forward(spark, location)) == [
        (DAY, 0, 3, 0, 3, 100),
        (DAY + timedelta(1), 3, 0, 0, 3, 100),
        (DAY + timedelta(2), 3, 0, 2, 1, 100),
    ]


def test_orphan_credits_have_no_request_from_any_aggregator(spark, source):
    padded_id_entries = [ledger_entry("CDM1 ", 5, at(9)), ledger_entry("CDM1 ", None)]
    location = source(
        request_log=[request(agg_id="AGG_B"), request(None)],
        wallet_ledger=[
            ledger_entry(),
            ledger_entry(None, time=None),
            *padded_id_entries,
        ],
        limit_credit_ledger=[
            limit_credit("CDM2"),
            limit_credit("OTC2"),
            limit_credit(None),
        ],
    )
    assert collect_sorted_rows(orphan_credits(spark, location)) == [
        ("limit", "CDM2", None, 1, 100, at(), at()),
        ("wallet", None, "W1", 1, 100, None, None),
        ("wallet", "CDM1 ", "W1", 2, 5, at(), at(9)),
    ]


def test_credit_is_misdirected_if_no_owner_deposited(spark, source):
    owners = [("C3", "foreign"), ("C2", "foreign"), ("C1", "shared"), ("C2", "shared")]
    location = source(
        request_log=[request(), request(client_id="C9")],
        client_dim=[listing(*args) for args in owners * 2],
        wallet_ledger=[
            ledger_entry(wallet=w) for w in ("foreign", "foreign", "shared", "unknown")
        ],
    )
    misdirected_df = misdirected_credits(spark, location)
    assert collect_sorted_rows(misdirected_df) == [
        ("CDM1", "foreign", "C2", "C1", 2, 200)
    ]


def test_accept_credit_match_classifies_each_outcome(spark, source):
    accepts = [
        decision("CDM1"),
        decision("CDM1"),
        decision("CDM2"),
        decision("CDM2", at(1)),
    ]
    other_decisions = [
        decision("CDM3"),
        decision("CDM4", status="ACCEPT"),
        decision("CDM5", status=None),
    ]
    location = source(
        limit_accept_log=[*accepts, *other_decisions, decision("cdm6")],
        limit_credit_ledger=[
            limit_credit(),
            limit_credit("CDM2"),
            limit_credit("CDM4", None),
        ],
    )
    assert collect_sorted_rows(accept_credit_match(spark, location)) == [
        ("CDM1", 1, 0, 1, 100, "paid"),
        ("CDM2", 2, 0, 1, 100, "paid_after_repeated_accept"),
        ("CDM3", 1, 0, 0, 0, "accepted_unpaid"),
        ("CDM4", 0, 1, 1, 0, "paid_unaccepted"),
        ("CDM5", 0, 1, 0, 0, "not_accepted"),
    ]


def test_join_fanout_equals_same_day_accepts_times_request_rows(spark, source):
    location = source(
        request_log=[
            request(),
            request(),
            request(time=None, agg_id="AGG_B"),
            request("CDM2"),
        ],
        limit_accept_log=[
            decision(),
            decision(time=at(1)),
            decision("CDM2", at(days=-1)),
        ]
        * 2,
        limit_credit_ledger=[limit_credit(), limit_credit("CDM2", 7)],
    )
    assert collect_sorted_rows(replenishment_fanout_audit(spark, location)) == [
        (DAY, 2, 107, 7, 600, 1, 500)
    ]


def test_cross_day_match_tolerance_includes_exactly_one_hour(spark, source):
    before_midnight = at(11.5 * SECONDS_PER_HOUR)
    location = source(
        request_log=[request(time=before_midnight)],
        wallet_ledger=[
            ledger_entry(time=at(12.5 * SECONDS_PER_HOUR)),
            ledger_entry(time=at(days=5)),
        ],
        limit_credit_ledger=[limit_credit(time=at(12.5 * SECONDS_PER_HOUR + 1))],
        bank_statement=[bank_row(time=at(days=-2)), bank_row(time=before_midnight)],
    )
    assert collect_sorted_rows(cross_day_matches(spark, location)) == [
        ("CDM1", "bank", before_midnight, at(days=-2), -2, False),
        ("CDM1", "limit", before_midnight, at(12.5 * SECONDS_PER_HOUR + 1), 1, False),
        ("CDM1", "wallet", before_midnight, at(12.5 * SECONDS_PER_HOUR), 1, True),
    ]


def test_latency_percentiles_are_not_interpolated(spark, source):
    location = source(
        request_log=[request(f"CDM{n}") for n in range(22)],
        wallet_ledger=[
            ledger_entry(f"CDM{n}", time=at(n / 10**6)) for n in range(1, 21)
        ],
        limit_credit_ledger=[
            limit_credit(time=at(-5 / 10**6)),
            limit_credit(time=at(9)),
        ],
    )
    assert collect_sorted_rows(credit_latency(spark, location)) == [
        (DAY, "limit", 1, -5, -5, -5, -5),
        (DAY, "wallet", 20, 10, 19, 20, 20),
    ]


def test_running_balance_aggregates_entries_with_same_timestamp(spark, source):
    entries = [
        (100, 0, "CR"),
        (130, 0, "DR"),
        (-50, 1, "DR"),
        (None, 2, "CR"),
        (9, 3, "cr"),
    ]
    ledger = [
        ledger_entry("CDM1", amount, at(s), trans_type=trans_type)
        for amount, s, trans_type in entries
    ]
    assert collect_sorted_rows(
        wallet_running_balance(spark, source(wallet_ledger=ledger))
    ) == [
        ("W1", at(0), 2, -30, -30, -30),
        ("W1", at(1), 1, 50, 20, -30),
        ("W1", at(2), 1, 0, 20, -30),
    ]


def test_charge_reversal_match_classifies_each_outcome(spark, source):
    reversals = {"full": 5, "under": None, "over": 6, "no_charge": 5}
    ledger = [
        ledger_entry(i, 5, comments="charge") for i in ("full", "under", "over", "kept")
    ]
    ledger += [
        ledger_entry(*args, comments="charge-reversed") for args in reversals.items()
    ]
    matched_df = charge_reversal_match(spark, source(wallet_ledger=ledger))
    assert collect_sorted_rows(matched_df, "log_id", "outcome") == [
        (name, name) for name in sorted(reversals)
    ]


def test_shared_wallet_appears_on_both_agent_statements(spark, source):
    amounts = {"recharge": 100, "charge": 5, "charge-reversed": 2, "bill payment": 9}
    ledger = [
        ledger_entry(amount=amount, comments=comment)
        for comment, amount in amounts.items()
    ]
    location = source(
        wallet_ledger=[*ledger, ledger_entry(wallet=None), ledger_entry(time=None)],
        client_dim=[listing(), listing(), listing("C2")],
    )
    assert collect_sorted_rows(client_ledger_statement(spark, location)) == [
        (None, DAY, 1, 100, 0, 0, 100),
        ("C1", DAY, 3, 100, 5, 2, 97),
        ("C2", DAY, 3, 100, 5, 2, 97),
    ]


def test_mapping_gaps_flag_unmapped_duplicate_and_shared_wallets(spark, source):
    owners = [
        ("C1", "W1"),
        ("C1", "W2"),
        (None, "W2"),
        ("C1", "W3"),
        ("C2", "W3"),
        ("C2", "W3"),
    ]
    location = source(
        wallet_ledger=[
            ledger_entry(wallet=wallet) for wallet in (None, "W1", "W2", "W3")
        ],
        client_dim=[*(listing(*args) for args in owners), listing(wallet=None)],
    )
    assert collect_sorted_rows(wallet_mapping_gaps(spark, location)) == [
        (None, 0, 0, 1, 100, -100, "unmapped"),
        ("W2", 2, 1, 1, 100, 100, "repeated"),
        ("W3", 3, 2, 1, 100, 200, "shared"),
    ]
