"""Test the most error-prone daily report rules against hand-calculated results."""

from datetime import date, datetime

import pytest

from cashtally.books import Books
from cashtally.plans.quality.statements import statement_dedupe
from cashtally.plans.reports.limits import card_limit_detail
from cashtally.plans.reports.reconciliation import transaction_reconciliation
from cashtally.plans.reports.summaries import (
    bank_statement_summary,
    ledger_summary,
    replenishment_summary,
    request_log_summary,
)
from cashtally.plans.reports.tracker import daily_tracker
from cashtally.profile import Profile
from tests.support.compare import (
    assert_matches_sql_definition,
    assert_tables_equal,
    collect_sorted_rows,
)
from tests.support.tables import (
    DAY,
    at,
    bank_row,
    decision,
    ledger_entry,
    limit_credit,
    listing,
    money,
    request,
)


def test_reconciliation_keeps_unmatched_recharges_but_drops_unmatched_bank_rows(
    spark, source
):
    source_dir = source(
        request_log=[request("CDM1", 100)],
        wallet_ledger=[ledger_entry("CDM1", 90), ledger_entry("CDM9", 40)],
        client_dim=[listing()],
        bank_statement=[bank_row("R1", 100), bank_row("R9", 70, at(5))],
    )
    columns = (
        "log_id",
        "request_amount",
        "ledger_amount",
        "diff_ledger",
        "bank_amount",
    )
    assert collect_sorted_rows(
        transaction_reconciliation(spark, source_dir), *columns
    ) == [
        (None, None, 40, -40, 0),
        ("CDM1", 100, 90, 10, 100),
    ]


def test_request_fans_out_to_every_combination_of_matches(strained, source):
    source_dir = source(
        request_log=[request()],
        wallet_ledger=[ledger_entry(time=at(second)) for second in range(150)],
        client_dim=[listing()],
        limit_accept_log=[decision(), decision(), decision(reason="again")],
        limit_credit_ledger=[limit_credit()],
        bank_statement=[bank_row(time=at(second)) for second in range(100)],
    )
    result = transaction_reconciliation(strained, source_dir)
    assert result.count() == 150 * 2 * 100
    assert_matches_sql_definition(result, "transaction_reconciliation", source_dir)


def test_reconciliation_handles_hot_and_null_join_keys_across_tables(strained, source):
    log_ids = [log_id for log_id in ("CDM-logged", None) for _ in range(2500)]
    source_dir = source(
        request_log=[
            request(log_id, ref_no=f"R{n % 700}") for n, log_id in enumerate(log_ids)
        ],
        wallet_ledger=[
            ledger_entry("CDM-logged"),
            *(
                ledger_entry(hot_id, time=at(n))
                for hot_id in ("CDM-stray", None)
                for n in range(200)
            ),
        ],
        client_dim=[listing(), listing("C2")],
        limit_accept_log=[
            decision("CDM-logged"),
            *(decision(time=at(n)) for n in range(20_000)),
        ],
        limit_credit_ledger=[
            limit_credit("CDM-logged"),
            *(limit_credit(time=at(n)) for n in range(20_000)),
        ],
        bank_statement=[bank_row()],
    )
    result = transaction_reconciliation(strained, source_dir)
    assert_matches_sql_definition(result, "transaction_reconciliation", source_dir)


def test_client_dim_filters_and_fans_out_reconciliation_but_not_tracker(spark, source):
    source_dir = source(
        request_log=[request("CDM1"), request("CDM2")],
        wallet_ledger=[
            ledger_entry("CDM1", 10),
            ledger_entry("CDM2", 7, wallet="unlisted"),
        ],
        client_dim=[listing(), listing()],
    )
    reconciled_df = transaction_reconciliation(spark, source_dir)
    assert collect_sorted_rows(reconciled_df, "log_id", "ledger_amount") == [
        ("CDM1", 20),
        ("CDM2", 0),
    ]
    assert collect_sorted_rows(daily_tracker(spark, source_dir), "ledger_amount") == [
        (17,)
    ]


def test_date_range_bounds_are_inclusive(spark, messy):
    date_range = {"first_date": date(2022, 7, 14), "last_date": date(2022, 7, 16)}
    result = transaction_reconciliation(spark, messy, **date_range)
    assert_matches_sql_definition(
        result, "transaction_reconciliation", messy, **date_range
    )


def test_reversed_date_range_is_rejected(spark, messy):
    with pytest.raises(ValueError, match="after its end"):
        transaction_reconciliation(
            spark, messy, first_date=date(2022, 8, 2), last_date=DAY
        )


def test_replenishments_are_filtered_by_aggregator_in_summary_but_not_tracker(
    spark, source
):
    source_dir = source(
        request_log=[
            request("CDM1"),
            request("CDM1", status="P"),
            request("CDM2", agg_id="AGG_B"),
        ],
        limit_accept_log=[decision("CDM1"), decision("CDM2")],
        limit_credit_ledger=[limit_credit("CDM1", 10), limit_credit("CDM2", 1)],
    )
    assert collect_sorted_rows(replenishment_summary(spark, source_dir)) == [
        (20, "Accept", "AGG_A")
    ]
    assert collect_sorted_rows(
        daily_tracker(spark, source_dir), "replenishment_amount"
    ) == [(21,)]


def test_tracker_compares_successes_to_credits_and_completed_requests_to_deposits(
    spark, source
):
    source_dir = source(
        request_log=[
            request(amount=100),
            request(amount=30, status="F"),
            request(status="P"),
        ],
        wallet_ledger=[ledger_entry(amount=95)],
        bank_statement=[bank_row(amount=128)],
    )
    assert collect_sorted_rows(daily_tracker(spark, source_dir)) == [
        (DAY, 3, 100, 30, 130, 95, 0, 95, 128, 5, 2)
    ]


def test_tracker_is_empty_on_a_day_without_requests(spark, source):
    source_dir = source(wallet_ledger=[ledger_entry()], bank_statement=[bank_row()])
    assert daily_tracker(spark, source_dir).isEmpty()


def test_limit_detail_breaks_ties_by_smallest_successful_id(spark, source):
    rows = [
        request("CDM0", 5, status="F"),
        *(request(log_id, 5) for log_id in (None, "CDM2", "CDM1")),
    ]
    source_dir = source(request_log=[*rows, request("CDM3", 90, card_no="K2")])
    assert collect_sorted_rows(card_limit_detail(spark, source_dir)) == [
        ("CDM", "AGG_A", "CDM1", 5, "CDM3", 90, 4, 90)
    ]


def test_limit_detail_is_empty_if_only_a_failed_request_has_max_amount(spark, source):
    source_dir = source(request_log=[request(amount=5), request(amount=90, status="F")])
    assert card_limit_detail(spark, source_dir).isEmpty()


def test_bank_rows_are_deduplicated_only_within_the_same_second(spark, source):
    rows = [
        bank_row("B", 1, at(0.001)),
        bank_row("A", 10, at(0.999)),
        bank_row("C", 100, at(1)),
    ]
    assert collect_sorted_rows(
        bank_statement_summary(spark, source(bank_statement=rows))
    ) == [(110, DAY)]


def test_timestamps_in_session_dst_gap_remain_distinct(strained, source):
    in_dst_gap = datetime(2022, 3, 13, 2, 30)
    hour_later = datetime(2022, 3, 13, 3, 30)
    source_dir = source(
        bank_statement=[bank_row(time=in_dst_gap), bank_row(time=hour_later)]
    )
    assert statement_dedupe(strained, source_dir).count() == 2


def test_statement_dedupe_is_idempotent(spark, messy):
    first_pass_df = statement_dedupe(spark, messy).drop("group_rows")
    second_pass_df = statement_dedupe(
        spark, Books(spark, tables={"bank_statement": first_pass_df})
    )
    assert_tables_equal(second_pass_df.drop("group_rows"), first_pass_df)


def test_ledger_summary_groups_by_day_and_preserves_decimal_precision(spark, source):
    large_amount = "9999999999999999.99"
    entries = [
        ledger_entry(amount=large_amount, time=at(1)),
        ledger_entry(amount="0.02", time=at(2)),
    ]
    assert collect_sorted_rows(
        ledger_summary(spark, source(wallet_ledger=entries))
    ) == [(DAY, "recharge", "CR", money("10000000000000000.01"))]


def test_report_overwrites_output_table_even_when_empty(spark, source, out_dir):
    source_dir = source(request_log=[request()])
    assert request_log_summary(spark, source_dir, out_dir=out_dir).count() == 1
    request_log_summary(
        spark, source_dir, report_date=date(2022, 7, 16), out_dir=out_dir
    )
    assert spark.read.parquet(f"{out_dir}/request_log_summary").isEmpty()


def test_profile_selects_the_aggregator(spark, source):
    source_dir = source(
        request_log=[request(amount=1), request(amount=2, agg_id="AGG_B")]
    )
    books = Books(spark, source_dir, Profile(aggregator="AGG_B"))
    assert collect_sorted_rows(
        request_log_summary(spark, books), "agg_id", "amount"
    ) == [("AGG_B", 2)]
