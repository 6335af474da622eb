"""Test that multi-step jobs reuse scans and intermediate results without losing edge-case rows."""

import re
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cashtally import defaults
from cashtally.books import Books
from cashtally.functions.times import Period
from cashtally.jobs.daily import daily_run, month_to_date_run
from cashtally.jobs.landing import UnreadableStatementError
from cashtally.jobs.refresh import (
    reconciliation_refresh,
    refresh_reconciliation,
    store_reconciliation,
    read_reconciliation,
)
from cashtally.jobs.upserts import statement_history_upsert
from cashtally.sinks.tables import PartitionedTable
from cashtally.sources.schemas import ID_COLUMNS, SCHEMAS, TABLE_SCHEMAS, TIME_COLUMNS
from cashtally.sources.tables import DATE_PARTITION
from tests.support.compare import assert_matches_sql_definition, collect_sorted_rows
from tests.support.reads import plans_run, count_scans
from tests.support.tables import (
    at,
    bank_row,
    decision,
    deliver,
    ledger_entry,
    limit_credit,
    listing,
    request,
    make_statement_rows,
)

STATEMENT_PATH = "2022/08/03/statement_20220802.txt"
STATEMENT_LINE = "Q1|007|R1|100|2022-08-02 10:00:00||10:00"
MORNING = datetime(2022, 8, 2, 10)
AMOUNT_COLUMNS = ("ledger_amount", "replenishment_amount", "bank_amount")
MONTH = Period(defaults.MONTH_START, defaults.MONTH_END)


@pytest.fixture
def odd_day(source):
    """Create a day with duplicates, null keys and a credit that also has requests outside it."""
    return source(
        request_log=[
            *2 * [request(time=MORNING)],
            request(),
            request(time=None, agg_id=None),
            request(None, None, MORNING, ref_no=None),
        ],
        wallet_ledger=[
            *2 * [ledger_entry(None, time=MORNING)],
            ledger_entry(amount=5, time=MORNING, comments="charge"),
            ledger_entry(time=MORNING, comments=None),
        ],
        client_dim=[listing(), listing(None, None)],
        limit_accept_log=[*2 * [decision(time=MORNING)], decision(None, MORNING)],
        limit_credit_ledger=[
            limit_credit(time=MORNING),
            limit_credit(None, time=MORNING),
        ],
        statement_lines=make_statement_rows(
            STATEMENT_PATH,
            STATEMENT_LINE,
            STATEMENT_LINE,
            STATEMENT_LINE.replace("007|R1", "|"),
            "||||||",
            "",
        ),
    )


def test_daily_reports_reuse_source_scans_and_deposits(spark, odd_day, out_dir):
    with plans_run(spark) as plans:
        totals_df = daily_run(spark, odd_day, out_dir=out_dir)
    assert_matches_sql_definition(totals_df, "daily_run", odd_day)
    tracker_df = spark.read.parquet(f"{out_dir}/daily_tracker")
    assert collect_sorted_rows(tracker_df, "request_count", *AMOUNT_COLUMNS) == [
        (3, 200, 400, 200)
    ]

    scan_counts = count_scans(plans)
    assert (
        scan_counts["wallet_ledger"]
        == scan_counts["limit_accept_log"]
        == scan_counts["limit_credit_ledger"]
        == 1
    )
    # One scan for the day's rows, and one for a few columns of the full history.
    assert scan_counts["request_log"] == 2
    assert sum("transaction_id_is_null" in plan for plan in plans) == 1


def test_daily_run_does_not_materialize_date_partitioned_sources(
    spark, odd_day, tmp_path
):
    for name in SCHEMAS:
        df = Books(spark, odd_day).table(name)
        path = f"{tmp_path}/{name}.parquet"
        if name in TIME_COLUMNS:
            dated_df = df.withColumn(DATE_PARTITION, F.to_date(TIME_COLUMNS[name]))
            dated_df.write.parquet(path, partitionBy=DATE_PARTITION)
        else:
            df.write.parquet(path)
    with plans_run(spark) as plans:
        totals_df = daily_run(spark, str(tmp_path))
    assert_matches_sql_definition(totals_df, "daily_run", odd_day)
    summary_plans = [plan for plan in plans if "_writing-ledger_summary-" in plan]
    assert count_scans(summary_plans) == {"wallet_ledger": 1}


def test_month_to_date_run_prunes_daily_report_scans_to_report_date(
    spark, odd_day, source, out_dir
):
    previous_day_end = datetime(2022, 8, 1, 23, 59, 59, 999_999)
    source(
        request_log=[request("CDM2", time=previous_day_end, ref_no="R2")],
        bank_statement=[bank_row("R2", time=previous_day_end), bank_row(time=None)],
    )
    with plans_run(spark) as plans:
        result = month_to_date_run(
            spark, odd_day, run_date=defaults.RUN_DATE, out_dir=out_dir
        )
    assert ("CDM2", 100) in collect_sorted_rows(result, "log_id", "bank_amount")
    tracker_df = spark.read.parquet(f"{out_dir}/daily_tracker")
    assert collect_sorted_rows(tracker_df, "request_count", *AMOUNT_COLUMNS) == [
        (3, 200, 400, 200)
    ]

    (plan,) = (plan for plan in plans if "_writing-daily_tracker-" in plan)
    assert plan.count(f"GreaterThanOrEqual({DATE_PARTITION},2022-08-02)") == len(
        ID_COLUMNS
    )
    assert re.search(r"PartitionFilters: [^\]]*deposit_date#\d+ >= 2022-08-02", plan)


def test_unreadable_file_filter_is_pushed_down(spark, source, out_dir):
    # A null line_text marks a corrupt file; this one is intentional.
    unreadable_rows = make_statement_rows("2022/08/02/statement_20220801.txt", None)
    source_dir = source(
        statement_lines=make_statement_rows(STATEMENT_PATH, STATEMENT_LINE)
        + unreadable_rows
    )
    with plans_run(spark) as plans, pytest.raises(
        UnreadableStatementError, match="20220801"
    ):
        month_to_date_run(
            spark, source_dir, run_date=defaults.RUN_DATE, out_dir=out_dir
        )
    assert "IsNull(line_text)" in plans[-1]
    assert not Path(out_dir).exists()


def test_upsert_stages_only_non_empty_partitions_before_swap(
    spark, source, monkeypatch
):
    lines = [
        STATEMENT_LINE,
        STATEMENT_LINE,
        STATEMENT_LINE.replace("007|R1", "|"),
        "Q2|K1|R2|90|2022-07-15 12:00:00||",
        "||||||",
    ]
    source_dir = source(
        bank_statement=2 * [bank_row()],
        statement_lines=make_statement_rows(STATEMENT_PATH, *lines),
    )
    original_swap_in = PartitionedTable._swap_in
    staged_dates = []

    def spy_swap_in(table, df):
        staged_dates.extend(collect_sorted_rows(df.select("deposit_date").distinct()))
        original_swap_in(table, df)

    monkeypatch.setattr(PartitionedTable, "_swap_in", spy_swap_in)
    history_df = statement_history_upsert(spark, source_dir)
    assert_matches_sql_definition(history_df, "statement_history_upsert", source_dir)
    assert collect_sorted_rows(history_df, "merge_action") == [
        ("inserted",),
        ("inserted",),
        ("updated",),
    ]
    assert staged_dates == [(date(2022, 7, 15),)]


def test_corrected_delivery_clears_previous_rejects(spark, tmp_path, out_dir):
    def upsert_and_get_rejects(subdir, *lines):
        source_dir = deliver(
            tmp_path / subdir,
            statement_lines=make_statement_rows(STATEMENT_PATH, *lines),
        )
        statement_history_upsert(spark, source_dir, out_dir=out_dir)
        return collect_sorted_rows(
            spark.read.parquet(f"{out_dir}/statement_history_rejects")
        )

    # The second line is corrupted on purpose.
    assert upsert_and_get_rejects("first", STATEMENT_LINE, "Q1|00") == [
        (STATEMENT_PATH, 3, "Q1|00", "field_count", defaults.RUN_DATE)
    ]
    assert upsert_and_get_rejects("second", STATEMENT_LINE) == []


def test_store_reconciliation_scans_each_source_once(spark, messy, out_dir):
    with plans_run(spark) as plans:
        store_reconciliation(Books(spark, messy), MONTH, out_dir)
    assert_matches_sql_definition(
        read_reconciliation(spark, out_dir), "transaction_reconciliation", messy
    )
    assert {name: count_scans(plans)[name] for name in TABLE_SCHEMAS} == dict.fromkeys(
        TABLE_SCHEMAS, 1
    )


def test_out_of_scope_requests_refresh_only_ids_with_credits(
    spark, source, tmp_path, out_dir
):
    source_dir = source(
        request_log=[request(), request("CDM2", time=at(days=-5)), request(None)],
        limit_accept_log=[decision(), decision("CDM2")],
        limit_credit_ledger=[limit_credit(), limit_credit(None)],
    )
    store_reconciliation(Books(spark, source_dir), MONTH, out_dir)
    cdm2_partition = Path(out_dir, "running_reconciliation", "activity_date=2022-07-10")
    original_files = set(cdm2_partition.iterdir())

    def refresh_and_get_replenishments(batch_id, **late_rows):
        source(**late_rows)
        batch_books = Books(spark, deliver(tmp_path / f"batch{batch_id}", **late_rows))
        refreshed_df = refresh_reconciliation(batch_books, batch_id, MONTH, out_dir)
        assert_matches_sql_definition(
            refreshed_df, "transaction_reconciliation", source_dir
        )
        return dict(collect_sorted_rows(refreshed_df, "log_id", "replenishment_amount"))

    out_of_scope_requests = [
        request(log_id, **overrides)
        for log_id in ("CDM1", "CDM2", None)
        for overrides in (
            {"time": None},
            {"time": None},
            {"time": at(days=30)},
            {"agg_id": None},
        )
    ]
    assert refresh_and_get_replenishments(1, request_log=out_of_scope_requests) == {
        None: 0,
        "CDM1": 400,
        "CDM2": 0,
    }
    assert set(cdm2_partition.iterdir()) == original_files
    assert (
        refresh_and_get_replenishments(2, limit_credit_ledger=[limit_credit("CDM2")])[
            "CDM2"
        ]
        == 400
    )


def test_large_batch_prefilters_all_four_lookup_tables_in_one_plan(
    spark, messy, monkeypatch
):
    monkeypatch.setattr("cashtally.sinks.lookup._MOST_NAMED_CODES", 0)
    with plans_run(spark) as plans:
        refreshed_df = reconciliation_refresh(spark, messy)
    assert_matches_sql_definition(refreshed_df, "reconciliation_refresh", messy)
    (lookup_plan,) = (
        plan for plan in plans if re.search(r"\[_hash#\d+L, code#.*LeftSemi", plan)
    )
    assert all(count_scans([lookup_plan])[f"lookup={name}"] == 1 for name in ID_COLUMNS)
