"""Tests for jobs that persist tables: reruns, failure recovery and late-arriving data."""

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from cashtally import defaults
from cashtally.books import Books
from cashtally.functions.times import Period
from cashtally.jobs.backfill import (
    card_limit_backfill,
    summary_backfill,
    tracker_backfill,
)
from cashtally.jobs.daily import Run, build_tables, daily_run, month_to_date_run
from cashtally.jobs.landing import (
    MissingStatementError,
    statement_backfill,
    statement_landing,
)
from cashtally.jobs.refresh import refresh_reconciliation, store_reconciliation
from cashtally.jobs.register import update_break_register
from cashtally.jobs.upserts import statement_history_upsert, upsert_request_states
from cashtally.plans.reports import tracker
from cashtally.sinks.lookup import Codes, LookupTable
from cashtally.sinks.tables import (
    CONSTRAINT_CONF_PREFIX,
    BatchTable,
    PartitionedTable,
    overwrite_table,
)
from cashtally.sources.tables import SchemaError
from tests.support.compare import assert_matches_sql_definition, collect_sorted_rows
from tests.support.tables import (
    DAY,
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


def list_data_files(directory):
    return set(Path(directory).rglob("part-*"))


def test_landing_keeps_identifiers_as_strings_and_quarantines_invalid_lines(
    spark, source, out_dir
):
    # The second line deliberately has an invalid date.
    location = source(
        statement_lines=make_statement_rows(
            STATEMENT_PATH, STATEMENT_LINE, STATEMENT_LINE.replace("08-02", "06-31")
        )
    )
    assert collect_sorted_rows(statement_landing(spark, location, out_dir=out_dir)) == [
        (
            "Q1",
            "007",
            "R1",
            100,
            datetime(2022, 8, 2, 10),
            None,
            "10:00",
            STATEMENT_PATH,
        )
    ]
    rejects_df = spark.read.parquet(f"{out_dir}/statement_landing_rejects")
    assert collect_sorted_rows(rejects_df, "line_no", "reason") == [
        (3, "transaction_date")
    ]


def test_header_only_statement_counts_as_delivered(spark, source):
    assert statement_landing(
        spark, source(statement_lines=make_statement_rows(STATEMENT_PATH))
    ).isEmpty()


def test_daily_run_writes_nothing_without_a_statement(spark, messy, out_dir):
    with pytest.raises(MissingStatementError):
        daily_run(spark, messy, run_date=date(2022, 8, 9), out_dir=out_dir)
    assert not Path(out_dir).exists()


def test_daily_run_writes_nothing_if_source_column_is_missing(spark, messy, out_dir):
    books = Books(spark, messy)
    books = books.with_tables(
        wallet_ledger=books.table("wallet_ledger").drop("comments")
    )
    with pytest.raises(SchemaError, match="wallet_ledger.comments is missing"):
        daily_run(spark, books, out_dir=out_dir)
    assert not Path(out_dir).exists()


def test_failed_run_reports_and_resumes_pending_tables(
    spark, messy, out_dir, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(tracker, "tracker_rows", lambda *_: 1 / 0)
        daily_run(spark, messy, keep_history=True, out_dir=out_dir)
    assert Run.latest(spark, out_dir).pending() == ["daily_tracker"]

    completed_files = list_data_files(out_dir)
    totals_df = daily_run(spark, messy, resume=True, keep_history=True, out_dir=out_dir)
    assert_matches_sql_definition(totals_df, "daily_run", messy)
    assert completed_files < list_data_files(out_dir)
    assert Run.latest(spark, out_dir).pending() == []

    other_date = date(2022, 8, 2)
    options = {
        "resume": True,
        "keep_history": True,
        "database": "default",
        "out_dir": out_dir,
    }
    totals_df = daily_run(spark, messy, run_date=other_date, **options)
    assert_matches_sql_definition(totals_df, "daily_run", messy, run_date=other_date)
    assert all(
        spark.table(name).count() == row_count
        for name, row_count, _ in collect_sorted_rows(totals_df)
    )
    history_df = spark.read.parquet(f"{out_dir}/daily_tracker_history")
    assert collect_sorted_rows(history_df, "run_date") == [
        (other_date,),
        (defaults.RUN_DATE,),
    ]


def test_resume_after_staging_overwrites_partially_written_tables(
    spark, messy, out_dir
):
    build_tables(Books(spark, messy), defaults.RUN_DATE, out_dir, stop_after=0)
    # Write a corrupt file to simulate a crash while writing this report.
    Path(out_dir, "ledger_summary").mkdir()
    Path(out_dir, "ledger_summary", "part-00000.parquet").write_text("cut off")
    assert_matches_sql_definition(
        daily_run(spark, messy, resume=True, out_dir=out_dir), "daily_run", messy
    )


def test_overwrite_preserves_table_on_failure_and_archives_it_on_success(
    spark, out_dir
):
    session = spark.newSession()
    session.conf.set(CONSTRAINT_CONF_PREFIX + "numbers", "id < 900")
    overwrite_table(session.range(3), out_dir, "numbers")
    with pytest.raises(
        SparkRuntimeException, match="a row of numbers breaks: id < 900"
    ):
        overwrite_table(session.range(1000), out_dir, "numbers")
    assert collect_sorted_rows(spark.read.parquet(f"{out_dir}/numbers")) == [
        (0,),
        (1,),
        (2,),
    ]
    assert overwrite_table(session.range(0), out_dir, "numbers").isEmpty()
    assert spark.read.parquet(f"{out_dir}/_replaced/numbers/*").count() == 3


def test_daily_run_reads_full_request_log_once(spark, messy, monkeypatch):
    original_table, table_reads = Books.table, []

    def record_read(books, name, period=None):
        table_reads.append((name, period))
        return original_table(books, name, period)

    monkeypatch.setattr(Books, "table", record_read)
    daily_run(spark, messy)
    assert table_reads.count(("request_log", None)) == 1
    books_with_counts = Books(spark, messy).with_request_counts(Period.day(DAY))
    assert "request_log" not in str(
        books_with_counts.request_counts(Period.day(DAY)).inputFiles()
    )


def test_month_to_date_uses_files_delivered_as_of_run_date(spark, source, out_dir):
    corrected_path = "2022/08/04/statement_20220802_corrected.txt"
    location = source(
        request_log=[request(time=datetime(2022, 8, 2, 10))],
        statement_lines=[
            *make_statement_rows(STATEMENT_PATH, STATEMENT_LINE),
            *make_statement_rows(
                corrected_path, STATEMENT_LINE.replace("|100|", "|90|")
            ),
            *make_statement_rows("2022/08/06/statement_20220805.txt"),
        ],
    )
    for day, bank_amount in (3, 100), (6, 90), (3, 100):
        result_df = month_to_date_run(
            spark, location, run_date=date(2022, 8, day), out_dir=out_dir
        )
        assert collect_sorted_rows(result_df, "log_id", "bank_amount") == [
            ("CDM1", bank_amount)
        ]


@pytest.mark.parametrize(
    "job", [tracker_backfill, card_limit_backfill, summary_backfill]
)
def test_single_date_backfill_preserves_other_partitions(spark, source, out_dir, job):
    job(
        spark,
        source(request_log=[request(), request(time=at(days=1))]),
        out_dir=out_dir,
    )
    files_before = list_data_files(out_dir)
    location = source(request_log=[request("CDM2", 500)])
    result_df = job(spark, location, first_date=DAY, last_date=DAY, out_dir=out_dir)
    assert_matches_sql_definition(result_df, job.__name__, location)
    assert {path.parent.name for path in files_before - list_data_files(out_dir)} == {
        f"report_date={DAY}"
    }


def test_backfill_clears_partition_with_no_remaining_rows(spark, source, out_dir):
    assert (
        card_limit_backfill(
            spark, source(request_log=[request()]), out_dir=out_dir
        ).count()
        == 1
    )
    location = source(request_log=[request(amount=900, status="F")])
    assert card_limit_backfill(spark, location, out_dir=out_dir).isEmpty()


def test_statement_backfill_overwrites_only_loaded_dates(spark, tmp_path, out_dir):
    earlier_rows = make_statement_rows(
        "2022/08/02/statement_20220801.txt", STATEMENT_LINE
    )
    first_location = deliver(
        tmp_path / "first",
        statement_lines=earlier_rows
        + make_statement_rows(STATEMENT_PATH, STATEMENT_LINE, STATEMENT_LINE),
    )
    second_location = deliver(
        tmp_path / "second",
        statement_lines=make_statement_rows(STATEMENT_PATH, STATEMENT_LINE),
    )
    statement_backfill(spark, first_location, out_dir=out_dir)
    stored_df = statement_backfill(spark, second_location, out_dir=out_dir)
    assert collect_sorted_rows(stored_df, "business_date") == [
        (date(2022, 8, 1),),
        (date(2022, 8, 2),),
    ]


def test_statement_history_upsert_is_idempotent(spark, messy, out_dir):
    statement_history_upsert(spark, messy, out_dir=out_dir)
    rerun_df = statement_history_upsert(spark, messy, out_dir=out_dir)
    assert_matches_sql_definition(rerun_df, "statement_history_upsert", messy)


def test_request_state_upsert_is_independent_of_batching(spark, messy, out_dir):
    log_df = Books(spark, messy).table("request_log")
    batches = [
        log_df.filter(F.pmod(F.hash("*"), 3) == batch_id) for batch_id in range(3)
    ]
    for batch_df in batches:
        upsert_request_states(batch_df, out_dir)
    files_before = list_data_files(out_dir)
    assert_matches_sql_definition(
        upsert_request_states(batches[0], out_dir), "request_state_upsert", messy
    )
    assert list_data_files(out_dir) == files_before


def test_register_tracks_break_and_retains_it_after_clearance(spark, source, out_dir):
    credits = [
        ledger_entry(amount=40, time=at(days=1)),
        ledger_entry(amount=60, time=at(days=2)),
    ]
    location = source(request_log=[request()], wallet_ledger=credits)

    def update_register(day):
        as_of = date(2022, 7, day)
        (row,) = collect_sorted_rows(
            update_break_register(spark, location, as_of=as_of, out_dir=out_dir)
        )
        return row[1:]

    assert update_register(15) == (None, 100, "new")
    assert update_register(16) == update_register(16) == (100, 60, "changed")
    assert update_register(17) == update_register(18) == (60, 0, "cleared")


def test_refresh_replaces_affected_ids_and_preserves_other_partitions(
    spark, source, tmp_path, out_dir
):
    month = Period(defaults.MONTH_START, defaults.MONTH_END)
    location = source(
        request_log=[
            *(request(f"CDM{n}", ref_no=f"R{n}") for n in (1, 3, 4)),
            request("CDM5", time=at(days=-5), ref_no="R5"),
        ],
        wallet_ledger=[
            ledger_entry("CDM2", time=at(days=-1)),
            ledger_entry("CDM6", wallet="W2"),
            *(ledger_entry(None, time=at(days=-age)) for age in (0, 5)),
        ],
        client_dim=[listing()],
        limit_accept_log=[decision("CDM3")],
        limit_credit_ledger=[limit_credit("CDM3")],
        bank_statement=[bank_row("R4")],
    )
    store_reconciliation(Books(spark, location), month, out_dir)
    unaffected_files = list_data_files(
        f"{out_dir}/running_reconciliation/activity_date=2022-07-10"
    )

    late_rows = {
        "client_dim": [listing(wallet="W2")],
        "wallet_ledger": [ledger_entry("CDM1", time=at(days=3)), ledger_entry(None, 5)],
        "request_log": [
            request("CDM2", ref_no="R2"),
            request("CDM3", time=None, agg_id="AGG_B"),
        ],
        "bank_statement": [bank_row("A smaller id in the second of R4", time=at(0.5))],
    }
    source(**late_rows)
    incremental_books = Books(spark, deliver(tmp_path / "new", **late_rows))
    for _ in range(2):
        refreshed_df = refresh_reconciliation(incremental_books, 1, month, out_dir)
        assert_matches_sql_definition(
            refreshed_df, "transaction_reconciliation", location
        )
    assert unaffected_files and unaffected_files <= list_data_files(out_dir)


def test_selective_lookup_skips_unneeded_pages(spark, out_dir):
    def make_entries(*bounds):
        columns = ("id", "xxhash64(id) AS code", "'ids' AS lookup", "0L AS batch_id")
        return spark.range(*bounds).selectExpr(*columns)

    table = LookupTable.like(make_entries(0), out_dir, "inputs", "lookup")
    table.restart(make_entries(100_000))
    table.append(make_entries(100_000, 200_000), 1)
    matched_df = table.find("ids", Codes.of(make_entries(99_995, 100_005))).select("id")
    assert sorted(row.id for row in matched_df.collect()) == list(
        range(99_995, 100_005)
    )
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 5000
    assert table.find("ids", Codes.of(make_entries(99_000, 101_000))).count() == 2000


def test_next_job_recovers_upsert_interrupted_during_partition_swap(
    spark, out_dir, monkeypatch
):
    df = spark.range(4).selectExpr("id", "0 AS bucket", "'old' AS state")
    table = PartitionedTable.like(df, out_dir, "states", "bucket")
    table.replace_partitions(df)

    def truncate_partition_and_fail(*_, **__):
        df.limit(0).drop("bucket").write.parquet(
            f"{table.path}/bucket=0", mode="overwrite"
        )
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(
            PartitionedTable, "replace_partitions", truncate_partition_and_fail
        )
        table.upsert(df.filter("id = 3").withColumn("state", F.lit("new")), "id")

    table = PartitionedTable.like(df, out_dir, "states", "bucket")
    table.upsert(df.filter("id = 2").withColumn("state", F.lit("newer")), "id")
    stored_df = PartitionedTable.like(df, out_dir, "states", "bucket").read()
    assert collect_sorted_rows(stored_df, "id", "state") == [
        (0, "old"),
        (1, "old"),
        (2, "newer"),
        (3, "new"),
    ]


def test_recovered_rewrite_clears_partitions_with_no_remaining_rows(
    spark, out_dir, monkeypatch
):
    df = spark.range(2).selectExpr("id", "int(id) AS bucket")
    table = PartitionedTable.like(df, out_dir, "states", "bucket")
    table.replace_partitions(df)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(PartitionedTable, "replace_partitions", lambda *_, **__: 1 / 0)
        table.rewrite(table.read().filter("id = 0"), [0, 1])
    assert collect_sorted_rows(
        PartitionedTable.like(df, out_dir, "states", "bucket").read()
    ) == [(0, 0)]


def test_compaction_preserves_rows_when_failed_batch_is_retried(
    spark, out_dir, monkeypatch
):
    def make_batch(batch_id):
        return spark.range(batch_id, batch_id + 1).selectExpr(
            "id", "0 AS bucket", "id AS batch_id"
        )

    def open_table():
        return BatchTable.like(make_batch(0), out_dir, "events", "bucket")

    monkeypatch.setattr("cashtally.sinks.tables._MOST_BATCH_FOLDERS", 3)
    for batch_id in range(3):
        open_table().append(make_batch(batch_id), batch_id)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(BatchTable, "_swap_in", lambda *_: 1 / 0)
        open_table().append(make_batch(3), 3)
    for batch_id in (3, 4):
        open_table().append(make_batch(batch_id), batch_id)
    assert collect_sorted_rows(open_table().read(), "id", "batch_id") == [
        (0, 2),
        (1, 2),
        (2, 2),
        (3, 3),
        (4, 4),
    ]
