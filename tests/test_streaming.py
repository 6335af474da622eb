"""Test that streams reach the same final state regardless of arrival order, restarts and replays."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from time import monotonic, sleep

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from cashtally.books import Books
from cashtally.catalog import discover_jobs
from cashtally.definitions import render_sql_definition
from cashtally.sinks.tables import PartitionedTable
from cashtally.sources.schemas import TABLE_SCHEMAS
from cashtally.streaming.alerts import (
    stream_card_limit_alerts,
    stream_uncredited_alerts,
)
from cashtally.streaming.matching import (
    stream_reconciliation,
    stream_request_bank_match,
)
from cashtally.streaming.recharges import stream_client_recharges
from cashtally.streaming.runner import (
    AVAILABLE_NOW,
    ChangedParametersError,
    TriggerConfig,
)
from cashtally.streaming.statements import stream_statement_dedupe
from cashtally.streaming.totals import stream_bank_tracker, stream_request_summary
from tests.support.compare import (
    assert_matches_sql_definition,
    collect_sorted_rows,
    run_sql,
)
from tests.support.messy import generate_messy_tables
from tests.support.tables import (
    DAY,
    at,
    bank_row,
    deliver,
    ledger_entry,
    listing,
    request,
)

STREAMING_JOBS = {
    name: job for name, job in discover_jobs().items() if name.startswith("stream_")
}


@pytest.fixture(scope="module")
def after_restarts(spark, tmp_path_factory):
    """Run each stream on two shuffled deliveries, failing after a write in the second, then restart."""
    tables = generate_messy_tables(seed=3)
    failing_dirs = set()
    original_write = PartitionedTable.replace_partitions

    def write_then_fail(table, *args, **kwargs):
        write_result = original_write(table, *args, **kwargs)
        if str(Path(table.path).parent) in failing_dirs and not table.path.endswith(
            "_journal"
        ):
            raise ConnectionError("stopped between the write and its commit")
        return write_result

    def make_failing_source(location):
        """Inject a task failure for the landing stream, which writes through Spark's built-in sink."""
        books = AVAILABLE_NOW.streaming(Books(spark, location), "statement_lines")
        text_col = F.when(F.col("line_no") > 3, F.raise_error("stopped")).otherwise(
            F.col("line_text")
        )
        lines_df = books.table("statement_lines").withColumn("line_text", text_col)
        return books.with_tables(statement_lines=lines_df)

    def run_with_restart(name, base_dir):
        job = STREAMING_JOBS[name]
        out_dir = str(base_dir / "out")
        location = deliver(
            base_dir, **{table: rows[::2] for table, rows in tables.items()}
        )
        job(spark, location, out_dir=out_dir)
        deliver(base_dir, **{table: rows[1::2] for table, rows in tables.items()})
        failing_dirs.add(out_dir)
        with pytest.raises(StreamingQueryException):
            job(spark, make_failing_source(location), out_dir=out_dir)
        failing_dirs.remove(out_dir)
        return location, job(spark, location, out_dir=out_dir).toArrow()

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor() as pool:
        patch.setattr(PartitionedTable, "replace_partitions", write_then_fail)
        return {
            name: pool.submit(run_with_restart, name, tmp_path_factory.mktemp(name))
            for name in STREAMING_JOBS
        }


def test_dedupe_emits_one_unchanged_row_per_card_and_second(after_restarts):
    location, result = after_restarts["stream_statement_dedupe"].result()
    key_columns = ("cdm_card_num", "deposit_second")
    expected = run_sql(location, render_sql_definition("stream_statement_dedupe"))
    assert collect_sorted_rows(result, *key_columns) == collect_sorted_rows(
        expected, *key_columns
    )
    source_rows = set(collect_sorted_rows(run_sql(location, "FROM bank_statement")))
    assert (
        set(collect_sorted_rows(result.drop_columns("deposit_second"))) <= source_rows
    )


def test_dedupe_keeps_first_arrival_of_each_deposit(spark, source, out_dir):
    stream_statement_dedupe(
        spark, source(bank_statement=[bank_row("Z")]), out_dir=out_dir
    )
    source(bank_statement=[bank_row("A", time=at(0.5))])
    location = source(bank_statement=[bank_row("old but new", time=at(days=-400))])
    deduped_df = stream_statement_dedupe(
        spark, location, pace=TriggerConfig(max_files=1), out_dir=out_dir
    )
    assert collect_sorted_rows(deduped_df, "transaction_id") == [
        ("Z",),
        ("old but new",),
    ]


def test_processing_time_trigger_ingests_files_until_stopped(spark, source, out_dir):
    session = spark.newSession()
    location = source(request_log=[request()])
    trigger = TriggerConfig(every=timedelta(seconds=0.5))
    deadline = monotonic() + 120

    def wait_for_commit(batch_id):
        while not Path(
            out_dir, f"hourly_requests.checkpoint/commits/{batch_id}"
        ).exists():
            assert not future.done() and monotonic() < deadline
            sleep(0.1)

    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            stream_request_summary, session, location, pace=trigger, out_dir=out_dir
        )
        try:
            wait_for_commit(0)
            source(request_log=[request(amount=5)])
            wait_for_commit(1)
        finally:
            for query in session.streams.active:
                query.stop()
    assert collect_sorted_rows(future.result(), "request_count", "amount") == [(2, 105)]


def test_stream_handles_placeholder_dates(spark, source):
    timestamps = [datetime.min, datetime(1582, 10, 10), datetime(9999, 12, 31)]
    location = source(request_log=[request(time=timestamp) for timestamp in timestamps])
    alerts_df = stream_uncredited_alerts(spark, location)
    assert collect_sorted_rows(alerts_df, "request_time") == [
        (timestamp,) for timestamp in timestamps
    ]


def test_late_arriving_next_day_credit_retracts_alert(spark, source, out_dir):
    ten_to_midnight = 12 * 3600 - 600
    location = source(request_log=[request(time=at(ten_to_midnight))])
    assert stream_uncredited_alerts(spark, location, out_dir=out_dir).count() == 1
    source(wallet_ledger=[ledger_entry(time=at(ten_to_midnight + 1800))])
    assert stream_uncredited_alerts(spark, location, out_dir=out_dir).isEmpty()


def test_reconciliation_reads_files_added_to_catalog_tables(spark, source, out_dir):
    location = source(request_log=[request("CDM1")])
    spark.sql("CREATE DATABASE growing")
    for name in TABLE_SCHEMAS:
        spark.catalog.createTable(f"growing.{name}", f"{location}/{name}.parquet")
    stream_reconciliation(spark, "catalog:growing", out_dir=out_dir)
    source(
        request_log=[request("CDM2", 70, ref_no="R2")],
        bank_statement=[bank_row("R1", 90)],
    )
    reconciliation_df = stream_reconciliation(spark, "catalog:growing", out_dir=out_dir)
    assert collect_sorted_rows(reconciliation_df, "log_id", "diff_bank") == [
        ("CDM1", 10),
        ("CDM2", 70),
    ]
    assert_matches_sql_definition(
        reconciliation_df, "transaction_reconciliation", location
    )
    with pytest.raises(ChangedParametersError, match="last_date was 2022-07-31"):
        stream_reconciliation(
            spark, location, last_date=date(2022, 8, 31), out_dir=out_dir
        )


def test_card_limit_alerts_resume_only_with_unchanged_limit(spark, source, out_dir):
    def run_alerts(limit, *deposits):
        location = source(
            request_log=[
                request("CDM1", amount, at(seconds)) for amount, seconds in deposits
            ]
        )
        options = {"amount_limit": Decimal(limit), "out_dir": out_dir}
        return collect_sorted_rows(stream_card_limit_alerts(spark, location, **options))

    assert run_alerts("150", (100, 1), (50, 2), (5, 3)) == [
        ("K1", DAY, at(3), 155, 155)
    ]
    assert run_alerts("150.00", (1, 0)) == [("K1", DAY, at(2), 151, 156)]
    with pytest.raises(ChangedParametersError, match="amount_limit was 150"):
        run_alerts("100")


def test_batch_writes_only_updated_agents_until_compaction(
    spark, source, out_dir, monkeypatch
):
    def count_stored_rows():
        return spark.read.parquet(f"{out_dir}/client_recharges").count()

    location = source(
        client_dim=[listing(f"C{n}", f"W{n}") for n in range(50)],
        wallet_ledger=[ledger_entry(wallet=f"W{n}") for n in range(50)],
    )
    stream_client_recharges(spark, location, out_dir=out_dir)
    source(wallet_ledger=[ledger_entry(amount=1), ledger_entry(wallet="unknown")])
    stream_client_recharges(spark, location, out_dir=out_dir)
    assert count_stored_rows() == 52

    monkeypatch.setattr("cashtally.sinks.tables._MOST_BATCH_FOLDERS", 2)
    for amount in (2, None):
        source(wallet_ledger=[ledger_entry(amount=amount, time=at(amount or 0))])
    totals_df = stream_client_recharges(
        spark, location, pace=TriggerConfig(max_files=1), out_dir=out_dir
    )
    expected = [(None, 1, 100, at()), ("C0", 1, 100, at()), ("C1", 4, 103, at(2))]
    assert collect_sorted_rows(totals_df)[:3] == expected
    assert count_stored_rows() == 52


def test_request_bank_match_includes_one_hour_boundary(spark, source):
    bank_rows = [
        bank_row("R1", 90, at(-3600)),
        bank_row("R2", 80, at(3600.000001)),
        bank_row(None),
    ]
    location = source(
        request_log=[request(), request("CDM2", ref_no="R2")], bank_statement=bank_rows
    )
    result_df = stream_request_bank_match(spark, location)
    assert collect_sorted_rows(result_df, "reference", "difference", "outcome") == [
        ("R1", 10, "matched"),
        ("R2", -80, "bank_only"),
        ("R2", 100, "request_only"),
    ]


def test_bank_tracker_replaces_row_with_late_duplicate_that_sorts_first(
    spark, source, out_dir
):
    requests = [request(status=status) for status in "SFP"]
    location = source(request_log=requests, bank_statement=[bank_row("R2", 70)])
    stream_bank_tracker(spark, location, out_dir=out_dir)
    source(bank_statement=[bank_row("R1", 60, at(0.5))])
    tracker_df = stream_bank_tracker(spark, location, out_dir=out_dir)
    assert collect_sorted_rows(tracker_df) == [(DAY, 3, 200, 1, 60, 140)]
