"""Streaming matching and reconciliation jobs that handle out-of-order data."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashtally import defaults
from cashtally.books import Books, Source
from cashtally.functions.columns import first_matching_label
from cashtally.functions.money import difference
from cashtally.functions.times import ALL_DATES, HOUR, Period
from cashtally.jobs.refresh import (
    refresh_reconciliation,
    store_reconciliation,
    read_reconciliation,
    unpack_source_rows,
)
from cashtally.operators.joins import union_by_name
from cashtally.operators.neighbours import band_join, with_counterpart
from cashtally.session import (
    materialize,
    resolve_output_dir,
    run_concurrently,
    scratch_space,
)
from cashtally.sinks.tables import BatchTable, PartitionedTable
from cashtally.sources.schemas import TABLE_SCHEMAS
from cashtally.streaming.journal import BatchUpdate, Journal, to_events
from cashtally.streaming.runner import AVAILABLE_NOW, TriggerConfig

_OUTCOME_SCHEMA = """
    reference string, log_id string, request_time timestamp_ntz, request_amount decimal(18,2),
    bank_time timestamp_ntz, bank_amount decimal(18,2), difference decimal(38,2), outcome string,
    report_date date
"""


def stream_reconciliation(
    spark: SparkSession,
    source: Source,
    *,
    first_date: date = defaults.MONTH_START,
    last_date: date = defaults.MONTH_END,
    pace: TriggerConfig = AVAILABLE_NOW,
    out_dir: str | None = None,
) -> DataFrame:
    """Maintain the four-way reconciliation for a date range as files arrive in any source.

    Each batch is stored alongside the result, and the affected IDs are recomputed from the stored
    batches. Sources are never re-read, and batch replays are idempotent.
    """
    books, out_dir = Books.open(spark, source), resolve_output_dir(spark, out_dir)
    period = Period(first_date, last_date)
    streams = pace.streaming(books, *TABLE_SCHEMAS)
    combined_df = union_by_name(
        *(
            streams.table(name).select(F.struct("*").alias(name))
            for name in TABLE_SCHEMAS
        )
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_space(spark):
            batch_df = materialize(batch_df)
            batch_books = books.with_tables(
                **{name: unpack_source_rows(batch_df, name) for name in TABLE_SCHEMAS}
            )
            if batch_id == 0:
                store_reconciliation(batch_books, period, out_dir)
            else:
                refresh_reconciliation(batch_books, batch_id, period, out_dir)

    writer = combined_df.writeStream.foreachBatch(process_batch)
    path = f"{out_dir}/running_reconciliation"
    pace.run(writer, path, books, first_date=first_date, last_date=last_date)
    return read_reconciliation(spark, out_dir)


def stream_request_bank_match(
    spark: SparkSession,
    source: Source,
    *,
    tolerance: timedelta = HOUR,
    pace: TriggerConfig = AVAILABLE_NOW,
    out_dir: str | None = None,
) -> DataFrame:
    """Match requests to bank rows by reference within `tolerance`, and report unmatched rows.

    Matches are never retracted, so their table is append-only. The far fewer unmatched rows go in
    a second table and are removed when a late match arrives. Returns the union of both tables.
    """
    books = pace.streaming(Books.open(spark, source), "request_log", "bank_statement")
    requests_df = books.requests(ALL_DATES).selectExpr(
        "ref_no AS reference",
        "log_date_time AS time",
        "amount",
        "log_id",
        "true AS is_request",
    )
    bank_df = books.table("bank_statement", ALL_DATES).selectExpr(
        "transaction_id AS reference",
        "transaction_date AS time",
        "transaction_amount AS amount",
        "false AS is_request",
    )
    events_df = to_events(union_by_name(requests_df, bank_df), "reference")
    out_dir = resolve_output_dir(spark, out_dir)
    journal = Journal.like(events_df, out_dir, "live_matches", ["reference"], tolerance)
    template_df = spark.createDataFrame([], _OUTCOME_SCHEMA)
    batch_template_df = template_df.selectExpr("*", "0L AS batch_id")
    matched_table = BatchTable.like(
        batch_template_df, out_dir, "live_matches", "report_date"
    )
    unmatched_table = PartitionedTable.like(
        template_df, out_dir, "live_unmatched", "report_date"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        update = journal.take_in(batch_df, batch_id)
        writes = [
            lambda: matched_table.append(
                _find_new_matches(update, tolerance), batch_id
            ),
            lambda: update.restate(
                unmatched_table, _find_unmatched(update.events, tolerance)
            ),
        ]
        run_concurrently(spark, writes)

    pace.run(
        events_df.writeStream.foreachBatch(process_batch),
        matched_table.path,
        books,
        tolerance=tolerance,
    )
    return union_by_name(matched_table.read(), unmatched_table.read()).drop(
        "report_date", "batch_id"
    )


def _find_new_matches(update: BatchUpdate, tolerance: timedelta) -> DataFrame:
    """Return the request/bank matches in which at least one row arrived in this batch."""

    def join_requests_to_bank(requests_df: DataFrame, bank_df: DataFrame) -> DataFrame:
        requests_df = requests_df.withColumnsRenamed(
            {"time": "request_time", "amount": "request_amount"}
        )
        bank_df = bank_df.selectExpr(
            "reference", "time AS bank_time", "amount AS bank_amount"
        )
        time_columns = ("bank_time", "request_time")
        return band_join(bank_df, requests_df, "reference", time_columns, tolerance)

    all_requests_df = update.events.filter("is_request")
    all_bank_df = update.events.filter("NOT is_request")
    matched_df = join_requests_to_bank(
        all_requests_df.filter(update.is_new), all_bank_df
    )
    if update.batch_id > 0:
        matched_df = union_by_name(
            matched_df,
            join_requests_to_bank(
                all_requests_df.filter(~update.is_new),
                all_bank_df.filter(update.is_new),
            ),
        )
    return _select_outcomes(matched_df)


def _find_unmatched(events_df: DataFrame, tolerance: timedelta) -> DataFrame:
    """Return the requests and bank rows that have no match yet."""
    flagged_df = with_counterpart(
        events_df, ["reference"], "time", "is_request", tolerance, "serial"
    )
    side_conditions = {"request": F.col("is_request"), "bank": ~F.col("is_request")}
    side_columns = {
        f"{side}_{name}": F.when(condition, F.col(name))
        for side, condition in side_conditions.items()
        for name in ("time", "amount")
    }
    return _select_outcomes(
        flagged_df.filter("NOT has_counterpart").withColumns(side_columns)
    )


def _select_outcomes(df: DataFrame) -> DataFrame:
    unmatched_conditions = {
        "request_only": F.isnull("bank_time"),
        "bank_only": F.isnull("request_time"),
    }
    return df.select(
        "reference",
        "log_id",
        "request_time",
        "request_amount",
        "bank_time",
        "bank_amount",
        difference("request_amount", "bank_amount").alias("difference"),
        first_matching_label(unmatched_conditions, "matched").alias("outcome"),
        F.to_date(F.coalesce("request_time", "bank_time")).alias("report_date"),
    )
