"""Streaming aggregations for intraday totals.

A streaming aggregation emits the full totals of updated groups rather than deltas, so writing a
batch is idempotent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashtally.books import (
    DEPOSIT_KEY,
    DEPOSIT_ORDER,
    Books,
    Source,
    with_deposit_second,
)
from cashtally.functions.columns import sum_counts
from cashtally.functions.money import difference, total, total_or_zero
from cashtally.functions.times import ALL_DATES, HOUR, floor_time, month_of
from cashtally.operators.dedupe import first_per_group
from cashtally.operators.joins import union_by_name
from cashtally.session import resolve_output_dir
from cashtally.sinks.tables import PartitionedTable
from cashtally.streaming.journal import Journal
from cashtally.streaming.runner import AVAILABLE_NOW, TriggerConfig

_TRACKER_SCHEMA = """
    report_date date, request_count bigint, net_amount decimal(38,2), bank_count bigint,
    bank_amount decimal(38,2), diff_bank decimal(38,2), batch_id bigint, month date
"""


def stream_request_summary(
    spark: SparkSession,
    source: Source,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
    out_dir: str | None = None
) -> DataFrame:
    """Maintain hourly request counts and amounts by aggregator and status."""
    books = pace.streaming(Books.open(spark, source), "request_log")
    group_keys = ("hour_start", "agg_id", "processing_status")
    hourly_df = (
        books.table("request_log", ALL_DATES)
        .withColumn("hour_start", floor_time("log_date_time", HOUR))
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("request_count"),
            total("amount").alias("amount"),
            F.max("amount").alias("max_amount"),
        )
        .withColumn("month", month_of("hour_start"))
    )
    table = PartitionedTable.like(hourly_df, out_dir, "hourly_requests", "month")

    def upsert_batch(updates_df: DataFrame, _batch_id: int) -> None:
        table.upsert(updates_df, *group_keys)

    pace.run(
        hourly_df.writeStream.outputMode("update").foreachBatch(upsert_batch),
        table.path,
        books,
    )
    return table.read().drop("month")


def stream_bank_tracker(
    spark: SparkSession,
    source: Source,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
    out_dir: str | None = None
) -> DataFrame:
    """Maintain the daily comparison of logged and bank deposits as data arrives on either side.

    Each batch applies deltas to the dates it affects, however late it arrives. When a bank row
    supersedes one already counted, the earlier row is retracted. Each date records the last batch
    ID applied to it.
    """
    books = pace.streaming(Books.open(spark, source), "request_log", "bank_statement")
    out_dir = resolve_output_dir(spark, out_dir)
    requests_df = books.requests(ALL_DATES).select(
        F.to_date("log_date_time").alias("report_date"),
        F.lit(1).alias("request_count"),
        F.when(books.profile.concluded, F.col("amount")).alias("net_amount"),
    )
    bank_df = with_deposit_second(books.table("bank_statement", ALL_DATES)).select(
        F.to_date("deposit_second").alias("report_date"),
        *DEPOSIT_KEY,
        *DEPOSIT_ORDER[:2]
    )
    journal = Journal.like(bank_df, out_dir, "bank_tracker", DEPOSIT_KEY)
    template_df = spark.createDataFrame([], _TRACKER_SCHEMA)
    tracker = PartitionedTable.like(template_df, out_dir, "bank_tracker", "month")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_bank_row = F.isnotnull("deposit_second")
        update = journal.take_in(batch_df.filter(is_bank_row), batch_id)
        deltas_df = union_by_name(
            _to_tracker_deltas(update.events, sign=1),
            _to_tracker_deltas(update.events.filter(~update.is_new), sign=-1),
            batch_df.filter(~is_bank_row),
        )
        tracker.upsert(
            _apply_deltas(tracker.read(), deltas_df, batch_id), "report_date"
        )

    pace.run(
        union_by_name(requests_df, bank_df).writeStream.foreachBatch(process_batch),
        tracker.path,
        books,
    )
    return tracker.read().drop("batch_id", "month")


def _to_tracker_deltas(bank_df: DataFrame, sign: int) -> DataFrame:
    """Deduplicate bank rows and return deltas that add (`sign=1`) or retract (`sign=-1`) them."""
    deposits_df = first_per_group(
        bank_df, ["report_date", *DEPOSIT_KEY], DEPOSIT_ORDER[:2]
    )
    signed_amount = sign * F.col("transaction_amount")
    return deposits_df.select(
        "report_date",
        F.lit(sign).alias("bank_count"),
        signed_amount.alias("bank_amount"),
    )


def _apply_deltas(
    existing_df: DataFrame, deltas_df: DataFrame, batch_id: int
) -> DataFrame:
    """Return updated totals for the affected dates, skipping dates this batch already updated."""
    needs_update = F.bool_or(F.isnull("batch_id")) & (
        F.count_if(F.col("batch_id") == batch_id) == 0
    )
    return (
        union_by_name(existing_df, deltas_df)
        .groupBy("report_date")
        .agg(
            sum_counts("request_count").alias("request_count"),
            total_or_zero("net_amount").alias("net_amount"),
            sum_counts("bank_count").alias("bank_count"),
            total_or_zero("bank_amount").alias("bank_amount"),
            difference(total("net_amount"), total("bank_amount")).alias("diff_bank"),
            F.lit(batch_id).cast("long").alias("batch_id"),
            month_of("report_date").alias("month"),
            needs_update.alias("is_due"),
        )
        .filter("is_due")
        .drop("is_due")
    )
