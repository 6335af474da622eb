"""Streaming ingestion and deduplication of bank statements."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashtally.books import (
    DEPOSIT_KEY,
    DEPOSIT_ORDER,
    Books,
    Source,
    with_deposit_second,
)
from cashtally.functions.columns import first_matching_label
from cashtally.functions.money import total_or_zero
from cashtally.functions.times import ALL_DATES
from cashtally.operators.dedupe import first_per_group
from cashtally.operators.joins import bloom_prefilter, skew_join
from cashtally.session import resolve_output_dir
from cashtally.sinks.tables import BatchTable
from cashtally.sources.schemas import STATEMENT_COLUMNS
from cashtally.sources.statements import HEADER, parse_lines
from cashtally.streaming.runner import AVAILABLE_NOW, TriggerConfig


def stream_statement_landing(
    spark: SparkSession,
    source: Source,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
    out_dir: str | None = None,
) -> DataFrame:
    """Ingest statement lines exactly once as they arrive, and return a summary per file.

    Valid lines, rejected lines and headers are three partitions of one table, so each batch
    commits them atomically.
    """
    books = Books.open(spark, source)
    if books.archive:
        raw_df = books.archive.stream(spark, books.layout, pace.max_files)
    else:
        raw_df = pace.streaming(books, "statement_lines").statement_lines()
    path = f"{resolve_output_dir(spark, out_dir)}/statement_intake"
    is_valid = F.isnull("reason")
    parsed_df = parse_lines(raw_df).select(
        *(F.when(is_valid, F.col(name)).alias(name) for name in STATEMENT_COLUMNS),
        "file_path",
        "line_no",
        F.when(~is_valid, F.col("line_text")).alias("line_text"),
        "reason",
        first_matching_label(
            {"landed": is_valid, HEADER: F.col("reason") == HEADER}, "rejected"
        ).alias("kind"),
    )
    writer = (
        parsed_df.writeStream.format("parquet").partitionBy("kind").option("path", path)
    )
    pace.run(writer, path, books, file_names=books.layout.stem)

    ingested_df = spark.read.schema(parsed_df.schema).parquet(path)
    return ingested_df.groupBy("file_path").agg(
        F.count_if(F.col("kind") == "landed").alias("landed_rows"),
        F.count_if(F.col("kind") == "rejected").alias("rejected_rows"),
        total_or_zero("transaction_amount").alias("landed_amount"),
        F.max("transaction_date").alias("last_deposit"),
    )


def stream_statement_dedupe(
    spark: SparkSession,
    source: Source,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
    out_dir: str | None = None,
) -> DataFrame:
    """Deduplicate bank deposits by card and deposit second, dropping later duplicates.

    Duplicates can arrive arbitrarily late, so each batch is anti-joined against the output table;
    a state store would have to retain every deposit indefinitely.
    """
    books = pace.streaming(Books.open(spark, source), "bank_statement")
    deposits_df = with_deposit_second(
        books.table("bank_statement", ALL_DATES)
    ).withColumns(
        {"deposit_date": F.to_date("deposit_second"), "batch_id": F.lit(0).cast("long")}
    )
    table = BatchTable.like(deposits_df, out_dir, "bank_deposits", "deposit_date")

    def append_new_deposits(batch_df: DataFrame, batch_id: int) -> None:
        deduped_df = first_per_group(
            batch_df, [*DEPOSIT_KEY, "deposit_date"], DEPOSIT_ORDER
        )
        if batch_id > 0:
            existing_df = table.read(table.partitions_of(batch_df)).filter(
                F.col("batch_id") < batch_id
            )
            existing_df = bloom_prefilter(existing_df, batch_df, DEPOSIT_KEY)
            deduped_df = skew_join(
                deduped_df, existing_df, DEPOSIT_KEY, "anti", nulls_match=True
            )
        table.append(deduped_df, batch_id)

    pace.run(
        deposits_df.writeStream.foreachBatch(append_new_deposits), table.path, books
    )
    return table.read().select(*STATEMENT_COLUMNS, "deposit_second")
