"""Bank statement checks: delivery, completeness, duplicates and corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashtally.books import (
    DEPOSIT_KEY,
    DEPOSIT_ORDER,
    Books,
    Source,
    get_latest_deposit_versions,
    with_deposit_second,
)
from cashtally.functions.columns import first_matching_label, sum_counts
from cashtally.functions.money import difference, multiply_amount, total
from cashtally.functions.times import ALL_DATES
from cashtally.operators.calendar import fill_calendar
from cashtally.operators.dedupe import first_per_group
from cashtally.operators.joins import filter_by_keys, bloom_prefilter, skew_join
from cashtally.session import materialize
from cashtally.sources.schemas import STATEMENT_COLUMNS
from cashtally.sources.statements import parse_lines, get_valid_lines

# Trailer record that the bank appends to some files.
_TRAILER_PATTERN = r"\ARows in file\|([0-9]{1,18})\z"


def statement_dedupe(spark: SparkSession, source: Source) -> DataFrame:
    """Deduplicate the staged statement to one row per card and calendar second.

    Keeps the first row by `DEPOSIT_ORDER`, so the result does not depend on input order.
    `group_rows` is the group's row count before deduplication.
    """
    statement = with_deposit_second(Books.open(spark, source).table("bank_statement"))
    deduplicated = first_per_group(
        statement, DEPOSIT_KEY, DEPOSIT_ORDER, group_rows=F.count("*")
    )
    return deduplicated.select(*STATEMENT_COLUMNS, "group_rows")


def statement_duplicate_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize the rows dropped by deduplicating on card and second.

    `may_be_real` flags groups with multiple distinct ids and multiple distinct amounts, where the
    dropped rows may be genuine deposits.
    """
    statement = with_deposit_second(
        Books.open(spark, source).table("bank_statement", ALL_DATES)
    )
    duplicate_keys = (
        statement.groupBy(*DEPOSIT_KEY).count().filter("count > 1").drop("count")
    )
    version_counts = statement.groupBy(*DEPOSIT_KEY, *DEPOSIT_ORDER[:2]).count()
    duplicate_groups = first_per_group(
        filter_by_keys(version_counts, materialize(duplicate_keys)),
        DEPOSIT_KEY,
        DEPOSIT_ORDER[:2],
        row_count=F.sum("count"),
        amount=total(multiply_amount("transaction_amount", "count")),
        distinct_ids=F.count_distinct("transaction_id"),
        distinct_amounts=F.count_distinct("transaction_amount"),
    )
    return duplicate_groups.select(
        "cdm_card_num",
        "deposit_second",
        "row_count",
        F.col("transaction_id").alias("kept_transaction_id"),
        F.col("transaction_amount").alias("kept_amount"),
        difference("amount", "transaction_amount").alias("dropped_amount"),
        "distinct_ids",
        "distinct_amounts",
        (F.least("distinct_ids", "distinct_amounts") > 1).alias("may_be_real"),
    )


def statement_delivery_check(spark: SparkSession, source: Source) -> DataFrame:
    """Classify each business day's statement delivery as on time, off schedule or missing.

    On time means delivered the following day, since the daily run reads only that day's folder.
    """
    books = Books.open(spark, source)
    lines = books.statement_lines()
    line_counts = lines.groupBy("file_path").agg(
        F.count_if(F.col("line_no") > 1).alias("lines")
    )
    is_on_time = F.datediff("delivery_date", "business_date") == 1
    daily_deliveries = (
        books.layout.with_file_dates(line_counts)
        .groupBy("business_date")
        .agg(
            F.count_if(is_on_time).alias("on_time_files"),
            F.count_if(~is_on_time).alias("other_files"),
            sum_counts(F.when(is_on_time, F.col("lines"))).alias("on_time_lines"),
            sum_counts(F.when(~is_on_time, F.col("lines"))).alias("other_lines"),
            F.min("delivery_date").alias("first_delivery"),
        )
    )
    outcome = first_matching_label(
        {
            "on_time": F.col("on_time_files") > 0,
            "off_schedule": F.col("other_files") > 0,
        },
        "missing",
    )
    return (
        fill_calendar(daily_deliveries, "business_date")
        .fillna(0)
        .withColumn("outcome", outcome)
    )


def statement_trailer_check(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each statement file's row count with the count declared in its trailer.

    Line-level validation cannot detect lines lost in transit. Any line containing a digit counts
    as a data row, valid or not, which excludes blank lines and repeated headers.
    """
    line_text = F.col("line_text")
    trailer_count = F.regexp_extract(line_text, _TRAILER_PATTERN, 1).try_cast("long")
    actual = F.col("found_rows")
    expected = F.col("declared_rows")
    outcome = first_matching_label(
        {
            "complete": actual == expected,
            "short": actual < expected,
            "long": actual > expected,
        },
        "no_trailer",
    )
    is_data_row = (
        (F.col("line_no") > 1) & line_text.rlike("[0-9]") & trailer_count.isNull()
    )
    return (
        Books.open(spark, source)
        .statement_lines()
        .groupBy("file_path")
        .agg(
            F.count_if(is_data_row).alias("found_rows"),
            F.max(trailer_count).alias("declared_rows"),
        )
        .withColumn("outcome", outcome)
    )


def statement_corrections(spark: SparkSession, source: Source) -> DataFrame:
    """List staged deposits whose reference or amount is changed by a delivered statement file.

    This previews `statement_history_upsert`: it shows which closed days the merge would restate,
    and by how much.
    """
    books = Books.open(spark, source)
    valid_lines = with_deposit_second(
        get_valid_lines(parse_lines(books.statement_lines()))
    )
    delivered = materialize(
        get_latest_deposit_versions(valid_lines.filter(F.isnotnull("deposit_second")))
    )
    statement = bloom_prefilter(
        with_deposit_second(books.table("bank_statement")), delivered, DEPOSIT_KEY
    )
    staged = first_per_group(
        statement, DEPOSIT_KEY, DEPOSIT_ORDER[:2]
    ).withColumnsRenamed(
        {
            "transaction_id": "staged_transaction_id",
            "transaction_amount": "staged_amount",
        }
    )
    return (
        skew_join(delivered, staged, DEPOSIT_KEY, nulls_match=True)
        .filter(
            ~F.equal_null("transaction_id", "staged_transaction_id")
            | ~F.equal_null("transaction_amount", "staged_amount")
        )
        .select(
            "cdm_card_num",
            "deposit_second",
            "file_path",
            "staged_transaction_id",
            "transaction_id",
            "staged_amount",
            "transaction_amount",
            difference("transaction_amount", "staged_amount").alias("restatement"),
        )
    )
