"""Bank deposit history table, maintained by merging delivered statement files."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cashtally import files
from cashtally.books import (
    DEPOSIT_KEY,
    DEPOSIT_ORDER,
    Books,
    get_latest_deposit_versions,
    with_deposit_second,
)
from cashtally.functions.times import ALL_DATES, Period
from cashtally.operators.joins import union_by_name
from cashtally.session import materialize, run_concurrently
from cashtally.sinks.tables import PartitionedTable
from cashtally.sources.schemas import SCHEMAS
from cashtally.sources.statements import (
    HEADER,
    parse_lines,
    get_rejected_lines,
    get_valid_lines,
)


@dataclass(frozen=True)
class StatementHistory:
    """Deposits keyed by card and second, partitioned by `deposit_date` and seeded from staging.

    Delivered lines take precedence over staged rows, and later files over earlier ones, so merges
    are idempotent and order-independent.
    """

    books: Books
    out_dir: str
    table: PartitionedTable

    @classmethod
    def open(cls, books: Books, out_dir: str) -> "StatementHistory":
        """Open the history under `out_dir`. The table does not have to exist yet."""
        table = PartitionedTable.like(
            _stage_deposits(books), out_dir, "statement_history", "deposit_date"
        )
        return cls(books, out_dir, table)

    def merged(self) -> list[Period]:
        """Return the delivery periods already merged, sorted by start date."""
        markers = files.find(self.books.spark, f"{self.table.path}/_MERGED_*")
        return [
            Period(*map(date.fromisoformat, marker.split("_")[2:]))
            for marker in markers
        ]

    def outstanding(self, run_date: date) -> Period:
        """Return the delivery period to merge, including the last merged day for late files."""
        watermark = date.min
        for period in self.merged():
            if period.first <= watermark:
                watermark = max(watermark, period.last)
        return Period(
            None if watermark == date.min else min(watermark, run_date), run_date
        )

    def lines(self, delivery_period: Period) -> DataFrame:
        """Read lines from the period's delivery directories, or from all files for `ALL_DATES`."""
        in_period = delivery_period.holds(self.books.layout.delivery_date)
        return self.books.statement_lines(
            wanted=None if delivery_period == ALL_DATES else in_period
        )

    def merge(self, lines_df: DataFrame, delivery_period: Period) -> None:
        """Upsert the valid lines of a delivery period and quarantine the invalid ones."""
        spark, table = self.books.spark, self.table
        if not files.exists(spark, f"{table.path}/_SEEDED"):
            table.replace_partitions(_stage_deposits(self.books))
            files.touch(spark, f"{table.path}/_SEEDED")
        parsed_df = parse_lines(lines_df)
        run_concurrently(
            spark, [lambda: self._set_aside(parsed_df), lambda: self._upsert(parsed_df)]
        )
        first = delivery_period.first or date.min
        last = delivery_period.last or date.max
        files.touch(spark, f"{table.path}/_MERGED_{first}_{last}")

    def _set_aside(self, parsed_df: DataFrame) -> None:
        delivery = F.coalesce(
            self.books.layout.delivery_date.cast("string"), F.lit("undated")
        )
        parsed_df = parsed_df.withColumn("delivery", delivery)
        template_df = get_rejected_lines(parsed_df, "delivery")
        table = PartitionedTable.like(
            template_df, self.out_dir, "statement_history_rejects", "delivery"
        )
        # Non-rejected lines are shuffled only to identify partitions with stale rejects to clear.
        is_rejected = F.col("reason") != HEADER
        reject_columns = {
            name: F.when(is_rejected, F.col(name))
            for name in SCHEMAS["statement_lines"].names
        }
        table.replace_partitions(
            parsed_df.withColumns(reject_columns), keep=is_rejected
        )

    def _upsert(self, parsed_df: DataFrame) -> None:
        incoming_df = with_deposit_second(
            get_valid_lines(parsed_df).filter(F.isnotnull("transaction_date"))
        )
        incoming_df = materialize(
            _with_deposit_date(get_latest_deposit_versions(incoming_df))
        )
        affected_dates = self.table.partitions_of(incoming_df)
        existing_dates = affected_dates.intersection(self.table.partitions())
        partition_exists = F.col("deposit_date").cast("string").isin(existing_dates)
        # Both sides are already deduplicated, so each window partition has at most two rows.
        ever_staged = F.max("staged").over(Window.partitionBy(*DEPOSIT_KEY))
        versions_df = union_by_name(
            self.table.read(existing_dates), incoming_df.filter(partition_exists)
        )
        self.table.rewrite(
            get_latest_deposit_versions(versions_df.withColumn("staged", ever_staged)),
            existing_dates,
        )
        # New partitions have no conflicting versions and no existing rows to preserve first.
        inserts_df = incoming_df.filter(~partition_exists)
        never_staged = F.lit(None).cast("boolean")
        self.table.rewrite(
            inserts_df.withColumn("staged", never_staged),
            affected_dates - existing_dates,
        )


def _stage_deposits(books: Books) -> DataFrame:
    deposits_df = books.deposits(ALL_DATES, *DEPOSIT_ORDER[2:])
    lineage_columns = {"file_path": F.lit(None).cast("string"), "staged": F.lit(True)}
    return _with_deposit_date(deposits_df.withColumns(lineage_columns))


def _with_deposit_date(deposits_df: DataFrame) -> DataFrame:
    return deposits_df.withColumn("deposit_date", F.to_date("deposit_second"))
