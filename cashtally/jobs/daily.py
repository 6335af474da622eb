"""Daily job: land yesterday's statement, then rebuild the seven reports from it.

A run writes a completion marker for each table under `_runs` in the output directory. The markers
tell readers whether the tables are consistent and allow an interrupted run to resume.
"""

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashtally import defaults, files
from cashtally.books import Books, Source
from cashtally.functions.money import TOTAL_TYPE, total_or_zero
from cashtally.functions.times import DAY, Period
from cashtally.jobs.history import StatementHistory
from cashtally.jobs.landing import check_readable, delivered_lines, stage
from cashtally.operators.joins import union_by_name
from cashtally.plans.reports import limits, reconciliation, summaries, tracker
from cashtally.session import (
    materialize,
    resolve_output_dir,
    run_concurrently,
    scratch_space,
)
from cashtally.sinks.catalog import publish
from cashtally.sinks.tables import PartitionedTable
from cashtally.sources.schemas import STATEMENT_COLUMNS, TABLE_SCHEMAS, TIME_COLUMNS
from cashtally.sources.tables import DATE_PARTITION

STAGING_TABLE = "statement_landing"

# Maps each output table to the column that is summed for its control total.
CONTROL_COLUMNS = {
    STAGING_TABLE: "transaction_amount",
    "transaction_reconciliation": "bank_amount",
    "card_limit_detail": "max_card_amount",
    "ledger_summary": "amount",
    "replenishment_summary": "amount",
    "request_log_summary": "amount",
    "bank_statement_summary": "amount",
    "daily_tracker": "diff_bank",
}


@dataclass(frozen=True)
class Run:
    """A single job attempt for a given run date and output directory."""

    spark: SparkSession
    out_dir: str
    number: int
    run_date: date

    @classmethod
    def latest(cls, spark: SparkSession, out_dir: str) -> "Run | None":
        """Return the latest run in `out_dir`. Its tables are consistent if none are `pending`."""
        run_names = files.find(spark, f"{out_dir}/_runs/*")
        if not run_names:
            return None
        number, run_date = run_names[-1].split("_")
        return cls(spark, out_dir, int(number), date.fromisoformat(run_date))

    def pending(self) -> list[str]:
        """Return the tables that this run has not written yet."""
        completed = files.find(self.spark, f"{self._folder}/*")
        return [table for table in CONTROL_COLUMNS if table not in completed]

    def note(self, step: str) -> None:
        """Write the completion marker for a step."""
        files.touch(self.spark, f"{self._folder}/{step}")

    @property
    def _folder(self) -> str:
        return f"{self.out_dir}/_runs/{self.number:08}_{self.run_date}"


def daily_run(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = defaults.RUN_DATE,
    resume: bool = False,
    keep_history: bool = False,
    database: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Land yesterday's statement, overwrite the seven reports and return their control totals.

    Nothing is written if the statement is missing or cannot be decoded, and a failed write leaves
    the existing table unchanged.

    With `resume`, an incomplete run for the same date builds only its pending tables.
    With `keep_history`, each table is also written to `<table>_history`, partitioned by run date.
    With `database`, each table is also published to that database under the same name.
    """
    books = Books.open(spark, source)
    out_dir = resolve_output_dir(spark, out_dir)
    build_tables(
        books,
        run_date,
        out_dir,
        resume=resume,
        keep_history=keep_history,
        database=database,
    )
    return compute_control_totals(spark, out_dir)


def daily_run_restart(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = defaults.RUN_DATE,
    stop_after: int = 3,
    out_dir: str | None = None,
) -> DataFrame:
    """Simulate failure recovery. The control totals must match an uninterrupted daily run.

    Runs the previous day in full, stops the current run after `stop_after` reports and resumes it.
    """
    books = Books.open(spark, source)
    out_dir = resolve_output_dir(spark, out_dir)
    build_tables(books, run_date - DAY, out_dir)
    build_tables(books, run_date, out_dir, stop_after=stop_after)
    return daily_run(spark, books, run_date=run_date, resume=True, out_dir=out_dir)


def month_to_date_run(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = defaults.MID_MONTH_RUN_DATE,
    resume: bool = False,
    keep_history: bool = False,
    database: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Merge all statements delivered so far, and reconcile the month to date against them.

    Works like the daily run but reads the statement history instead of yesterday's statement, so
    it includes late and corrected files and catches up on missed runs. The other six reports still
    cover the day before the run date. Returns the reconciliation.
    """
    books = Books.open(spark, source)
    out_dir = resolve_output_dir(spark, out_dir)
    options = {"resume": resume, "keep_history": keep_history, "database": database}
    build_tables(books, run_date, out_dir, month_to_date=True, **options)
    return spark.read.parquet(f"{out_dir}/transaction_reconciliation")


def build_tables(
    books: Books,
    run_date: date,
    out_dir: str,
    *,
    month_to_date: bool = False,
    resume: bool = False,
    keep_history: bool = False,
    database: str | None = None,
    stop_after: int | None = None,
) -> None:
    """Stage the statement and build the reports concurrently, at most `stop_after` if set."""
    spark, report_date = books.spark, run_date - DAY
    period = Period(
        report_date.replace(day=1) if month_to_date else report_date, report_date
    )
    sources = [
        name for name in TABLE_SCHEMAS if month_to_date or name != "bank_statement"
    ]
    lines_df, schemas = run_concurrently(
        spark,
        [
            partial(delivered_lines, books, run_date),
            partial(books.check_schemas, sources),
        ],
    )
    partitioned = [name for name in sources if DATE_PARTITION in schemas[name].names]
    if month_to_date:
        load_statement = _prepare_history_merge(run_date, books, period, out_dir)
    else:
        load_statement = partial(_staged_statement, spark, out_dir)

    # All validation has passed at this point, and nothing has been written yet.
    run = Run.latest(spark, out_dir)
    if not (resume and run and run.run_date == run_date and run.pending()):
        run = Run(spark, out_dir, run.number + 1 if run else 1, run_date)
        run.note("started")

    def finalize_table(name: str, df: DataFrame) -> None:
        if keep_history:
            snapshot_df = df.withColumn("run_date", F.lit(run_date))
            history = PartitionedTable.like(
                snapshot_df, out_dir, f"{name}_history", "run_date"
            )
            history.replace_partitions(snapshot_df, [run_date])
        if database:
            publish(df, f"{database}.{name}")
        run.note(name)

    def land_statement() -> DataFrame:
        if STAGING_TABLE in run.pending():
            finalize_table(STAGING_TABLE, stage(lines_df, out_dir))
        return load_statement()

    with scratch_space(spark):
        extract_sources = partial(_extracts, books, period, partitioned)
        statement_df, extracts = run_concurrently(
            spark, [land_statement, extract_sources]
        )
        # Three reports count rows over the full request log, so scan it once and share the counts.
        other_extracts = {
            name: df for name, df in extracts.items() if name != "request_log"
        }
        books = _with_extracts(books, other_extracts, period).with_request_counts(
            period
        )
        if month_to_date:
            extracts["bank_statement"] = statement_df
        else:
            # Three reports need the same day's deduplicated statement.
            books = books.with_tables(bank_statement=statement_df).with_deposits(period)
        period_books = _with_extracts(books, extracts, period)
        day_books = _with_extracts(books, extracts, Period.day(report_date))
        builders = _get_report_builders(period)

        def build_report(name: str) -> None:
            source = period_books if name == "transaction_reconciliation" else day_books
            finalize_table(name, builders[name](spark, source, out_dir=out_dir))

        run_concurrently(
            spark, [partial(build_report, name) for name in run.pending()[:stop_after]]
        )


def compute_control_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """Return the row count and control total of each table written by a run."""
    table_dfs = (
        spark.read.schema(f"{column} {TOTAL_TYPE.simpleString()}")
        .parquet(f"{out_dir}/{name}")
        .selectExpr(f"'{name}' AS table_name", f"{column} AS amount", "true AS stored")
        for name, column in CONTROL_COLUMNS.items()
    )
    # A placeholder row per table keeps empty tables in the result without affecting the aggregates.
    table_names = F.explode(F.lit(list(CONTROL_COLUMNS))).alias("table_name")
    return (
        union_by_name(*table_dfs, spark.range(1, numPartitions=1).select(table_names))
        .groupBy("table_name")
        .agg(
            F.count("stored").alias("row_count"),
            total_or_zero("amount").alias("control_total"),
        )
    )


def _extracts(
    books: Books, period: Period, partitioned: Collection[str]
) -> dict[str, DataFrame]:
    """Materialize the operator table rows needed by the period's reports, adding a date column.

    Spark cannot push timezone-naive timestamp filters down to Parquet, so each report would do full
    table scans. Tables already `partitioned` by date are cheaper to read directly.
    """
    source_dfs = {
        "request_log": books.requests(period),
        "wallet_ledger": books.table("wallet_ledger", period).filter(
            books.profile.deposit_entry
        ),
        "limit_accept_log": books.table("limit_accept_log", period),
        "limit_credit_ledger": books.table("limit_credit_ledger", period),
    }
    tasks = {
        name: partial(
            materialize, df.withColumn(DATE_PARTITION, F.to_date(TIME_COLUMNS[name]))
        )
        for name, df in source_dfs.items()
        if name not in partitioned
    }
    return dict(zip(tasks, run_concurrently(books.spark, tasks.values())))


def _with_extracts(
    books: Books, extracts: Mapping[str, DataFrame], period: Period
) -> Books:
    """Return `books` with the extracts for `period`, filtered by date for predicate pushdown."""
    in_period = period.holds(DATE_PARTITION)
    tables = {
        name: df.filter(in_period).drop(DATE_PARTITION) for name, df in extracts.items()
    }
    return books.with_tables(**tables)


def _staged_statement(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS["bank_statement"]).parquet(
        f"{out_dir}/{STAGING_TABLE}"
    )


def _prepare_history_merge(
    run_date: date, books: Books, period: Period, out_dir: str
) -> Callable[[], DataFrame]:
    """Validate pending files eagerly; return a callable that merges them and reads the period."""
    history = StatementHistory.open(books, out_dir)
    if any(merged_period.last > run_date for merged_period in history.merged()):
        # Merges of later files cannot be rolled back, so a past run date uses a separate history.
        history = StatementHistory.open(books, resolve_output_dir(books.spark, None))
    delivery_period = history.outstanding(run_date)
    lines_df = history.lines(delivery_period)
    # Only a null `line_text` can fail the check, and Parquet statistics skip files without nulls.
    check_readable(lines_df.filter(F.isnull("line_text")))

    def merge_and_read() -> DataFrame:
        history.merge(lines_df, delivery_period)
        deposits_df = history.table.read(period.days())
        return deposits_df.select(
            *STATEMENT_COLUMNS, F.col("deposit_date").alias(DATE_PARTITION)
        )

    return merge_and_read


def _get_report_builders(period: Period) -> dict[str, partial[DataFrame]]:
    """Map table names to builders for the period's reconciliation and its last day's reports."""
    day = period.last
    builders = [
        partial(
            reconciliation.transaction_reconciliation,
            first_date=period.first,
            last_date=day,
        ),
        partial(limits.card_limit_detail, report_date=day),
        partial(summaries.ledger_summary, report_date=day),
        partial(summaries.replenishment_summary, report_date=day),
        partial(summaries.request_log_summary, report_date=day),
        partial(summaries.bank_statement_summary, report_date=day),
        partial(tracker.daily_tracker, report_date=day),
    ]
    return {builder.func.__name__: builder for builder in builders}
