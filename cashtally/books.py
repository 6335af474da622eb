"""Access to the operator's source tables and the base DataFrames shared by all jobs.

Methods that take a `period` filter rows to that date range. Without one they return all rows,
including those with a null timestamp.
"""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field, replace
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cashtally.functions.money import total
from cashtally.functions.times import ALL_DATES, SECOND, Period, floor_time
from cashtally.operators.dedupe import first_per_group
from cashtally.operators.joins import bloom_prefilter, union_by_name
from cashtally.profile import DEFAULT_PROFILE, Profile
from cashtally.session import materialize, run_concurrently
from cashtally.sources.archive import Archive
from cashtally.sources.schemas import TIME_COLUMNS
from cashtally.sources.statements import Layout, path_matches
from cashtally.sources.tables import check_schemas, read_table, read_stored_schema

# Bank statements contain duplicates, so keep one row per card and second: the first by
# DEPOSIT_ORDER. `deposit_second` leads the key because statements arrive nearly sorted by it.
DEPOSIT_KEY = ("deposit_second", "cdm_card_num")
DEPOSIT_ORDER = (
    "transaction_id",
    "transaction_amount",
    "request_id",
    "transaction_date",
    "fncl_posted_date",
    "time_of_deposit",
)


def with_deposit_second(statement_df: DataFrame) -> DataFrame:
    """Add `deposit_second`, the transaction timestamp truncated to the second."""
    return statement_df.withColumn(
        "deposit_second", floor_time("transaction_date", SECOND)
    )


def get_latest_deposit_versions(df: DataFrame) -> DataFrame:
    """Return one row per deposit from its latest `file_path`, ranking null paths last.

    Ties are broken by `DEPOSIT_ORDER`. Spark drops most lower-ranked rows before the shuffle, so
    a deposit can have any number of duplicates.
    """
    window_spec = Window.partitionBy(*DEPOSIT_KEY).orderBy(
        F.desc_nulls_last("file_path"), *map(F.asc_nulls_last, DEPOSIT_ORDER)
    )
    ranked_df = df.withColumn("_place", F.row_number().over(window_spec))
    return ranked_df.filter(F.col("_place") == 1).drop("_place")


@dataclass(frozen=True)
class Books:
    """Reader for the source tables at `location`, using the codes configured in `profile`.

    A DataFrame in `tables` overrides the stored table of the same name. Statement files are read
    from `archive` if set, otherwise from the `statement_lines` table; `layout` defines their
    naming convention in both cases. `counted` and `deposited` cache the results of
    `request_counts` and `deposits` by period.
    """

    spark: SparkSession
    location: str = "catalog:"
    profile: Profile = DEFAULT_PROFILE
    tables: Mapping[str, DataFrame] = field(default_factory=dict)
    archive: Archive | None = None
    layout: Layout = Layout()
    counted: Mapping[Period, DataFrame] = field(default_factory=dict)
    deposited: Mapping[Period, DataFrame] = field(default_factory=dict)

    @classmethod
    def open(cls, spark: SparkSession, source: "Source") -> "Books":
        """Create a `Books` instance for a location, or return an existing instance unchanged."""
        return source if isinstance(source, Books) else cls(spark, str(source))

    def with_tables(self, **tables: DataFrame) -> "Books":
        """Return a copy with the given tables overridden."""
        return replace(self, tables={**self.tables, **tables})

    def with_request_counts(self, period: Period) -> "Books":
        """Return a copy with `request_counts` materialized for reuse across reports."""
        return replace(self, counted={period: materialize(self.request_counts(period))})

    def with_deposits(self, period: Period) -> "Books":
        """Return a copy with `deposits` materialized for reuse across reports."""
        return replace(self, deposited={period: materialize(self.deposits(period))})

    def around(self, references_df: DataFrame) -> "Books":
        """Return a copy with the bank statement prefiltered to the given `ref_no` values.

        Keeps the matching bank rows and any row that could outrank them during deduplication.
        The filtered statement is complete only for those references.
        """
        bank_df = with_deposit_second(self.table("bank_statement"))
        keys_df = references_df.selectExpr("ref_no AS transaction_id")
        filtered_df = bloom_prefilter(
            bank_df, bloom_prefilter(bank_df, keys_df, "transaction_id"), DEPOSIT_KEY
        )
        return self.with_tables(bank_statement=filtered_df.drop("deposit_second"))

    def check_schemas(self, table_names: Collection[str]) -> dict[str, StructType]:
        """Return the actual schemas. Raise `SchemaError` unless they have the declared columns."""

        def get_schema(name: str) -> StructType:
            if name in self.tables:
                return self.tables[name].schema
            return read_stored_schema(self.spark, self.location, name)

        results = run_concurrently(
            self.spark, (partial(get_schema, name) for name in table_names)
        )
        schemas = dict(zip(table_names, results))
        check_schemas(schemas)
        return schemas

    def table(self, name: str, period: Period | None = None) -> DataFrame:
        """Read a raw source table, optionally filtered to `period`."""
        if name in self.tables:
            df = self.tables[name]
        else:
            df = read_table(self.spark, self.location, name, period)
        return df.filter(period.holds(TIME_COLUMNS[name])) if period else df

    def statement_lines(
        self, run_date: date | None = None, wanted: Column | None = None
    ) -> DataFrame:
        """Read the lines of the statement files for `run_date`, or of all files if omitted.

        `wanted` is an additional filter on `file_path`.
        """
        wanted = F.lit(True) if wanted is None else wanted
        if self.archive:
            return self.archive.lines(self.spark, self.layout, run_date, wanted)
        matches_layout = path_matches(self.layout.pattern(run_date))
        return self.table("statement_lines").filter(matches_layout & wanted)

    def requests(self, period: Period | None = None) -> DataFrame:
        """Return the request log rows for the aggregator being reconciled."""
        return self.table("request_log", period).filter(
            F.col("agg_id") == self.profile.aggregator
        )

    def credited_requests(self, period: Period, requests_df: DataFrame) -> DataFrame:
        """Prefilter `requests_df` to ids that received a deposit limit credit in the period.

        The result may contain false positives. A credit's request can have any date, so without
        this filter a single-day report would shuffle the entire request log.
        """
        requests_df = requests_df.filter(self.profile.service_id)
        if not period.closed:
            return requests_df
        return bloom_prefilter(
            requests_df,
            self.limit_credits(period).filter(self.profile.service_id),
            "log_id",
        )

    def request_counts(self, period: Period) -> DataFrame:
        """Count `credited_requests` across all dates by id, aggregator and direction.

        `reported` is true if any row in the group is among the period's `requests`.
        """
        if period in self.counted:
            return self.counted[period]
        is_reported = (F.col("agg_id") == self.profile.aggregator) & period.holds(
            "log_date_time"
        )
        return (
            self.credited_requests(period, self.table("request_log"))
            .groupBy("log_id", "agg_id", "trans_type")
            .agg(F.count("*").alias("count"), F.bool_or(is_reported).alias("reported"))
        )

    def recharges(self, period: Period | None = None) -> DataFrame:
        """Return the ledger rows that credit a deposit to a wallet."""
        ledger_df = self.table("wallet_ledger", period)
        return ledger_df.filter(F.col("comments") == self.profile.recharge).selectExpr(
            "unique_identification_no AS log_id",
            "transfer_date AS credit_time",
            "amount_transferred AS credit_amount",
            "retailer_wallet_id AS wallet_id",
            "trans_type AS direction",
            "'wallet' AS route",
        )

    def limit_credits(self, period: Period | None = None) -> DataFrame:
        """Return credits to agents' limits, from deposits or any other channel."""
        return self.table("limit_credit_ledger", period).selectExpr(
            "source_txn_id AS log_id",
            "txn_date_time AS credit_time",
            "amount AS credit_amount",
            "'limit' AS route",
        )

    def credits(self, period: Period | None = None) -> DataFrame:
        """Return the union of recharges and limit credits, distinguished by `route`."""
        return union_by_name(self.recharges(period), self.limit_credits(period))

    def decisions(self, period: Period | None = None) -> DataFrame:
        """Return limit replenishment decisions for deposits, including exact duplicates."""
        return (
            self.table("limit_accept_log", period)
            .withColumnRenamed("identificationnumber", "log_id")
            .filter(self.profile.service_id)
        )

    def accepts(self, period: Period | None = None) -> DataFrame:
        """Return accepted replenishment decisions, including exact duplicates."""
        return self.decisions(period).filter(F.col("status") == self.profile.accepted)

    def verdicts(self) -> DataFrame:
        """Return analysts' `log_id` and `cause` pairs, normalized since both are manual input."""
        normalized_df = self.table("break_reviews").select(
            F.trim("log_id").alias("log_id"),
            F.lower(F.trim("confirmed_cause")).alias("cause"),
            "reviewed_at",
        )
        return normalized_df.filter("log_id != '' AND cause != ''")

    def wallet_listings(self) -> DataFrame:
        """Return `wallet_id` and `retailer_id` from the client dimension, including duplicates."""
        return self.table("client_dim").selectExpr(
            "ret_wallet_id AS wallet_id", "retailer_id"
        )

    def wallet_owners(self) -> DataFrame:
        """Return the distinct non-null pairs of wallet and agent."""
        return self.wallet_listings().dropna().distinct()

    def deposits(self, period: Period = ALL_DATES, *extra_columns: str) -> DataFrame:
        """Deduplicate bank rows to one per card and second, with its transaction id and amount.

        `extra_columns` from the statement are also returned, and break remaining ties in order.
        """
        if period in self.deposited and not extra_columns:
            return self.deposited[period]
        statement_df = with_deposit_second(self.table("bank_statement", period))
        return first_per_group(
            statement_df, DEPOSIT_KEY, [*DEPOSIT_ORDER[:2], *extra_columns]
        )

    def cash_per_reference(self) -> DataFrame:
        """Sum the deduplicated bank deposits per `ref_no` as `bank_amount`."""
        by_reference = self.deposits().groupBy(F.col("transaction_id").alias("ref_no"))
        return by_reference.agg(total("transaction_amount").alias("bank_amount"))


# Job input: a source location or a preconfigured `Books` instance.
Source = str | Books
