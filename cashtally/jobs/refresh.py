"""Incrementally refresh a stored four-way reconciliation.

Input rows are appended to a lookup table next to the reconciliation, indexed by a hash of each
lookup key. A refresh never rescans the sources: it looks up the ids affected by a batch and their
rows, so its cost scales with the batch size. A hash collision only causes both keys to be
recomputed together.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cashtally import defaults
from cashtally.books import Books, Source
from cashtally.functions.times import SECOND, Period, floor_time
from cashtally.operators.joins import skew_join, union_by_name
from cashtally.plans.reports.reconciliation import (
    METADATA_COLUMNS,
    match_code,
    reconcile,
)
from cashtally.session import (
    materialize,
    materialize_all,
    resolve_output_dir,
    run_concurrently,
    scratch_space,
)
from cashtally.sinks.lookup import Codes, LookupTable
from cashtally.sinks.tables import PartitionedTable
from cashtally.sources.schemas import ID_COLUMNS, TABLE_SCHEMAS, TIME_COLUMNS

# Requests from other dates or aggregators only fan out replenishments, so these columns suffice.
_COUNTED_COLUMNS = ("log_id", "agg_id", "trans_type")
_STORED_COLUMNS = """
    log_id string, bank_transaction_id string, txn_date date, client_id string,
    replenishment_trans_type string, agg_id string, processing_status string,
    processing_desc string, replenishment_status string, replenishment_reason string,
    bank_card_num string, request_amount decimal(38,2), ledger_amount decimal(38,2),
    replenishment_amount decimal(38,2), bank_amount decimal(38,2), diff_ledger decimal(38,2),
    diff_replenishment decimal(38,2), diff_bank decimal(38,2), match_code bigint,
    activity_date date
"""


def reconciliation_refresh(
    spark: SparkSession,
    source: Source,
    *,
    first_date: date = defaults.MONTH_START,
    last_date: date = defaults.MONTH_END,
    arrived_from: date = defaults.REFRESH_FROM,
    out_dir: str | None = None,
) -> DataFrame:
    """Close a month in two steps: reconcile rows before `arrived_from`, then merge in the rest.

    The result equals `transaction_reconciliation` over the full tables.
    """
    books = Books.open(spark, source)
    out_dir = resolve_output_dir(spark, out_dir)
    period = Period(first_date, last_date)
    initial_period = Period.before(arrived_from)
    initial_dfs = {name: books.table(name, initial_period) for name in TIME_COLUMNS}
    incremental_dfs = {
        name: books.table(name).filter(~initial_period.holds(time_col))
        for name, time_col in TIME_COLUMNS.items()
    }
    incremental_dfs["client_dim"] = books.table("client_dim").limit(0)
    store_reconciliation(books.with_tables(**initial_dfs), period, out_dir)
    return refresh_reconciliation(
        books.with_tables(**incremental_dfs), 1, period, out_dir
    )


def store_reconciliation(books: Books, period: Period, out_dir: str) -> None:
    """Rebuild the stored reconciliation from scratch, using the rows of `books` as batch 0."""
    entries_df = _build_lookup_entries(books, period)
    inputs = _get_inputs_table(entries_df, out_dir)
    table = _get_reconciliation_table(books.spark, out_dir)
    inputs.restart(entries_df)
    indexed_books = books.with_tables(
        **{
            name: unpack_source_rows(inputs.read([name]), name)
            for name in TABLE_SCHEMAS
        }
    )
    with scratch_space(books.spark):
        table.replace_partitions(reconcile(indexed_books, period), table.partitions())


def refresh_reconciliation(
    batch_books: Books, batch_id: int, period: Period, out_dir: str
) -> DataFrame:
    """Recompute the ids affected by a batch, replace their rows and return the updated table.

    `batch_books` holds only new rows. Batch ids increase from 1, and the latest can be replayed.
    """
    spark = batch_books.spark
    entries_df = _build_lookup_entries(batch_books, period)
    inputs = _get_inputs_table(entries_df, out_dir)
    table = _get_reconciliation_table(spark, out_dir)
    inputs.append(entries_df, batch_id)
    with scratch_space(spark):
        affected_ids = _find_affected_ids(inputs, batch_id)
        books = batch_books.with_tables(**_load_tables_for_ids(affected_ids, inputs))
        activity_df = union_by_name(books.requests(period), books.recharges(period))
        dates_df = activity_df.selectExpr(
            "to_date(coalesce(log_date_time, credit_time)) AS activity_date"
        )
        codes_df = affected_ids.table.toDF("match_code")
        table.replace_keys(
            codes_df, reconcile(books, period), table.partitions_of(dates_df)
        )
    return read_reconciliation(spark, out_dir)


def read_reconciliation(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the current reconciliation without its metadata columns."""
    return _get_reconciliation_table(spark, out_dir).read().drop(*METADATA_COLUMNS)


def unpack_source_rows(df: DataFrame, table: str) -> DataFrame:
    """Extract a source table's rows from the struct column named after it."""
    return df.filter(F.isnotnull(table)).select(f"{table}.*")


def _build_lookup_entries(books: Books, period: Period) -> DataFrame:
    """Build index entries keyed by `lookup` and `code`, each holding a source row or its code."""
    profile = books.profile
    in_scope = (F.col("agg_id") == profile.aggregator) & period.holds("log_date_time")
    log_df = books.table("request_log").filter(in_scope | profile.service_id)
    detail_columns = (name for name in log_df.columns if name not in _COUNTED_COLUMNS)
    tables = {name: books.table(name, period) for name in TIME_COLUMNS}
    tables["request_log"] = log_df.withColumns(
        {name: F.when(in_scope, F.col(name)) for name in detail_columns}
    )
    tables["wallet_ledger"] = tables["wallet_ledger"].filter(
        F.col("comments") == profile.recharge
    )
    tables["client_dim"] = books.table("client_dim")

    lookups = {table: {table: match_code(table)} for table in ID_COLUMNS}
    lookups["request_log"]["ids_of_reference"] = _key_to_code("ref_no")
    lookups["wallet_ledger"]["ids_of_wallet"] = _key_to_code("retailer_wallet_id")
    lookups["client_dim"] = {"client_dim": _key_to_code("ret_wallet_id")}
    lookups["bank_statement"] = {
        "bank_statement": _hash_deposit_key(),
        "seconds_of_reference": _key_to_code("transaction_id"),
    }

    def index_table(table: str) -> DataFrame:
        """Emit each row's primary entry and its secondary `target` pointers in a single scan."""
        row = F.struct(*TABLE_SCHEMAS[table].fieldNames())
        target = lookups[table][table]
        entries = (
            F.struct(
                F.lit(lookup).alias("lookup"),
                code.alias("code"),
                F.when(F.lit(lookup != table), target).alias("target"),
                F.when(F.lit(lookup == table), row).alias(table),
            )
            for lookup, code in lookups[table].items()
        )
        return (
            tables[table]
            .select(F.inline(F.array(*entries)))
            .filter(F.isnotnull("code"))
        )

    return union_by_name(*map(index_table, TABLE_SCHEMAS)).withColumn(
        "batch_id", F.lit(0).cast("long")
    )


def _find_affected_ids(inputs: LookupTable, batch_id: int) -> Codes:
    """Find the ids whose own rows, replenishments, bank rows or wallet mappings a batch changes."""

    def read_batch(*tables: str) -> DataFrame:
        return inputs.read(tables).filter(F.col("batch_id") == batch_id)

    # A request from another date or aggregator only affects an id that has a limit credit.
    is_count_only = (F.col("lookup") == "request_log") & F.isnull(
        "request_log.log_date_time"
    )
    count_ids_df = inputs.find(
        "limit_credit_ledger", Codes.of(read_batch("request_log").filter(is_count_only))
    )
    # A new bank row can supersede one with the same deposit key, leaving its request unmatched.
    versions_df = _rows(
        inputs, "bank_statement", Codes.of(read_batch("bank_statement"))
    )
    deposit_ids_df = _lookup_target_codes(
        inputs, "ids_of_reference", _extract_codes(versions_df, "transaction_id")
    )
    mapping_ids_df = _lookup_target_codes(
        inputs, "ids_of_wallet", Codes.of(read_batch("client_dim"))
    )
    direct_ids_df = union_by_name(
        read_batch(*ID_COLUMNS).filter(~is_count_only), count_ids_df
    ).select("code")
    return Codes.of(union_by_name(direct_ids_df, deposit_ids_df, mapping_ids_df))


def _load_tables_for_ids(ids: Codes, inputs: LookupTable) -> dict[str, DataFrame]:
    """Load the subset of each source table needed to reconcile exactly these ids."""

    def find_matching_rows(table: str) -> DataFrame:
        df = skew_join(inputs.find(table, ids), ids.table, "code", "semi")
        return df.select("lookup", table)

    # A single plan lets the four lookups share their prefilter and the shuffle of the ids. Each
    # task writes rows of only one table, so Parquet can skip the other tables by `lookup`.
    matched_df = materialize(union_by_name(*map(find_matching_rows, ID_COLUMNS)))
    tables = {
        name: unpack_source_rows(matched_df.filter(F.col("lookup") == name), name)
        for name in ID_COLUMNS
    }

    def load_clients() -> DataFrame:
        wallet_codes = _extract_codes(tables["wallet_ledger"], "retailer_wallet_id")
        return _rows(inputs, "client_dim", wallet_codes)

    def load_statement() -> DataFrame:
        deposit_codes_df = _lookup_target_codes(
            inputs,
            "seconds_of_reference",
            _extract_codes(tables["request_log"], "ref_no"),
        )
        return _rows(inputs, "bank_statement", Codes.of(deposit_codes_df))

    related_dfs = materialize_all(
        *run_concurrently(inputs.spark, [load_clients, load_statement])
    )
    return tables | dict(zip(["client_dim", "bank_statement"], related_dfs))


def _rows(inputs: LookupTable, table: str, codes: Codes) -> DataFrame:
    return unpack_source_rows(inputs.find(table, codes), table)


def _lookup_target_codes(inputs: LookupTable, lookup: str, codes: Codes) -> DataFrame:
    return inputs.find(lookup, codes).select(F.col("target").alias("code"))


def _key_to_code(key: str) -> Column:
    """Hash a key column, preserving nulls so that they never match."""
    return F.when(F.isnotnull(key), F.xxhash64(key))


def _extract_codes(df: DataFrame, key: str) -> Codes:
    return Codes.of(df.select(_key_to_code(key).alias("code")).dropna())


def _hash_deposit_key() -> Column:
    return F.xxhash64(floor_time("transaction_date", SECOND), "cdm_card_num")


def _get_inputs_table(entries_df: DataFrame, out_dir: str) -> LookupTable:
    return LookupTable.like(
        entries_df, out_dir, "running_reconciliation_inputs", "lookup"
    )


def _get_reconciliation_table(spark: SparkSession, out_dir: str) -> PartitionedTable:
    template_df = spark.createDataFrame([], _STORED_COLUMNS)
    return PartitionedTable.like(
        template_df, out_dir, "running_reconciliation", "activity_date"
    )
