"""Four-way reconciliation of requests, wallet recharges, limit replenishments and bank rows."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cashtally import defaults
from cashtally.books import DEPOSIT_KEY, Books, Source
from cashtally.functions.money import difference, multiply_amount, amount_or_zero, total
from cashtally.functions.times import Period
from cashtally.operators.joins import skew_join, union_by_name
from cashtally.operators.salting import (
    JoinFunction,
    find_hot_keys,
    salted_join_with_hot_keys,
    apply_with_skew_handling,
)
from cashtally.session import run_concurrently
from cashtally.sinks.tables import overwrite_table
from cashtally.sources.schemas import ID_COLUMNS

# Internal columns excluded from the report: each row's join key hash and activity date.
METADATA_COLUMNS = ("match_code", "activity_date")

_JOIN_KEY = ("log_id", "stray")
_REQUEST_STATE_COLUMNS = (
    "ref_no",
    "txn_date",
    "client_id",
    "agg_id",
    "processing_status",
    "processing_desc",
)


def transaction_reconciliation(
    spark: SparkSession,
    source: Source,
    *,
    first_date: date = defaults.MONTH_START,
    last_date: date = defaults.MONTH_END,
    out_dir: str | None = None,
) -> DataFrame:
    """Match each request in a date range to its recharges, replenishments and bank rows.

    A request appears once per combination of matched rows, with the difference from each, so
    amounts repeat and must not be summed; use `request_break_status` for additive amounts. A
    recharge without a request gets its own row. Each source is filtered on its own timestamp.
    """
    reconciled = reconcile(Books.open(spark, source), Period(first_date, last_date))
    return overwrite_table(
        reconciled.drop(*METADATA_COLUMNS), out_dir, "transaction_reconciliation"
    )


def reconcile(books: Books, period: Period) -> DataFrame:
    """Build the reconciliation rows, with `METADATA_COLUMNS` appended."""
    requests = books.requests(period)
    recharges = books.recharges(period)
    credits = books.limit_credits(period).filter(books.profile.service_id)
    accepts = books.accepts(period)
    join_inputs = (
        _add_null_key_salt(requests, *_REQUEST_STATE_COLUMNS),
        _add_null_key_salt(
            _get_recharges_by_agent(books, period), "credit_time", "direction"
        ),
        *map(_add_null_key_salt, (credits, accepts, books.request_counts(period))),
    )
    skew_detection_rows = _add_null_key_salt(
        union_by_name(requests, recharges, credits, accepts)
    )
    deposits = books.deposits(period).withColumn("ref_no", F.col("transaction_id"))
    joined, hot_references = run_concurrently(
        books.spark,
        [
            lambda: apply_with_skew_handling(
                _match_by_id, join_inputs, _JOIN_KEY, skew_detection_rows
            ),
            lambda: find_hot_keys(deposits, ["ref_no"], DEPOSIT_KEY),
        ],
    )
    joined = salted_join_with_hot_keys(
        joined, deposits, ["ref_no"], "left", None, hot_references
    )
    return joined.select(
        F.when(F.isnotnull("request_date"), F.col("log_id")).alias("log_id"),
        F.col("transaction_id").alias("bank_transaction_id"),
        "txn_date",
        "client_id",
        "replenishment_trans_type",
        "agg_id",
        "processing_status",
        "processing_desc",
        "replenishment_status",
        "replenishment_reason",
        F.col("cdm_card_num").alias("bank_card_num"),
        "request_amount",
        amount_or_zero("ledger_amount").alias("ledger_amount"),
        amount_or_zero("replenishment_amount").alias("replenishment_amount"),
        amount_or_zero("transaction_amount").alias("bank_amount"),
        difference("request_amount", "ledger_amount").alias("diff_ledger"),
        difference("request_amount", "replenishment_amount").alias(
            "diff_replenishment"
        ),
        difference("request_amount", "transaction_amount").alias("diff_bank"),
        F.xxhash64(*_JOIN_KEY).alias("match_code"),
        F.coalesce("request_date", F.to_date("credit_time")).alias("activity_date"),
    )


def match_code(table_name: str) -> Column:
    """Compute the `match_code` linking a row in an operator table to its reconciliation rows."""
    salt_columns_by_table = {
        "request_log": _REQUEST_STATE_COLUMNS,
        "wallet_ledger": ("transfer_date", "trans_type"),
    }
    id_column = ID_COLUMNS[table_name]
    return F.xxhash64(
        id_column,
        _compute_null_key_salt(id_column, *salt_columns_by_table.get(table_name, ())),
    )


def _get_recharges_by_agent(books: Books, period: Period) -> DataFrame:
    """Join recharges to each agent listed for their wallet, with the `count` of listings."""
    recharges = (
        books.recharges(period)
        .groupBy("log_id", "wallet_id", "credit_time", "direction")
        .agg(total("credit_amount").alias("credit_amount"))
    )
    listing_counts = books.wallet_listings().groupBy("wallet_id", "retailer_id").count()
    return skew_join(recharges, listing_counts, "wallet_id")


def _add_null_key_salt(rows: DataFrame, *group: str) -> DataFrame:
    return rows.withColumn("stray", _compute_null_key_salt("log_id", *group))


def _compute_null_key_salt(id_column: str, *group: str) -> Column:
    """Compute the salt column of `_JOIN_KEY`.

    Rows with a null id never match, so they are distributed by a hash of `group` to avoid skew.
    """
    return F.when(F.isnull(id_column), F.hash(id_column, *group)).otherwise(0)


def _match_by_id(
    join: JoinFunction,
    requests: DataFrame,
    listed_recharges: DataFrame,
    credits: DataFrame,
    accepts: DataFrame,
    request_counts: DataFrame,
) -> DataFrame:
    """Join each request state to its replenishments and recharges, keeping unmatched recharges.

    A recharge counts once per wallet listing, and a limit credit once per request row with the
    same id. Both amounts are multiplied by a `count` instead of duplicating rows.
    """
    request_states = requests.groupBy(*_JOIN_KEY, *_REQUEST_STATE_COLUMNS).agg(
        total("amount").alias("request_amount"),
        F.to_date(F.min("log_date_time")).alias("request_date"),
    )
    ledger_totals = listed_recharges.groupBy(
        *_JOIN_KEY, "retailer_id", "credit_time", "direction"
    ).agg(total(multiply_amount("credit_amount", "count")).alias("ledger_amount"))
    credit_totals = credits.groupBy(*_JOIN_KEY, "credit_time").agg(
        total("credit_amount").alias("paid")
    )
    # Join credits to accepts only for ids whose pairs will appear in the report.
    is_reported = F.bool_or("reported").over(Window.partitionBy(*_JOIN_KEY))
    credit_totals = join(
        credit_totals,
        request_counts.withColumn("reported", is_reported).filter("reported"),
        "inner",
    )
    distinct_accepts = accepts.distinct().select(*_JOIN_KEY, "status", "txn_date_time")
    replenishments = join(credit_totals, distinct_accepts, "inner").select(
        *_JOIN_KEY,
        # Not in the report, but needed to distinguish the rows of a hot key when salting.
        F.struct("credit_time", "txn_date_time").alias("replenishment"),
        F.col("status").alias("replenishment_status"),
        F.col("agg_id").alias("replenishment_reason"),
        F.col("trans_type").alias("replenishment_trans_type"),
        multiply_amount("paid", "count").alias("replenishment_amount"),
    )
    return join(join(request_states, replenishments, "left"), ledger_totals, "full")
