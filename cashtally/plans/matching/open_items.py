"""Open items: bank rows and requests with no matching reference."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashtally.books import Books
from cashtally.functions.columns import present
from cashtally.operators.joins import filter_by_keys, union_by_name
from cashtally.session import materialize

BANK_COLUMNS = (
    "transaction_id",
    "cdm_card_num",
    "transaction_amount",
    "transaction_date",
)
REQUEST_COLUMNS = ("log_id", "card_no", "amount", "log_date_time")
ITEM_COLUMNS = ("id", "card", "amount", "time")


def get_open_items(books: Books) -> DataFrame:
    """Return distinct unmatched bank rows and requests as `ITEM_COLUMNS` plus `is_request`.

    Only a bank row's id may be null.
    """
    columns = (*ITEM_COLUMNS, "is_request", "ref_no")
    bank_rows = books.table("bank_statement").filter(present(*BANK_COLUMNS[1:]))
    requests = books.requests().filter(present(*REQUEST_COLUMNS))
    items = union_by_name(
        bank_rows.selectExpr(*BANK_COLUMNS, "false", "transaction_id").toDF(*columns),
        requests.selectExpr(*REQUEST_COLUMNS, "true", "ref_no").toDF(*columns),
    )
    unmatched = filter_by_keys(
        items.distinct(), materialize(_get_unmatched_references(books))
    )
    return unmatched.drop("ref_no").distinct()


def as_bank_rows(items: DataFrame) -> DataFrame:
    """Rename `ITEM_COLUMNS` to the corresponding bank statement columns."""
    return items.withColumnsRenamed(dict(zip(ITEM_COLUMNS, BANK_COLUMNS)))


def _get_unmatched_references(books: Books) -> DataFrame:
    """Return the unmatched references, including null.

    These are the aggregator's references missing from the bank statement, and bank references
    missing from the entire request log.
    """
    is_own_aggregator = (
        F.col("agg_id").eqNullSafe(books.profile.aggregator).alias("is_own")
    )
    references = union_by_name(
        books.table("request_log").select("ref_no", is_own_aggregator),
        books.table("bank_statement").selectExpr(
            "transaction_id AS ref_no", "true AS at_bank"
        ),
    )
    return (
        references.groupBy("ref_no")
        .agg(F.bool_or("is_own").alias("is_own"), F.bool_or("at_bank").alias("at_bank"))
        .filter("(is_own AND at_bank IS NULL) OR is_own IS NULL OR ref_no IS NULL")
        .select("ref_no")
    )
