"""Source table schemas. All columns are nullable, and tables may contain duplicate rows."""

from pyspark.sql.types import (
    DataType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from cashtally.functions.money import AMOUNT

TEXT = StringType()
TIME = TimestampNTZType()


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


# The six tables that are reconciled.
TABLE_SCHEMAS = {
    "request_log": _build_schema(
        log_id=TEXT,
        ref_no=TEXT,
        txn_date=DateType(),
        amount=AMOUNT,
        client_id=TEXT,
        card_no=TEXT,
        agg_id=TEXT,
        processing_status=TEXT,
        processing_desc=TEXT,
        log_date_time=TIME,
        trans_type=TEXT,
    ),
    "wallet_ledger": _build_schema(
        transfer_date=TIME,
        unique_identification_no=TEXT,
        amount_transferred=AMOUNT,
        retailer_wallet_id=TEXT,
        comments=TEXT,
        trans_type=TEXT,
    ),
    "client_dim": _build_schema(retailer_id=TEXT, ret_wallet_id=TEXT),
    "limit_accept_log": _build_schema(
        txn_date_time=TIME,
        status=TEXT,
        identificationnumber=TEXT,
        reason=TEXT,
        accept_date_time=TIME,
        client_id=TEXT,
    ),
    "limit_credit_ledger": _build_schema(
        source_txn_id=TEXT, amount=AMOUNT, txn_date_time=TIME
    ),
    "bank_statement": _build_schema(
        request_id=TEXT,
        cdm_card_num=TEXT,
        transaction_id=TEXT,
        transaction_amount=AMOUNT,
        transaction_date=TIME,
        fncl_posted_date=TIME,
        time_of_deposit=TEXT,
    ),
}

# All source schemas, including raw statement lines before staging and analysts' break reviews.
SCHEMAS = TABLE_SCHEMAS | {
    "statement_lines": _build_schema(
        file_path=TEXT, line_no=LongType(), line_text=TEXT
    ),
    "break_reviews": _build_schema(log_id=TEXT, confirmed_cause=TEXT, reviewed_at=TIME),
}

STATEMENT_COLUMNS = TABLE_SCHEMAS["bank_statement"].fieldNames()

# The event time column of each table.
TIME_COLUMNS = {
    "request_log": "log_date_time",
    "wallet_ledger": "transfer_date",
    "limit_accept_log": "txn_date_time",
    "limit_credit_ledger": "txn_date_time",
    "bank_statement": "transaction_date",
}

# The request ID column of each table.
ID_COLUMNS = {
    "request_log": "log_id",
    "wallet_ledger": "unique_identification_no",
    "limit_accept_log": "identificationnumber",
    "limit_credit_ledger": "source_txn_id",
}
