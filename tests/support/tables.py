"""Helpers for writing small source tables. All rows built here are synthetic test data."""

import os
import uuid
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from cashtally.sources.schemas import SCHEMAS

Rows = list[dict]

DAY = date(2022, 7, 15)
NOON = datetime(2022, 7, 15, 12)


def get_sample_dir(scale_factor: str) -> str:
    """Return the sample data directory for the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder of the sample data", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


def deliver(folder: Path, **tables: Rows) -> str:
    """Append a file to each given table, create other missing tables empty, and return the path."""
    for name, schema in SCHEMAS.items():
        table_dir = folder / f"{name}.parquet"
        if name in tables or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            arrow_table = pa.Table.from_pylist(
                tables.get(name, []), to_arrow_schema(schema)
            )
            pq.write_table(arrow_table, table_dir / f"{uuid.uuid4().hex}.parquet")
    return str(folder)


def at(seconds: float = 0, days: int = 0) -> datetime:
    """Return a timestamp offset from noon on the default report date."""
    return NOON + timedelta(days=days, seconds=seconds)


def money(amount: float | str | None) -> Decimal | None:
    """Convert an amount to an exact Decimal, preserving None."""
    return None if amount is None else Decimal(str(amount))


def request(log_id="CDM1", amount=100, time=NOON, status="S", **others) -> dict:
    """Build a request log row."""
    return {
        "log_id": log_id,
        "ref_no": "R1",
        "txn_date": DAY,
        "amount": money(amount),
        "client_id": "C1",
        "card_no": "K1",
        "agg_id": "AGG_A",
        "processing_status": status,
        "processing_desc": "done",
        "log_date_time": time,
        "trans_type": "CR",
    } | others


def ledger_entry(log_id="CDM1", amount=100, time=NOON, wallet="W1", **others) -> dict:
    """Build a wallet ledger row, a recharge by default."""
    return {
        "transfer_date": time,
        "unique_identification_no": log_id,
        "amount_transferred": money(amount),
        "retailer_wallet_id": wallet,
        "comments": "recharge",
        "trans_type": "CR",
    } | others


def listing(agent="C1", wallet="W1") -> dict:
    """Build a client dimension row."""
    return {"retailer_id": agent, "ret_wallet_id": wallet}


def decision(log_id="CDM1", time=NOON, status="Accept", **others) -> dict:
    """Build a row recording a limit replenishment decision."""
    return {
        "txn_date_time": time,
        "status": status,
        "identificationnumber": log_id,
        "reason": "checked",
        "accept_date_time": time,
        "client_id": "C1",
    } | others


def limit_credit(log_id="CDM1", amount=100, time=NOON) -> dict:
    """Build a ledger row for a credit to an agent's limit."""
    return {"source_txn_id": log_id, "amount": money(amount), "txn_date_time": time}


def bank_row(ref_no="R1", amount=100, time=NOON, card="K1", **others) -> dict:
    """Build a staged bank statement row."""
    return {
        "request_id": "Q1",
        "cdm_card_num": card,
        "transaction_id": ref_no,
        "transaction_amount": money(amount),
        "transaction_date": time,
        "fncl_posted_date": None,
        "time_of_deposit": None,
    } | others


def verdict(log_id="CDM1", cause="no_cash", time=NOON) -> dict:
    """Build a row recording an analyst's review of a reconciliation break."""
    return {"log_id": log_id, "confirmed_cause": cause, "reviewed_at": time}


def make_statement_rows(path: str, *lines: str) -> Rows:
    """Build the rows of a statement file containing a header followed by `lines`."""
    numbered_lines = enumerate(["Id|Card|Txn|Amount|Date|Posted|Time", *lines], start=1)
    return [
        {"file_path": path, "line_no": line_no, "line_text": text}
        for line_no, text in numbered_lines
    ]
