"""Reader for the first sheet of `.xlsx` statements. Each task decodes one workbook at a time.

This module only decodes cells. Values are formatted to match the bank's text export, so that
Spark validates and casts both file formats with the same expressions.
"""

import io
import itertools
import math
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timedelta
from decimal import Decimal
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashtally.sources.schemas import STATEMENT_COLUMNS
from cashtally.sources.statements import SEPARATOR

WORKBOOK_SUFFIX = ".xlsx"

_DATE_COLUMN_INDEXES = [
    STATEMENT_COLUMNS.index(name) for name in ("transaction_date", "fncl_posted_date")
]
_TIME_COLUMN_INDEX = STATEMENT_COLUMNS.index("time_of_deposit")

# Excel stores timestamps as serial dates: the number of days since one of these two epochs.
_DAY_ZERO = datetime(1899, 12, 30)
_DAY_ZERO_1904 = datetime(1904, 1, 1)
_MAX_SERIAL_DATE = 2_950_000
_MICROS_PER_DAY = 86_400_000_000
# Numbers with a larger exponent are not expanded to fixed-point notation.
_MAX_DIGITS = 64

_SHARED_STRINGS_PATH = "xl/sharedStrings.xml"
_ESCAPED_CHARACTER = re.compile(r"_x((?![Dd][89A-Fa-f])[0-9A-Fa-f]{4})_")
_CORRUPT_WORKBOOK_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    ValueError,
    ArithmeticError,
    RuntimeError,  # encrypted file or unsupported compression method
)
_LINES_SCHEMA = pa.schema(
    {"file_path": pa.string(), "line_no": pa.int64(), "cells": pa.list_(pa.string())}
)


def parse_workbooks(workbooks_df: DataFrame) -> DataFrame:
    """Parse rows of `file_path` and binary `content` into statement lines with their `cells`.

    Blank rows are skipped. A corrupt workbook yields one row with `line_no` 0 and null text.
    """
    decoded_df = workbooks_df.select("file_path", "content").mapInArrow(
        _decode, "file_path string, line_no long, cells array<string>"
    )
    return decoded_df.withColumn("line_text", F.array_join("cells", SEPARATOR))


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch["file_path"].to_pylist(), batch["content"]):
            try:
                rows = list(_Workbook(content.as_py()).rows())
            except _CORRUPT_WORKBOOK_ERRORS:
                rows = [(0, None)]
            for chunk in itertools.batched(rows, 10_000):
                row_numbers, cells = zip(*chunk)
                yield pa.record_batch(
                    [[path] * len(chunk), row_numbers, cells], schema=_LINES_SCHEMA
                )


class _Workbook:
    """Reads the first sheet's cell values from an `.xlsx` file (a zip archive of XML parts)."""

    def __init__(self, content: bytes) -> None:
        self._parts = zipfile.ZipFile(io.BytesIO(content))
        self._outline = ElementTree.fromstring(self._parts.read("xl/workbook.xml"))
        # Look up tags with an explicit XML namespace, as wildcard matching is much slower.
        self._space = self._outline.tag.removesuffix("workbook")
        properties = self._outline.findall(self._space + "workbookPr")
        uses_1904_epoch = any(
            prop.get("date1904") in ("1", "true") for prop in properties
        )
        self._day_zero = _DAY_ZERO_1904 if uses_1904_epoch else _DAY_ZERO
        self._shared = []
        if _SHARED_STRINGS_PATH in self._parts.namelist():
            self._shared = [
                self._rich_text(item)
                for item in self._elements(_SHARED_STRINGS_PATH, "si")
            ]

    def rows(self) -> Iterator[tuple[int, list[str]]]:
        """Yield the row number and cell strings of each non-empty row.

        A sheet may omit trailing empty cells. Rows that extend to the `transaction_date` column
        are padded to full width; shorter rows, such as totals, are rejected downstream.
        """
        row_number = 0
        for row in self._elements(self._first_sheet(), "row"):
            row_number, column_index, cells = int(row.get("r", row_number + 1)), -1, {}
            for cell in row.findall(self._space + "c"):
                address = cell.get("r")
                column_index = _column_index(address) if address else column_index + 1
                if text := self._cell_text(cell, column_index):
                    cells[column_index] = text
            if cells:
                min_width = (
                    len(STATEMENT_COLUMNS)
                    if column_index >= _DATE_COLUMN_INDEXES[0]
                    else 0
                )
                yield row_number, [
                    cells.get(i, "") for i in range(max(min_width, max(cells) + 1))
                ]

    def _first_sheet(self) -> str:
        sheet = self._outline.findall("{*}sheets/{*}sheet")[0]
        (relationship_id,) = (
            value for name, value in sheet.items() if name.endswith("}id")
        )
        relationships = ElementTree.fromstring(
            self._parts.read("xl/_rels/workbook.xml.rels")
        )
        target = {rel.get("Id"): rel.attrib["Target"] for rel in relationships}[
            relationship_id
        ]
        return posixpath.join("/xl", target).lstrip("/")

    def _elements(self, part_path: str, tag_name: str) -> Iterator[Element]:
        """Stream the elements named `tag_name`, clearing each after use to free memory."""
        tag = self._space + tag_name
        for _, element in ElementTree.iterparse(self._parts.open(part_path)):
            if element.tag == tag:
                yield element
                element.clear()

    def _rich_text(self, item: Element) -> str:
        tag = self._space + "t"
        text = item.findtext(tag)
        if text is None:
            text = "".join(
                run.findtext(tag, "") for run in item.findall(self._space + "r")
            )
        return _unescape(text)

    def _cell_text(self, cell: Element, column_index: int) -> str:
        cell_type = cell.get("t", "n")
        value = cell.findtext(self._space + "v")
        if cell_type == "inlineStr":
            return "".join(map(self._rich_text, cell.findall(self._space + "is")))
        if not value:
            return ""
        if cell_type == "s":
            return self._shared[int(value)]
        if cell_type == "n":
            return self._number_text(value, column_index)
        if cell_type == "d" and column_index in _DATE_COLUMN_INDEXES:
            return str(datetime.fromisoformat(value.rstrip("Z")))
        return _unescape(value)

    def _number_text(self, raw_value: str, column_index: int) -> str:
        """Format a numeric cell, preserving all stored digits except floating-point error."""
        number = Decimal(raw_value)
        if not number.is_finite() or abs(number.adjusted()) > _MAX_DIGITS:
            return raw_value
        is_time_of_day = column_index == _TIME_COLUMN_INDEX and 0 <= number < 1
        if is_time_of_day or (
            column_index in _DATE_COLUMN_INDEXES and 0 <= number < _MAX_SERIAL_DATE
        ):
            timestamp = self._day_zero + _days_to_timedelta(number)
            return f"{timestamp:%H:%M:%S}" if is_time_of_day else str(timestamp)
        if number == int(number):
            return str(int(number))
        rounded = f"{number:.2f}"
        return (
            rounded
            if abs(number - Decimal(rounded)) <= 4 * math.ulp(number)
            else f"{number:f}"
        )


def _days_to_timedelta(days: Decimal) -> timedelta:
    """Convert days, rounding to milliseconds if within the stored precision, else microseconds."""
    micros = Decimal(float(days)) * _MICROS_PER_DAY
    resolution = 10.0 ** min(days.as_tuple().exponent, days.adjusted() - 14)
    tolerance = max(math.ulp(days), resolution / 2) * _MICROS_PER_DAY
    rounded = round(micros / 1000) * 1000
    return timedelta(
        microseconds=rounded if abs(micros - rounded) <= tolerance else round(micros)
    )


def _column_index(address: str) -> int:
    """Return the zero-based column index of a cell address, e.g. 0 for A1 and 26 for AA1."""
    index = 0
    for letter in address.rstrip("0123456789")[:3]:
        index = index * 26 + ord(letter) - ord("A") + 1
    return index - 1


def _unescape(text: str) -> str:
    if "_x" not in text:
        return text
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
