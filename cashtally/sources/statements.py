"""Bank statement file layout and parsing of statement lines into typed rows.

The directory gives the delivery date and the file name gives the business date. Line 1 is a header
with bank-specific labels, so columns are mapped by position. Input lines are rows of `file_path`,
`line_no` and `line_text`. A null `line_text` marks an unreadable file.
"""

import posixpath
import re
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cashtally.functions.columns import first_matching_label, present
from cashtally.functions.money import AMOUNT
from cashtally.functions.times import DAY
from cashtally.sources.schemas import STATEMENT_COLUMNS, TIME

SEPARATOR = "|"
TEXT_SUFFIX = ".txt"
HEADER = "header"

_YEAR_PATTERN = "(?!0000)[0-9]{4}"
_AMOUNT_PATTERN = r"-?[0-9]{1,16}(\.[0-9]{1,2})?"
_TIMESTAMP_PATTERN = (
    _YEAR_PATTERN
    + r"-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3])(:[0-5][0-9]){2}(\.[0-9]{1,6})?"
)
_TYPED_FIELDS = {
    "transaction_amount": (_AMOUNT_PATTERN, AMOUNT),
    "transaction_date": (_TIMESTAMP_PATTERN, TIME),
    "fncl_posted_date": (_TIMESTAMP_PATTERN, TIME),
}


@dataclass(frozen=True)
class Layout:
    """Path layout of statement files: `yyyy/MM/dd/<subfolder>/<prefix>yyyyMMdd<tail>`.

    `subfolder` may be empty or nested. Both dates are parsed from `file_path`.
    """

    prefix: str = "statement_"
    subfolder: str = ""

    @property
    def stem(self) -> str:
        """The part of the path between the delivery date directory and the business date."""
        return posixpath.join(self.subfolder.strip("/"), self.prefix)

    def pattern(self, run_date: date | None = None, suffix: str = TEXT_SUFFIX) -> str:
        """Return a glob for the prior day's files delivered on `run_date`, or all files if None."""
        if run_date is None:
            return f"*/*/*/{self.stem}*{suffix}"
        return f"{run_date:%Y/%m/%d}/{self.stem}{run_date - DAY:%Y%m%d}*{suffix}"

    @property
    def delivery_date(self) -> Column:
        """The date parsed from the directory, or null if invalid."""
        return _extract_date_from_path(
            rf"\A({_YEAR_PATTERN})/([0-9]{{2}})/([0-9]{{2}})/"
        )

    @property
    def business_date(self) -> Column:
        """The date parsed from the file name, or null if invalid."""
        name_regex = (
            rf"{re.escape(self.stem)}({_YEAR_PATTERN})([0-9]{{2}})([0-9]{{2}})[^/]*"
        )
        return _extract_date_from_path(rf"\A(?:[^/]*/){{3}}{name_regex}\z")

    def with_file_dates(self, lines_df: DataFrame) -> DataFrame:
        """Add the business and delivery dates, keeping only rows where both are valid."""
        date_columns = {
            "business_date": self.business_date,
            "delivery_date": self.delivery_date,
        }
        return lines_df.withColumns(date_columns).filter(present(*date_columns))


def path_matches(pattern: str) -> Column:
    """Match `file_path` against a glob in which `*` matches any characters except a slash."""
    literals = pattern.split("*")
    regex = "[^/]*".join(map(re.escape, literals))
    path = F.col("file_path")
    # The prefix check is redundant, but it can be pushed down to the Parquet scan to skip data.
    return path.startswith(literals[0]) & path.rlike(rf"\A{regex}\z")


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Add the seven typed statement columns, plus a `reason` for lines that are not valid deposits.

    Fields are trimmed and empty fields become null. Identifiers remain strings to preserve leading
    zeros. `reason` is `HEADER`, `unreadable_file`, `field_count` or the name of the first column
    that fails to parse. Workbook lines already have `cells` and are not split.
    """
    if "cells" not in lines_df.columns:
        lines_df = lines_df.withColumn(
            "cells", F.split("line_text", re.escape(SEPARATOR))
        )
    fields = [
        F.nullif(F.trim(F.get("cells", position)), F.lit("")).alias(name)
        for position, name in enumerate(STATEMENT_COLUMNS)
    ]
    # The generator blocks pushdown of downstream filters, which would otherwise repeat the split
    # for every field they reference.
    raw_fields_df = lines_df.select("*", F.inline(F.array(F.struct(*fields))))
    typed_columns = {
        name: F.when(
            F.col(name).rlike(rf"\A{regex}\z"), F.col(name).try_cast(data_type)
        )
        for name, (regex, data_type) in _TYPED_FIELDS.items()
    }
    reason = first_matching_label(
        {
            HEADER: F.col("line_no") == 1,
            "unreadable_file": F.isnull("cells"),
            "field_count": F.size("cells") != len(STATEMENT_COLUMNS),
            **{
                name: F.isnotnull(name) & value.isNull()
                for name, value in typed_columns.items()
            },
        }
    )
    return raw_fields_df.withColumns(typed_columns | {"reason": reason}).drop("cells")


def get_valid_lines(parsed_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return valid deposits with the seven statement columns, `file_path` and `extra_columns`."""
    return parsed_df.filter(F.isnull("reason")).select(
        *STATEMENT_COLUMNS, "file_path", *extra_columns
    )


def get_rejected_lines(parsed_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return invalid non-header lines with their location, raw text and rejection reason."""
    rejected_df = parsed_df.filter(F.col("reason") != HEADER)
    return rejected_df.select(
        "file_path", "line_no", "line_text", "reason", *extra_columns
    )


def _extract_date_from_path(regex: str) -> Column:
    """Parse a date from `file_path` using the year, month and day capture groups of `regex`."""
    path = F.col("file_path")
    date_string = F.regexp_replace(path, f"(?s){regex}.*", "$1-$2-$3")
    return F.when(path.rlike(regex), date_string).try_cast("date")
