"""Normalization of references and card numbers altered by spreadsheet formatting."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# Normalized placeholders that users and spreadsheets enter for a missing identifier.
PLACEHOLDER_VALUES = ("", "NA", "NAN")


def normal_form(column_name: str) -> Column:
    """Strip an identifier's padding, trailing `.0` and leading zeros; uppercase ASCII letters."""
    trimmed = F.trim(column_name)
    without_suffix = F.when(
        trimmed.endswith(".0"), F.left(trimmed, F.length(trimmed) - 2)
    ).otherwise(trimmed)
    stripped = F.ltrim(without_suffix, F.lit("0"))
    # `upper` is much faster than `translate`, but would also change non-ASCII letters.
    is_ascii = F.length(column_name) == F.octet_length(column_name)
    ascii_uppercased = F.translate(stripped, ascii_lowercase, ascii_uppercase)
    return F.when(is_ascii, F.upper(stripped)).otherwise(ascii_uppercased)
