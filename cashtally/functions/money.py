"""Exact money arithmetic. Amounts are decimals throughout, so sums never depend on row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from cashtally.functions.columns import ColumnOrName, as_column

AMOUNT = DecimalType(18, 2)
TOTAL_TYPE = DecimalType(38, 2)


def amount_or_zero(amount: ColumnOrName) -> Column:
    """Cast the amount to `TOTAL_TYPE`, replacing null with 0."""
    return F.coalesce(amount, F.lit(0)).cast(TOTAL_TYPE)


def difference(minuend: ColumnOrName, subtrahend: ColumnOrName) -> Column:
    """Subtract one amount from another, treating nulls as 0."""
    return amount_or_zero(minuend) - amount_or_zero(subtrahend)


def multiply_amount(amount: ColumnOrName, multiplier: ColumnOrName) -> Column:
    """Multiply the amount by an integer count, which avoids duplicating its row."""
    return (as_column(amount) * as_column(multiplier)).cast(TOTAL_TYPE)


def total(amount: ColumnOrName, condition: Column | None = None) -> Column:
    """Sum the amount over rows matching `condition`, returning null if none has an amount."""
    filtered_amount = (
        amount if condition is None else F.when(condition, as_column(amount))
    )
    return F.sum(filtered_amount).cast(TOTAL_TYPE)


def total_or_zero(amount: ColumnOrName, condition: Column | None = None) -> Column:
    """Sum the amount like `total`, but return 0 instead of null."""
    return amount_or_zero(total(amount, condition))


def to_cents(amount: ColumnOrName) -> Column:
    """Convert a single amount to integer cents."""
    return (as_column(amount) * 100).cast("long")


def from_cents(cents: ColumnOrName) -> Column:
    """Convert integer cents back to a decimal amount."""
    return (as_column(cents).cast("decimal(18,0)") / 100).cast(AMOUNT)


def shortfall_status(actual: ColumnOrName, expected: ColumnOrName) -> Column:
    """Return the reconciliation status of an actual amount against the expected amount."""
    actual = as_column(actual)
    expected = as_column(expected)
    return (
        F.when(actual == expected, "matched")
        .when(actual == 0, "missing")
        .when(expected == 0, "unexpected")
        .when(actual < expected, "short")
        .otherwise("over")
    )
