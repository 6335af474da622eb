"""Small helpers for building column expressions."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def present(*names: str) -> Column:
    """Return a predicate that is true when all the named columns are non-null."""
    return reduce(and_, (F.col(name).isNotNull() for name in names))


def nulls_last(*names: str) -> list[Column]:
    """Build struct fields that sort by `names` with nulls last, preserving the column names."""
    fields = []
    for name in names:
        fields += [F.isnull(name).alias(f"{name}_is_null"), F.col(name)]
    return fields


def first_matching_label(
    cases: dict[str, Column], default: str | None = None
) -> Column:
    """Return the label of the first true condition, or `default` if none matches."""
    (label, condition), *rest = cases.items()
    result = F.when(condition, label)
    for label, condition in rest:
        result = result.when(condition, label)
    return result.otherwise(default)


def sum_counts(counts: ColumnOrName) -> Column:
    """Sum partial counts, returning 0 if there are none."""
    return F.coalesce(F.sum(counts), F.lit(0))
