"""Deduplicate to one row per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cashtally.functions.columns import nulls_last


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the `order_by` columns of each group's first row (nulls last), plus `aggregates`.

    This uses an aggregation instead of a ranking window, so partial aggregation reduces a large
    group to one row per task before the shuffle.
    """
    first_row = F.min(F.struct(*nulls_last(*order_by))).alias("_first")
    return (
        df.groupBy(*keys)
        .agg(
            first_row,
            *(aggregate.alias(name) for name, aggregate in aggregates.items()),
        )
        .select(*keys, *(f"_first.{name}" for name in order_by), *aggregates)
    )
