"""Operators on tables with one row per date.

The size of such a table is bounded by its date range, regardless of the source data volume, so
these are the only windows in the library without a partition key.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fill_calendar(daily_df: DataFrame, date_col: str) -> DataFrame:
    """Add a row of nulls for every date that is missing between the first and the last."""
    next_date = F.lead(date_col).over(Window.orderBy(date_col))
    date_ranges = daily_df.withColumn(
        "_until", F.coalesce(F.date_sub(next_date, 1), F.col(date_col))
    )
    filled = date_ranges.withColumn("_date", F.explode(F.sequence(date_col, "_until")))
    is_original = F.col("_date") == F.col(date_col)
    return filled.select(
        F.col("_date").alias(date_col),
        *(
            F.when(is_original, F.col(name)).alias(name)
            for name in daily_df.columns
            if name != date_col
        ),
    )


def cumulative_total(value: Column | str, date_col: str) -> Column:
    """Return the running total of `value`, ordered by `date_col`."""
    return F.sum(value).over(Window.orderBy(date_col))
