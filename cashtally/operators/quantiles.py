"""Exact quantiles and ranks, computed without sending a large group to a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cashtally.operators.timeline import Running, Timeline


def exact_percentiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Return each group's size as `count`, plus one column per named percentile.

    `histogram` has a `count` for each distinct key and non-null value. Uses the nearest-rank
    method: percentile p of n ascending values is the one at 1-based position ceil(n * p / 100).
    """
    ranked = _with_positions(Timeline.of(histogram, keys, [value_col]))
    return ranked.rows.groupBy(*keys).agg(
        F.max("_size").alias("count"),
        *(
            F.min(_value_at_or_above_percentile(value_col, p)).alias(name)
            for name, p in percentiles.items()
        ),
    )


def with_median_and_mad(
    histogram: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add each group's `size`, `median` and median absolute deviation (`deviation`)."""
    return (
        _with_positions(Timeline.of(histogram, keys, [value_col]))
        .add(median=Running.min(_value_at_or_above_percentile(value_col, 50), "whole"))
        .with_columns(_distance=F.abs(F.col(value_col) - F.col("median")))
        .reorder("_distance", value_col)
        .add(_position=Running.sum("count"))
        .add(
            deviation=Running.min(
                _value_at_or_above_percentile("_distance", 50), "whole"
            )
        )
        .rows.select(
            *histogram.columns, F.col("_size").alias("size"), "median", "deviation"
        )
    )


def with_rank(
    df: DataFrame, keys: Sequence[str], id_col: str, value: Column, output_col: str
) -> DataFrame:
    """Add each row's 1-based rank in its group by ascending `value`, with ties as in SQL `RANK`."""
    is_new_value = ~F.col("_value").eqNullSafe(F.col("_previous"))
    return (
        Timeline.of(df.withColumn("_value", value), keys, ["_value", id_col])
        .add(_position=Running.sum(F.lit(1)), _previous=Running.max("_value", "before"))
        .add(_rank=Running.max(F.when(is_new_value, F.col("_position"))))
        .rows.select(*df.columns, F.col("_rank").alias(output_col))
    )


def _with_positions(timeline: Timeline) -> Timeline:
    return timeline.add(
        _position=Running.sum("count"), _size=Running.sum("count", "whole")
    )


def _value_at_or_above_percentile(value_col: str, percentile: int) -> Column:
    """Return the value on rows at or above the percentile, so its minimum is the percentile."""
    return F.when(
        F.col("_position") * 100 >= F.col("_size") * percentile, F.col(value_col)
    )
