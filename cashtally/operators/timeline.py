"""Running aggregates over ordered groups of any size.

A Spark window processes an entire group in one task. A `Timeline` instead range-partitions skewed
groups into slices of similar size, evaluates the window within each slice and then merges in the
partial aggregates of the group's other slices. Skewed groups are detected by sampling; all other
groups use a regular window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cashtally.functions.columns import ColumnOrName
from cashtally.operators.joins import skew_join, union_by_name
from cashtally.operators.skew import compute_range_boundaries
from cashtally.session import materialize, get_rows_per_task

SLICE_COLUMN = "_slice"

# An aggregate's window frame within its group. Only "before" and "after" exclude the current row.
WindowScope = Literal["before", "so_far", "from_here", "after", "whole"]


@dataclass(frozen=True)
class Running:
    """A running aggregate whose partial results over two row ranges can be merged."""

    value: ColumnOrName
    scope: WindowScope
    aggregate: Callable[[ColumnOrName], Column]
    combine: Callable[[Column, Column], Column]

    @classmethod
    def sum(cls, value: ColumnOrName, scope: WindowScope = "so_far") -> "Running":
        """Create a running sum, which is null if the frame has no non-null values."""
        return cls(value, scope, F.sum, lambda a, b: F.coalesce(a + b, a, b))

    @classmethod
    def min(cls, value: ColumnOrName, scope: WindowScope = "so_far") -> "Running":
        """Create a running minimum that ignores nulls."""
        return cls(value, scope, F.min, F.least)

    @classmethod
    def max(cls, value: ColumnOrName, scope: WindowScope = "so_far") -> "Running":
        """Create a running maximum that ignores nulls."""
        return cls(value, scope, F.max, F.greatest)


@dataclass(frozen=True)
class Timeline:
    """Ordered groups: non-skewed ones in `ordinary`, skewed ones in `cut` by `SLICE_COLUMN`."""

    ordinary: DataFrame
    cut: DataFrame | None
    keys: tuple[str, ...]
    order: tuple[str, ...]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        *,
        sample_by: Sequence[str] = (),
        seed: int = 0,
    ) -> "Timeline":
        """Build a timeline from `df`, grouped by `keys` and sorted by `order_by`.

        Rows must be unique on those columns, so aggregate ties first. `df` is sampled eagerly by
        `sample_by`, which defaults to the key and sort columns. Materialize it beforehand if the
        sampling filter cannot be pushed down past its expensive transformations.
        """
        sample_by = sample_by or [*keys, *order_by]
        boundaries = compute_range_boundaries(
            df, keys, order_by, sample_by, get_rows_per_task(df.sparkSession), seed
        )
        if boundaries is None:
            return cls(df, None, tuple(keys), tuple(order_by))
        # Spark pushes both joins below any aggregation by the keys, so no row is aggregated twice.
        non_skewed_df = skew_join(df, boundaries, keys, "anti", nulls_match=True)
        skewed_df = skew_join(df, boundaries, keys, "semi", nulls_match=True)
        return cls(
            non_skewed_df,
            _assign_slices(skewed_df, boundaries, keys, order_by),
            tuple(keys),
            tuple(order_by),
        )

    @property
    def crowded(self) -> bool:
        """Whether any group is skewed and has been split into slices."""
        return self.cut is not None

    @property
    def rows(self) -> DataFrame:
        """All rows, including any added columns."""
        return (
            union_by_name(self.ordinary, self.cut.drop(SLICE_COLUMN))
            if self.crowded
            else self.ordinary
        )

    @property
    def sliced(self) -> DataFrame:
        """All rows with their `SLICE_COLUMN`, which is 0 for non-skewed groups."""
        non_skewed_df = self.ordinary.withColumn(SLICE_COLUMN, F.lit(0))
        return union_by_name(non_skewed_df, self.cut) if self.crowded else non_skewed_df

    @property
    def slice_keys(self) -> tuple[str, ...]:
        """The columns that partition `sliced` into slices small enough for one task."""
        return (*self.keys, SLICE_COLUMN)

    def with_columns(self, **columns: Column) -> "Timeline":
        """Add columns that depend only on the current row."""
        skewed_df = self.cut.withColumns(columns) if self.crowded else None
        return replace(self, ordinary=self.ordinary.withColumns(columns), cut=skewed_df)

    def reorder(self, *order_by: str) -> "Timeline":
        """Return the same groups sorted by `order_by`, which must be unique within each group."""
        if not self.crowded:
            return replace(self, order=order_by)
        resliced = Timeline.of(
            materialize(self.cut.drop(SLICE_COLUMN)), self.keys, order_by
        )
        return replace(
            resliced, ordinary=union_by_name(self.ordinary, resliced.ordinary)
        )

    def add(self, **aggregates: Running) -> "Timeline":
        """Add one column per aggregate, computed across all slices of the row's group."""

        def with_window_aggregates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
            window = Window.partitionBy(*keys)
            return df.withColumns(
                {
                    name: agg.aggregate(agg.value).over(
                        _build_window_frame(window, self.order, agg.scope)
                    )
                    for name, agg in aggregates.items()
                }
            )

        timeline = replace(
            self, ordinary=with_window_aggregates(self.ordinary, self.keys)
        )
        if not self.crowded:
            return timeline
        carry_aggs = {f"_carried{name}": agg for name, agg in aggregates.items()}
        combined = {
            name: agg.combine(F.col(name), F.col(f"_carried{name}"))
            for name, agg in aggregates.items()
        }
        partial_df = with_window_aggregates(self.cut, self.slice_keys)
        carry_df = F.broadcast(self.other_slices(**carry_aggs))
        skewed_df = skew_join(
            partial_df, carry_df, self.slice_keys, "left", nulls_match=True
        )
        return replace(timeline, cut=skewed_df.withColumns(combined).drop(*carry_aggs))

    def other_slices(self, **aggregates: Running) -> DataFrame:
        """For each slice of a skewed group, compute the aggregates over the group's other slices.

        There are at most two slices per range boundary, so the result is small enough to broadcast.
        """
        window = Window.partitionBy(*self.keys)

        def aggregate_other_slices(name: str, agg: Running) -> Column:
            preceding = agg.aggregate(name).over(
                _build_window_frame(window, [SLICE_COLUMN], "before")
            )
            following = agg.aggregate(name).over(
                _build_window_frame(window, [SLICE_COLUMN], "after")
            )
            if agg.scope == "whole":
                return agg.combine(preceding, following)
            return preceding if agg.scope in ("before", "so_far") else following

        return (
            self.cut.groupBy(*self.slice_keys)
            .agg(
                *(
                    agg.aggregate(agg.value).alias(name)
                    for name, agg in aggregates.items()
                )
            )
            .withColumns(
                {
                    name: aggregate_other_slices(name, agg)
                    for name, agg in aggregates.items()
                }
            )
        )


def _assign_slices(
    df: DataFrame, boundaries: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Count the `_cuts` at or before each row, using a binary search unrolled into projections."""
    (max_boundaries,) = boundaries.agg(F.max(F.size("_cuts"))).first()
    df = skew_join(df, boundaries, keys, "left", nulls_match=True).withColumn(
        SLICE_COLUMN, F.lit(0)
    )
    for power in reversed(range(max_boundaries.bit_length())):
        boundary_reached = F.get(
            "_cuts", F.col(SLICE_COLUMN) + 2**power - 1
        ) <= F.struct(*order_by)
        df = df.withColumn(
            SLICE_COLUMN,
            F.col(SLICE_COLUMN) + F.when(boundary_reached, 2**power).otherwise(0),
        )
    return df.drop("_cuts")


def _build_window_frame(
    window: WindowSpec, order_by: Sequence[str], scope: WindowScope
) -> WindowSpec:
    """Build the window frame for `scope`.

    Forward-looking scopes reverse the sort, because shrinking frames take quadratic time in Spark.
    """
    if scope == "whole":
        return window
    direction = F.asc if scope in ("before", "so_far") else F.desc
    frame_end = -1 if scope in ("before", "after") else Window.currentRow
    return window.orderBy(*map(direction, order_by)).rowsBetween(
        Window.unboundedPreceding, frame_end
    )
