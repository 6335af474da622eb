"""Time-proximity joins and lookups. Only `band_join` generates row pairs, and only nearby ones."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cashtally.functions.times import MICROSECOND, to_micros
from cashtally.operators.joins import union_by_name
from cashtally.operators.salting import salted_join
from cashtally.operators.timeline import Running, Timeline


def as_of_join(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    count_within: timedelta | None = None,
) -> DataFrame:
    """Add the nearest events to each probe row as the structs `before` and `after`.

    Both inputs must have distinct rows with the columns `keys` and a non-null `time_col`. Key
    matching is null-safe. `before` is the latest event at or before the probe, and `after` is the
    first event after it. Each holds the event's non-key columns; timestamp ties resolve to the
    smallest struct. If `count_within` is set, column `nearby` counts the events at most that far
    from the probe.

    Probes and events are unioned into one timeline per key, and running aggregates propagate the
    nearest event. The cost is that of a sort, regardless of event density.
    """
    payload_cols = [name for name in events.columns if name not in keys]
    event_rows = events.select(
        *keys,
        to_micros(time_col).alias("_at"),
        F.xxhash64(*payload_cols).alias("_tie"),
        F.struct(*payload_cols).alias("_event"),
    )
    aggregates = {
        "before": Running.min(_distance_sort_key(-F.col("_at"))),
        "after": Running.min(_distance_sort_key(F.col("_at")), "from_here"),
    }
    if count_within is not None:
        event_rows = _with_range_boundaries(
            event_rows, keys, count_within // MICROSECOND
        )
        aggregates["nearby"] = Running.sum(F.coalesce("_change", F.lit(0)))

    probe_rows = probes.withColumns(
        {
            "_at": to_micros(time_col),
            "_tie": F.xxhash64(*probes.columns),
            "_probe": F.lit(True),
        }
    )
    # Nulls sort first, so events precede probes with the same timestamp.
    timeline = Timeline.of(
        union_by_name(probe_rows, event_rows), keys, ["_at", "_probe", "_tie"]
    ).add(**aggregates)
    return (
        timeline.rows.filter("_probe")
        .withColumns({"before": F.col("before._event"), "after": F.col("after._event")})
        .select(*probes.columns, *aggregates)
    )


def with_counterpart(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    side_col: str,
    reach: timedelta,
    *tiebreakers: str
) -> DataFrame:
    """Add `has_counterpart`: whether the other side has a row with equal keys within `reach`.

    `side_col` is a boolean column. `tiebreakers` distinguish rows with the same side and timestamp.
    """
    side, timestamp = F.col(side_col), F.col(time_col)
    timeline = Timeline.of(df, keys, [time_col, side_col, *tiebreakers]).add(
        _last_true=Running.max(F.when(side, timestamp)),
        _last_false=Running.max(F.when(~side, timestamp)),
        _next_true=Running.min(F.when(side, timestamp), "from_here"),
        _next_false=Running.min(F.when(~side, timestamp), "from_here"),
    )
    prev_time = F.when(side, F.col("_last_false")).otherwise(F.col("_last_true"))
    next_time = F.when(side, F.col("_next_false")).otherwise(F.col("_next_true"))
    gap = F.least(timestamp - prev_time, next_time - timestamp)
    return timeline.rows.select(
        *df.columns, (gap <= reach).eqNullSafe(True).alias("has_counterpart")
    )


def band_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    time_cols: tuple[str, str],
    reach: timedelta,
) -> DataFrame:
    """Join rows with equal `key` whose `time_cols` differ by at most `reach`."""
    left_time, right_time = time_cols
    # With time cells 4 * reach wide, only about half the left rows are replicated to a second cell.
    reach_micros = max(reach // MICROSECOND, 1)
    left_micros = to_micros(left_time)
    cells = F.sequence(
        _cell(left_micros - reach_micros, 4 * reach_micros),
        _cell(left_micros + reach_micros, 4 * reach_micros),
    )
    left_binned = left.withColumn("_cell", F.explode(cells))
    right_binned = right.withColumn(
        "_cell", _cell(to_micros(right_time), 4 * reach_micros)
    )
    return (
        salted_join(
            left_binned, right_binned, [key, "_cell"], "inner", right_by=right.columns
        )
        .filter(F.abs(F.col(left_time) - F.col(right_time)) <= reach)
        .drop("_cell")
    )


def _cell(micros: Column, width: int) -> Column:
    return F.call_function("div", micros, F.lit(width))


def _distance_sort_key(distance: Column) -> Column:
    return F.when(
        F.isnotnull("_event"), F.struct(distance.alias("_distance"), "_event")
    )


def _with_range_boundaries(
    event_rows: DataFrame, keys: Sequence[str], reach: int
) -> DataFrame:
    """Add a +1 row where each event enters the `reach` window and a -1 row where it leaves."""
    delta = F.col("_change")
    return event_rows.withColumn(
        "_change", F.explode(F.lit([1, 0, -1]).cast("array<long>"))
    ).select(
        *keys,
        (F.col("_at") - delta * reach + (delta < 0).cast("long")).alias("_at"),
        "_tie",
        F.when(delta == 0, F.col("_event")).alias("_event"),
        "_change",
    )
