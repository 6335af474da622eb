"""Greedy one-to-one matching of two timestamp series, closest pairs first.

Two items are paired once each is the other's nearest unmatched counterpart, which can be decided
locally. Skewed groups are therefore matched slice by slice. Each slice also receives the nearest
items beyond its boundaries and defers any match they could affect. The unresolved (`open`) items
are re-sliced with a new seed and matched again until none remain.
"""

import heapq
import itertools
from collections.abc import Sequence
from datetime import timedelta
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashtally.functions.times import MICROSECOND
from cashtally.operators.groups import map_groups, replace_arrow_column
from cashtally.operators.joins import union_by_name
from cashtally.operators.timeline import Running, Timeline
from cashtally.session import materialize


def pair_closest(
    left: DataFrame, right: DataFrame, keys: Sequence[str], reach: timedelta
) -> DataFrame:
    """Return the distinct left items with the matched right time as `partner`, null if unmatched.

    An item consists of the non-null columns `keys` and `time`. Paired items have equal keys and
    are at most `reach` apart. Pairs are chosen by ascending gap, earliest first on ties, and each
    item is used at most once.
    """
    columns = [*keys, "time", "is_left"]
    combined = union_by_name(
        left.selectExpr("*", "true is_left"), right.selectExpr("*", "false is_left")
    )
    pending = combined.select(*columns).distinct()
    resolved = []
    for attempt in itertools.count():
        timeline = Timeline.of(pending, keys, ["time", "is_left"], seed=attempt)
        items = _with_boundary_neighbours(timeline).withColumns(
            {
                "partner": F.lit(None).cast(left.schema["time"].dataType),
                "open": F.lit(False),
            }
        )
        paired = map_groups(
            items,
            timeline.slice_keys,
            timeline.order,
            partial(_pair_slices, reach=reach // MICROSECOND),
        )
        if not timeline.crowded:
            return union_by_name(paired, *resolved).select(*keys, "time", "partner")
        paired = materialize(paired)
        resolved.append(paired.filter(~F.col("open")))
        pending = paired.filter("open").select(*columns)


def _with_boundary_neighbours(timeline: Timeline) -> DataFrame:
    """Add the nearest left and right item beyond each slice boundary, flagged as `outside`."""
    slice_rows = timeline.sliced.select(
        *timeline.slice_keys, *timeline.order, F.lit(False).alias("outside")
    )
    if not timeline.crowded:
        return slice_rows
    item = F.struct(*timeline.order)
    left_item = F.when(F.col("is_left"), item)
    right_item = F.when(~F.col("is_left"), item)
    neighbour_aggs = {
        "_earlier_left": Running.max(left_item, "before"),
        "_earlier_right": Running.max(right_item, "before"),
        "_later_left": Running.min(left_item, "after"),
        "_later_right": Running.min(right_item, "after"),
    }
    boundary_rows = timeline.other_slices(**neighbour_aggs).select(
        *timeline.slice_keys,
        F.inline(F.array_compact(F.array(*neighbour_aggs))),
        F.lit(True).alias("outside")
    )
    return union_by_name(slice_rows, boundary_rows)


def _pair_slices(items: pa.Table, starts: np.ndarray, reach: int) -> pa.Table:
    """Set `partner` and `open`, and return each slice's left items and unresolved right items."""
    is_left = items["is_left"].to_numpy()
    is_outside = items["outside"].to_numpy()
    # Map all slices onto one axis, spaced just over `reach` apart to prevent cross-slice matches.
    gaps = np.minimum(
        np.diff(items["time"].cast(pa.int64()).to_numpy(), prepend=0), reach + 1
    )
    gaps[starts] = reach + 1
    positions = np.cumsum(gaps)

    partner = _greedy_match_closest(positions, is_left, is_outside, reach)
    unmatched = partner < 0
    unresolved = np.zeros_like(unmatched)
    for side_mask in (is_left, ~is_left):
        this_side = positions[unmatched & side_mask]
        other_side = positions[unmatched & ~side_mask]
        candidate_counts = other_side.searchsorted(
            this_side + reach, "right"
        ) - other_side.searchsorted(this_side - reach)
        unresolved[unmatched & side_mask] = candidate_counts > 0

    items = replace_arrow_column(
        items, "partner", items["time"].take(pa.array(partner, mask=unmatched))
    )
    return replace_arrow_column(items, "open", pa.array(unresolved)).filter(
        (is_left | unresolved) & ~is_outside
    )


def _greedy_match_closest(
    positions: np.ndarray, is_left: np.ndarray, is_outside: np.ndarray, reach: int
) -> np.ndarray:
    """Return the index of each item's partner, or -1 if it is unmatched.

    The closest unmatched pair is always adjacent, so the heap only needs adjacent pairs.
    """
    num_items = len(positions)
    gaps = np.diff(positions)
    adjacent = np.flatnonzero((is_left[:-1] != is_left[1:]) & (gaps <= reach))
    heap = sorted(
        zip(gaps[adjacent].tolist(), adjacent.tolist(), (adjacent + 1).tolist())
    )

    # Doubly linked list of unmatched items per side. `num_items` and -1 are sentinels at infinity.
    prev_idx = np.full(num_items + 2, -1)
    next_idx = np.full(num_items + 2, num_items)
    for indices in (np.flatnonzero(is_left), np.flatnonzero(~is_left)):
        prev_idx[indices[1:]], next_idx[indices[:-1]] = indices[:-1], indices[1:]
    prev_idx = prev_idx.tolist()
    next_idx = next_idx.tolist()
    pos = [*positions.tolist(), np.inf, -np.inf]
    side = is_left.tolist()

    partner = [-1] * num_items
    unavailable = is_outside.tolist()
    while heap:
        gap, a, b = heapq.heappop(heap)
        if (
            unavailable[a]
            or unavailable[b]
            or pos[a] - pos[prev_idx[b]] <= gap
            or pos[next_idx[a]] - pos[b] < gap
        ):
            continue  # Unavailable, or a closer candidate depends on an item outside the slice.
        partner[a], partner[b] = b, a
        for matched in (a, b):
            unavailable[matched] = True
            next_idx[prev_idx[matched]], prev_idx[next_idx[matched]] = (
                next_idx[matched],
                prev_idx[matched],
            )
        a, b = max(prev_idx[a], prev_idx[b]), min(next_idx[a], next_idx[b])
        if pos[b] - pos[a] <= reach and side[a] != side[b]:
            heapq.heappush(heap, (pos[b] - pos[a], a, b))
    return np.array(partner)
