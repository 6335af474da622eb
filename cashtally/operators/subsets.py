"""Subset-sum matching: find two or three parts that are close in time and sum to a target.

Time is binned into cells of width 4 * `reach`. A target (`is_whole`) in the middle half of a cell
can only match parts in that cell, so cells are solved independently. A second pass, with the cells
offset by half their width, handles the remaining targets. The set of available parts only shrinks,
so a target that has no match when processed never will: the final matching is maximal.

A cell with more than `LANE_ITEMS` items is hashed into salt buckets (`lane`) that are solved
separately. After the initial salting rounds, a target with no match in its bucket is retried only
if the cell's candidate parts (`witness`) could match it. The candidates are the first and last
three parts of each size in each quarter of the cell. A target's time window covers one end of every
quarter it overlaps, so if any parts can match it, the candidates can.

The choice between competing matches therefore depends only on the key's items, and not on
sampling, configuration or partitioning.
"""

import itertools
from bisect import bisect_left, bisect_right, insort
from collections import deque
from datetime import timedelta
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashtally.functions.times import MICROSECOND, to_micros
from cashtally.operators.groups import map_groups, replace_arrow_column
from cashtally.operators.joins import skew_join, union_by_name
from cashtally.operators.timeline import Running, Timeline
from cashtally.session import materialize

# These two affect which matches are chosen, so they are not configurable. The initial rounds skip
# candidate replication, because in a burst of distinct sizes nearly every part is a candidate.
LANE_ITEMS = 20_000
_RANDOM_SALT_ROUNDS = 2

_MAX_PARTS = 3
_CELL_KEY = ("key", "cell")
_SORT_COLUMNS = ("at", "item")


def match_subset_sums(items: DataFrame, reach: timedelta) -> DataFrame:
    """Return the parts matched to a target, with that target's `item` in column `whole`.

    `items` has the columns `key`, `time`, `size` (a positive integer), `is_whole` (true for
    targets) and `item` (a unique row ID). Matched parts share the target's key, are at most
    `reach` from it and sum to its size. Each item is used at most once.
    """
    reach_micros = reach // MICROSECOND
    quarter_width = max(reach_micros, 1)
    input_df = materialize(items)
    items = input_df.withColumn(
        "whole", F.lit(None).cast(input_df.schema["item"].dataType)
    )
    for shift in (0, 2 * quarter_width):
        # Salting is a no-op for a cell that fits in one bucket, so skip it if every cell fits.
        all_cells_fit = (
            _count_salt_buckets_per_cell(_assign_cells(input_df, quarter_width, shift))
            .filter("lanes > 1")
            .isEmpty()
        )
        items = (_solve_groups if all_cells_fit else _solve_with_salting)(
            _assign_cells(items, quarter_width, shift), reach_micros
        )
    return items.filter(F.isnotnull("whole") & ~F.col("is_whole")).select(
        *input_df.columns, "whole"
    )


def _assign_cells(items: DataFrame, quarter_width: int, shift: int) -> DataFrame:
    """Assign each item to salt bucket 0 of its cell and flag this pass's targets as `waiting`."""
    shifted_micros = to_micros("time") + shift
    cell_offset = F.pmod(shifted_micros, 4 * quarter_width)
    quarter = F.floor(cell_offset / quarter_width)
    return items.withColumns(
        {
            "cell": shifted_micros - cell_offset,
            "at": cell_offset,
            "quarter": quarter,
            "waiting": F.col("is_whole") & quarter.isin(1, 2),
            "lane": F.lit(0),
            "witness": F.lit(False),
            "retry": F.lit(False),
        }
    )


def _solve_groups(items: DataFrame, reach: int) -> DataFrame:
    return map_groups(
        items,
        [*_CELL_KEY, "lane"],
        _SORT_COLUMNS,
        partial(_solve_salt_buckets, reach=reach),
    )


def _count_salt_buckets_per_cell(items: DataFrame) -> DataFrame:
    num_buckets = F.ceil(F.count("*") / LANE_ITEMS).alias("lanes")
    return items.groupBy(*_CELL_KEY).agg(
        num_buckets, F.bool_or("waiting").alias("active")
    )


def _solve_with_salting(items: DataFrame, reach: int) -> DataFrame:
    is_pending = F.col("waiting") | (~F.col("is_whole") & F.isnull("whole"))
    items, resolved = materialize(items), []
    for salt_round in itertools.count():
        if items.filter("waiting").isEmpty():
            return union_by_name(items, *resolved).select(*items.columns)
        pending = items.filter(is_pending)
        pending = materialize(
            skew_join(pending, _count_salt_buckets_per_cell(pending), _CELL_KEY)
        )
        resolved += [items.filter(~is_pending), pending.filter("NOT active")]
        salt = F.pmod(F.xxhash64(F.lit(salt_round), "item"), F.col("lanes")).cast("int")
        salted = pending.filter("active").withColumn("lane", salt)
        if salt_round < _RANDOM_SALT_ROUNDS:
            salted = salted.withColumn("retry", F.col("lanes") > 1)
        else:
            salted = _replicate_candidates(
                salted, gather=(salt_round - _RANDOM_SALT_ROUNDS) % 2 == 1
            )
        items = materialize(_solve_groups(salted.select(*items.columns), reach))


def _replicate_candidates(items: DataFrame, gather: bool) -> DataFrame:
    """Replicate a multi-bucket cell's candidate parts to each of its buckets that has a target.

    If `gather` is set, the original candidate rows and the earliest and latest targets move to
    bucket 0. This guarantees progress: at least one target is matched or ruled out.
    """
    one = F.lit(1)
    timeline = Timeline.of(
        items, [*_CELL_KEY, "quarter", "is_whole", "size"], _SORT_COLUMNS
    )
    ranked = timeline.add(
        first=Running.sum(one), last=Running.sum(one, "from_here")
    ).rows
    is_outermost = F.least("first", "last") <= _MAX_PARTS
    salt = F.when(is_outermost & gather, 0).otherwise(F.col("lane"))
    salted = materialize(ranked.withColumns({"lane": salt, "retry": F.lit(False)}))

    target_buckets = (
        salted.filter("is_whole AND lanes > 1").select(*_CELL_KEY, "lane").distinct()
    )
    candidates = salted.filter(is_outermost & ~F.col("is_whole")).withColumn(
        "witness", F.lit(True)
    )
    return union_by_name(
        salted, skew_join(candidates.drop("lane"), target_buckets, _CELL_KEY)
    )


def _solve_salt_buckets(items: pa.Table, starts: np.ndarray, reach: int) -> pa.Table:
    """Set `whole` on matched parts, and keep `waiting` set only on targets to be retried."""
    is_waiting = items["waiting"].to_numpy()
    is_candidate = items["witness"].to_numpy()
    is_unmatched_part = (
        items["whole"].is_null().to_numpy() & ~items["is_whole"].to_numpy()
    )
    may_match = (np.add.reduceat(is_unmatched_part, starts) >= 2) & (
        np.add.reduceat(is_waiting, starts) >= 1
    )
    ends = np.append(starts[1:], len(items))
    masks = (is_waiting, is_unmatched_part & ~is_candidate, is_candidate)
    times = items["at"].to_numpy().tolist()
    sizes = items["size"].to_numpy().tolist()

    # `take_indices` points into the existing `whole` column concatenated with the `item` column.
    take_indices = np.arange(len(items))
    retry = is_waiting & items["retry"].to_numpy()
    for start, end in zip(starts[may_match], ends[may_match]):
        targets, parts, candidates = (
            (start + np.flatnonzero(mask[start:end])).tolist() for mask in masks
        )
        part_pool, candidate_pool = _PartPool(parts, times, sizes, reach), _PartPool(
            candidates, times, sizes, reach
        )
        for target in targets:
            if matched_sizes := part_pool.sizes_for(target):
                take_indices[[part_pool.pop(size) for size in matched_sizes]] = (
                    len(items) + target
                )
                retry[target] = False
            elif candidate_pool.sizes_for(target):
                retry[target] = True
    id_lookup = pa.chunked_array(items["whole"].chunks + items["item"].chunks)
    items = replace_arrow_column(items, "whole", id_lookup.take(take_indices))
    return replace_arrow_column(items, "waiting", pa.array(retry)).filter(~is_candidate)


class _PartPool:
    """Unmatched parts in a forward-only sliding time window, indexed by size.

    Searches iterate over distinct sizes, so their cost is independent of how many parts share a
    size. Failed searches are cached until a part enters the window that could change the result.
    """

    def __init__(
        self, parts: list[int], at: list[int], size: list[int], reach: int
    ) -> None:
        self._at = at
        self._size = size
        self._reach = reach
        self._coming = deque(parts)
        self._entered = deque()
        self._by_size: dict[int, deque[int]] = {}
        self._sizes: list[int] = []
        self._hopeless: set[int] = set()

    def sizes_for(self, target: int) -> list[int]:
        """Return the sizes of two (or else three) parts that sum to the target, or [] if none."""
        self._move_to(self._at[target])
        target_size = self._size[target]
        sizes = self._sizes
        parts_by_size = self._by_size
        if not sizes or target_size in self._hopeless:
            return []
        for smallest in [0, *sizes[: bisect_right(sizes, target_size // _MAX_PARTS)]]:
            remainder = target_size - smallest
            lower_bound = max(smallest, remainder - sizes[-1])
            for middle in sizes[
                bisect_left(sizes, lower_bound) : bisect_right(sizes, remainder // 2)
            ]:
                if remainder - middle in parts_by_size:
                    subset = [
                        size for size in (smallest, middle, remainder - middle) if size
                    ]
                    if all(
                        subset.count(size) <= len(parts_by_size[size])
                        for size in subset
                    ):
                        return subset
        self._hopeless.add(target_size)
        return []

    def pop(self, size: int) -> int:
        """Remove and return the oldest part of the given size."""
        part = self._by_size[size].popleft()
        if not self._by_size[size]:
            del self._by_size[size], self._sizes[bisect_left(self._sizes, size)]
        return part

    def _move_to(self, current_time: int) -> None:
        while self._coming and self._at[self._coming[0]] <= current_time + self._reach:
            part = self._coming.popleft()
            self._entered.append(part)
            if self._size[part] not in self._by_size:
                insort(self._sizes, self._size[part])
            same_size_parts = self._by_size.setdefault(self._size[part], deque())
            same_size_parts.append(part)
            if len(same_size_parts) <= _MAX_PARTS:
                self._hopeless.clear()
        while self._entered and self._at[self._entered[0]] < current_time - self._reach:
            part = self._entered.popleft()
            same_size_parts = self._by_size.get(self._size[part])
            if same_size_parts and same_size_parts[0] == part:
                self.pop(self._size[part])
