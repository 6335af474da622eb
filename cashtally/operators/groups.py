"""Apply a Python function to batches of small sorted groups."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_GROUP_START_COLUMN = "_first"


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    func: Callable[[pa.Table, np.ndarray], pa.Table],
) -> DataFrame:
    """Transform `df` with `func`, which must return a table with the same columns.

    `func` receives a table of complete groups, each sorted by `order_by`, and their start
    offsets. `applyInArrow` would cost a call per group, and most groups here have two or three
    rows. The caller must choose `keys` that keep groups small.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in _align_batches_to_groups(batches):
            if table.num_rows:
                group_starts = np.flatnonzero(table[_GROUP_START_COLUMN])
                yield from func(
                    table.drop_columns(_GROUP_START_COLUMN), group_starts
                ).to_batches()

    is_group_start = (
        F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by)) == 1
    )
    flagged_df = df.withColumn(
        _GROUP_START_COLUMN, is_group_start
    ).sortWithinPartitions(*keys, *order_by)
    return flagged_df.mapInArrow(process_partition, df.schema.toNullable())


def replace_arrow_column(
    table: pa.Table, name: str, values: pa.Array | pa.ChunkedArray
) -> pa.Table:
    """Return the Arrow table with the existing column `name` replaced by `values`."""
    return table.set_column(table.column_names.index(name), name, values)


def _align_batches_to_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rechunk at the last group start in each batch so that no group spans two tables."""
    buffer = []
    for batch in batches:
        group_starts = np.flatnonzero(batch[_GROUP_START_COLUMN])
        if group_starts.size:
            yield pa.Table.from_batches([*buffer, batch.slice(0, group_starts[-1])])
            buffer = [batch.slice(group_starts[-1])]
        else:
            buffer.append(batch)
    if buffer:
        yield pa.Table.from_batches(buffer)
