"""Process rows in Python using size-limited Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cashtally.llm.arrays import chunks
from cashtally.llm.corpus import pick

Batches = Iterator[pa.RecordBatch]

# Vectorized code uses tens of bytes per byte of text and is fastest when data fits in CPU cache.
SLICE_BYTES = 1 << 20
BATCH_BYTES = 4 << 20
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def map_batches(
    df: DataFrame, transform: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply `mapInArrow` to wide rows, setting the session's batch byte limit if it is unset.

    Invalid UTF-8 bytes in the `text` column, if present, become replacement characters.
    """
    conf = df.sparkSession.conf
    if conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        conf.set(_BATCH_BYTES_CONFIG_KEY, str(BATCH_BYTES))

    def transform_and_release_memory(batches: Batches) -> Batches:
        _release_memory()
        for result in transform(map(_with_valid_text, batches)):
            yield result
            pa.default_memory_pool().release_unused()
        _release_memory()

    return df.mapInArrow(transform_and_release_memory, schema)


def append_computed_columns(
    df: DataFrame,
    compute: Callable[..., Mapping[str, object]],
    fields_ddl: str,
    keep_columns: Sequence[str],
    reads: Sequence[str] = ("text",),
) -> DataFrame:
    """Select `keep_columns` and append the fields defined in `fields_ddl`, without a shuffle.

    `compute` receives the `reads` columns of each batch slice and returns a mapping of field names
    to values. A computed field replaces a passthrough column of the same name.
    """
    computed_schema = StructType.fromDDL(fields_ddl)
    passthrough = [
        name
        for name in dict.fromkeys(keep_columns)
        if name.lower() not in computed_schema.names
    ]
    input_df = pick(df, *passthrough, *reads)
    arrow_fields = to_arrow_schema(computed_schema)

    def transform(batches: Batches) -> Batches:
        for batch in slice_batches(batches, reads[0]):
            values = compute(*(batch[name] for name in reads))
            arrays = {
                field.name: pa.array(values[field.name], field.type)
                for field in arrow_fields
            }
            yield pa.record_batch({name: batch[name] for name in passthrough} | arrays)

    return map_batches(
        input_df,
        transform,
        StructType([*input_df.schema[: len(passthrough)], *computed_schema]),
    )


def slice_batches(
    batches: Batches, column: str = "text", max_bytes: int = SLICE_BYTES
) -> Batches:
    """Slice batches to at most `max_bytes` of `column`; an oversized value gets its own slice."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        yield from (batch[row_slice] for row_slice in chunks(sizes, max_bytes))


def group_sorted_batches(
    batches: Batches, key: str
) -> Iterator[Iterable[pa.RecordBatch]]:
    """Lazily group batches by the integer column `key`. The input must be sorted by that column."""

    def split_by_key() -> Batches:
        for batch in filter(len, batches):
            keys = batch[key].to_numpy()
            offsets = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(batch)]
            yield from (batch[start:end] for start, end in pairwise(offsets))

    return (
        group
        for _, group in groupby(split_by_key(), lambda batch: batch[key][0].as_py())
    )


def _release_memory() -> None:
    """Release unused memory. Workers are reused, so each pool would retain its peak allocation."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _with_valid_text(batch: pa.RecordBatch) -> pa.RecordBatch:
    if "text" not in batch.column_names:
        return batch
    try:
        batch["text"].validate(full=True)
    except pa.ArrowInvalid:
        raw_texts = batch["text"].cast(pa.binary()).to_pylist()
        valid_texts = pa.array(
            [text and text.decode(errors="replace") for text in raw_texts], pa.string()
        )
        return batch.set_column(batch.column_names.index("text"), "text", valid_texts)
    return batch
