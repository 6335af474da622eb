"""A table sorted by hash code so that point lookups can use Parquet data skipping."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashtally.operators.joins import bloom_prefilter
from cashtally.session import materialize_with_count
from cashtally.sinks.tables import BatchTable

# Above this many codes, a Bloom filter replaces predicate pushdown and scans the whole partition.
_MOST_NAMED_CODES = 512
# Within a batch, rows whose codes share this many leading bits are written to the same file.
_RANGE_BITS = 12


class Codes(NamedTuple):
    """Distinct hash codes, materialized in `table`. Small sets are also collected into `named`."""

    table: DataFrame
    named: list[int] | None

    @classmethod
    def of(cls, df: DataFrame) -> "Codes":
        """Build from the distinct values of the `code` column."""
        codes_df, count = materialize_with_count(df.select("code").distinct())
        if count > _MOST_NAMED_CODES:
            return cls(codes_df, None)
        return cls(
            codes_df, sorted(code for (code,) in codes_df.collect()) if count else []
        )


class LookupTable(BatchTable):
    """A table keyed by a 64-bit `code`. A lookup reads one small page per batch of any size."""

    write_options = {"parquet.page.row.count.limit": "128"}

    def restart(self, df: DataFrame) -> None:
        """Overwrite the whole table with `df` as batch 0."""
        clustered_df = self._arranged(df.withColumn("batch_id", F.lit(0)))
        writer = clustered_df.write.options(
            partitionOverwriteMode="static", **self.write_options
        )
        writer.parquet(
            self.path, mode="overwrite", partitionBy=[self.partition, "batch_id"]
        )

    def find(self, partition: str, codes: Codes) -> DataFrame:
        """Return all rows in `partition` for `codes` and for any Bloom filter false positives."""
        if codes.named is None:
            return bloom_prefilter(self.read([partition]), codes.table, "code")
        return self.read([partition]).filter(
            _build_or_predicate(codes.named) if codes.named else "false"
        )

    def _arranged(self, df: DataFrame) -> DataFrame:
        return (
            df.withColumn("_range", F.shiftright("code", 64 - _RANGE_BITS))
            .hint("rebalance", self.partition, "_range")
            .drop("_range")
            .sortWithinPartitions(self.partition, "batch_id", "code")
        )


def _build_or_predicate(codes: Sequence[int]) -> str:
    """Build a balanced OR tree of equalities, as a long IN list skips pages only by its min/max."""
    if len(codes) == 1:
        return f"code = {codes[0]}L"
    middle = len(codes) // 2
    return f"({_build_or_predicate(codes[:middle])} OR {_build_or_predicate(codes[middle:])})"
