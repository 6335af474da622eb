"""Result tables stored as Parquet under an output directory.

New rows are staged next to the target table or partition and replace it only after all tasks have
succeeded. Each table supports one writer at a time.
"""

from collections.abc import Callable, Collection, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, date, datetime
from typing import ClassVar, Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from cashtally import files
from cashtally.operators.joins import skew_join, union_by_name
from cashtally.session import resolve_output_dir

PartitionValue = date | int | str

# Append a table name to get the config key for a SQL constraint that all its rows must satisfy.
CONSTRAINT_CONF_PREFIX = "spark.cashtally.require."

_REAL_ROW_FLAG = "_real"
_MOST_BATCH_FOLDERS = 64


def overwrite_table(df: DataFrame, out_dir: str | None, name: str) -> DataFrame:
    """Overwrite table `name` with `df`, even if it is empty, and return the stored table.

    If the write fails, for example on a constraint violation (see `CONSTRAINT_CONF_PREFIX`), the
    table is unchanged. Otherwise the previous version is archived under `_replaced/<name>/<time>`
    for auditing and rollback.
    """
    spark = df.sparkSession
    out_dir = resolve_output_dir(df.sparkSession, out_dir)
    path = f"{out_dir}/{name}"
    with files.working_folder(spark, f"{out_dir}/_writing-{name}-") as staging_dir:
        _enforce_constraints(df, name).write.parquet(f"{staging_dir}/rows")
        with _set_aside(spark, path, f"{out_dir}/_replaced/{name}"):
            files.move(spark, f"{staging_dir}/rows", path)
    return spark.read.schema(df.schema).parquet(path)


def _enforce_constraints(df: DataFrame, name: str) -> DataFrame:
    """Add a check that fails the write if a row violates the table's configured constraint."""
    condition = df.sparkSession.conf.get(CONSTRAINT_CONF_PREFIX + name, None)
    if condition is None:
        return df
    error_expr = F.raise_error(f"a row of {name} breaks: {condition}")
    first_col = df.columns[0]
    return df.withColumn(
        first_col, F.when(F.expr(condition), F.col(first_col)).otherwise(error_expr)
    )


@contextmanager
def _set_aside(spark: SparkSession, path: str, editions: str) -> Iterator[None]:
    """Archive the table at `path`, if any, under `editions`; restore it if the block fails."""
    backup_path = f"{editions}/{datetime.now(UTC):%Y%m%dT%H%M%S.%f}"
    if table_exists := files.exists(spark, path):
        files.move(spark, path, backup_path)
    try:
        yield
    except BaseException:
        if table_exists:
            files.move(spark, backup_path, path)
        raise


@dataclass(frozen=True)
class PartitionedTable:
    """A table partitioned by a non-null date or bucket number and updated by partition.

    Partition values have low cardinality at any table size, so they are handled as sets of strings.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition: str
    subpartitions: ClassVar[tuple[str, ...]] = ()
    write_options: ClassVar[dict[str, str]] = {}

    @classmethod
    def like(
        cls, df: DataFrame, out_dir: str | None, name: str, partition: str
    ) -> Self:
        """Open table `name`, which may not exist yet, with the schema of `df`."""
        spark = df.sparkSession
        path = f"{resolve_output_dir(spark, out_dir)}/{name}"
        table = cls(spark, path, df.schema.toNullable(), partition)
        table._finish_rewrites()
        return table

    def partitions(self) -> list[str]:
        """Return the existing partition values as strings, in lexicographic order."""
        partition_dirs = files.find(self.spark, self._folder("*"))
        return [partition_dir.partition("=")[2] for partition_dir in partition_dirs]

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values in `df`."""
        return {value for (value,) in df.select(self._label).distinct().collect()}

    def read(self, partitions: Iterable[PartitionValue] | None = None) -> DataFrame:
        """Read the table. If `partitions` is given, only their files are listed and scanned."""
        if partitions is None:
            paths = [self.path] if files.exists(self.spark, self.path) else []
        else:
            paths = [self._folder(value) for value in self._stored(partitions)]
        if not paths:
            return self._no_rows()
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*paths).to(self.schema)

    def replace_partitions(
        self,
        df: DataFrame,
        target_partitions: Iterable[PartitionValue] = (),
        keep: Column | None = None,
    ) -> set[str]:
        """Dynamically overwrite the partitions present in `df` and return those written.

        Only rows matching `keep` are written. To avoid stale data, a partition is truncated if all
        its rows are filtered out, or if it is in `target_partitions` and receives no rows.
        """
        keep = F.lit(True) if keep is None else keep
        partition_cols = [self.partition, *self.subpartitions]
        observation = Observation()
        (
            self._arranged(df)
            .observe(
                observation,
                F.collect_set(self._label).alias("offered"),
                F.collect_set(F.when(keep, self._label)).alias("written"),
            )
            .filter(keep)
            .select(*self.schema.fieldNames())
            .write.options(partitionOverwriteMode="dynamic", **self.write_options)
            .parquet(self.path, mode="overwrite", partitionBy=partition_cols)
        )
        metrics = observation.get
        written_partitions = set(metrics["written"])
        for value in {
            *self._stored([*target_partitions, *metrics["offered"]])
        } - written_partitions:
            self._no_rows().drop(*partition_cols).write.parquet(
                self._folder(value), mode="overwrite"
            )
        return written_partitions

    def rewrite(self, df: DataFrame, partitions: Collection[PartitionValue]) -> None:
        """Overwrite `partitions` with `df`, which is derived from their current contents.

        If the job crashes while Spark swaps the directories, `df` cannot be recomputed. It is
        therefore saved to a redo log first, so the next job to open the table can finish the swap.
        """
        if not self._stored(partitions):
            if partitions:
                self.replace_partitions(df)
            return
        # Add a placeholder row per partition so the swap truncates those left without rows.
        values = F.explode(F.lit([str(value) for value in partitions])).alias(
            self.partition
        )
        placeholders = self.spark.range(1, numPartitions=1).select(values)
        placeholders = placeholders.select(
            F.col(self.partition).cast(self.schema[self.partition].dataType)
        )
        staged_df = union_by_name(
            df.to(self.schema).withColumn(_REAL_ROW_FLAG, F.lit(True)), placeholders
        )
        with files.working_folder(self.spark, f"{self.path}.redo/") as redo_dir:
            staged_df.write.parquet(f"{redo_dir}/rows")
            with files.working_folder(self.spark, f"{redo_dir}/swapping-"):
                self._swap_in(self._saved_rows(redo_dir))

    def replace_keys(
        self, keys_df: DataFrame, df: DataFrame, partitions: Collection[PartitionValue]
    ) -> None:
        """In `partitions`, replace rows matching the distinct `keys_df` (null-safe) with `df`."""
        if self._stored(partitions):
            unmatched_df = skew_join(
                self.read(partitions),
                keys_df,
                keys_df.columns,
                "anti",
                nulls_match=True,
            )
            df = unmatched_df.unionByName(df)
        self.rewrite(df, partitions)

    def upsert(self, df: DataFrame, *key_cols: str) -> set[str]:
        """Upsert `df` and return the affected partitions. A key must never change partition."""
        if not self.partitions():
            return self.replace_partitions(df)
        df.persist()
        try:
            affected_partitions = self.partitions_of(df)
            self.replace_keys(df.select(*key_cols), df, affected_partitions)
        finally:
            df.unpersist()
        return affected_partitions

    @property
    def _label(self) -> Column:
        return F.col(self.partition).cast("string")

    def _arranged(self, df: DataFrame) -> DataFrame:
        """Rebalance by the partition column to avoid small files and split oversized partitions."""
        return df.hint("rebalance", self.partition)

    def _finish_rewrites(self) -> None:
        for name in files.find(self.spark, f"{self.path}.redo/*"):
            redo_dir = f"{self.path}.redo/{name}"
            swap_markers = files.find(self.spark, f"{redo_dir}/swapping-*")
            if swap_markers and not files.exists(self.spark, f"{redo_dir}/finished"):
                self._swap_in(self._saved_rows(redo_dir))
                files.touch(self.spark, f"{redo_dir}/finished")

    def _saved_rows(self, redo_dir: str) -> DataFrame:
        schema = StructType([*self.schema, StructField(_REAL_ROW_FLAG, BooleanType())])
        return self.spark.read.schema(schema).parquet(f"{redo_dir}/rows")

    def _swap_in(self, staged_df: DataFrame) -> None:
        self.replace_partitions(staged_df, keep=F.col(_REAL_ROW_FLAG))

    def _stored(self, partitions: Iterable[PartitionValue]) -> list[str]:
        requested = set(map(str, partitions))
        return sorted(requested.intersection(self.partitions())) if requested else []

    def _folder(self, value: PartitionValue) -> str:
        return f"{self.path}/{self.partition}={value}"

    def _no_rows(self) -> DataFrame:
        null_cols = (
            F.lit(None).cast(field.dataType).alias(field.name) for field in self.schema
        )
        return self.spark.range(0).select(*null_cols).limit(0)


class BatchTable(PartitionedTable):
    """A table for streaming appends, with each partition subpartitioned by `batch_id`."""

    subpartitions = ("batch_id",)

    def append(
        self,
        df: DataFrame,
        batch_id: int,
        compact: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> set[str]:
        """Append a micro-batch, overwriting any earlier attempt; return the partitions written.

        Earlier batches are never replayed, so a partition with too many is compacted by merging
        them under the previous batch's ID, which limits its file count. `compact` can then reduce
        the rows within each `batch_id`.
        """
        written_partitions = self.replace_partitions(
            df.withColumn("batch_id", F.lit(batch_id))
        )
        if batch_id >= _MOST_BATCH_FOLDERS:
            to_compact = [
                value
                for value in written_partitions
                if self._batches(value) > _MOST_BATCH_FOLDERS
            ]
            merged_id = F.greatest("batch_id", F.lit(batch_id - 1))
            merged_df = self.read(to_compact).withColumn("batch_id", merged_id)
            self.rewrite(compact(merged_df), to_compact)
        return written_partitions

    def _batches(self, value: str) -> int:
        return len(files.find(self.spark, f"{self._folder(value)}/batch_id=*"))

    def _swap_in(self, staged_df: DataFrame) -> None:
        """Overwrite whole partitions, as a dynamic overwrite would leave old batch directories."""
        for value in self.partitions_of(staged_df):
            df = self._arranged(
                staged_df.filter(F.col(_REAL_ROW_FLAG) & (self._label == value))
            )
            writer = df.drop(self.partition, _REAL_ROW_FLAG).write.options(
                **self.write_options
            )
            writer.parquet(
                self._folder(value), mode="overwrite", partitionBy="batch_id"
            )
