"""Sample-based skew detection, so that only skewed groups incur the cost of splitting.

Sampling affects how work is partitioned, never which rows are returned. The sample is a filter on
a hash of the `sample_by` columns, which Spark pushes down to the scan through any aggregation
grouped by them.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cashtally.operators.joins import skew_join
from cashtally.session import materialize_with_count

SAMPLES_PER_SPLIT = 16

# Bounds the size of every table this module broadcasts. If the data needs more splits than this,
# the splits grow instead; no rows are dropped.
MAX_SPLITS = 1 << 20


def estimate_skewed_keys(
    df: DataFrame, keys: Sequence[str], sample_by: Sequence[str], rows_per_split: int
) -> DataFrame:
    """Return the largest groups that need multiple splits, with the split count as `_pieces`.

    If `sample_by` is empty, sampling is random, so exact duplicate rows are counted too.
    """
    num_splits = F.least(F.floor(F.count("*") / SAMPLES_PER_SPLIT), F.lit(MAX_SPLITS))
    sizes = (
        _sample_by_hash(df, sample_by, rows_per_split, seed=0)
        .groupBy(*keys)
        .agg(num_splits.alias("_pieces"))
    )
    return _get_largest_groups(sizes.filter(F.col("_pieces") > 1), "_pieces")


def compute_range_boundaries(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    sample_by: Sequence[str],
    rows_per_split: int,
    seed: int,
) -> DataFrame | None:
    """Return each skewed group's ascending range boundaries on `order_by` as `_cuts`.

    The result is materialized for broadcast, or None if no group needs splitting. The sample is
    first counted by key. The skewed groups' samples are then range-partitioned, and each task
    sorts its range and keeps every n-th value.
    """
    sample = _sample_by_hash(df, sample_by, rows_per_split, seed)
    sample = sample.select(*keys, F.struct(*order_by).alias("_cut"))
    sizes = sample.groupBy(*keys).agg(F.count("*").alias("_samples"))
    skewed_keys = materialize_for_broadcast(
        _get_largest_groups(
            sizes.filter(F.col("_samples") >= SAMPLES_PER_SPLIT), "_samples"
        )
    )
    if skewed_keys is None:
        return None
    sample = skew_join(sample, skewed_keys, keys, "semi", nulls_match=True)
    sample, sample_count = materialize_with_count(sample)
    stride = max(SAMPLES_PER_SPLIT, ceil(sample_count / MAX_SPLITS))
    num_partitions = ceil(
        sample_count / max(rows_per_split, stride * SAMPLES_PER_SPLIT)
    )
    row_number = F.row_number().over(
        Window.partitionBy("_range", *keys).orderBy("_cut")
    )
    return materialize_for_broadcast(
        sample.repartitionByRange(num_partitions, *keys, "_cut")
        .withColumn("_range", F.spark_partition_id())
        .withColumn("_place", row_number)
        .filter(F.col("_place") % stride == 0)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list("_cut")).alias("_cuts"))
    )


def materialize_for_broadcast(df: DataFrame) -> DataFrame | None:
    """Collect a size-bounded DataFrame and return it with a broadcast hint, or None if empty.

    Evaluating it eagerly ensures that every stage and task retry sees the same groups.
    """
    arrow_table = df.toArrow()
    if not arrow_table.num_rows:
        return None
    return F.broadcast(df.sparkSession.createDataFrame(arrow_table, df.schema))


def _get_largest_groups(groups: DataFrame, size_col: str) -> DataFrame:
    return groups.orderBy(F.desc(size_col), *groups.columns).limit(MAX_SPLITS)


def _sample_by_hash(
    df: DataFrame, sample_by: Sequence[str], rows_per_split: int, seed: int
) -> DataFrame:
    sampling_interval = max(rows_per_split // SAMPLES_PER_SPLIT, 2)
    if not sample_by:
        return df.sample(1 / sampling_interval, seed)
    return df.filter(F.xxhash64(F.lit(seed), *sample_by) % sampling_interval == 0)
