"""Salted joins for key skew that Spark cannot handle automatically.

Adaptive query execution (AQE) splits neither the right side of a left join nor a full join, and it
cannot detect that a small partition will fan out. This module finds hot keys by sampling and salts
only those keys.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashtally.functions.columns import present
from cashtally.operators.joins import JoinKeys, skew_join, union_by_name
from cashtally.operators.skew import estimate_skewed_keys, materialize_for_broadcast
from cashtally.session import materialize_all, get_rows_per_task

# Joins a left and a right DataFrame on predefined keys; the string is the join type.
JoinFunction = Callable[[DataFrame, DataFrame, str], DataFrame]

# A salt bucket fans out with each replicated row, so keep it well below the rows-per-task target.
_SALT_BUCKETS_PER_TASK = 64


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    *,
    right_by: Sequence[str],
    left_by: Sequence[str] | None = None,
) -> DataFrame:
    """Run an inner, left or full equi-join, salting hot keys to spread them across tasks.

    `right_by` and `left_by` are each side's sampling columns. The left side is not salted if
    `left_by` is None.
    """
    left_hot_keys = None if left_by is None else find_hot_keys(left, keys, left_by)
    return salted_join_with_hot_keys(
        left, right, keys, how, left_hot_keys, find_hot_keys(right, keys, right_by)
    )


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], sample_by: Sequence[str]
) -> DataFrame | None:
    """Return a broadcast table of keys estimated to need multiple salt buckets, or None."""
    rows_per_bucket = get_rows_per_task(df.sparkSession) // _SALT_BUCKETS_PER_TASK
    return materialize_for_broadcast(
        estimate_skewed_keys(df, keys, sample_by, rows_per_bucket)
    )


def salted_join_with_hot_keys(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    left_hot_keys: DataFrame | None,
    right_hot_keys: DataFrame | None,
) -> DataFrame:
    """Run a salted join using precomputed results from `find_hot_keys`.

    A hot key's rows are hashed into salt buckets, and the other side's rows for that key are
    replicated to every bucket.
    """
    salt_cols = []
    if right_hot_keys is not None:
        right, left = _salt_and_replicate(right, left, right_hot_keys, keys, "_right")
        salt_cols.append("_right")
    if left_hot_keys is not None:
        left, right = _salt_and_replicate(left, right, left_hot_keys, keys, "_left")
        salt_cols.append("_left")

    # Spark underestimates aggregated tables, and a broadcast would put all buckets in one task.
    joined = skew_join(left, right.hint("merge"), [*keys, *salt_cols], how)
    for salt_col in salt_cols:
        # A hot key always has rows, so a replica in an empty bucket is not truly unmatched.
        joined = joined.filter(
            F.col(f"{salt_col}_found") | F.isnull(f"{salt_col}_count")
        )
        joined = joined.drop(salt_col, f"{salt_col}_found", f"{salt_col}_count")
    return joined


def apply_with_skew_handling(
    plan: Callable[..., DataFrame],
    tables: Sequence[DataFrame],
    key: JoinKeys,
    census: DataFrame,
) -> DataFrame:
    """Run `plan(join, *tables)`, whose aggregations and joins must all include `key`.

    Rows with non-skewed keys are shuffled once, and the entire plan reuses that partitioning.
    Keys that are hot in `census` run through the plan separately, with salted joins. Keys
    containing a null cause no fan-out and are never treated as hot; an additional key column can
    distribute those rows.
    """
    keys = [key] if isinstance(key, str) else list(key)

    def join_unsalted(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
        return left.join(right.hint("merge"), keys, how)

    def join_salted(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
        return salted_join(
            *materialize_all(left, right), keys, how, left_by=(), right_by=()
        )

    hot_keys = find_hot_keys(census.filter(present(*keys)), keys, ())
    if hot_keys is None:
        return plan(join_unsalted, *(df.repartition(*keys) for df in tables))

    def filter_by_hot_keys(df: DataFrame, how: str) -> DataFrame:
        return df.join(hot_keys, keys, how)

    return union_by_name(
        plan(
            join_unsalted,
            *(filter_by_hot_keys(df, "anti").repartition(*keys) for df in tables),
        ),
        plan(join_salted, *(filter_by_hot_keys(df, "semi") for df in tables)),
    )


def _salt_and_replicate(
    skewed_df: DataFrame,
    other_df: DataFrame,
    hot_keys: DataFrame,
    keys: Sequence[str],
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Hash `skewed_df` into per-key salt buckets and replicate `other_df` to each of them."""
    num_buckets = F.coalesce("_pieces", F.lit(1))
    row_hash = F.xxhash64(*skewed_df.columns)
    salted = skewed_df.join(hot_keys, list(keys), "left").select(
        *skewed_df.columns,
        # Null keys never match, so their rows can go to any partition.
        F.when(present(*keys), F.pmod(row_hash, num_buckets))
        .otherwise(row_hash)
        .alias(salt_col),
        F.lit(True).alias(f"{salt_col}_found"),
    )
    replicated = (
        other_df.join(hot_keys, list(keys), "left")
        .withColumn(salt_col, F.explode(F.sequence(F.lit(0), num_buckets - 1)))
        .withColumnRenamed("_pieces", f"{salt_col}_count")
    )
    return salted, replicated
