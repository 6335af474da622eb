"""Skew-tolerant joins and unions.

In order of preference:

- `union_by_name` and aggregate: when every side reduces to one row per key. This takes a single
  shuffle, and partial aggregation handles hot keys.
- `skew_join`: when individual rows must be preserved.
- the `salting` module: when a key may have very many rows on a side that Spark cannot split.

If only a small part of a table can match, `bloom_prefilter` drops most other rows before the
shuffle.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cashtally.session import get_max_bloom_filter_words

JoinKeys = str | Sequence[str]

# At this load, the Bloom filter's false positive rate is about 25%.
_MAX_KEYS_PER_WORD = 20


def union_by_name(df: DataFrame, *others: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    for other in others:
        df = df.unionByName(other, allowMissingColumns=True)
    return df


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: JoinKeys,
    how: str = "inner",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) is always free to split skewed partitions.

    Spark only splits a skewed join if both inputs come straight from a shuffle and nothing
    downstream relies on the join's partitioning. Grouping by the join key just before or after the
    join silently disables the optimisation. Also joining on the key's hash prevents both cases.
    Inner joins split on either side; left, semi and anti joins on the left.

    Deduplicate first where possible: Spark detects skew by compressed size, so it misses skew
    caused by exact duplicates.
    """
    keys = _validate_join_keys(on, left, right)
    if nulls_match:
        keyed_dfs = (
            side.withColumn("_key", F.struct(*keys)).drop(*keys)
            for side in (left, right)
        )
        return skew_join(*keyed_dfs, "_key", how).select("_key.*", "*").drop("_key")
    left, right = (
        side.withColumn("_hash", F.xxhash64(*keys)) for side in (left, right)
    )
    return left.join(right, ["_hash", *keys], how).drop("_hash")


def bloom_prefilter(df: DataFrame, keys_df: DataFrame, on: JoinKeys) -> DataFrame:
    """Filter `df` to rows whose key may occur in `keys_df`, treating nulls as equal.

    Only a Bloom filter of bounded size is broadcast, in which each key sets three bits of one
    word. At five keys per word, the false positive rate is about 1%. It rises with more keys, but
    there are never false negatives.
    """
    return df.join(*_build_bloom_filter(df, keys_df, on), "semi")


def sparse_join(left: DataFrame, right: DataFrame, on: JoinKeys, how: str) -> DataFrame:
    """Run a left or anti join optimised for wide `left` rows that mostly have no match.

    Rows ruled out by a Bloom filter bypass the shuffle, unless `right` is too large for the filter
    to be selective. Both inputs are read more than once, so they should be materialised.
    """
    if right.count() > _MAX_KEYS_PER_WORD * get_max_bloom_filter_words(
        left.sparkSession
    ):
        return skew_join(left, right, on, how)
    bloom_filter, might_match = _build_bloom_filter(left, right, on)
    joined = skew_join(left.join(bloom_filter, might_match, "semi"), right, on, how)
    return union_by_name(left.join(bloom_filter, might_match, "anti"), joined)


def filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return exactly the rows whose key is in `keys_df`, which should be distinct and selective."""
    on = keys_df.columns
    return skew_join(
        bloom_prefilter(df, keys_df, on), keys_df, on, "semi", nulls_match=True
    )


def _build_bloom_filter(
    df: DataFrame, keys_df: DataFrame, on: JoinKeys
) -> tuple[DataFrame, Column]:
    """Return the broadcast Bloom filter words and the join condition that tests membership."""
    key_hash = F.xxhash64(*_validate_join_keys(on, df, keys_df))
    word_index = F.pmod(key_hash, get_max_bloom_filter_words(df.sparkSession))
    bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (32, 40, 48)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), pos)
        for pos in bit_positions
    )
    mask = reduce(Column.bitwiseOR, bits)
    words = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    return F.broadcast(words), (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )


def _validate_join_keys(on: JoinKeys, left: DataFrame, right: DataFrame) -> list[str]:
    """Check that each join key has the same type on both sides and return the keys as a list.

    Equal values of different types hash differently and would not match.
    """
    keys = [on] if isinstance(on, str) else list(on)
    for key in keys:
        data_types = {
            side.schema[key].dataType.simpleString() for side in (left, right)
        }
        if len(data_types) > 1:
            raise TypeError(
                f"join key {key} has two types: {' and '.join(sorted(data_types))}"
            )
    return keys
