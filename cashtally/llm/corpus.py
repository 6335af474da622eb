"""Corpus table readers, document keys and size-limited training samples."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cashtally.operators.joins import skew_join
from cashtally.session import materialize

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def read_corpus(
    spark: SparkSession, directory: str, table: str = "documents"
) -> DataFrame:
    """Read the `documents`, `labels` or `benchmark` Parquet table from `directory`."""
    return spark.read.parquet(f"{directory}/{table}.parquet")


def pick(df: DataFrame, *names: str) -> DataFrame:
    """Select the first column with each name, even if names are duplicated or differ by case."""
    positional_df = df.toDF(*(f"_{index}" for index in range(len(df.columns))))
    columns = {name: F.col(f"_{df.columns.index(name)}") for name in names}
    if "text" in columns:
        columns["text"] = columns["text"].cast("string")
    return positional_df.select(
        *(column.alias(name) for name, column in columns.items())
    )


def document_key() -> Column:
    """Build a non-null key that distinguishes documents with null or duplicate ids by text hash."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def in_fold(fold: int, n_folds: int) -> Column:
    """Test whether CRC-32 of the `doc_id` string modulo `n_folds` is `fold`; null for a null id."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == fold


def build_document_stubs(docs: DataFrame, *columns: str | Column) -> DataFrame:
    """Project each document to its text hash (`ticket`), text size (`bytes`) and `columns`."""
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0))
    return docs.select(
        F.xxhash64("text").alias("ticket"), n_bytes.alias("bytes"), *columns
    )


def balanced_sample(
    docs: DataFrame, stubs: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    """Return a stratified sample of distinct (`ticket`, `label`, `text`) rows.

    `stubs` holds the stubs of the eligible `docs`, each with a `label`. Labels with enough rows are
    about equally represented. The sample has at most `max_rows` untruncated texts totalling at most
    `max_bytes`. Sampling is by text hash, so it is independent of ids, row order and partitioning.
    """
    stubs = stubs.filter(F.col("bytes") <= max_bytes).select("ticket", "label", "bytes")
    stubs = materialize(stubs.distinct())
    expected_rank = (F.col("ticket") / 2.0**64 + 0.5) * F.col("count")
    candidates = (
        skew_join(stubs, stubs.groupBy("label").count(), "label")
        .filter(expected_rank <= max_rows)
        .orderBy(expected_rank, "ticket", "label")
        .limit(max_rows)
        .toArrow()
    )
    within_budget = candidates.filter(
        candidates["bytes"].to_numpy().cumsum() <= max_bytes
    )
    sampled_keys = docs.sparkSession.createDataFrame(
        within_budget.select(["ticket", "label"])
    )
    return (
        build_document_stubs(docs, "text")
        .drop("bytes")
        .join(F.broadcast(sampled_keys), "ticket")
        .distinct()
    )
