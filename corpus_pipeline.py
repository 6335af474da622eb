"""Five-stage pipeline that turns raw documents into training tokens, materializing each output.

Each stage takes the Spark session, the documents and the corpus directory. All but the last return
the `documents` columns and drop any extra input columns. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashtally.llm.corpus import DOCUMENT_COLUMNS, read_corpus
from cashtally.llm.decontamination import drop_contaminated
from cashtally.llm.queries import tokenize_and_verify
from cashtally.llm.repetition import evaluate_quality
from cashtally.llm.secret_scan import mask_secrets
from cashtally.llm.simhash import drop_near_duplicates
from cashtally.session import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, too short or too repetitive."""
    return (
        evaluate_quality(docs, keep=DOCUMENT_COLUMNS)
        .filter("kept")
        .select(*DOCUMENT_COLUMNS)
    )


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest ID per group."""
    return drop_near_duplicates(docs, keep=DOCUMENT_COLUMNS)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% overlap with `benchmark`. Rows with null text are kept."""
    return drop_contaminated(
        docs, read_corpus(spark, sf_dir, "benchmark"), keep=DOCUMENT_COLUMNS
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets without dropping rows, recomputing `n_chars` for redacted texts only."""
    n_chars = F.when(F.col("n_secrets") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    masked_df = mask_secrets(docs, keep=DOCUMENT_COLUMNS)
    return masked_df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's packed `tokens`, with digests of the tokens and the decoded text.

    Null text is treated as an empty string.
    """
    return tokenize_and_verify(docs)


STAGES = [
    ("quality_rules", keep_good_quality),
    ("near_duplicates", keep_one_copy),
    ("decontamination", keep_uncontaminated),
    ("secret_scans", redact_secrets),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`. Each output is written as Parquet for the next to read."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
