"""Toxicity scoring with a small convolutional network and per-language thresholds."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashtally.llm.batches import append_computed_columns
from cashtally.llm.convnet import ConvNet, hash_words
from cashtally.llm.corpus import balanced_sample, pick, build_document_stubs
from cashtally.operators.joins import skew_join
from cashtally.session import materialize

DEFAULT_THRESHOLD = 0.5
_THRESHOLD_STEPS = 100


def fit_toxicity(
    docs: DataFrame,
    labels_df: DataFrame,
    max_rows: int = 12_000,
    max_bytes: int = 48 << 20,
) -> ConvNet:
    """Train a classifier on the documents labelled 1 or 0 in `labels_df` (`doc_id`, `toxic`).

    Samples at most `max_rows` distinct, untruncated texts totalling at most `max_bytes`, with the
    classes as balanced as the data allows. Null IDs and labels are ignored, and a document with
    conflicting labels counts as toxic. If only one class is present, the model returns a constant
    score for that class.
    """

    def compute(texts: pa.Array) -> dict:
        return {"words": hash_words(texts)}

    docs = pick(docs, "doc_id", "text")
    stubs_df = skew_join(
        build_document_stubs(docs, "doc_id"), _aggregate_labels(labels_df), "doc_id"
    )
    sample_df = balanced_sample(docs, stubs_df, max_rows, max_bytes)
    examples = append_computed_columns(
        sample_df, compute, "words array<int>", ["ticket", "label"]
    ).toArrow()
    examples = examples.sort_by([("ticket", "ascending"), ("label", "ascending")])
    return ConvNet.fit(examples["words"].combine_chunks(), examples["label"].to_numpy())


def score_toxicity(
    docs: DataFrame, model: ConvNet, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return each row's `keep` columns and a toxicity `score` in [0, 1] based only on its text.

    Null or empty text is scored as out-of-vocabulary text, and long text is not truncated. Rows are
    processed independently, so null IDs and duplicate rows are preserved. Empty input gives empty
    output.
    """

    def compute(texts: pa.Array) -> dict:
        return {"score": model.scores(hash_words(texts))}

    return append_computed_columns(docs, compute, "score double", keep)


def tune_language_thresholds(
    scored_df: DataFrame, labels_df: DataFrame, min_toxic: int = 20
) -> DataFrame:
    """Find the `threshold` per `lang`, in steps of 0.01, with the best F1 on all labelled rows.

    Ties go to the threshold closest to the default, then to the lower one. Null languages and
    languages with fewer than `min_toxic` toxic rows are excluded.
    """
    histogram_df = (
        skew_join(
            pick(scored_df, "doc_id", "lang", "score"),
            _aggregate_labels(labels_df),
            "doc_id",
        )
        .filter(F.isnotnull("lang"))
        .groupBy("lang", F.floor(F.col("score") * _THRESHOLD_STEPS).alias("bin"))
        .agg(F.sum("label").alias("toxic"), F.count("*").alias("rows"))
    )
    is_flagged = (F.col("bin") >= F.col("step")).cast("int")
    true_positives = F.sum(is_flagged * F.col("toxic"))
    predicted_positives = F.sum(is_flagged * F.col("rows"))
    f1 = F.try_divide(2 * true_positives, predicted_positives + F.sum("toxic"))
    distance_from_default = F.abs(F.col("step") - DEFAULT_THRESHOLD * _THRESHOLD_STEPS)
    best_step = F.min_by("step", F.struct(-F.col("f1"), distance_from_default, "step"))
    return (
        histogram_df.withColumn(
            "step", F.explode(F.sequence(F.lit(1), F.lit(_THRESHOLD_STEPS - 1)))
        )
        .groupBy("lang", "step")
        .agg(f1.alias("f1"), F.sum("toxic").alias("toxic"))
        .filter(F.col("toxic") >= min_toxic)
        .groupBy("lang")
        .agg((best_step / _THRESHOLD_STEPS).alias("threshold"))
    )


def flag_toxic(scored_df: DataFrame, thresholds_df: DataFrame) -> DataFrame:
    """Add each row's language `threshold` (or the default) and `flagged` (`score >= threshold`)."""
    threshold = F.coalesce("threshold", F.lit(DEFAULT_THRESHOLD))
    # Materialize the thresholds so Spark has size statistics to decide whether to broadcast them.
    joined_df = skew_join(
        scored_df.drop("threshold"), materialize(thresholds_df), "lang", "left"
    )
    return joined_df.withColumns(
        {"threshold": threshold, "flagged": F.col("score") >= threshold}
    )


def _aggregate_labels(labels_df: DataFrame) -> DataFrame:
    return (
        pick(labels_df, "doc_id", "toxic")
        .dropna()
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("boolean")).cast("int").alias("label"))
    )
