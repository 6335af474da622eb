"""Queries that run each operator on the corpus in a folder and return one row per document.

Large outputs are reduced to SHA-256 digests so that runs can be compared cheaply.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cashtally.llm import bpe
from cashtally.llm.corpus import in_fold, pick, read_corpus
from cashtally.llm.decontamination import measure_contamination
from cashtally.llm.language import fit_language_model, identify_languages
from cashtally.llm.lattice import Pieces
from cashtally.llm.lm_scoring import score_documents
from cashtally.llm.phrase_index import PhraseIndex
from cashtally.llm.pii import detect_pii
from cashtally.llm.pii_labelers import PII_KINDS
from cashtally.llm.repetition import evaluate_quality
from cashtally.llm.secret_scan import BASE_RULES, find_secrets
from cashtally.llm.simhash import near_duplicate_groups
from cashtally.llm.spans import span_list
from cashtally.llm.token_counts import (
    TokenCounter,
    apply_edits,
    count_tokens,
    build_replacement_edits,
)
from cashtally.llm.toxicity import (
    DEFAULT_THRESHOLD,
    fit_toxicity,
    flag_toxic,
    tune_language_thresholds,
    score_toxicity,
)
from cashtally.session import materialize

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
PIECES_FILE = "piece_bpe_32k.model"

# Regex replacements that strip runs of decorative symbols and mask long numbers with a placeholder.
CLEANUP_REPLACEMENTS = {r"[!#$%&*]{2,}+": "", r"[0-9]{12,}+": "[NUMBER]"}


def bpe_round_trip(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Encode and decode each text, returning `n_tokens`, `ids_sha256` and `decoded_sha256`."""
    return tokenize_and_verify(read_corpus(spark, folder), tokenizers).drop("tokens")


def tokenize_and_verify(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Return each row's `n_tokens`, digests of its ids and decoded text, and packed `tokens`."""
    codec = bpe.BytePairCodec(
        bpe.read_ranks(bpe.get_tokenizer_path(RANKS_FILE, tokenizers))
    )
    return bpe.round_trip(docs, codec).select(
        "doc_id",
        "n_tokens",
        F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "tokens",
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex `fingerprint` and the smallest id among its near-duplicates."""
    groups = near_duplicate_groups(read_corpus(spark, folder))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return counts per base secret kind, a digest of the base spans, and all `spans`."""
    kinds = [rule.kind for rule in BASE_RULES]
    base_spans = F.filter("spans", lambda span: span.kind.isin(kinds))
    return _build_span_report(
        find_secrets(read_corpus(spark, folder)), base_spans, kinds
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity `score`, with a fifth of the labels `held_out` from training.

    `predicted` uses the global default threshold, and `flagged` uses a per-language threshold.
    """
    docs = read_corpus(spark, folder)
    held_out = in_fold(0, 5)
    train_labels = pick(read_corpus(spark, folder, "labels"), "doc_id", "toxic").filter(
        ~held_out
    )
    scored_df = materialize(
        score_toxicity(docs, fit_toxicity(docs, train_labels), ["doc_id", "lang"])
    )
    return flag_toxic(
        scored_df, tune_language_thresholds(scored_df, train_labels)
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        "threshold",
        "flagged",
    )


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Return `lang_pred` and its `score`, with a quarter of the corpus `held_out` from training."""
    docs = pick(read_corpus(spark, folder), "doc_id", "text", "lang")
    held_out = in_fold(2, 4)
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def personal_data_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return counts per base PII kind, a digest of the base spans, and all `spans`."""
    kinds = [kind.name for kind in PII_KINDS if kind.base]
    base_spans = F.filter("spans", lambda span: span.base)
    return _build_span_report(detect_pii(read_corpus(spark, folder)), base_spans, kinds)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's length and repetition metrics, and whether it is `kept`."""
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluate_quality(read_corpus(spark, folder)).select(
        "doc_id",
        *count_columns,
        "base_failed",
        "kept",
        "covered_fraction",
        "longest_repeat",
    )


def lattice_scores(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each text's log10 probability, with a seventh of texts `held_out` from training."""
    pieces = Pieces.load(bpe.get_tokenizer_path(PIECES_FILE, tokenizers))
    docs = pick(read_corpus(spark, folder), "doc_id", "text").withColumn(
        "held_out", in_fold(2, 7)
    )
    return score_documents(
        docs, pieces, ~F.col("held_out"), keep=["doc_id", "held_out"]
    )


def edited_token_counts(
    spark: SparkSession,
    folder: str,
    clean_up: Mapping[str, str] = CLEANUP_REPLACEMENTS,
    tokenizers: str | None = None,
) -> DataFrame:
    """Count tokens before (`n_tokens`) and after (`n_tokens_edited`) applying `clean_up`."""
    counter = TokenCounter(
        bpe.read_ranks(bpe.get_tokenizer_path(RANKS_FILE, tokenizers))
    )
    edits = F.concat(
        *(build_replacement_edits(F.col("text"), *rule) for rule in clean_up.items())
    )
    counts_df = count_tokens(read_corpus(spark, folder), counter)
    counts_df = counts_df.withColumns({"edits": edits, "before": F.col("n_tokens")})
    return apply_edits(counts_df, counter, keep=["doc_id", "before"]).select(
        "doc_id",
        F.col("before").alias("n_tokens"),
        F.col("n_tokens").alias("n_tokens_edited"),
        "n_edits",
        "n_recounted_chars",
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's `benchmark` overlap, matched-item digest and contamination flag."""
    index = PhraseIndex.build(read_corpus(spark, folder))
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return measure_contamination(index, read_corpus(spark, folder, "benchmark")).select(
        "key.doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
        "n_near",
    )


def _build_span_report(
    findings: DataFrame, base_spans: Column, kinds: Sequence[str]
) -> DataFrame:
    def count_spans(kind: str) -> Column:
        return F.size(F.filter(base_spans, lambda span: span.kind == kind)).cast("long")

    return findings.select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in kinds),
        F.sha2(span_list(base_spans), 256).alias("base_sha256"),
        span_list(F.col("spans")).alias("spans"),
    )
