"""Language identification using multinomial logistic regression on character n-grams.

Features are hashed and weighted by TF-IDF. Training uses FTRL-Proximal (McMahan et al., "Ad click
prediction", 2013), whose elastic-net penalty leaves most weights at exactly zero. Probabilities
are then calibrated with temperature scaling (Guo et al., 2017).
"""

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashtally.llm.arrays import run_start_mask
from cashtally.llm.batches import (
    Batches,
    append_computed_columns,
    map_batches,
    slice_batches,
)
from cashtally.llm.corpus import balanced_sample, pick, build_document_stubs
from cashtally.session import run_concurrently

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3
BUCKET_BITS = 18

# A sparse vector: the indices of the non-zero buckets, and their values.
SparseFeatures = tuple[np.ndarray, np.ndarray]

_NUM_BUCKETS = 1 << BUCKET_BITS
_GOLDEN_RATIO_HASH = np.uint32(0x9E3779B1)
_CALIBRATION_STRIDE = 5
_MIN_UPDATES = 6000


@dataclass(frozen=True)
class TrainingConfig:
    """Sample size limits, learning rate and L1/L2 regularisation strengths."""

    max_rows: int = 8000
    max_bytes: int = 32 << 20
    rate: float = 2.0
    l1: float = 0.01
    l2: float = 0.01


class NgramCounter:
    """Counts hashed n-grams of lowercased letters. Other characters are treated as spaces."""

    def __init__(self) -> None:
        # Letters beyond this code point range have no case and are left unchanged.
        characters = map(chr, range(0x20000))
        self._folded = np.array(
            [
                ord(c.lower()[0] if unicodedata.category(c)[0] in "LM" else " ")
                for c in characters
            ],
            np.uint32,
        )

    def count(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return n-gram counts in CSR layout: bucket indices, counts and per-text offsets."""
        padding = " " * (MAX_NGRAM_LENGTH - 1)
        padded = [padding + (text or "") for text in texts.to_pylist()]
        codes = np.frombuffer(
            "".join([*padded, padding]).encode("utf-32-le"), np.uint32
        )
        codes = np.where(
            codes < len(self._folded), self._folded.take(codes, mode="clip"), codes
        )

        base_keys = np.arange(len(texts) + 1) << BUCKET_BITS
        base_keys = base_keys.astype(np.min_scalar_type(base_keys[-1]))
        keys = np.tile(
            np.repeat(base_keys[:-1], list(map(len, padded))), (MAX_NGRAM_LENGTH, 1)
        )
        hashes = np.ones(keys.shape[1], np.uint32)
        for offset, row in enumerate(keys):
            hashes = (
                hashes + codes[offset : offset + len(hashes)]
            ) * _GOLDEN_RATIO_HASH
            row |= hashes >> (32 - BUCKET_BITS)
        keys = keys.ravel()
        keys.sort()
        starts = np.flatnonzero(run_start_mask(keys))
        unique_keys = keys[starts]
        counts = np.diff(starts, append=len(keys))
        return (
            (unique_keys % _NUM_BUCKETS).astype(np.int32),
            counts,
            np.searchsorted(unique_keys, base_keys),
        )

    def tf_idf(self, texts: pa.Array, idf: np.ndarray) -> list[SparseFeatures]:
        """Return an L2-normalised TF-IDF vector for each text, using sublinear term frequency."""
        buckets, counts, offsets = self.count(texts)
        values = (1 + np.log(counts, dtype=np.float32)) * idf[buckets]
        values /= np.repeat(
            np.sqrt(np.add.reduceat(values**2, offsets[:-1])), np.diff(offsets)
        )
        return [
            (buckets[start:end], values[start:end]) for start, end in pairwise(offsets)
        ]


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier.

    `rows` maps each bucket to its row in `weights`. Buckets whose weights are all zero share row 0.
    """

    languages: list[str]
    counter: NgramCounter
    idf: np.ndarray
    rows: np.ndarray
    weights: np.ndarray
    temperature: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the calibrated probability of each language for each text."""
        logits = [
            values @ self.weights.take(self.rows.take(buckets), axis=0)
            for buckets, values in self.counter.tf_idf(texts, self.idf)
        ]
        return _softmax(np.array(logits, np.float64) / self.temperature)


def fit_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a language classifier on rows with a non-null `lang` and a letter in `text`.

    Document frequencies are computed over all such rows. The weights and temperature are fitted on
    a language-balanced sample of untruncated texts, within the size limits in `config`.
    """
    counter = NgramCounter()
    docs = pick(docs, "text", "lang").filter(
        F.isnotnull("lang") & F.col("text").rlike(r"\p{L}")
    )
    stubs = build_document_stubs(docs, F.col("lang").cast("string").alias("label"))
    idf, sample = run_concurrently(
        docs.sparkSession,
        [
            lambda: _compute_idf(docs, counter),
            lambda: balanced_sample(
                docs, stubs, config.max_rows, config.max_bytes
            ).toArrow(),
        ],
    )
    sample = sample.sort_by([("ticket", "ascending"), ("label", "ascending")])
    batches = slice_batches(sample.to_batches())
    vectors = [
        vector for batch in batches for vector in counter.tf_idf(batch["text"], idf)
    ]
    languages, labels = np.unique(sample["label"].to_pylist(), return_inverse=True)

    is_holdout = np.zeros(len(labels), bool)
    for label in range(len(languages)):
        is_holdout[np.flatnonzero(labels == label)[1::_CALIBRATION_STRIDE]] = True
    examples = [(*vectors[row], labels[row]) for row in np.flatnonzero(~is_holdout)]
    weights = fit_ftrl(examples, len(languages), config)
    logits = [
        vectors[row][1] @ weights[vectors[row][0]] for row in np.flatnonzero(is_holdout)
    ]
    temperature = (
        fit_temperature(np.array(logits), labels[is_holdout]) if logits else 1.0
    )

    is_nonzero = weights.any(axis=1)
    bucket_to_row = (np.cumsum(is_nonzero) * is_nonzero).astype(np.int32)
    compact_weights = np.insert(weights[is_nonzero], 0, 0, axis=0)
    return LanguageModel(
        languages.tolist(), counter, idf, bucket_to_row, compact_weights, temperature
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Predict each row's language, returning the `keep` columns, `lang_pred` and its `score`.

    The prediction is `und` with score 0 if the text is null or has no letters, or if the model has
    no languages. Ties are broken by language name, and long text is not truncated. Rows are
    processed independently, so null ids and duplicate rows are preserved. Empty input yields no
    rows.
    """

    def predict_batch(texts: pa.Array) -> dict:
        if not model.languages:
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "score": np.zeros(len(texts)),
            }
        has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
        probs = model.probabilities(texts)
        predictions = pa.array(model.languages).take(probs.argmax(axis=1))
        return {
            "lang_pred": pc.if_else(has_letter, predictions, UNDETERMINED),
            "score": pc.if_else(has_letter, probs.max(axis=1), 0.0),
        }

    return append_computed_columns(
        docs, predict_batch, "lang_pred string, score double", keep
    )


def fit_ftrl(
    examples: Sequence[tuple[np.ndarray, np.ndarray, int]],
    n_classes: int,
    config: TrainingConfig,
) -> np.ndarray:
    """Fit a bucket-by-class weight matrix with FTRL on (buckets, values, label) examples."""
    linear, sq_grads = np.zeros((2, _NUM_BUCKETS, n_classes), np.float32)

    def solve_weights(linear: np.ndarray, grad_norms: np.ndarray) -> np.ndarray:
        thresholded = np.clip(linear, -config.l1, config.l1) - linear
        return thresholded / ((1 + grad_norms) / config.rate + config.l2)

    for step in range(max(len(examples), _MIN_UPDATES) if examples else 0):
        buckets, values, label = examples[step % len(examples)]
        active_linear = linear.take(buckets, axis=0)
        active_sq_grads = sq_grads.take(buckets, axis=0)
        grad_norms = np.sqrt(active_sq_grads)
        weights = solve_weights(active_linear, grad_norms)
        error = _softmax(values @ weights)
        error[label] -= 1
        grad = np.outer(values, error)
        active_sq_grads += grad**2
        active_linear += (
            grad - (np.sqrt(active_sq_grads) - grad_norms) / config.rate * weights
        )
        linear[buckets], sq_grads[buckets] = active_linear, active_sq_grads
    return solve_weights(linear, np.sqrt(sq_grads))


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search for the softmax temperature that minimises log loss on held-out examples.

    As in Platt scaling, the targets are smoothed to allow for one more error than was observed.
    Otherwise a perfectly classified sample would push every prediction to full confidence.
    """
    n_examples, n_classes = logits.shape
    targets = (np.eye(n_classes)[labels] * n_examples + 1 / n_classes) / (
        n_examples + 1
    )

    def log_loss(temperature: float) -> float:
        scaled = logits / temperature
        return (
            targets * (np.logaddexp.reduce(scaled, axis=1, keepdims=True) - scaled)
        ).sum()

    return float(min(np.geomspace(0.02, 50, 161), key=log_loss))


def _compute_idf(docs: DataFrame, counter: NgramCounter) -> np.ndarray:
    """Compute the smoothed inverse document frequency of each bucket.

    Each task emits one partial count per bucket. An extra bucket holds the document count.
    """

    def count_partition(batches: Batches) -> Batches:
        doc_freqs = np.zeros(_NUM_BUCKETS + 1, np.int64)
        for batch in slice_batches(batches):
            doc_freqs[:-1] += np.bincount(
                counter.count(batch["text"])[0], minlength=_NUM_BUCKETS
            )
            doc_freqs[-1] += len(batch)
        yield pa.record_batch(
            {"bucket": np.flatnonzero(doc_freqs), "docs": doc_freqs[doc_freqs > 0]}
        )

    partial_counts = map_batches(
        docs.select("text"), count_partition, "bucket long, docs long"
    )
    totals = partial_counts.groupBy("bucket").agg(F.sum("docs").alias("docs")).toArrow()
    doc_freqs = np.zeros(_NUM_BUCKETS + 1)
    doc_freqs[totals["bucket"].to_numpy()] = totals["docs"].to_numpy()
    return (1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))).astype(np.float32)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
