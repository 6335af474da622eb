"""Score documents by their likelihood under a subword language model.

Pieces never span whitespace, so a document's lattice is the concatenation of its word lattices and
each distinct word in the corpus is scored only once. The most frequent words use a map-side lookup
and only the rest are joined, so frequent words never become hot join keys.
"""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from math import log, log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cashtally.llm.arrays import segment_sums
from cashtally.llm.batches import (
    BATCH_BYTES,
    Batches,
    append_computed_columns,
    map_batches,
    slice_batches,
)
from cashtally.llm.corpus import pick
from cashtally.llm.lattice import Lattice, Pieces
from cashtally.llm.words import split_words
from cashtally.operators.joins import skew_join
from cashtally.session import materialize

# End-of-document marker. It cannot collide with a word because words are never empty.
_END_TOKEN = ""
_MAX_COMMON_WORD_BYTES = 48
_LATTICE_BYTES = 1 << 17
# Weight of the vocabulary's original scores, as a pseudo-count of piece occurrences in training.
_PRIOR_COUNT = 10_000
_WORD_SCORES = ("n_known", "base_score", "score")


def score_documents(
    docs: DataFrame,
    pieces: Pieces,
    train_filter: Column | None = None,
    passes: int = 2,
    common_words: int = 1 << 18,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the `keep` columns and text likelihood scores for each row.

    Tokens are whitespace-separated, ASCII-lowercased words followed by one end token.
    `train_filter` is a predicate on the kept columns that selects the training rows (default: all).

    - `n_tokens`, `n_known`: the row's token count, and how many of those tokens occur in training.
    - `train_tokens`: the total number of tokens in the training rows.
    - `base_score`: the log10 probability under whole-word frequencies with add-one smoothing.
    - `score`: the log10 probability marginalised over all segmentations into `pieces`. The
      vocabulary is fixed; `passes` of expectation-maximisation fit its scores to the training rows.

    `common_words` caps the lookup table sent to every task and does not affect results. Null or
    empty text has only the end token, and long text is not truncated. Duplicate rows and rows with
    null ids are all counted and preserved. Without training rows, the vocabulary's original scores
    are used. Empty input yields no rows.
    """
    passthrough_cols = [
        name for name in keep if name not in ("n_tokens", "train_tokens", *_WORD_SCORES)
    ]
    docs = pick(docs, "text", *keep)
    is_train = (
        F.lit(True) if train_filter is None else F.coalesce(train_filter, F.lit(False))
    )
    word_counts = materialize(
        _count_words(docs.select("text", is_train.alias("learns")))
    )
    train_words = word_counts.filter(F.col("trained") > 0)
    end_token_count = F.sum(F.when(F.col("word") == _END_TOKEN, F.col("trained")))
    totals = train_words.agg(F.sum("trained"), F.count("*"), end_token_count).first()
    n_tokens, n_distinct, n_end_tokens = (total or 0 for total in totals)

    prior = np.exp(pieces.log_probs) * _PRIOR_COUNT
    for _ in range(passes):
        piece_counts = prior + _compute_expected_counts(
            train_words.filter(F.col("word") != _END_TOKEN), pieces
        )
        pieces = replace(pieces, log_probs=np.log(piece_counts / piece_counts.sum()))

    end_prob = (n_end_tokens + 1) / (n_tokens + 2)
    lexicon = materialize(
        _with_lattice_scores(word_counts, pieces).select(
            "word",
            "seen",
            (F.col("trained") > 0).cast("long").alias("n_known"),
            F.log10((F.col("trained") + 1) / (n_tokens + n_distinct + 1)).alias(
                "base_score"
            ),
            F.when(F.col("word") == _END_TOKEN, log10(end_prob))
            .otherwise(F.col("log_prob") / log(10) + log10(1 - end_prob))
            .alias("score"),
        )
    )
    packed_docs = docs.select("text", F.struct(*passthrough_cols).alias("row"))
    return _sum_token_scores(packed_docs, lexicon, common_words).select(
        "row.*",
        "n_tokens",
        "n_known",
        F.lit(n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def _tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Tokenize `texts`, returning the vocabulary, flattened token ids and per-text offsets."""
    words = split_words(pc.ascii_lower(texts))
    ids = np.insert(words.ids, words.bounds[1:], len(words.vocabulary))
    vocabulary = pa.concat_arrays([words.vocabulary, pa.array([_END_TOKEN])])
    return vocabulary, ids, words.bounds + np.arange(len(words.bounds))


def _count_words(docs: DataFrame) -> DataFrame:
    """Count occurrences of each `word` in all rows (`seen`) and in training rows (`trained`)."""

    def count_partition(batches: Batches) -> Batches:
        for batch in slice_batches(batches, max_bytes=BATCH_BYTES):
            vocabulary, ids, offsets = _tokens(batch["text"])
            is_train = np.repeat(
                batch["learns"].to_numpy(zero_copy_only=False), np.diff(offsets)
            )
            counts = np.bincount(ids)
            train_counts = np.bincount(ids[is_train], minlength=len(vocabulary))
            yield pa.record_batch(
                {"word": vocabulary, "seen": counts, "trained": train_counts}
            )

    return (
        map_batches(docs, count_partition, "word string, seen long, trained long")
        .groupBy("word")
        .agg(F.sum("seen").alias("seen"), F.sum("trained").alias("trained"))
    )


def _compute_expected_counts(train_words: DataFrame, pieces: Pieces) -> np.ndarray:
    """Run the E-step over all training words. Each task emits one partial sum per piece."""

    def count_partition(batches: Batches) -> Batches:
        counts = np.zeros(len(pieces.log_probs))
        for batch in slice_batches(batches, "word", _LATTICE_BYTES):
            counts += Lattice(pieces, batch["word"]).expected_counts(
                batch["trained"].to_numpy()
            )
        yield pa.record_batch(
            {"piece": np.flatnonzero(counts), "uses": counts[counts > 0]}
        )

    partial_sums = map_batches(
        train_words.select("word", "trained"),
        count_partition,
        "piece long, uses double",
    )
    totals = partial_sums.groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
    counts = np.zeros(len(pieces.log_probs))
    counts[totals["piece"].to_numpy()] = totals["uses"].to_numpy()
    return counts


def _with_lattice_scores(word_counts: DataFrame, pieces: Pieces) -> DataFrame:
    def score_partition(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "word", _LATTICE_BYTES):
            yield batch.append_column(
                "log_prob", Lattice(pieces, batch["word"]).log_probs()
            )

    return map_batches(
        word_counts,
        score_partition,
        "word string, seen long, trained long, log_prob double",
    )


def _sum_token_scores(
    docs: DataFrame, lexicon: DataFrame, common_words: int
) -> DataFrame:
    """Return each `row` with `n_tokens` and the sums of its tokens' lexicon scores."""
    # Prefilter before sorting: at most 16 * common_words words can reach this frequency threshold.
    (total_tokens,) = lexicon.agg(F.sum("seen")).first()
    is_frequent = F.col("seen") * (16.0 * common_words) >= (total_tokens or 0)
    common_scores = (
        lexicon.filter(is_frequent & (F.octet_length("word") <= _MAX_COMMON_WORD_BYTES))
        .orderBy(F.desc("seen"), "word")
        .limit(common_words)
        .drop("seen")
        .toArrow()
    )
    schema = "n_tokens long, n_known long, base_score double, score double, rare array<string>"
    common_sums = append_computed_columns(
        docs,
        partial(_sum_common_word_scores, common=common_scores.combine_chunks()),
        schema,
        ["row"],
    )
    common_sums = materialize(
        common_sums.withColumn("number", F.monotonically_increasing_id())
    )

    # A document's rare words are scattered across partitions, so partial aggregation before the
    # shuffle would not reduce the data.
    rare_sums = (
        skew_join(
            common_sums.select("number", F.explode("rare").alias("word")),
            lexicon,
            "word",
        )
        .repartition("number")
        .groupBy("number")
        .agg(
            F.struct(*(F.sum(name).alias(name) for name in _WORD_SCORES)).alias("rest")
        )
    )
    return common_sums.join(rare_sums, "number", "left").withColumns(
        {
            name: F.col(name) + F.coalesce(f"rest.{name}", F.lit(0))
            for name in _WORD_SCORES
        }
    )


def _sum_common_word_scores(texts: pa.Array, common: pa.Table) -> dict:
    vocabulary, ids, offsets = _tokens(texts)
    lookup_indices = pc.index_in(vocabulary, common["word"])
    scores = common.select(_WORD_SCORES).take(lookup_indices)
    rare_positions = np.flatnonzero(
        lookup_indices.is_null().to_numpy(zero_copy_only=False)[ids]
    )
    return {
        "n_tokens": np.diff(offsets),
        "rare": pa.ListArray.from_arrays(
            np.searchsorted(rare_positions, offsets),
            vocabulary.take(ids[rare_positions]),
        ),
    } | {
        name: segment_sums(scores[name].fill_null(0).to_numpy()[ids], offsets)
        for name in _WORD_SCORES
    }
