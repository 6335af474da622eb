"""Quality filters that reject repetitive documents.

Repeats are found with a word-level suffix array. Suffixes that start with the same passage form an
interval in which the longest common prefix (LCP) of adjacent suffixes is at least the passage
length. The innermost interval around a suffix gives the longest repeat starting there (Abouelhoda,
Kurtz and Ohlebusch, "Replacing suffix trees with enhanced suffix arrays", 2004).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashtally.llm.arrays import (
    offsets_to_parent_indices,
    run_start_mask,
    segment_sums,
    merge_intervals,
)
from cashtally.llm.batches import append_computed_columns
from cashtally.llm.words import Words, concat_bytes, split_words

# Markup and decorative characters, counted in `n_symbols`.
SYMBOLS = b"#*$%&|<>"
SHORT_REPEAT_WORDS = 3

_METRIC_FIELDS = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    covered_fraction double, longest_repeat long, repeats array<struct<start: long, end: long>>
"""


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a document must meet to be kept.

    `min_words` and `max_repeat_percent` are the base rules. A passage counts towards
    `max_covered_fraction` and `max_repeat_words` if it has at least `passage_words` words and
    occurs at least twice in the text.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    passage_words: int = 8
    max_covered_fraction: float = 0.4
    max_repeat_words: int = 200


def evaluate_quality(
    docs: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's `keep` columns, the `base_failed` and `kept` flags, and these metrics.

    - `n_words`, `word_chars`: number of whitespace-delimited words, and their total length.
    - `n_symbols`, `n_dup_lines`: number of markup characters and of duplicate non-blank lines.
    - `n_repeat_words`: number of words covered by a repeated word trigram.
    - `repeats`, `covered_fraction`: the union of all repeated passages as character offsets, and
      the fraction of the text it covers.
    - `longest_repeat`: word count of the longest repeated passage, which may overlap itself.

    Null or empty text has no words and is rejected; long text is not truncated. Thresholds are
    inclusive. Rows are processed independently, so null ids and duplicate rows are preserved, and
    empty input produces empty output.
    """
    compute_metrics = partial(
        _compute_quality_metrics, passage_words=thresholds.passage_words
    )
    base_failed = (F.col("n_words") < thresholds.min_words) | (
        100 * F.col("n_repeat_words") > thresholds.max_repeat_percent * F.col("n_words")
    )
    within_passage_limits = (
        F.col("covered_fraction") <= thresholds.max_covered_fraction
    ) & (F.col("longest_repeat") <= thresholds.max_repeat_words)
    return append_computed_columns(
        docs, compute_metrics, _METRIC_FIELDS, keep
    ).withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & within_passage_limits}
    )


def suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and the LCP length of each sorted suffix with the next one.

    The last symbol must be unique. Uses prefix doubling (Manber and Myers, 1993), with each pass
    sorting only the suffixes that are still tied.
    """
    size = len(symbols)
    order = np.arange(size)
    ranks = np.zeros(size, np.int32)
    tied, keys = np.arange(size), symbols
    passes = []
    while len(tied):
        key_order = np.argsort(keys)
        order[tied] = order[tied[key_order]]
        is_run_start = run_start_mask(keys[key_order])
        ranks = ranks.copy()
        ranks[order[tied]] = np.maximum.accumulate(tied * is_run_start)
        is_run_end = np.append(is_run_start[1:], True)
        width = 1 << len(passes)
        passes.append((width, ranks, tied[~is_run_end].astype(np.int32)))
        tied = tied[~(is_run_start & is_run_end)]
        keys = ranks[order[tied]] * np.int64(size) + ranks[order[tied] + width]

    # Equal ranks in a pass imply `width` matching symbols, so each LCP can be built bit by bit.
    lcp = np.zeros(size, np.int64)
    for width, ranks, indices in reversed(passes):
        prefix_len = lcp[indices]
        lcp[indices] += width * (
            ranks[order[indices] + prefix_len] == ranks[order[indices + 1] + prefix_len]
        )
    return order, lcp


def _repeat_lengths(words: Words) -> np.ndarray:
    """Return the length of the longest within-text repeat starting at each word."""
    # Give each text a disjoint alphabet and its own terminator so all can share one suffix array.
    alphabet_size = len(words.vocabulary) + 1
    text_indices = np.arange(len(words.bounds) - 1)
    symbols = offsets_to_parent_indices(words.bounds) * alphabet_size + words.ids + 1
    order, lcp = suffix_array(
        np.insert(symbols, words.bounds[1:], text_indices * alphabet_size)
    )
    lengths = np.empty_like(lcp)
    lengths[order] = np.maximum(lcp, np.roll(lcp, 1))
    return np.delete(lengths, words.bounds[1:] + text_indices)


def _maximal_repeats(
    lengths: np.ndarray, min_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word ranges of repeats, skipping any that is a suffix of the previous repeat."""
    starts = np.flatnonzero((lengths >= min_words) & (lengths >= np.roll(lengths, 1)))
    return starts, starts + lengths[starts]


def _compute_quality_metrics(texts: pa.Array, passage_words: int) -> dict:
    data, text_bounds = concat_bytes(texts)
    words = split_words(texts)
    lengths = _repeat_lengths(words)
    starts, ends = merge_intervals(*_maximal_repeats(lengths, SHORT_REPEAT_WORDS))
    is_symbol = np.frombuffer(
        data.translate(bytes(byte in SYMBOLS for byte in range(256))), bool
    )
    return {
        "n_words": np.diff(words.bounds),
        "word_chars": segment_sums(
            pc.utf8_length(words.vocabulary).to_numpy()[words.ids], words.bounds
        ),
        "n_symbols": np.diff(np.searchsorted(np.flatnonzero(is_symbol), text_bounds)),
        "n_dup_lines": [
            _count_duplicate_lines(data[start:end])
            for start, end in pairwise(text_bounds)
        ],
        "n_repeat_words": segment_sums(
            ends - starts, np.searchsorted(starts, words.bounds)
        ),
    } | _compute_passage_metrics(
        *_maximal_repeats(lengths, passage_words), words, data, text_bounds
    )


def _compute_passage_metrics(
    starts: np.ndarray,
    ends: np.ndarray,
    words: Words,
    data: bytes,
    text_bounds: np.ndarray,
) -> dict:
    """Compute per-text metrics from the word ranges of repeated passages."""
    continuation_bytes = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 == 0x80)

    def to_char_offsets(byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(continuation_bytes, byte_offsets)

    longest_repeat = np.zeros(len(text_bounds) - 1, np.int64)
    np.maximum.at(
        longest_repeat,
        offsets_to_parent_indices(np.searchsorted(starts, words.bounds)),
        ends - starts,
    )

    starts, ends = merge_intervals(starts, ends)
    bounds = np.searchsorted(starts, words.bounds)
    text_offsets = to_char_offsets(text_bounds)
    char_starts = (
        to_char_offsets(words.byte_starts[starts])
        - text_offsets[offsets_to_parent_indices(bounds)]
    )
    char_ends = (
        to_char_offsets(words.byte_ends[ends - 1])
        - text_offsets[offsets_to_parent_indices(bounds)]
    )
    spans = pa.StructArray.from_arrays([char_starts, char_ends], ["start", "end"])
    return {
        "covered_fraction": segment_sums(char_ends - char_starts, bounds)
        / np.maximum(np.diff(text_offsets), 1),
        "longest_repeat": longest_repeat,
        "repeats": pa.ListArray.from_arrays(bounds, spans),
    }


def _count_duplicate_lines(text: bytes) -> int:
    lines = list(filter(bytes.strip, text.split(b"\n")))
    return len(lines) - len(set(lines))
