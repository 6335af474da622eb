"""Test suffix array repetition detection against brute-force n-gram counting."""

import os
import random
import re
from collections import Counter

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from cashtally.llm.queries import quality_verdicts
from cashtally.llm.repetition import QualityThresholds, evaluate_quality, suffix_array
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_dataframe,
    sort_rows,
    make_document_rows,
    generate_text,
    read_sample_rows,
    split_words,
    write_corpus,
)
from tests.support.compare import collect_sorted_rows


def find_repeated_ngrams(words, size):
    ngrams = [tuple(words[pos : pos + size]) for pos in range(len(words) - size + 1)]
    counts = Counter(ngrams)
    return [pos for pos, ngram in enumerate(ngrams) if counts[ngram] > 1]


def compute_expected_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    n_repeated = len(
        {pos + offset for pos in find_repeated_ngrams(words, 3) for offset in range(3)}
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 100 * n_repeated > 50 * len(words)
    n_duplicate_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        n_duplicate_lines,
        n_repeated,
        failed,
    )


@given(st.lists(st.integers(1, 3), max_size=60))
def test_suffix_and_lcp_arrays_match_naive_construction(sequence):
    symbols = [*sequence, 0]
    suffix_starts, lcp = suffix_array(np.array(symbols))
    suffixes = sorted(symbols[start:] for start in range(len(symbols)))
    assert [symbols[start:] for start in suffix_starts] == suffixes
    common_prefixes = (
        os.path.commonprefix(pair) for pair in zip(suffixes, suffixes[1:])
    )
    assert lcp.tolist() == [*map(len, common_prefixes), 0]


def test_base_metrics_match_brute_force_counts(strained, tmp_path):
    texts = [
        "a\n \n \na\na\r\na #|é",
        "go " * 400_000,
        generate_text(0, 49),
        generate_text(0, 50),
        *EDGE_CASE_TEXTS,
    ]
    rows = make_document_rows(texts) + read_sample_rows(
        "sf0.001", "documents", "doc_id", "text"
    )
    quality_df = quality_verdicts(strained, write_corpus(tmp_path, documents=rows))
    assert collect_sorted_rows(quality_df, *quality_df.columns[:7]) == sort_rows(
        compute_expected_metrics(*row) for row in rows
    )


def test_spans_cover_exactly_the_repeated_passages(spark):
    rng = random.Random(0)
    texts = [
        " ".join(rng.choices(["a", "bé", "語"], k=rng.randrange(40)))
        for _ in range(300)
    ]
    quality_df = evaluate_quality(
        make_dataframe(spark, enumerate(texts)), QualityThresholds(passage_words=4)
    )
    for row in quality_df.collect():
        text = texts[row.doc_id]
        words, word_spans = text.split(), [
            match.span() for match in re.finditer(r"\S+", text)
        ]
        starts = find_repeated_ngrams(words, 4)
        covered = {
            pos
            for start in starts
            for pos in range(word_spans[start][0], word_spans[start + 3][1])
        }
        assert [
            pos for start, end in row.repeats for pos in range(start, end)
        ] == sorted(covered)
        assert row.covered_fraction == len(covered) / max(len(text), 1)
        repeat_lengths = (
            size for size in range(4, 40) if find_repeated_ngrams(words, size)
        )
        assert row.longest_repeat == max(repeat_lengths, default=0)


def test_each_repetition_threshold_rejects_independently(spark):
    def make_text_with_repeated_passage(passage_words, filler_words):
        passage = generate_text(1, passage_words)
        return f"{passage} {generate_text(2, filler_words)} {passage}"

    cases = [(15, 70), (23, 54), (200, 2000), (201, 2000)]
    docs = make_dataframe(
        spark, enumerate(make_text_with_repeated_passage(*case) for case in cases)
    )
    assert collect_sorted_rows(
        evaluate_quality(docs), "doc_id", "base_failed", "kept"
    ) == [
        (0, False, True),
        (1, False, False),
        (2, False, True),
        (3, False, False),
    ]
