"""Test lattice sums against enumerated segmentations, and corpus counts against a Counter."""

import zlib
from collections import Counter
from math import exp, log, log10, prod

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from cashtally.llm.lattice import Lattice, Pieces
from cashtally.llm.lm_scoring import score_documents
from cashtally.llm.queries import lattice_scores
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_dataframe,
    sort_rows,
    lower_ascii,
    make_document_rows,
    read_sample_rows,
    split_words,
    write_corpus,
)
from tests.support.compare import collect_sorted_rows

SCORES = {
    " ": -2,
    " a": -1,
    "a": -2,
    "b": -3,
    "ab": -1.5,
    "aba": -2.5,
    " bé": -1,
    "é": -9,
}
PIECES = Pieces.from_scores({piece.encode(): score for piece, score in SCORES.items()})
PIECE_PROBABILITIES = dict(zip(PIECES.spellings.to_pylist(), np.exp(PIECES.log_probs)))


def segmentations(data):
    if not data:
        yield []
    for end in range(1, len(data) + 1):
        if data[:end] in PIECE_PROBABILITIES:
            yield from ([data[:end], *rest] for rest in segmentations(data[end:]))


def score_segmentations(word):
    return [
        (pieces, prod(map(PIECE_PROBABILITIES.get, pieces)))
        for pieces in segmentations(f" {word}".encode())
    ]


def compute_word_probability(word):
    return sum(probability for _, probability in score_segmentations(word))


@given(st.lists(st.text("abé\0", max_size=7), min_size=1, max_size=6))
def test_lattice_sums_over_every_segmentation(words):
    lattice = Lattice(PIECES, pa.array(words))
    counts = np.arange(1, len(words) + 1)
    assert lattice.log_probs() == pytest.approx(
        [log(compute_word_probability(word)) for word in words]
    )
    expected_counts = dict.fromkeys(PIECE_PROBABILITIES, 0.0)
    for word, count in zip(words, counts):
        for pieces, probability in score_segmentations(word):
            for piece in pieces:
                expected_counts[piece] += (
                    count * probability / compute_word_probability(word)
                )
    assert lattice.expected_counts(counts) == pytest.approx(
        list(expected_counts.values())
    )


def test_long_word_results_match_between_individual_and_batched_paths(monkeypatch):
    lattice = Lattice(PIECES, pa.array(["ababé" * 200, "aba", "a" * 255]))
    counts = np.ones(3)
    monkeypatch.setattr("cashtally.llm.lattice._STEPS_AT_ONCE", 100)
    log_probs = lattice.log_probs()
    expected_counts = lattice.expected_counts(counts)
    monkeypatch.setattr("cashtally.llm.lattice._STEPS_ABREAST", 10_000)
    assert log_probs == pytest.approx(lattice.log_probs())
    assert expected_counts == pytest.approx(lattice.expected_counts(counts))


def test_long_word_does_not_underflow():
    (log_prob,) = Lattice(PIECES, pa.array(["b" * 5000])).log_probs()
    assert exp(log_prob) == 0
    assert log_prob == pytest.approx(
        log(PIECE_PROBABILITIES[b" "]) + 5000 * log(PIECE_PROBABILITIES[b"b"])
    )


@pytest.mark.parametrize("common_words", [0, 2, 100])
def test_document_score_combines_word_and_stop_probabilities(strained, common_words):
    texts = ["AB aba ab", "bé\nab", None]
    docs = make_dataframe(strained, enumerate(texts))
    scored_df = score_documents(docs, PIECES, passes=0, common_words=common_words)
    stop_prob = (3 + 1) / (8 + 2)
    expected = [
        log10(
            stop_prob
            * prod(
                compute_word_probability(word) * (1 - stop_prob)
                for word in split_words(lower_ascii(text))
            )
        )
        for text in texts
    ]
    assert [
        score for _, score in collect_sorted_rows(scored_df, "doc_id", "score")
    ] == pytest.approx(expected)


def test_counts_use_only_training_rows_and_reversed_text_scores_lower(spark, tmp_path):
    sample = read_sample_rows("sf0.001", "documents", "doc_id", "text")
    held_out = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in range(1000)}
    natural_id, reversed_id = [i for i in range(500, 1000) if held_out[i]][:2]
    held_out_text = max((text for i, text in sample if held_out[i]), key=len)
    rows = [*make_document_rows(["x" * 3000, *EDGE_CASE_TEXTS]), *sample]
    rows += [(natural_id, held_out_text), (reversed_id, held_out_text[::-1])]
    tokenized_docs = [(i, [*split_words(lower_ascii(text)), None]) for i, text in rows]
    counts = Counter(
        token
        for i, tokens in tokenized_docs
        if held_out.get(i) is False
        for token in tokens
    )
    total = counts.total()

    def build_expected_row(doc_id, tokens):
        score = sum(
            log10((counts[token] + 1) / (total + len(counts) + 1)) for token in tokens
        )
        return (
            doc_id,
            held_out.get(doc_id),
            len(tokens),
            sum(t in counts for t in tokens),
            total,
            score,
        )

    actual = collect_sorted_rows(
        lattice_scores(spark, write_corpus(tmp_path, documents=rows))
    )
    expected = sort_rows(build_expected_row(*doc) for doc in tokenized_docs)
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    assert [row[5] for row in actual] == pytest.approx([row[5] for row in expected])
    scores = {row[0]: row[6] for row in actual}
    assert scores[reversed_id] < 1.3 * scores[natural_id] < 0
