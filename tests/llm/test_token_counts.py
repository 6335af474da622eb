"""Tests that incremental token counts match a full re-encoding of the edited text."""

import random
import re

from pyspark.sql import functions as F

from cashtally.llm.queries import edited_token_counts
from cashtally.llm.token_counts import apply_edits, count_tokens
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_dataframe,
    sort_rows,
    make_document_rows,
    generate_text,
    public_encoder,
    read_sample_rows,
    write_corpus,
)
from tests.support.compare import collect_sorted_rows

EDITS_SCHEMA = "array<struct<start: long, end: long, text: string>>"
FRAGMENTS = ["'", "re", "ll", "r", " ", "  ", "\n", "word", "é", "12", "!", "🙂"]


def count(text):
    return len(public_encoder().encode_ordinary(text or ""))


def apply_test_edits(counts_df, edits, counter):
    edits_df = counts_df.sparkSession.createDataFrame(
        enumerate(edits), f"doc_id long, edits {EDITS_SCHEMA}"
    )
    return apply_edits(counts_df.join(edits_df, "doc_id"), counter)


def test_counts_stay_exact_through_successive_edits(spark, counter):
    rng = random.Random(1)

    def generate_fragment_text(*sizes):
        return "".join(rng.choices(FRAGMENTS, k=rng.choice(sizes)))

    def generate_edits(text):
        edits, end = [], 0
        while (start := end + rng.choice([0, 1, 2, 30, 90])) <= len(text) and len(
            edits
        ) < 9:
            end = min(start + rng.choice([0, 1, 1, 3, 80]), len(text))
            edits.append((start, end, generate_fragment_text(0, 1, 1, 2, 2, 150)))
        return edits

    texts = [generate_fragment_text(0, 1, 30, 200) for _ in range(1500)]
    counts_df = count_tokens(
        make_dataframe(spark, enumerate(texts)).coalesce(1), counter
    )
    for _ in range(3):
        edits = list(map(generate_edits, texts))
        counts_df = apply_test_edits(counts_df, edits, counter)
        for doc_id, doc_edits in enumerate(edits):
            for start, end, replacement in reversed(doc_edits):
                texts[doc_id] = (
                    texts[doc_id][:start] + replacement + texts[doc_id][end:]
                )
    actual_df = counts_df.select("doc_id", "text", "n_tokens", F.col("char_sums")[1])
    assert collect_sorted_rows(actual_df) == [
        (doc_id, text, count(text), len(text)) for doc_id, text in enumerate(texts)
    ]


def test_small_edit_to_long_text_recounts_few_characters(spark, counter):
    text = generate_text(0, 50_000)
    counts_df = count_tokens(make_dataframe(spark, [(0, text)]), counter)
    (row,) = apply_test_edits(
        counts_df, [[(150_000, 150_003, " it's ")]], counter
    ).collect()
    assert row.n_tokens == count(text[:150_000] + " it's " + text[150_003:])
    assert 0 < row.n_recounted_chars < 400


def test_edge_case_edits_have_defined_results(spark, counter):
    cases = [
        ("abcdef", None, "abcdef"),
        ("abcdef", [None, (None, 2, "x"), (3, 1, "x")], "abcdef"),
        ("abcdef", [(2, 5, "later"), (1, 3, None)], "adef"),
        ("abcdef", [(-4, 1, "<"), (99, 100, ">")], "<bcdef>"),
        ("ab", [(1, 1, "2"), (1, 1, "1")], "a21b"),
        (None, [], None),
        (None, [(0, 0, "new text")], "new text"),
    ]
    texts, edits, expected_texts = zip(*cases)
    counts_df = count_tokens(
        make_dataframe(spark, enumerate(texts)).coalesce(1), counter
    )
    assert collect_sorted_rows(
        apply_test_edits(counts_df, edits, counter), "doc_id", "text", "n_tokens"
    ) == [(doc_id, text, count(text)) for doc_id, text in enumerate(expected_texts)]


def test_counts_after_cleaning_match_full_reencoding(spark, tmp_path):
    def clean_text(text):
        return re.sub("[!#$%&*]{2,}", "", re.sub("[0-9]{12,}", "[NUMBER]", text or ""))

    rows = make_document_rows(EDGE_CASE_TEXTS) + read_sample_rows(
        "sf0.001", "documents", "doc_id", "text"
    )
    counts_df = edited_token_counts(spark, write_corpus(tmp_path, documents=rows))
    assert collect_sorted_rows(
        counts_df, "doc_id", "n_tokens", "n_tokens_edited"
    ) == sort_rows(
        (doc_id, count(text), count(clean_text(text))) for doc_id, text in rows
    )
