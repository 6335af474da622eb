"""Test Spark-native PII detection. All names, addresses and numbers are synthetic."""

import random
import re

import numpy as np
import pytest

from cashtally.llm.pii import detect_pii, fit_span_classifier, generate_candidate_spans
from cashtally.llm.queries import personal_data_findings
from cashtally.llm.weak_supervision import estimate_reliabilities, fit_soft_labels
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_dataframe,
    sort_rows,
    make_document_rows,
    read_sample_rows,
    sha256,
    write_corpus,
)
from tests.support.compare import collect_sorted_rows
from tests.support.tables import get_sample_dir


def digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    weighted = (
        digit * (1 + pos % 2) for pos, digit in enumerate(reversed(digits(value)))
    )
    return (
        13 <= len(digits(value)) <= 19
        and sum(sum(divmod(w, 10)) for w in weighted) % 10 == 0
    )


BASE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 9 <= len(digits(value)) <= 15),
}


def build_expected_report(doc_id, text):
    serialized_spans = ",".join(
        f"{kind}:{match.start()}:{match.end()}"
        for kind, (pattern, is_valid) in BASE_PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )
    return (
        doc_id,
        *(serialized_spans.count(kind) for kind in BASE_PII_RULES),
        sha256(serialized_spans),
    )


def test_base_spans_match_reference_regexes(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        *"a_@@...+- (🙂\n",
        "0",
        "00",
        "25",
        "255",
        "256",
        "1.2.",
        "4111",
        "555 0100",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=80)) for _ in range(1500)),
        "é🙂 a@b.invalid_c@d.invalid 999.1.2.3.4 0000255.0.09.1 4111-1111-1111-1111 +1 555 555 0100",
    ]
    rows = make_document_rows(texts) + read_sample_rows(
        "sf0.001", "documents", "doc_id", "text"
    )
    findings_df = personal_data_findings(spark, write_corpus(tmp_path, documents=rows))
    assert collect_sorted_rows(findings_df.drop("spans")) == sort_rows(
        build_expected_report(*row) for row in rows
    )


def test_long_inputs_avoid_stack_overflow_and_quadratic_time(spark):
    size = 300_000
    texts = [
        "a" * size,
        "7" * size,
        "7 " * size,
        "+1" + " " * size,
        "a@b" + ".c" * size,
    ]
    texts.append("a@b.invalid " * 20_000)
    findings_df = detect_pii(make_dataframe(spark, enumerate(texts)))
    counts = [
        count
        for _, count in collect_sorted_rows(
            findings_df.selectExpr("doc_id", "size(spans)")
        )
    ]
    assert counts == [0, 0, 0, 0, 1, 20_000]


def test_weak_supervision_detects_spans_missed_by_base_patterns(spark):
    cases = {
        "Please write to Dr Maria Madeup today.": ["Maria Madeup"],
        "My name is Xavo Q. Madeup.": ["Xavo Q. Madeup"],
        "We met at the Madeup Hotel.": [],
        "Some Words Are capitalised.": [],
        "Call (212) 555-0100 now.": ["(212) 555-0100"],
        "See order 800-555-0100.": [],
        "SSN: 123-45-6789.": ["123-45-6789"],
        "Serial 000-45-6789.": [],
        "A mistyped card 4111 1111 1111 1112.": ["4111 1111 1111 1112"],
        "ISBN 9780000000001.": [],
    }
    texts = list(cases)
    for row in detect_pii(make_dataframe(spark, enumerate(texts))).collect():
        text = texts[row.doc_id]
        assert [text[span.start : span.end] for span in row.spans] == cases[text]
        assert not any(span.base for span in row.spans)


def test_no_false_positives_on_prose_without_pii(spark):
    spans_by_id = dict(
        collect_sorted_rows(
            personal_data_findings(spark, get_sample_dir("sf0.01")), "doc_id", "spans"
        )
    )
    rows = read_sample_rows("sf0.01", "documents", "doc_id", "text")
    assert not [
        spans_by_id[i]
        for i, text in rows
        if spans_by_id[i] and not re.search("[0-9@]", text)
    ]


def test_inference_plan_has_no_python_udfs_or_shuffle(spark):
    docs = spark.read.parquet(f"{get_sample_dir('sf0.001')}/documents.parquet")
    findings_df = detect_pii(docs, fit_span_classifier(generate_candidate_spans(docs)))
    plan = findings_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)


def test_estimates_labeling_function_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.8, 0.6, 0.7])
    labels = rng.choice([-1, 1], (40_000, 1))
    is_correct = rng.random((40_000, 4)) < accuracies
    has_vote = rng.random((40_000, 4)) < 0.7
    votes, counts = np.unique(
        np.where(is_correct, labels, -labels) * has_vote, axis=0, return_counts=True
    )
    assert estimate_reliabilities(votes, counts) == pytest.approx(accuracies, abs=0.02)


def test_classifier_learns_soft_labels():
    weights = fit_soft_labels(np.eye(2), np.array([0.9, 0.25]), np.array([1e9, 1e4]))
    assert 1 / (1 + np.exp(-weights)) == pytest.approx([0.9, 0.25], abs=0.01)
