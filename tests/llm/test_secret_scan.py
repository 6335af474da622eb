"""Test that trigram-indexed secret scanning has no false negatives. All credentials are fake."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cashtally.llm.queries import secret_findings
from cashtally.llm.secret_scan import RULES, Rule, find_secrets, mask_secrets
from cashtally.llm.trigrams import (
    MATCH_ALL,
    TrigramQuery,
    candidates,
    build_trigram_index,
    build_trigram_query,
)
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

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
BASE_SECRET_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 8),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]

FAKE_SECRET_TEXTS = [
    "🙂é PassWord: 'madeup99' and API_KEY=madeup/key apikey = short",
    "token=token: swallowed-by-the-failed-match",
    "ſecret=madeup99 toKen=madeup99",
    f"AKIA{'X' * 12} AKIA{'X' * 11} akia{'x' * 12}",
    f"{'a' * 31} {'0' * 32} secret={'f' * 40}",
    "x " * 600_000 + "passwd=at-the-very-end",
]


def build_expected_report(doc_id, text):
    spans = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(
            BASE_SECRET_RULES
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    serialized_spans = ",".join(label for *_, label in spans)
    return (
        doc_id,
        *(serialized_spans.count(kind) for kind, *_ in BASE_SECRET_RULES),
        sha256(serialized_spans),
        serialized_spans,
    )


def holds(query, text):
    term_matches = (
        (
            holds(term, text)
            if isinstance(term, TrigramQuery)
            else term.to_bytes(3) in text.encode().lower()
        )
        for term in query.terms
    )
    return all(term_matches) if query.needs_all else any(term_matches)


def test_findings_match_full_scan(strained, tmp_path):
    rows = make_document_rows(EDGE_CASE_TEXTS + FAKE_SECRET_TEXTS) + read_sample_rows(
        "sf0.001", "documents", "doc_id", "text"
    )
    findings_df = secret_findings(strained, write_corpus(tmp_path, documents=rows))
    assert collect_sorted_rows(findings_df) == sort_rows(
        build_expected_report(*row) for row in rows
    )


def test_detects_known_credential_formats(spark):
    examples = {
        "private_key": "-----BEGIN MADE UP PRIVATE KEY-----\nbWFkZSB1cA==\n",
        "github_token": "ghp_" + "x" * 36,
        "slack_token": "xoxb-made-up-token",
        "google_key": "AIza" + "x" * 35,
        "stripe_key": "sk_live_" + "x" * 16,
        "web_token": "eyJmadeup00.eyJmadeup00.madeup00",
        "bearer": "Bearer made-up-token-number-1",
        "url_password": "db://someone:madeup@host.invalid",
    }
    findings_df = find_secrets(make_dataframe(spark, enumerate(examples.values())))
    assert collect_sorted_rows(findings_df.select("doc_id", "spans.kind")) == list(
        enumerate([k] for k in examples)
    )


def test_only_hex_rule_requires_full_scan():
    assert [
        rule.kind for rule in RULES if build_trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]


@pytest.mark.parametrize(
    "rules", [[Rule("digits", "[0-9]+")], [Rule("word", "abc")], []]
)
def test_supports_full_scan_only_indexed_only_and_empty_rule_sets(spark, rules):
    (row,) = find_secrets(make_dataframe(spark, [(1, "abc 12")]), rules).collect()
    assert [span.kind for span in row.spans] == [rule.kind for rule in rules]


ATOMS = st.sampled_from(
    ["a", "b", "abc", "Cab", "é", "[ab]", "[^a]", "[a-c]", ".", r"\b", "(?=a)"]
)
PATTERNS = st.recursive(
    ATOMS,
    lambda children: st.one_of(
        st.builds("{}{}{}".format, children, children, children),
        st.builds("({}|{})".format, children, children),
        st.builds("(?i:{})".format, children),
        st.builds(
            "(?:{}){}".format, ATOMS, st.sampled_from(["?", "*", "+", "{2}", "{1,3}"])
        ),
    ),
    max_leaves=8,
)


@settings(max_examples=400)
@given(PATTERNS, st.randoms(use_true_random=True))
def test_every_match_satisfies_the_trigram_query(pattern, rng):
    query = build_trigram_query(pattern)
    text = "".join(rng.choices(["a", "b", "c", "abc", "Cab", "ABC", "é", " "], k=2000))
    for matched_text in {match[0] for match in re.finditer(pattern, text, re.ASCII)}:
        assert holds(query, matched_text)


def test_index_candidates_contain_all_trigrams_of_an_alternative(spark):
    texts = ["a TOKEN", "tok ken", "to", "ken", "secret", None]
    docs = spark.createDataFrame(enumerate(texts), "key long, text string").coalesce(1)
    queries = {
        1: build_trigram_query("token|secret"),
        2: build_trigram_query("sec.*ret"),
    }
    assert collect_sorted_rows(candidates(build_trigram_index(docs), queries)) == [
        (0, [1]),
        (4, [1, 2]),
    ]


def test_overlapping_secrets_are_merged_into_one_redaction(spark):
    rows = [(1, f"é token={'a' * 32}. Then {'b' * 32}"), (2, "clean"), (3, None)]
    assert collect_sorted_rows(mask_secrets(make_dataframe(spark, rows))) == [
        (1, "é [REDACTED] Then [REDACTED]", 3),
        (2, "clean", 0),
        (3, None, 0),
    ]
