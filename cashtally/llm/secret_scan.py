"""Detect and redact credentials in text.

A trigram index prefilters the documents, so each rule's regex runs only on its candidates. Rules
with no required trigrams run on every document.
"""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashtally.llm.batches import append_computed_columns
from cashtally.llm.corpus import pick
from cashtally.llm.trigrams import (
    MATCH_ALL,
    candidates,
    build_trigram_index,
    build_trigram_query,
)
from cashtally.operators.joins import sparse_join
from cashtally.session import materialize

REDACTION_MARKER = "[REDACTED]"
_SPANS_FIELD = "spans array<struct<kind: string, start: long, end: long>>"


class Rule(NamedTuple):
    """A regex rule for secrets. Matches whose `group` is shorter than `min_length` are dropped."""

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0

    def spans(self, text: str) -> Iterator[tuple[str, int, int]]:
        """Yield `(kind, start, end)` for each full match that passes the length filter.

        The filter is applied after the leftmost non-overlapping matches are found.
        """
        for match in re.finditer(self.pattern, text, re.ASCII):
            if match.end(self.group) - match.start(self.group) >= self.min_length:
                yield self.kind, match.start(), match.end()


# Assignments to credential-like names, cloud access key IDs, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=8,
        group=2,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", min_length=16),
    Rule("hex", r"[0-9a-f]{32,}"),
)

# The published formats of widely used keys and tokens.
FORMAT_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*"),
    Rule("github_token", r"\bgh[opsur]_[A-Za-z0-9]{36,}"),
    Rule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google_key", r"\bAIza[A-Za-z0-9_-]{35}"),
    Rule("stripe_key", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Rule("bearer", r"\bBearer (?=[A-Za-z._~+/-]*+[0-9])[\w.~+/-]{20,}=*"),
    Rule("url_password", r"://[^\s:/@]++:[^\s/@]++@"),
)

RULES = BASE_RULES + FORMAT_RULES


def find_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the `keep` columns and the secret `spans` (`kind`, `start`, `end`) for each row.

    Offsets are in code points and `end` is exclusive. Spans are sorted by start, then by rule
    order; spans from different rules may overlap. Null or empty text has no spans, and long text
    is not truncated. Null IDs and duplicate rows are preserved. Empty input gives empty output.
    """

    def compute(texts: pa.Array, candidate_rule_ids: pa.Array) -> dict:
        return {
            "spans": _match_candidate_rules(
                texts.to_pylist(), candidate_rule_ids.to_pylist(), rules
            )
        }

    return append_computed_columns(
        _with_candidate_rules(docs, rules, keep),
        compute,
        _SPANS_FIELD,
        keep,
        ["text", "_due"],
    )


def mask_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the `keep` columns, the redacted `text` and `n_secrets` for each row.

    Overlapping secrets share one redaction marker. Null text and text without secrets are
    returned unchanged.
    """

    def compute(texts: pa.Array, candidate_rule_ids: pa.Array) -> dict:
        raw_texts = texts.to_pylist()
        spans = _match_candidate_rules(raw_texts, candidate_rule_ids.to_pylist(), rules)
        return {
            "text": list(map(_mask_spans, raw_texts, spans)),
            "n_secrets": list(map(len, spans)),
        }

    schema = "text string, n_secrets long"
    return append_computed_columns(
        _with_candidate_rules(docs, rules, keep),
        compute,
        schema,
        keep,
        ["text", "_due"],
    )


def _with_candidate_rules(
    docs: DataFrame, rules: Sequence[Rule], keep: Sequence[str]
) -> DataFrame:
    """Add a `_due` column with the indices of the rules that may match each row's text."""
    queries = {
        rule_id: build_trigram_query(rule.pattern) for rule_id, rule in enumerate(rules)
    }
    selective_queries = {
        rule_id: query for rule_id, query in queries.items() if query != MATCH_ALL
    }
    full_scan_rule_ids = F.lit(
        [rule_id for rule_id in queries if rule_id not in selective_queries]
    )

    # A key collision merges the documents' trigrams, which can only add candidates.
    keyed_df = pick(docs, "doc_id", "text", *keep).withColumn(
        "_key", F.xxhash64("doc_id", "text")
    )
    query_trigrams = set().union(
        *(query.trigrams() for query in selective_queries.values())
    )
    index_df = build_trigram_index(
        keyed_df.select(F.col("_key").alias("key"), "text"), query_trigrams
    )
    candidates_df = materialize(
        candidates(index_df, selective_queries).toDF("_key", "_due")
    )
    rule_ids = F.concat(
        F.coalesce("_due", F.array()), full_scan_rule_ids.cast("array<int>")
    )
    return sparse_join(keyed_df, candidates_df, "_key", "left").withColumn(
        "_due", rule_ids
    )


def _match_candidate_rules(
    texts: list[str | None], candidate_rule_ids: list[list[int]], rules: Sequence[Rule]
) -> list[list]:
    return [
        sorted(
            (
                span
                for rule_id in sorted(rule_ids)
                for span in rules[rule_id].spans(text or "")
            ),
            key=lambda span: span[1],
        )
        for text, rule_ids in zip(texts, candidate_rule_ids)
    ]


def _mask_spans(text: str | None, spans: list[tuple[str, int, int]]) -> str | None:
    if not spans:
        return text
    parts, last_end = [], 0
    for _, start, end in spans:
        if start >= last_end:
            parts += [text[last_end:start], REDACTION_MARKER]
        last_end = max(last_end, end)
    return "".join(parts) + text[last_end:]
