"""Test the pipeline end to end, and each query and stage on edge-case tables."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cashtally.llm import queries
from cashtally.llm.corpus import DOCUMENT_COLUMNS, read_corpus
from corpus_pipeline import STAGES, redact_secrets, run
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_dataframe,
    make_document_rows,
    generate_text,
    sha256,
    make_arrow_table,
    write_corpus,
)
from tests.support.compare import assert_tables_equal, collect_sorted_rows

QUERIES = [
    queries.bpe_round_trip,
    queries.simhash_groups,
    queries.secret_findings,
    queries.toxicity_scores,
    queries.language_predictions,
    queries.personal_data_findings,
    queries.quality_verdicts,
    queries.lattice_scores,
    queries.edited_token_counts,
    queries.benchmark_overlap,
]
CONFLICTING_COLUMNS = """
    key _key _hash _due _0 row count label ticket score held_out kept spans tokens n_tokens n_words
    fingerprint component_id edits threshold shard n_secrets word
""".split()
EDGE_CASE_ROWS = [
    (doc_id, text, ["en", None, "de"][i % 3])
    for i, (doc_id, text) in enumerate(
        make_document_rows([*EDGE_CASE_TEXTS, generate_text(0, 60)])
    )
]


@pytest.fixture(scope="module")
def corpora(tmp_path_factory):
    """Return three corpus directories: empty, edge cases, and edge cases with extra columns."""
    root = tmp_path_factory.mktemp("corpora")
    labels = [(3, 1), (3, 0), (4, 0), (5, 1), (6, 0), (8, None), (None, 1), (77, 1)]
    items = [(1, "two words"), (None, None)]
    tables = {"documents": EDGE_CASE_ROWS, "labels": labels, "benchmark": items}
    corpus_dirs = [write_corpus(root / "empty")]
    corpus_dirs += [write_corpus(root / name, **tables) for name in ("odd", "wide")]
    wide_table = make_arrow_table(EDGE_CASE_ROWS)
    for name in CONFLICTING_COLUMNS:
        wide_table = wide_table.add_column(
            0, name, pa.array(["other"] * len(wide_table))
        )
    pq.write_table(wide_table, root / "wide" / "documents.parquet")
    return corpus_dirs


def run_on_corpora(corpora, job):
    with ThreadPoolExecutor() as pool:
        return list(pool.map(lambda path: job(path).toArrow(), corpora))


@pytest.mark.parametrize("query", QUERIES)
def test_query_returns_one_result_per_row_and_ignores_extra_columns(
    spark, corpora, query
):
    empty, edge_case, wide = run_on_corpora(corpora, lambda path: query(spark, path))
    assert (len(empty), empty.column_names) == (0, edge_case.column_names)
    assert collect_sorted_rows(edge_case, "doc_id") == collect_sorted_rows(
        make_arrow_table(EDGE_CASE_ROWS), "doc_id"
    )
    assert_tables_equal(wide, edge_case)


@pytest.mark.parametrize(("name", "stage"), STAGES)
def test_stage_handles_empty_edge_case_and_wide_tables(spark, corpora, name, stage):
    empty, edge_case, wide = run_on_corpora(
        corpora, lambda path: stage(spark, read_corpus(spark, path), path)
    )
    assert (len(empty), empty.column_names) == (0, edge_case.column_names)
    assert_tables_equal(wide, edge_case)
    dropped_counts = {"quality_rules": 8, "near_duplicates": 5, "decontamination": 1}
    assert len(edge_case) == len(EDGE_CASE_ROWS) - dropped_counts.get(name, 0)
    if stage is not STAGES[-1][1]:
        assert tuple(edge_case.column_names) == DOCUMENT_COLUMNS


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    clean = generate_text(0, 80)
    benchmark_text = generate_text(1, 20)
    filler = generate_text(2, 80)
    # The password is a fake test value.
    text_with_secret = f"{filler} token=madeup99"
    texts = [
        clean,
        "too short",
        clean.upper(),
        f"{generate_text(3, 80)} {benchmark_text}",
        text_with_secret,
    ]
    corpus_dir = write_corpus(
        tmp_path, documents=enumerate(texts), benchmark=[(1, benchmark_text)]
    )
    assert collect_sorted_rows(run(spark, corpus_dir), "doc_id", "decoded_sha256") == [
        (0, sha256(clean)),
        (4, sha256(f"{filler} [REDACTED]")),
    ]


def test_invalid_utf8_is_read_as_replacement_characters(spark):
    # The text is deliberately invalid UTF-8.
    docs = spark.sql("SELECT 1L AS doc_id, string(X'61FF62') AS text")
    tokenized_df = queries.tokenize_and_verify(docs)
    assert collect_sorted_rows(tokenized_df, "decoded_sha256") == [
        (sha256("a\ufffdb"),)
    ]


def test_n_chars_is_recomputed_only_for_redacted_text(spark):
    # The password is a fake test value.
    rows = [
        (1, "password=made-up-value", "en", "web", 22),
        (2, "clean", None, None, 99),
    ]
    assert collect_sorted_rows(
        redact_secrets(spark, make_dataframe(spark, rows), "")
    ) == [
        (1, "[REDACTED]", "en", "web", 10),
        rows[1],
    ]
