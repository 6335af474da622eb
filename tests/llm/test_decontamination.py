"""Test the positional index against a brute-force sliding-window search."""

import random
import re
from collections import defaultdict

import pytest

from cashtally.llm.decontamination import measure_contamination, drop_contaminated
from cashtally.llm.phrase_index import PhraseIndex
from cashtally.llm.queries import benchmark_overlap
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_dataframe,
    sort_rows,
    lower_ascii,
    make_document_rows,
    generate_text,
    read_sample_rows,
    sha256,
    write_corpus,
)
from tests.support.compare import collect_sorted_rows


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def compute_expected_overlaps(rows, items, window_size=13, max_gaps=2):
    """Yield (doc_id, word count, matched words, item IDs, matched words allowing gaps) per row."""
    windows = defaultdict(list)
    for item_id, text in items:
        words = terms(text)
        for pos in range(max(len(words) - window_size + 1, bool(words))):
            windows[words[pos]].append((item_id, words[pos : pos + window_size]))
    for doc_id, text in rows:
        words = terms(text)
        exact_positions = set()
        near_positions = set()
        matched_ids = set()
        for start, word in enumerate(words):
            for item_id, window in windows.get(word, []):
                remaining = enumerate(
                    words[start : start + len(window) + max_gaps], start + 1
                )
                ends = [
                    next((end for end, doc_word in remaining if doc_word == term), None)
                    for term in window
                ]
                if ends[-1]:
                    near_positions.update(range(start, ends[-1]))
                if ends[-1] == start + len(window):
                    exact_positions.update(range(start, ends[-1]))
                    matched_ids.add(item_id)
        yield doc_id, len(words), len(exact_positions), sorted(
            matched_ids - {None}
        ), len(near_positions)


def test_overlap_matches_sliding_window_reference(spark, tmp_path):
    benchmark_text = generate_text(0, 13)
    items = read_sample_rows("sf0.001", "benchmark", "item_id", "text")
    items += [
        (900, benchmark_text),
        (1000, benchmark_text),
        (1000, benchmark_text),
        (None, "ÉCOLE"),
        (3, None),
        (4, "?"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        f"{generate_text(1, 200_000)} {benchmark_text}",
        f"{generate_text(2, 248)} {benchmark_text}",
        f"{generate_text(2, 247)} {benchmark_text.upper().replace(' ', ', ')}",
    ]
    rows = make_document_rows(texts) + read_sample_rows(
        "sf0.001", "documents", "doc_id", "text"
    )
    corpus_dir = write_corpus(tmp_path, documents=rows, benchmark=items)

    def build_expected_row(doc_id, n_words, n_hit, item_ids, n_near):
        digest = sha256(",".join(sorted(map(str, item_ids))))
        return (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            digest,
            n_hit > 0 and 20 * n_hit >= n_words,
            n_near,
        )

    expected = sort_rows(
        build_expected_row(*overlap)
        for overlap in compute_expected_overlaps(rows, items)
    )
    assert collect_sorted_rows(benchmark_overlap(spark, corpus_dir)) == expected


@pytest.mark.parametrize("max_gaps", [0, 2])
def test_overlap_with_small_vocabulary_and_many_shards(strained, tmp_path, max_gaps):
    rng = random.Random(max_gaps)

    def generate_rows(n_rows, min_words, max_words):
        sizes = (rng.randint(min_words, max_words) for _ in range(n_rows))
        return list(enumerate(" ".join(rng.choices("abcd", k=size)) for size in sizes))

    rows = generate_rows(120, 0, 25)
    items = generate_rows(12, 3, 8)
    PhraseIndex.build(
        make_dataframe(strained, rows), str(tmp_path / "index"), shard_bytes=100
    )
    index = PhraseIndex.load(strained, str(tmp_path / "index"))
    overlap_df = measure_contamination(
        index, make_dataframe(strained, items, "benchmark"), 5, max_gaps
    )
    overlap_df = overlap_df.select(
        "key.doc_id", "n_words", "n_hit", "item_ids", "n_near"
    )
    assert collect_sorted_rows(overlap_df) == list(
        compute_expected_overlaps(rows, items, 5, max_gaps)
    )


def test_drops_only_contaminated_rows_despite_duplicate_or_null_ids(spark):
    contaminated = generate_text(0, 20)
    clean = generate_text(1, 20)
    rows = [
        (1, contaminated),
        (1, contaminated),
        (1, clean),
        (1, clean),
        (None, contaminated),
        (None, None),
    ]
    clean_df = drop_contaminated(
        make_dataframe(spark, rows),
        make_dataframe(spark, [(0, contaminated)], "benchmark"),
    )
    assert collect_sorted_rows(clean_df) == [(None, None), (1, clean), (1, clean)]
