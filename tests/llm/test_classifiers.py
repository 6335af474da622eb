"""Test the toxicity and language classifiers on held-out data."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from cashtally.llm.convnet import ConvNet, hash_words
from cashtally.llm.corpus import balanced_sample, build_document_stubs
from cashtally.llm.language import (
    NgramCounter,
    TrainingConfig,
    fit_temperature,
    fit_language_model,
    identify_languages,
)
from cashtally.llm.queries import language_predictions, toxicity_scores
from cashtally.llm.toxicity import flag_toxic, tune_language_thresholds
from tests.llm.samples import (
    make_dataframe,
    generate_text,
    read_sample_rows,
    write_corpus,
)
from tests.support.compare import collect_sorted_rows
from tests.support.tables import get_sample_dir


def assign_fold(doc_id, n_folds):
    return zlib.crc32(str(doc_id).encode()) % n_folds


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(spark):
    labels = dict(read_sample_rows("sf0.1", "labels", "doc_id", "toxic"))
    rows = toxicity_scores(spark, get_sample_dir("sf0.1")).collect()
    assert all(row.held_out == (assign_fold(row.doc_id, 5) == 0) for row in rows)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    false_positive_rate, recall = (
        np.mean(
            [
                row.predicted
                for row in rows
                if row.held_out and labels.get(row.doc_id) == label
            ]
        )
        for label in (0, 1)
    )
    assert recall > 0.85
    assert false_positive_rate < 0.02


def test_toxicity_scores_are_independent_of_held_out_labels_and_language(
    spark, tmp_path
):
    docs = read_sample_rows("sf0.001", "documents", "doc_id", "text")
    labels = read_sample_rows("sf0.001", "labels", "doc_id", "toxic")
    flipped_labels = [
        (i, 1 - label if assign_fold(i, 5) == 0 else label) for i, label in labels
    ]
    modified_dir = write_corpus(tmp_path, documents=docs[::-1], labels=flipped_labels)
    actual, expected = (
        collect_sorted_rows(toxicity_scores(spark, corpus_dir), "doc_id", "score")
        for corpus_dir in (modified_dir, get_sample_dir("sf0.001"))
    )
    assert dict(actual) == pytest.approx(dict(expected))


def test_convnet_detects_word_order_in_long_text():
    # The toxic phrase is synthetic.
    phrases = ["zork you", "you zork"]
    texts = [
        f"{generate_text(i, 5)} {phrases[i % 2]} {generate_text(-i, 5)}"
        for i in range(200)
    ]
    model = ConvNet.fit(hash_words(pa.array(texts)), np.arange(200) % 2)
    held_out_texts = [f"{'filler ' * 100_000} {phrase.upper()}!" for phrase in phrases]
    clean_score, toxic_score = model.scores(hash_words(pa.array(held_out_texts)))
    assert clean_score < 0.5 < toxic_score


def test_thresholds_are_tuned_per_language(spark):
    cases = [
        ("de", 0.305, 1),
        ("de", 0.1, 0),
        ("fr", 0.9, 1),
        ("fr", 0.705, 0),
        (None, 0.4, 1),
    ]
    rows = [(i, *case) for i, case in enumerate([*cases * 20, ("es", 0.2, 1)])]
    scored_df = spark.createDataFrame(
        rows, "doc_id long, lang string, score double, toxic int"
    )
    flagged_df = flag_toxic(scored_df, tune_language_thresholds(scored_df, scored_df))
    assert collect_sorted_rows(
        flagged_df.select("lang", "toxic", "threshold", "flagged").distinct()
    ) == [
        (None, 1, 0.5, False),
        ("de", 0, 0.3, False),
        ("de", 1, 0.3, True),
        ("es", 1, 0.5, False),
        ("fr", 0, 0.71, False),
        ("fr", 1, 0.71, True),
    ]


def test_predicts_held_out_languages_without_label_leakage(spark, tmp_path):
    sample = read_sample_rows("sf0.01", "documents", "doc_id", "text", "lang")
    masked_rows = [
        (i, text, "xx" if assign_fold(i, 4) == 2 else lang) for i, text, lang in sample
    ]
    letterless_rows = [(5000, None, "en"), (5001, "", "en"), (5002, "12 + 3 🙂", "en")]
    predictions_df = language_predictions(
        spark, write_corpus(tmp_path, documents=masked_rows + letterless_rows)
    )
    rows_by_id = {row.doc_id: row for row in predictions_df.collect()}
    assert all(rows_by_id[i][2:] == ("und", 0) for i, *_ in letterless_rows)
    held_out = [
        (rows_by_id[i], lang) for i, _, lang in sample if assign_fold(i, 4) == 2
    ]
    assert all(row.held_out for row, _ in held_out)
    accuracy = np.mean([row.lang_pred == lang for row, lang in held_out])
    assert accuracy > 0.97
    assert np.mean([row.score for row, _ in held_out]) == pytest.approx(
        accuracy, abs=0.03
    )


def test_stronger_l1_penalty_produces_sparser_weights(spark):
    docs = spark.read.parquet(f"{get_sample_dir('sf0.001')}/documents.parquet")
    dense, sparse = (
        fit_language_model(docs, TrainingConfig(l1=l1)) for l1 in (0.0, 0.2)
    )
    assert np.count_nonzero(sparse.weights) < np.count_nonzero(dense.weights) / 3
    accuracy_df = identify_languages(docs, sparse, ["lang"]).selectExpr(
        "avg(int(lang = lang_pred))"
    )
    assert accuracy_df.first()[0] > 0.95


def test_ngram_counts_are_independent_of_other_texts_in_batch():
    counter = NgramCounter()
    buckets, counts, offsets = counter.count(
        pa.array(["other", None, "Ab, aB", "more"])
    )
    expected_buckets, expected_counts, _ = counter.count(pa.array(["ab  ab"]))
    assert buckets[offsets[2] : offsets[3]].tolist() == expected_buckets.tolist()
    assert counts[offsets[2] : offsets[3]].tolist() == expected_counts.tolist()


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(5000, 3))
    labels = (logits + rng.gumbel(size=logits.shape)).argmax(axis=1)
    assert fit_temperature(4 * logits, labels) == pytest.approx(4, rel=0.1)


def test_balanced_sample_respects_row_and_size_limits_and_favours_minority_class(spark):
    rows = [
        (i, generate_text(i, 10), "rare" if i < 40 else "common") for i in range(2000)
    ]
    docs = make_dataframe(spark, rows * 2)
    stubs_df = build_document_stubs(docs, "lang").withColumnRenamed("lang", "label")
    labels = [row.label for row in balanced_sample(docs, stubs_df, 50, 10**6).collect()]
    assert len(labels) == 50
    assert 15 < labels.count("rare") < 35
    assert balanced_sample(docs, stubs_df, 50, 10 * len(rows[0][1])).count() == 10
