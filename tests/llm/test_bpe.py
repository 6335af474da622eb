"""Test that backtracking BPE matches the merge-based reference encoder and round-trips."""

import struct
import sys
from itertools import batched

import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from cashtally.llm.bpe import BytePairCodec, decode
from cashtally.llm.memo import BatchMemo
from cashtally.llm.pretokens import SPLIT_PATTERN
from cashtally.llm.queries import bpe_round_trip
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    sort_rows,
    build_reference_encoder,
    make_document_rows,
    public_encoder,
    read_sample_rows,
    sha256,
    write_corpus,
)
from tests.support.compare import collect_sorted_rows


def pack_token_ids(token_ids):
    return struct.pack(f"<{len(token_ids)}I", *token_ids)


def encode_texts(codec, *texts):
    return codec.encode(pa.array(texts, pa.string())).to_pylist()


def test_round_trip_matches_reference_encoder(strained, tmp_path):
    long_texts = ["ab" * 100_000, " " * 5000 + "x", "7" * 20_001]
    rows = make_document_rows(long_texts + EDGE_CASE_TEXTS) + read_sample_rows(
        "sf0.001", "documents", "doc_id", "text"
    )
    expected_ids = [public_encoder().encode_ordinary(text or "") for _, text in rows]
    assert collect_sorted_rows(
        bpe_round_trip(strained, write_corpus(tmp_path, documents=rows))
    ) == sort_rows(
        (doc_id, len(token_ids), sha256(pack_token_ids(token_ids)), sha256(text or ""))
        for (doc_id, text), token_ids in zip(rows, expected_ids)
    )


@settings(max_examples=300)
@given(st.text("aeinrst'ßé語🙂01.- \n\t\0", max_size=60))
def test_encoding_matches_reference_for_arbitrary_text(codec, text):
    assert encode_texts(codec, text) == [
        pack_token_ids(public_encoder().encode_ordinary(text))
    ]


@settings(max_examples=1000)
@given(st.lists(st.text("'''strevmldé7²!  \n\xa0", max_size=12)))
def test_batch_pretokenization_matches_per_text_regex(codec, texts):
    pretokens, _, offsets = codec.splitter.split(pa.array(texts, pa.string()))
    actual = pa.ListArray.from_arrays(offsets, pretokens).to_pylist()
    assert actual == list(map(codec.splitter.pattern.findall, texts))
    assert actual == [regex.findall(SPLIT_PATTERN, text) for text in texts]


def test_encoding_matches_reference_across_unicode_code_points(codec):
    # The contraction stays a single pretoken only after a letter, a digit or whitespace.
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x40000),
        *range(0x40000, sys.maxunicode + 1, 97),
    ]
    texts = [
        "".join(f"{chr(code)}'s" for code in batch)
        for batch in batched(code_points, 4096)
    ]
    expected = [
        pack_token_ids(public_encoder().encode_ordinary(text)) for text in texts
    ]
    assert list(map(sha256, encode_texts(codec, *texts))) == list(map(sha256, expected))


@settings(max_examples=150)
@given(
    st.lists(st.text("abc", min_size=2, max_size=5), unique=True, max_size=30),
    st.lists(st.text("abc", max_size=30), min_size=20, max_size=20),
)
def test_encoding_matches_reference_with_arbitrary_ranks_and_unreachable_tokens(
    tokens, texts
):
    vocabulary = [*(bytes([byte]) for byte in range(256)), *map(str.encode, tokens)]
    ranks = {token: rank for rank, token in enumerate(vocabulary)}
    codec = BytePairCodec(ranks)
    reference = build_reference_encoder(ranks)
    assert encode_texts(codec, *texts) == [
        pack_token_ids(reference.encode_ordinary(text)) for text in texts
    ]


def test_decode_returns_null_for_truncated_or_unknown_ids(spark, codec):
    truncated = b"\1\0\0"
    unknown = pack_token_ids([1, 2**32 - 1])
    tokens = [
        *encode_texts(codec, "héllo", ""),
        None,
        truncated,
        unknown,
        *encode_texts(codec, "x"),
    ]
    tokens_df = spark.createDataFrame(
        enumerate(tokens), "doc_id long, tokens binary"
    ).coalesce(1)
    decoded = [text for _, text in collect_sorted_rows(decode(tokens_df, codec))]
    assert decoded == ["héllo".encode(), b"", None, None, None, b"x"]


def test_memo_returns_correct_values_after_eviction(monkeypatch):
    monkeypatch.setattr("cashtally.llm.memo._MAX_BYTES", 200)
    cache_misses = []
    memo = BatchMemo(lambda key: cache_misses.append(key) or int(key), pa.int32())
    for start in range(0, 100, 5):
        numbers = [0, *range(start, start + 10), 0]
        assert memo(pa.array(map(str, numbers))).to_pylist() == numbers
    assert cache_misses.count("0") == 1
    assert len(cache_misses) > len(set(cache_misses))


def test_vocabulary_must_cover_every_byte():
    with pytest.raises(ValueError, match="256 bytes"):
        BytePairCodec({b"a": 0})
