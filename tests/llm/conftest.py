"""Shared tokenizer fixtures."""

import pytest

from cashtally.llm.bpe import BytePairCodec, read_ranks, get_tokenizer_path
from cashtally.llm.queries import RANKS_FILE
from cashtally.llm.token_counts import TokenCounter


@pytest.fixture(scope="session")
def codec():
    return BytePairCodec(read_ranks(get_tokenizer_path(RANKS_FILE)))


@pytest.fixture(scope="session")
def counter():
    return TokenCounter(read_ranks(get_tokenizer_path(RANKS_FILE)))
