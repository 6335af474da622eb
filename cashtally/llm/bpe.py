"""Linear-time byte-level byte-pair encoding (BPE) and decoding.

A token sequence is the output of rank-ordered merging if and only if every adjacent pair is
compatible, meaning that encoding the pair's bytes on their own yields the same two tokens (Berglund
and van der Merwe, "Formalizing BPE tokenization", 2023). The encoder therefore never runs merges on
the input text. It tries the longest match at each position, and falls back to shorter tokens or
backtracks when adjacent tokens are incompatible.
"""

import base64
import os
import struct
import sys
from collections.abc import Mapping, Sequence
from functools import partial
from itertools import pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cashtally.llm.batches import append_computed_columns
from cashtally.llm.memo import BatchMemo, Memo
from cashtally.llm.pretokens import get_tiktoken_splitter
from cashtally.llm.words import concat_bytes

ID_BYTES = 4
_NO_MERGE_RANK = sys.maxsize
_ENCODED = "n_tokens long, tokens binary"
_DECODED = "decoded binary"


def get_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in `directory`, which defaults to $TOKENIZER_DIR."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read token ranks from a `.tiktoken` file, with one Base64 token and its rank per line."""
    lines = (
        line.rpartition(b" ") for line in Path(path).read_bytes().splitlines() if line
    )
    return {base64.b64decode(token): int(rank) for token, _, rank in lines}


class BytePairCodec:
    """Converts between text and token ids packed as little-endian unsigned 32-bit integers.

    Token bytes are stored as Latin-1 strings because the automaton matches characters. The
    automaton is only used as a trie, to bound the match length at the current position.
    """

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        if any(bytes([code]) not in ranks for code in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.splitter = get_tiktoken_splitter()
        self._ranks = {
            token.decode("latin-1"): rank for token, rank in ranks.items() if token
        }
        # Intern the tokens so that all cached pairs share one string object per token.
        self._tokens = {token: token for token in self._ranks}
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for token in self._ranks:
            self._automaton.add_word(token)
        self._longest_token = max(map(len, self._ranks))
        # Unused ids map to null, and a trailing null covers all out-of-range ids.
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._spellings = pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 2)), pa.binary()
        )
        self._histories = Memo(self._merge_history)
        self._compatible = Memo(self._stay_apart)
        self._encoded = BatchMemo(self._backtrack, pa.binary())

    def encode(self, texts: pa.Array) -> pa.BinaryArray:
        """Encode each text as packed token ids. Special tokens are treated as ordinary text."""
        pretokens, _, offsets = self.splitter.split(texts)
        parts = pa.ListArray.from_arrays(offsets, self._encoded(pretokens))
        return pc.binary_join(parts, b"")

    def decode(self, tokens: pa.Array) -> pa.BinaryArray:
        """Decode packed token ids to bytes. A value with a truncated or unknown id yields null."""
        is_malformed = pc.binary_length(tokens).fill_null(1).to_numpy() % ID_BYTES > 0
        data, offsets = concat_bytes(
            tokens.take(pa.array(np.arange(len(tokens)), mask=is_malformed))
        )
        ids = np.minimum(np.frombuffer(data, "<u4"), len(self._spellings) - 1)
        parts = pa.ListArray.from_arrays(
            offsets // ID_BYTES, self._spellings.take(ids), mask=pa.array(is_malformed)
        )
        return pc.binary_join(parts, b"")

    def _backtrack(self, pretoken: str) -> bytes:
        """Encode one pre-token using longest match with backtracking.

        A prefix has only one compatible token sequence, so a failed position is never revisited.
        This bounds the work by the pre-token length times the maximum token length.
        """
        data = pretoken.encode().decode("latin-1")
        ranks = self._ranks
        compatible = self._compatible
        if data in ranks:
            return ranks[data].to_bytes(ID_BYTES, "little")
        longest_prefix = self._automaton.longest_prefix
        max_length = self._longest_token
        get_token = self._tokens.get
        tokens = [""]
        failed_positions = set()
        position = 0
        length = longest_prefix(data[:max_length])
        while position < len(data):
            end = position + length
            token = get_token(data[position:end])
            if token and compatible[tokens[-1], token] and end not in failed_positions:
                tokens.append(token)
                position = end
                length = longest_prefix(data[end : end + max_length])
                continue
            if not length:
                failed_positions.add(position)
                length = len(tokens.pop())
                position -= length
            length -= 1
        return struct.pack(f"<{len(tokens) - 1}I", *map(ranks.get, tokens[1:]))

    def _stay_apart(self, pair: tuple[str, str]) -> bool:
        """Return whether two adjacent tokens are compatible.

        Replays their merges in rank order and checks that no cross-boundary merge takes priority.
        """
        left_history = self._histories[pair[0]]
        right_history = self._histories[pair[1]]
        if not pair[0] or not right_history:
            return bool(right_history)
        left_step = right_step = 0
        while True:
            left_rank, _, tail = left_history[left_step]
            right_rank, head, _ = right_history[right_step]
            boundary_rank = self._ranks.get(tail + head, _NO_MERGE_RANK)
            # Ties in rank go to the leftmost merge.
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if left_rank == right_rank == _NO_MERGE_RANK:
                return True
            if left_rank <= right_rank:
                left_step += 1
            else:
                right_step += 1

    def _merge_history(self, token: str) -> list[tuple[int, str, str]]:
        """Return (next merge rank, first part, last part) for each step from bytes to `token`.

        The list is empty if the token is unreachable by merging.
        """
        parts, history = list(token), []
        while len(parts) > 1:
            pair_ranks = [
                self._ranks.get(left + right, _NO_MERGE_RANK)
                for left, right in pairwise(parts)
            ]
            if (rank := min(pair_ranks)) == _NO_MERGE_RANK:
                return []
            history.append((rank, parts[0], parts[-1]))
            index = pair_ranks.index(rank)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return [*history, (_NO_MERGE_RANK, token, token)]


def encode(
    docs: DataFrame, codec: BytePairCodec, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Tokenize each row, returning the `keep` columns, `n_tokens` and the packed ids as `tokens`.

    Null or empty text yields no tokens, and long text is not truncated. Rows are processed
    independently, so null ids and duplicate rows are preserved. Empty input yields no rows.
    """
    return append_computed_columns(docs, partial(_encode_batch, codec), _ENCODED, keep)


def decode(
    df: DataFrame, codec: BytePairCodec, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode each row's `tokens`, returning the `keep` columns and the bytes as `decoded`.

    `decoded` is null if `tokens` is null, ends with a truncated id or contains an unknown id.
    """

    def decode_batch(tokens: pa.Array) -> dict:
        return {"decoded": codec.decode(tokens)}

    return append_computed_columns(df, decode_batch, _DECODED, keep, reads=["tokens"])


def round_trip(
    docs: DataFrame, codec: BytePairCodec, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Run `encode` and `decode` in one pass. Chaining would need two Python workers per task."""

    def round_trip_batch(texts: pa.Array) -> dict:
        encoded = _encode_batch(codec, texts)
        return encoded | {"decoded": codec.decode(encoded["tokens"])}

    return append_computed_columns(
        docs, round_trip_batch, f"{_ENCODED}, {_DECODED}", keep
    )


def _encode_batch(codec: BytePairCodec, texts: pa.Array) -> dict:
    tokens = codec.encode(texts)
    return {
        "n_tokens": pc.binary_length(tokens).to_numpy() // ID_BYTES,
        "tokens": tokens,
    }
