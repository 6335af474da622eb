"""Split batches of text into words without allocating a Python object per word."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cashtally.llm.arrays import sizes_to_offsets

# Both separator sets are ASCII, so they never split a multi-byte UTF-8 sequence.
WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())


class Words(NamedTuple):
    """Dictionary-encoded words of a batch, in order. Text i has `ids[bounds[i]:bounds[i + 1]]`."""

    vocabulary: pa.StringArray
    ids: np.ndarray
    bounds: np.ndarray
    byte_starts: np.ndarray
    byte_ends: np.ndarray


def concat_bytes(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """Concatenate string or binary values and return the bytes and offsets. Nulls count as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return data_buffer[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def split_words(texts: pa.Array, separators: bytes = WHITE_SPACE) -> Words:
    """Split texts on `separators` and dictionary-encode the non-empty words."""
    data, text_offsets = concat_bytes(texts)
    word_byte_table = bytes(code not in separators for code in range(256))
    in_word = np.frombuffer(data.translate(word_byte_table), bool)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1

    offsets_buffer = pa.py_buffer(sizes_to_offsets(ends - starts).astype(np.int32))
    data_buffer = pa.py_buffer(data.translate(None, separators))
    encoded = pa.StringArray.from_buffers(
        len(starts), offsets_buffer, data_buffer
    ).dictionary_encode()
    bounds = np.searchsorted(starts, text_offsets)
    return Words(encoded.dictionary, encoded.indices.to_numpy(), bounds, starts, ends)
