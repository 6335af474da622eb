"""Pre-tokenization: split texts into the pieces that byte-pair encoding processes separately."""

import re
import sys
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken

from cashtally.llm.words import concat_bytes

# The published GPT-2 pre-tokenization regex.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Number of characters after a pre-token that can affect where the pattern ends it.
SPLIT_LOOKAHEAD = 2

_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_OTHER, _SPACE, _LETTER, _NUMBER = range(4)
_CLASSES = {_SPACE: r"\s", _LETTER: r"\p{L}", _NUMBER: r"\p{N}"}


class PreTokens(NamedTuple):
    """Ordered pre-tokens for a batch of texts. Text i maps to `pieces[bounds[i]:bounds[i + 1]]`."""

    pieces: pa.StringArray
    lengths: np.ndarray
    bounds: np.ndarray


class Splitter:
    """Vectorized implementation of `pattern`, possible because each boundary is decided locally."""

    def __init__(self, char_classes: np.ndarray) -> None:
        self._classes = char_classes
        space, letter, number = (
            _to_char_class_ranges(char_classes == class_id) for class_id in _CLASSES
        )
        self.pattern = re.compile(
            f"'(?:{'|'.join(_CONTRACTIONS)})"
            f"| ?[{letter}]+| ?[{number}]+| ?[^{space}{letter}{number}]+"
            f"|[{space}]+(?![^{space}])|[{space}]+"
        )

    def split(self, texts: pa.Array) -> PreTokens:
        """Return the pattern's matches in each text, with their lengths in code points."""
        data, byte_bounds = concat_bytes(texts)
        code_points = np.frombuffer(data.decode().encode("utf-32-le"), np.uint32)
        byte_offsets = np.flatnonzero(
            np.frombuffer(data + b"\0", np.uint8) & 0xC0 != 0x80
        )
        text_bounds = np.searchsorted(byte_offsets, byte_bounds)
        token_bounds = np.flatnonzero(self._cuts(code_points, text_bounds))
        buffers = pa.py_buffer(
            byte_offsets[token_bounds].astype(np.int32)
        ), pa.py_buffer(data)
        pieces = pa.StringArray.from_buffers(len(token_bounds) - 1, *buffers)
        return PreTokens(
            pieces, np.diff(token_bounds), np.searchsorted(token_bounds, text_bounds)
        )

    def _cuts(self, code_points: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
        """Return a boundary mask with one entry before each character and one after the last."""
        char_classes = self._classes.take(code_points)
        within_text = np.ones(len(code_points) + 1, bool)
        within_text[text_bounds] = False
        is_boundary = ~within_text
        is_boundary[1:-1] |= char_classes[1:] != char_classes[:-1]

        # Split off the last character of a whitespace run. A space attaches to the next pre-token.
        is_last_whitespace = (
            (char_classes[:-1] == _SPACE)
            & (char_classes[1:] != _SPACE)
            & within_text[1:-1]
        )
        is_boundary[:-2] |= is_last_whitespace
        is_boundary[1:-1] &= ~(is_last_whitespace & (code_points[:-1] == ord(" ")))

        apostrophes = np.flatnonzero((code_points == ord("'")) & is_boundary[:-1])
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, start=1):
                matches = matches[within_text[matches + offset]]
                matches = matches[code_points[matches + offset] == ord(letter)]
            is_boundary[matches + 1], is_boundary[matches + 1 + len(suffix)] = (
                False,
                True,
            )
        return is_boundary


def get_tiktoken_splitter() -> Splitter:
    """Build a splitter that exactly matches tiktoken's boundaries for `SPLIT_PATTERN`.

    Regex engines support different Unicode versions and disagree on thousands of letters, so
    character class membership is derived from tiktoken itself.
    """
    all_code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    all_chars = all_code_points.tobytes().decode("utf-32-le", "ignore")
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    char_classes = np.full(len(all_code_points), _OTHER, np.uint8)
    for class_id, pattern in _CLASSES.items():
        encoding = tiktoken.Encoding(
            "", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        members = encoding.decode(encoding.encode_ordinary(all_chars))
        char_classes[list(map(ord, members))] = class_id
    return Splitter(char_classes)


def _to_char_class_ranges(mask: np.ndarray) -> str:
    """Format the code points selected by `mask` as the body of a regex character class."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return "".join(
        rf"\U{start:08x}-\U{end - 1:08x}" for start, end in edges.reshape(-1, 2)
    )
