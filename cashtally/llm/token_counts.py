"""Update token counts incrementally after edits, without re-encoding the whole document.

Each document has a segment tree. A leaf covers a short run of pre-tokens, and every node stores
the character and token counts of its subtree. After an edit, the text is re-split from a leaf
boundary the edit cannot have affected until the split realigns with an existing boundary. Only
those leaves and their ancestors are updated.
"""

from collections import deque
from collections.abc import Mapping, Sequence
from itertools import batched, pairwise
from operator import add
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cashtally.llm.arrays import offsets_to_parent_indices, segment_sums
from cashtally.llm.batches import append_computed_columns
from cashtally.llm.memo import BatchMemo, Memo
from cashtally.llm.pretokens import SPLIT_LOOKAHEAD, get_tiktoken_splitter
from cashtally.llm.spans import regex_matches

LEAF_PIECES = 16
# Edits can grow a leaf to this many pre-tokens before it is split.
_MAX_LEAF_PIECES = 4 * LEAF_PIECES
_TREE_FIELDS = "n_tokens long, char_sums array<int>, token_sums array<int>"

# (character count, token count) for a run of pre-tokens.
Leaf = tuple[int, int]


class Edit(NamedTuple):
    """Replaces the code points in `[start, end)` with `text`."""

    start: int
    end: int
    text: str


class Patch(NamedTuple):
    """Replaces the tree leaves in `[first, end)` with `leaves`."""

    first: int
    end: int
    leaves: list[Leaf]


class TokenCounter:
    """Splits text into pre-tokens and caches their token counts for a given vocabulary."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        encoding = tiktoken.Encoding(
            "pre-tokens",
            pat_str="(?s).+",
            mergeable_ranks=dict(ranks),
            special_tokens={},
        )
        self.splitter = get_tiktoken_splitter()
        self.tokens = Memo(lambda pretoken: len(encoding.encode_ordinary(pretoken)))
        self.tokens_of_each = BatchMemo(self.tokens.compute, pa.int32())


class SegmentTree:
    """Character and token sums in heap layout: root at 1, children of node i at 2i and 2i + 1."""

    def __init__(self, char_sums: list[int], token_sums: list[int]) -> None:
        self.char_sums = char_sums
        self.token_sums = token_sums
        self.width = len(char_sums) // 2

    @classmethod
    def over(cls, leaves: Sequence[Leaf]) -> "SegmentTree":
        """Build a tree from `leaves`, padding with empty leaves to a power of two."""
        width = 1 << max(len(leaves) - 1, 0).bit_length()
        columns = zip(*[(0, 0)] * width, *leaves, *[(0, 0)] * (width - len(leaves)))
        tree = cls(*map(list, columns))
        tree._update_ancestors(0, width)
        return tree

    def locate(self, offset: int) -> tuple[int, int]:
        """Return the index and start of the leaf containing `offset`, clamped to the text."""
        offset = max(min(offset, self.char_sums[1] - 1), 0)
        node, start = 1, 0
        while node < self.width:
            node *= 2
            if offset >= start + self.char_sums[node]:
                start += self.char_sums[node]
                node += 1
        return node - self.width, start

    def patched(self, patches: Sequence[Patch]) -> "SegmentTree":
        """Return this tree patched in place, or a rebuilt tree if any patch adds leaves."""
        if any(len(leaves) > end - first for first, end, leaves in patches):
            old_leaves = list(zip(self.char_sums, self.token_sums))[self.width :]
            merged, last_end = [], 0
            for first, end, leaves in patches:
                merged += old_leaves[last_end:first] + leaves
                last_end = end
            return self.over(
                [leaf for leaf in merged + old_leaves[last_end:] if leaf[0]]
            )
        for first, end, leaves in patches:
            padded = leaves + [(0, 0)] * (end - first - len(leaves))
            nodes = slice(self.width + first, self.width + end)
            self.char_sums[nodes], self.token_sums[nodes] = zip(*padded)
            self._update_ancestors(first, end)
        return self

    def _update_ancestors(self, first: int, end: int) -> None:
        low = self.width + first
        high = self.width + end - 1
        while low > 1:
            low, high = low // 2, high // 2
            for sums in (self.char_sums, self.token_sums):
                children = sums[2 * low : 2 * high + 2]
                sums[low : high + 1] = map(add, children[::2], children[1::2])


def count_tokens(
    docs: DataFrame, counter: TokenCounter, keep: Sequence[str] = ("doc_id", "text")
) -> DataFrame:
    """Return each row's `keep` columns, `n_tokens` and segment tree (`char_sums`, `token_sums`).

    Null or empty text has zero tokens, and long text is not truncated. Rows are processed
    independently, so null IDs and duplicate rows are preserved. Empty input gives empty output.
    """

    def compute(texts: pa.Array) -> dict:
        pretokens, lengths, doc_offsets = counter.splitter.split(texts)
        token_counts = counter.tokens_of_each(pretokens).to_numpy()
        positions = (
            np.arange(len(pretokens))
            - doc_offsets[offsets_to_parent_indices(doc_offsets)]
        )
        leaf_offsets = np.append(
            np.flatnonzero(positions % LEAF_PIECES == 0), len(pretokens)
        )
        leaves = list(
            zip(
                segment_sums(lengths, leaf_offsets).tolist(),
                segment_sums(token_counts, leaf_offsets).tolist(),
            )
        )
        leaf_ranges = pairwise(np.searchsorted(leaf_offsets, doc_offsets))
        trees = [SegmentTree.over(leaves[start:end]) for start, end in leaf_ranges]
        return {
            "n_tokens": [tree.token_sums[1] for tree in trees],
            "char_sums": [tree.char_sums for tree in trees],
            "token_sums": [tree.token_sums for tree in trees],
        }

    return append_computed_columns(docs, compute, _TREE_FIELDS, keep)


def apply_edits(
    counts_df: DataFrame, counter: TokenCounter, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Apply each row's `edits` (`start`, `end`, `text`) to the output of `count_tokens`.

    Returns the `keep` columns and the updated `text`, token count and tree, ready for further
    edits. `n_edits` and `n_recounted_chars` report the work done.

    Offsets refer to the original text and are clamped to its bounds. Edits are applied in offset
    order, with ties in list order. An edit is skipped if it has a null offset, has `start > end` or
    overlaps an earlier edit. A null replacement deletes the range. Null text is treated as empty
    and stays null unless edited.
    """

    def compute(*columns: pa.Array) -> dict:
        texts, char_sums, token_sums, edits = columns
        result = {"text": texts, "char_sums": char_sums, "token_sums": token_sums}
        result |= dict.fromkeys(
            ["n_edits", "n_recounted_chars"], pa.repeat(0, len(texts))
        )
        # Rows without edits stay in Arrow and are never converted to Python objects.
        edited_indices = np.flatnonzero(edits.value_lengths().fill_null(0))
        updates = [
            _update_token_counts(counter, *row)
            for row in zip(*(column.take(edited_indices) for column in columns))
        ]
        take_indices = np.arange(len(texts))
        take_indices[edited_indices] = len(texts) + np.arange(len(edited_indices))
        for (name, old), new in zip(list(result.items()), zip(*updates)):
            result[name] = pa.concat_arrays([old, pa.array(new, old.type)]).take(
                take_indices
            )
        return result | {"n_tokens": pc.list_element(result["token_sums"], 1)}

    schema = f"text string, {_TREE_FIELDS}, n_edits long, n_recounted_chars long"
    return append_computed_columns(
        counts_df, compute, schema, keep, ["text", "char_sums", "token_sums", "edits"]
    )


def build_replacement_edits(text: Column, pattern: str, replacement: str) -> Column:
    """Build edits that replace each match of the Java regex `pattern` with `replacement`."""
    return F.transform(
        regex_matches(text, pattern),
        lambda match: F.struct(
            match.start.alias("start"),
            match.end.alias("end"),
            F.lit(replacement).alias("text"),
        ),
    )


def _update_token_counts(
    counter: TokenCounter,
    old_text: pa.Scalar,
    char_sums: pa.Scalar,
    token_sums: pa.Scalar,
    raw_edits: pa.Scalar,
) -> tuple:
    """Return one row's updated text and sums, applied edit count and recounted character count."""
    text = old_text.as_py()
    edits = _get_applicable_edits(raw_edits.values, len(text or ""))
    text = _apply_text_edits(text or "", edits) if edits else text
    tree = SegmentTree(
        *(sums.values.to_numpy().tolist() for sums in (char_sums, token_sums))
    )
    patches = _compute_leaf_patches(tree, text, edits, counter)
    tree = tree.patched(patches)
    recounted_chars = (n_chars for patch in patches for n_chars, _ in patch.leaves)
    return text, tree.char_sums, tree.token_sums, len(edits), sum(recounted_chars)


def _compute_leaf_patches(
    tree: SegmentTree, text: str, edits: list[Edit], counter: TokenCounter
) -> list[Patch]:
    """Compute the leaf patches that update `tree` to match `text`, the result of `edits`."""
    pending, patches = deque(edits), []
    # `boundary` is the start offset of `leaf` in the old text; add `shift` for the new text.
    leaf = boundary = shift = edit_end = 0
    while pending:
        leaf, boundary = max(
            (leaf, boundary), tree.locate(pending[0].start - SPLIT_LOOKAHEAD)
        )
        first_leaf = leaf
        position = boundary + shift
        pretokens = []
        scanner = counter.splitter.pattern.finditer(text, position)
        while leaf == first_leaf or boundary < edit_end or position != boundary + shift:
            boundary += tree.char_sums[tree.width + leaf]
            leaf += 1
            while pending and (
                pending[0].start < boundary or boundary == tree.char_sums[1]
            ):
                edit_start, edit_end, replacement = pending.popleft()
                shift += len(replacement) - (edit_end - edit_start)
            while boundary >= edit_end and position < boundary + shift:
                pretokens.append(next(scanner)[0])
                position += len(pretokens[-1])
        leaf_size = max(-(-len(pretokens) // (leaf - first_leaf)), 1)
        leaf_size = leaf_size if leaf_size <= _MAX_LEAF_PIECES else LEAF_PIECES
        patches.append(
            Patch(first_leaf, leaf, _build_leaves(pretokens, leaf_size, counter))
        )
    return patches


def _build_leaves(
    pretokens: list[str], leaf_size: int, counter: TokenCounter
) -> list[Leaf]:
    get_count = counter.tokens.__getitem__
    return [
        (len("".join(chunk)), sum(map(get_count, chunk)))
        for chunk in batched(pretokens, leaf_size)
    ]


def _get_applicable_edits(raw_edits: pa.StructArray, text_length: int) -> list[Edit]:
    start, end = (pc.struct_field(raw_edits, name) for name in ("start", "end"))
    raw_edits = raw_edits.filter(pc.less_equal(start, end))
    starts, ends = (
        raw_edits.field(name).to_numpy().clip(0, text_length)
        for name in ("start", "end")
    )
    replacements = raw_edits.field("text").fill_null("").to_numpy(zero_copy_only=False)
    order = np.lexsort((ends, starts))
    edits = []
    last_end = 0
    for edit in map(
        Edit, starts[order].tolist(), ends[order].tolist(), replacements[order]
    ):
        if edit.start >= last_end:
            edits.append(edit)
            last_end = edit.end
    return edits


def _apply_text_edits(text: str, edits: list[Edit]) -> str:
    parts, last_end = [], 0
    for start, end, replacement in edits:
        parts += [text[last_end:start], replacement]
        last_end = end
    return "".join(parts) + text[last_end:]
