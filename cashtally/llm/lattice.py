"""Word probabilities under a unigram subword model, marginalised over all segmentations.

Based on Kudo, "Subword regularization" (2018). Each word is prefixed with a space and encoded as
UTF-8. Every byte is a piece, so every word has at least one segmentation.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import batched
from math import exp, inf, log1p
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from cashtally.llm.arrays import offsets_to_parent_indices
from cashtally.llm.words import concat_bytes

_SPACE_MARK = "▁"
# Number of byte positions vectorised across words, which exceeds the length of any piece. Too few
# words are longer for vectorisation to pay off beyond it.
_STEPS_ABREAST = 256
_STEPS_AT_ONCE = 1 << 15


@dataclass(frozen=True)
class Pieces:
    """A subword vocabulary stored as a trie, with each piece's natural log probability.

    An edge is encoded as `node_id * 256 + byte`. The i-th of the sorted `edges` leads to node
    i + 1, and `completes[i]` is the id of the piece that ends there, or -1 if there is none.
    """

    spellings: pa.BinaryArray
    log_probs: np.ndarray
    edges: np.ndarray
    completes: np.ndarray

    @classmethod
    def from_scores(cls, scores: Mapping[bytes, float]) -> "Pieces":
        """Build a vocabulary by normalising log scores. Missing bytes get the lowest score."""
        single_bytes = (bytes([code]) for code in range(256))
        scores = dict.fromkeys(single_bytes, min(scores.values())) | dict(scores)
        piece_ids = {piece: piece_id for piece_id, piece in enumerate(scores)}
        prefixes = {piece[:end] for piece in scores for end in range(len(piece) + 1)}
        # Numbering the nodes in breadth-first order keeps their incoming edges sorted.
        sorted_prefixes = sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
        node_ids = {prefix: node_id for node_id, prefix in enumerate(sorted_prefixes)}
        log_scores = np.array(list(scores.values()), np.float64)
        return cls(
            pa.array(list(scores)),
            log_scores - np.logaddexp.reduce(log_scores),
            np.array(
                [
                    node_ids[prefix[:-1]] * 256 + prefix[-1]
                    for prefix in sorted_prefixes[1:]
                ]
            ),
            np.array(
                [piece_ids.get(prefix, -1) for prefix in sorted_prefixes[1:]], np.int32
            ),
        )

    @classmethod
    def load(cls, path: str | Path) -> "Pieces":
        """Load the pieces and scores of a SentencePiece model.

        Unigram scores are already log probabilities. BPE scores are integers that only rank the
        merges, so the ranks are converted to probabilities using Zipf's law.
        """
        model = SentencePieceProcessor(model_file=str(path))
        ids = [
            i
            for i in range(len(model))
            if not (model.is_control(i) or model.is_unknown(i))
        ]
        values = np.array([model.get_score(i) for i in ids])
        if (values == values.round()).all():
            values[[model.is_byte(i) for i in ids]] = -np.inf
            values = -np.log1p(np.argsort(np.argsort(-values, kind="stable")))
        scores: dict[bytes, float] = {}
        for i, value in zip(ids, values):
            piece = model.id_to_piece(i).replace(_SPACE_MARK, " ")
            piece_bytes = (
                bytes([int(piece[1:-1], 16)]) if model.is_byte(i) else piece.encode()
            )
            scores[piece_bytes] = np.logaddexp(scores.get(piece_bytes, -np.inf), value)
        return cls.from_scores(scores)


class Lattice:
    """The segmentation lattice for a batch of words, with a node at each byte boundary."""

    def __init__(self, pieces: Pieces, words: pa.Array) -> None:
        # Pad each word with a trailing byte so that its final node has its own index.
        padded, self._bounds = concat_bytes(
            pc.binary_join_element_wise(" ", words, " ", "")
        )
        data = np.frombuffer(padded, np.uint8)
        self._first, self._last = self._bounds[:-1], self._bounds[1:] - 1
        self._weights = np.append(pieces.log_probs, -np.inf)
        in_word = np.ones(len(data), bool)
        in_word[self._last] = False

        # Traverse the trie from all offsets at once. Row n holds the id of the (n + 1)-byte piece
        # starting at each offset.
        arcs = []
        starts = np.flatnonzero(in_word)
        nodes = np.zeros_like(starts)
        while len(starts):
            edge_keys = nodes * 256 + data[starts + len(arcs)]
            edge_indices = np.searchsorted(pieces.edges[:-1], edge_keys)
            has_edge = (pieces.edges[edge_indices] == edge_keys) & in_word[
                starts + len(arcs)
            ]
            starts = starts[has_edge]
            nodes = edge_indices[has_edge] + 1
            arcs.append(np.full(len(data), -1, np.int32))
            arcs[-1][starts] = pieces.completes[nodes - 1]
        self._arcs = np.array(arcs[:-1])

    def log_probs(self) -> np.ndarray:
        """Return each word's natural log probability, marginalised over its segmentations."""
        return self._sweep(forward=True)[self._last]

    def expected_counts(self, word_counts: np.ndarray) -> np.ndarray:
        """Compute expected piece counts with forward-backward, weighted by `word_counts`."""
        alpha = self._sweep(forward=True)
        beta = self._sweep(forward=False)
        word_indices = offsets_to_parent_indices(self._bounds)
        alpha += (np.log(word_counts) - alpha[self._last])[word_indices]
        arc_rows, starts = np.nonzero(self._arcs >= 0)
        piece_ids = self._arcs[arc_rows, starts]
        arc_counts = np.exp(
            alpha[starts] + self._weights[piece_ids] + beta[starts + arc_rows + 1]
        )
        return np.bincount(piece_ids, arc_counts, minlength=len(self._weights) - 1)

    def _sweep(self, forward: bool) -> np.ndarray:
        """Run the forward or backward pass and return the log probability at each node.

        The forward pass sums all paths from the word's start, the backward pass all to its end.
        """
        lengths = self._last - self._first
        sort_order = np.argsort(lengths)
        origins = (self._first if forward else self._last)[sort_order]
        lengths = lengths[sort_order]
        finished_counts = np.searchsorted(
            lengths, np.arange(min(lengths[-1], _STEPS_ABREAST)), "right"
        )
        direction = 1 if forward else -1
        arc_rows = np.arange(len(self._arcs))[:, None]
        prev_offsets = -direction * (arc_rows + 1)

        log_probs = np.zeros(self._arcs.shape[1])
        for step, n_finished in enumerate(finished_counts, start=1):
            nodes = origins[n_finished:] + direction * step
            prev_nodes = nodes + prev_offsets[:step]
            arcs = self._arcs[arc_rows[:step], prev_nodes if forward else nodes]
            path_scores = log_probs[prev_nodes] + self._weights[arcs]
            max_scores = path_scores.max(axis=0)
            log_probs[nodes] = max_scores + np.log(
                np.exp(path_scores - max_scores).sum(axis=0)
            )
        for origin, length in zip(
            origins[lengths > _STEPS_ABREAST], lengths[lengths > _STEPS_ABREAST]
        ):
            for steps in batched(range(_STEPS_ABREAST + 1, length + 1), _STEPS_AT_ONCE):
                nodes = origin + direction * np.array(steps)
                arcs = self._arcs[arc_rows, nodes + prev_offsets if forward else nodes]
                log_probs[nodes] = _continue_forward_pass(
                    log_probs[nodes[0] + prev_offsets[::-1, 0]], self._weights[arcs.T]
                )
        return log_probs


def _continue_forward_pass(
    prev_log_probs: np.ndarray, weights: np.ndarray
) -> list[float]:
    """Compute the log probabilities of the next nodes of one long word.

    Row i of `weights` holds the log weights of the arcs of length 1, 2, ... into the i-th new node.
    """
    steps, arc_indices = np.nonzero(weights > -np.inf)
    nodes = steps + len(prev_log_probs)
    log_probs = prev_log_probs.tolist() + [-inf] * len(weights)
    arcs = zip(
        nodes.tolist(),
        (nodes - arc_indices - 1).tolist(),
        weights[steps, arc_indices].tolist(),
    )
    for node, prev_node, weight in arcs:
        node_score = log_probs[node]
        path_score = log_probs[prev_node] + weight
        log_probs[node] = max(node_score, path_score) + log1p(
            exp(-abs(node_score - path_score))
        )
    return log_probs[len(prev_log_probs) :]
