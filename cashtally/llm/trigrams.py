"""An inverted trigram index for prefiltering documents before regex matching.

Based on Cox, "Regular expression matching with a trigram index" (2012). A trigram is three bytes of
ASCII-lowercased UTF-8 packed into one integer.
"""

import re
from collections.abc import Collection, Iterable, Mapping
from functools import partial, reduce
from operator import and_, or_
from re import _parser as syntax
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cashtally.llm.arrays import run_start_mask
from cashtally.llm.batches import Batches, map_batches, slice_batches
from cashtally.llm.words import concat_bytes

# A subpattern with more literal expansions than this is treated as matching anything.
_MAX_EXPANSIONS = 32
_MAX_CLASS_SIZE = 8
_REPEAT_OPS = (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)
_ZERO_WIDTH_OPS = (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT)


class TrigramQuery(NamedTuple):
    """A boolean query over `terms` (trigrams or subqueries): AND if `needs_all`, otherwise OR."""

    needs_all: bool
    terms: tuple

    def trigrams(self) -> set[int]:
        """Return all trigrams referenced by this query and its subqueries."""
        trigram_sets = (
            term.trigrams() if isinstance(term, TrigramQuery) else {term}
            for term in self.terms
        )
        return set().union(*trigram_sets)

    def holds(self, doc_trigrams: Column) -> Column:
        """Build a predicate that evaluates this query against a document's trigram array."""
        conditions = (
            (
                term.holds(doc_trigrams)
                if isinstance(term, TrigramQuery)
                else F.array_contains(doc_trigrams, term)
            )
            for term in self.terms
        )
        return reduce(
            and_ if self.needs_all else or_, conditions, F.lit(self.needs_all)
        )


MATCH_ALL = TrigramQuery(True, ())


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Build a query that every matching text satisfies, or `MATCH_ALL` if no trigram is required.

    The pattern is parsed as a Python regex with the `re.ASCII` flag.
    """
    return _sequence_to_query(syntax.parse(pattern, re.ASCII))


def build_trigram_index(
    docs: DataFrame, only: Collection[int] | None = None
) -> DataFrame:
    """Build posting lists (`trigram`, `keys`) from documents with `key` (long) and `text` columns.

    Each output row covers about a megabyte of text, which keeps the lists short. A full index can
    be persisted and reused for any query; for a one-off search, pass the query's trigrams as `only`.
    """
    build_postings = partial(
        _build_posting_lists, only=None if only is None else sorted(only)
    )
    return map_batches(
        docs.select("key", "text"), build_postings, "trigram int, keys array<long>"
    )


def candidates(index_df: DataFrame, queries: Mapping[int, TrigramQuery]) -> DataFrame:
    """Return each `key` that satisfies any query, with the matching query IDs in `numbers`.

    `queries` must not contain `MATCH_ALL`. A single aggregation by key computes the posting list
    intersections and unions for all queries.
    """
    query_trigrams = sorted(
        set().union(*(query.trigrams() for query in queries.values()))
    )
    matched_ids = (
        F.when(query.holds(F.col("present")), query_id)
        for query_id, query in queries.items()
    )
    return (
        index_df.filter(F.col("trigram").isin(query_trigrams))
        .select("trigram", F.explode("keys").alias("key"))
        .groupBy("key")
        .agg(F.collect_set("trigram").alias("present"))
        .select(
            "key",
            F.array_compact(F.array(*matched_ids).cast("array<int>")).alias("numbers"),
        )
        .filter(F.size("numbers") > 0)
    )


def _build_posting_lists(batches: Batches, only: list[int] | None) -> Batches:
    is_indexed = np.full(1 << 24, only is None)
    is_indexed[only or []] = True
    for batch in slice_batches(batches):
        data, offsets = concat_bytes(batch["text"])
        codes = np.frombuffer(data.lower(), np.uint8).astype(np.int32)
        trigrams = codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:]
        positions = np.flatnonzero(is_indexed.take(trigrams))
        row_indices = np.searchsorted(offsets, positions, "right") - 1
        within_text = positions + 3 <= offsets[row_indices + 1]
        postings = np.unique(
            (trigrams[positions].astype(np.int64) << 32 | row_indices)[within_text]
        )
        starts = np.flatnonzero(run_start_mask(postings >> 32))
        keys = batch["key"].take(postings & 0xFFFFFFFF)
        yield pa.record_batch(
            {
                "trigram": (postings[starts] >> 32).astype(np.int32),
                "keys": pa.ListArray.from_arrays(
                    np.append(starts, len(postings)), keys
                ),
            }
        )


def _sequence_to_query(sequence: Iterable[tuple]) -> TrigramQuery:
    """Expand runs of regex nodes into literals, up to the limit, and AND their trigram queries."""
    clauses, run_expansions = [], {b""}
    for opcode, operand in sequence:
        node_expansions = _spellings(opcode, operand)
        if combined := _concat_expansions(run_expansions, node_expansions):
            run_expansions = combined
            continue
        clauses.append(_expansions_to_query(run_expansions))
        run_expansions = node_expansions or {b""}
        if not node_expansions:
            clauses.append(_node_to_query(opcode, operand))
    return _all_of([*clauses, _expansions_to_query(run_expansions)])


def _node_to_query(opcode: int, operand: tuple) -> TrigramQuery:
    if opcode is syntax.BRANCH:
        return _any_of(map(_sequence_to_query, operand[1]))
    if _is_plain_group(opcode, operand) or (opcode in _REPEAT_OPS and operand[0] > 0):
        return _sequence_to_query(operand[-1])
    return MATCH_ALL


def _spellings(opcode: int, operand: tuple) -> set[bytes] | None:
    """Return all literals a regex node can match, or None if it is unsupported or has too many."""
    if opcode is syntax.LITERAL:
        return {chr(operand).encode(errors="ignore").lower()}
    if opcode in _ZERO_WIDTH_OPS:
        return {b""}
    if opcode is syntax.RANGE and operand[1] - operand[0] < _MAX_CLASS_SIZE:
        branches = [
            [(syntax.LITERAL, code)] for code in range(operand[0], operand[1] + 1)
        ]
    elif opcode is syntax.IN:
        branches = [[member] for member in operand]
    elif opcode is syntax.BRANCH:
        branches = operand[1]
    elif _is_plain_group(opcode, operand):
        branches = [operand[-1]]
    elif opcode in _REPEAT_OPS and operand[1] <= _MAX_CLASS_SIZE:
        branches = [
            list(operand[2]) * n_repeats
            for n_repeats in range(operand[0], operand[1] + 1)
        ]
    else:
        return None
    expansions = [
        reduce(_concat_expansions, (_spellings(*node) for node in branch), {b""})
        for branch in branches
    ]
    return (
        None
        if None in expansions
        else _concat_expansions({b""}, set().union(*expansions))
    )


def _is_plain_group(opcode: int, operand: tuple) -> bool:
    """Check for a group without the Unicode flag, whose case folding can differ from the index."""
    return opcode is syntax.SUBPATTERN and not operand[1] & re.UNICODE


def _concat_expansions(
    heads: set[bytes] | None, tails: set[bytes] | None
) -> set[bytes] | None:
    if heads is None or tails is None or len(heads) * len(tails) > _MAX_EXPANSIONS:
        return None
    return {head + tail for head in heads for tail in tails}


def _expansions_to_query(expansions: set[bytes]) -> TrigramQuery:
    # A literal that contains another is redundant: the shorter one already matches those texts.
    minimal_literals = (
        literal
        for literal in expansions
        if not any(other in literal for other in expansions - {literal})
    )
    return _any_of(
        _all_of(int.from_bytes(literal[i : i + 3]) for i in range(len(literal) - 2))
        for literal in sorted(minimal_literals)
    )


def _all_of(terms: Iterable[TrigramQuery | int]) -> TrigramQuery:
    return TrigramQuery(
        True, tuple(dict.fromkeys(term for term in terms if term != MATCH_ALL))
    )


def _any_of(terms: Iterable[TrigramQuery]) -> TrigramQuery:
    unique_terms = tuple(dict.fromkeys(terms))
    return MATCH_ALL if MATCH_ALL in unique_terms else TrigramQuery(False, unique_terms)
