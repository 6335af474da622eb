"""Tests that the grid join finds the same connected components as an all-pairs comparison."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cashtally.llm.queries import simhash_groups
from cashtally.llm.simhash import (
    drop_near_duplicates,
    embed_fingerprint,
    grid_masks,
    find_near_duplicate_edges,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_dataframe,
    sort_rows,
    lower_ascii,
    make_document_rows,
    generate_text,
    read_sample_rows,
    split_words,
    write_corpus,
)
from tests.support.compare import collect_sorted_rows


def fingerprint(text):
    words = split_words(lower_ascii(text))
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return components


def find_close_pairs(values, max_distance):
    return (
        pair
        for pair in combinations(values, 2)
        if hamming_distance(*pair) <= max_distance
    )


def test_groups_match_all_pairs_comparison(spark, tmp_path):
    near_duplicates = [
        f"{generate_text(0, 300)} {suffix}" for suffix in generate_text(1, 40).split()
    ]
    rows = make_document_rows([*EDGE_CASE_TEXTS, "a b " * 34_000, *near_duplicates])
    rows += [
        (1000 + i, text)
        for i, text in read_sample_rows("sf0.001", "documents", "doc_id", "text")
    ]
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    values = {value for _, value in fingerprints}
    components = find_connected_components(values, find_close_pairs(values, 2))
    assert max(map(len, components.values())) > 5

    def get_canonical_doc_id(doc_fingerprint):
        return min(
            i
            for i, value in fingerprints
            if value in components[doc_fingerprint] and i is not None
        )

    assert collect_sorted_rows(
        simhash_groups(spark, write_corpus(tmp_path, documents=rows))
    ) == sort_rows(
        (doc_id, f"{value:016x}", get_canonical_doc_id(value))
        for doc_id, value in fingerprints
    )


@pytest.mark.parametrize(
    ("limit", "count", "block_rows"),
    [(2, 1, 4), (2, 10**11, 512), (3, 10**6, 16), (0, 1, 4)],
)
def test_components_are_independent_of_grid_and_block_size(
    strained, limit, count, block_rows
):
    rng = random.Random(limit)
    values = set()
    for centre in (0, -1, *(rng.getrandbits(64) - 2**63 for _ in range(8))):
        for _ in range(50):
            flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randrange(5)))
            values.add(((centre ^ flip_mask) + 2**63) % 2**64 - 2**63)
    fingerprints_df = strained.createDataFrame(
        [(value,) for value in values], "fingerprint long"
    )
    edges = collect_sorted_rows(
        find_near_duplicate_edges(fingerprints_df, count, limit, block_rows)
    )
    assert find_connected_components(values, edges) == find_connected_components(
        values, find_close_pairs(values, limit)
    )


def test_embedding_encodes_segment_bit_counts_in_unary(spark):
    values_df = spark.createDataFrame([(0b10_01_11_00,), (-(2**63),)], "value long")
    assert collect_sorted_rows(values_df.select(embed_fingerprint(F.col("value")))) == [
        (0b01_01_11_00,),
        (2**62,),
    ]


def test_grid_mask_count_increases_with_corpus_size():
    assert (
        len(grid_masks(10**3, 2))
        < len(grid_masks(10**7, 2))
        < len(grid_masks(10**11, 2))
    )


def test_deduplication_keeps_exactly_one_row_per_group(strained):
    first, second, third, fourth = (generate_text(seed, 60) for seed in range(4))
    rows = [
        *[(5, first)] * 3,
        (7, first.upper()),
        (None, first),
        *[(None, second)] * 2,
        (7, third),
        (8, fourth),
        (9, None),
        (10, " "),
    ]
    deduplicated_df = drop_near_duplicates(make_dataframe(strained, rows))
    assert collect_sorted_rows(deduplicated_df) == [
        (None, second),
        (5, first),
        (7, third),
        (8, fourth),
        (9, None),
    ]
