"""Near-duplicate detection using SimHash (Charikar, 2002) and a grid-based range join.

Each fingerprint is split into segments whose bit counts form the coordinates of a point. Flipping
one bit changes one coordinate by one, so the Manhattan distance between two points is a lower
bound on the Hamming distance between their fingerprints.

Probing every neighbouring cell is infeasible in this many dimensions, so the join uses several
staggered grids. The boundaries between unit cells (`walls`) are partitioned into a few groups
(colours), and one grid is built for each way of removing `max_distance` groups. A path of that
length crosses at most that many groups, so its endpoints share a cell in at least one grid. Pairs
within a cell are filtered by the lower bound first, then by exact Hamming distance.
"""

from collections.abc import Sequence
from functools import partial, reduce
from itertools import combinations, groupby, repeat
from math import comb, prod

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cashtally.llm.batches import Batches, append_computed_columns, map_batches
from cashtally.llm.corpus import document_key, pick
from cashtally.operators.components import find_connected_components
from cashtally.operators.joins import (
    filter_by_keys,
    sparse_join,
    skew_join,
    union_by_name,
)
from cashtally.session import materialize, materialize_with_count

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

# Two random fingerprints map to the same point with probability 1 in 4e13. With four-bit segments
# it would be 1 in 1e9, which is too high for a corpus of billions of documents.
SEGMENT_BITS = 2
# Grids are refined until a point's expected number of random cell collisions is at most this.
_MAX_EXPECTED_COLLISIONS = 8
_MAX_COLOURS = 12
# Number of salt buckets used to spread rows with the same fingerprint in joins.
_LANES = 4096
_SHINGLE_BATCH_SIZE = 1 << 16


def compute_fingerprints(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the `keep` columns and the text's 64-bit SimHash `fingerprint` for each row.

    A bit is set if it is set in more than half of the XXH64 hashes of the ASCII-lowercased word
    shingles. Text shorter than a shingle counts as one shingle; null or blank text hashes to zero.
    """

    def compute(texts: pa.Array) -> dict:
        encoded = texts.cast(pa.binary()).fill_null(b"").to_pylist()
        return {
            "fingerprint": [_compute_simhash(text, shingle_words) for text in encoded]
        }

    return append_computed_columns(docs, compute, "fingerprint long", keep)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (its group's smallest ID).

    A group is a connected component of fingerprints linked by a Hamming distance of at most
    `max_distance`. Null and blank texts are duplicates of each other. Duplicate rows and IDs are
    preserved, and sharing an ID does not link rows. `component_id` is null only if every ID in the
    group is null. Empty input gives empty output.
    """
    members_df = _assign_duplicate_groups(
        pick(docs, "doc_id", "text"), shingle_words, max_distance
    )
    return members_df.select(
        "key.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    keep: Sequence[str] = ("doc_id", "text"),
) -> DataFrame:
    """Return the `keep` columns of exactly one row per group in `near_duplicate_groups`.

    The row with the smallest ID is retained, with nulls last. Ties are broken by text hash, then by
    the `keep` columns, so exact duplicates also collapse to one row. Unique texts are not shuffled.
    """
    docs = pick(docs, "doc_id", "text", *keep)
    duplicate_keys_df = materialize(
        _assign_duplicate_groups(docs, shingle_words, max_distance)
        .groupBy("key", (F.col("key") == F.col("leader")).alias("leads"))
        .count()
        .filter(~F.col("leads") | (F.col("count") > 1))
    )
    keyed_df = docs.select(document_key().alias("key"), F.struct(*keep).alias("row"))
    canonical_copies_df = filter_by_keys(
        keyed_df, duplicate_keys_df.filter("leads").select("key")
    )
    return union_by_name(
        sparse_join(keyed_df, duplicate_keys_df.select("key"), "key", "anti"),
        canonical_copies_df.groupBy("key").agg(F.min("row").alias("row")),
    ).select("row.*")


def find_near_duplicate_edges(
    fingerprints_df: DataFrame,
    approx_count: int,
    max_distance: int = MAX_DISTANCE,
    block_size: int = 512,
) -> DataFrame:
    """Return edges (`a`, `b`) with the same connectivity as all pairs within `max_distance`.

    `fingerprints_df` holds about `approx_count` distinct `fingerprint` values. Cells with more than
    `block_size` rows are split into blocks, and each pair of blocks is compared in its own tile.
    Neither `approx_count` nor `block_size` affects the connected components.
    """
    masks = (
        np.array(grid_masks(approx_count, max_distance), np.uint64)
        .view(np.int64)
        .tolist()
    )
    mask_array = F.array(*(F.lit(mask).cast("long") for mask in masks))
    # A hash collision between cells only causes extra comparisons.
    cell_id = F.xxhash64("walls", F.col("point").bitwiseAND(F.col("walls")))
    points_df = (
        fingerprints_df.withColumn("point", embed_fingerprint(F.col("fingerprint")))
        .withColumn("walls", F.explode(mask_array))
        .select("fingerprint", "point", cell_id.alias("cell"))
    )
    candidate_cells_df = (
        points_df.groupBy("cell")
        .count()
        .filter(F.col("count") > 1)
        .select("cell", F.ceil(F.col("count") / block_size).alias("blocks"))
    )
    block_id = F.pmod(F.xxhash64("fingerprint"), F.col("blocks"))
    tile_id = F.xxhash64(
        "cell", F.least(block_id, "other"), F.greatest(block_id, "other")
    )
    tiles_df = (
        skew_join(points_df, candidate_cells_df, "cell")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(tile_id.alias("tile"), "point", "fingerprint")
        .repartition("tile")
        # Edge selection depends on row order, so sort to keep task retries deterministic.
        .sortWithinPartitions("tile", "fingerprint")
    )
    return map_batches(
        tiles_df, partial(_link_tiles, max_distance=max_distance), "a long, b long"
    )


def embed_fingerprint(fingerprint: Column) -> Column:
    """Replace each segment of the fingerprint with its unary-encoded bit count.

    Each output bit indicates which side of one cell boundary the point is on, so the Hamming
    distance between two encoded points equals their Manhattan distance.
    """
    one = F.lit(1).cast("long")
    coordinates = []
    for shift in range(0, 64, SEGMENT_BITS):
        popcount = F.bit_count(
            F.shiftright(fingerprint, shift).bitwiseAND(2**SEGMENT_BITS - 1)
        )
        coordinates.append(
            F.shiftleft(F.call_function("shiftleft", one, popcount) - 1, shift)
        )
    return reduce(Column.bitwiseOR, coordinates)


def grid_masks(n_points: int, max_distance: int) -> list[int]:
    """Return a bitmask of cell boundaries for each grid.

    Uses the fewest boundary groups, up to `_MAX_COLOURS`, that keep `n_points` random points within
    the expected collision limit.
    """
    if not 0 <= max_distance < _MAX_COLOURS:
        raise ValueError(f"max_distance must be from 0 to {_MAX_COLOURS - 1}")
    for n_groups in range(max_distance + 1, _MAX_COLOURS + 1):
        masks = [
            sum(1 << bit for bit in range(64) if bit % n_groups not in removed_groups)
            for removed_groups in combinations(range(n_groups), max_distance)
        ]
        if (
            n_points * max(map(_collision_probability, masks))
            <= _MAX_EXPECTED_COLLISIONS
        ):
            break
    return masks


def _collision_probability(walls: int) -> float:
    """Return the probability that two random fingerprints share a cell under grid mask `walls`."""

    def segment_probability(shift: int) -> float:
        cells = groupby(
            range(SEGMENT_BITS + 1), lambda count: (2**count - 1) & (walls >> shift)
        )
        sizes = (
            sum(comb(SEGMENT_BITS, count) for count in counts) for _, counts in cells
        )
        return sum(size**2 for size in sizes) / 4**SEGMENT_BITS

    return prod(map(segment_probability, range(0, 64, SEGMENT_BITS)))


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's `key`, `fingerprint` and `leader` (its group's canonical key)."""
    keyed_df = docs.select(document_key().alias("key"), "text")
    fingerprints_df = materialize(
        compute_fingerprints(keyed_df, shingle_words, keep=["key"])
    )
    # Salt by the materialized row index, which is stable and also spreads exact duplicate rows.
    fingerprints_df = fingerprints_df.withColumn(
        "lane", F.col("_metadata.row_index") % _LANES
    )
    sort_key = F.struct(F.isnull("key.doc_id").alias("lacks_id"), "key")
    buckets_df, n_buckets = materialize_with_count(
        fingerprints_df.groupBy("fingerprint", "lane").agg(
            F.min(sort_key).alias("first")
        )
    )
    edges_df = find_near_duplicate_edges(
        buckets_df.select("fingerprint").distinct(), n_buckets, max_distance
    )
    components_df = find_connected_components(edges_df).withColumnRenamed(
        "node", "fingerprint"
    )
    labelled_df = skew_join(buckets_df, components_df, "fingerprint", "left")
    labelled_df = materialize(
        labelled_df.withColumn("label", F.coalesce("label", "fingerprint"))
    )
    canonical_keys_df = labelled_df.groupBy("label").agg(
        F.min("first")["key"].alias("leader")
    )
    lookup_df = skew_join(labelled_df.drop("first"), canonical_keys_df, "label")
    return skew_join(fingerprints_df, lookup_df, ["fingerprint", "lane"]).select(
        "key", "fingerprint", "leader"
    )


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted_words = (words[offset:] for offset in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted_words))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def _link_tiles(batches: Batches, max_distance: int) -> Batches:
    """Compare rows within each tile and yield edges from component roots to their other members."""
    carryover = np.empty((3, 0), np.uint64)
    for batch in filter(len, batches):
        rows = np.hstack(
            [carryover, [column.to_numpy().view(np.uint64) for column in batch]]
        )
        tile_ids, points, fingerprints = rows
        carryover = rows[:, tile_ids == tile_ids[-1]]

        roots = np.arange(len(tile_ids))
        left, offset = np.arange(len(tile_ids)), 0
        while len(left):
            offset += 1
            left = left[left + offset < len(tile_ids)]
            left = left[tile_ids[left] == tile_ids[left + offset]]
            candidates = left[
                np.bitwise_count(points[left] ^ points[left + offset]) <= max_distance
            ]
            matches = candidates[
                np.bitwise_count(
                    fingerprints[candidates] ^ fingerprints[candidates + offset]
                )
                <= max_distance
            ]
            roots = _merge_components(roots, matches, matches + offset)
        has_edge = fingerprints != fingerprints[roots]
        endpoints = fingerprints[roots][has_edge].view(np.int64), fingerprints[
            has_edge
        ].view(np.int64)
        yield pa.record_batch(list(endpoints), names=["a", "b"])


def _merge_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union each `left`/`right` pair and return the smallest index in each element's component."""
    while (roots[left] != roots[right]).any():
        endpoint_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
    return roots
