"""Connected components by randomised contraction.

Based on Boegeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). In
each pass every node merges into the neighbour with the smallest hash, unless its own hash is
smaller. The graph shrinks by a constant factor per pass in expectation, so even one long chain
takes a logarithmic number of passes, and no step collects a node's adjacency list. Once the edge
count is small enough, a single task finishes with union-find.
"""

from collections.abc import Hashable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cashtally.operators.joins import skew_join
from cashtally.session import materialize, materialize_with_count, get_rows_per_task


def find_member_components(memberships: DataFrame, member_col: str) -> DataFrame:
    """Return each member that shares a link with another, along with its `component` label.

    `memberships` has the non-null string column `member_col` and a non-null `link`. Shared links
    connect members transitively. The label is one of the component's members.
    """
    labels = find_connected_components(_build_star_edges(memberships, member_col))
    return labels.select(
        F.col("node").alias(member_col), F.col("label").alias("component")
    )


def find_connected_components(raw_edges: DataFrame) -> DataFrame:
    """Return each non-isolated `node`, with a representative node of its component as `label`.

    `raw_edges` has non-null endpoints `a` and `b` of the same type. Duplicate edges and self-loops
    are ignored.
    """
    edges, edge_count = materialize_with_count(_distinct_edges(raw_edges))
    merge_history = []
    while edge_count > get_rows_per_task(raw_edges.sparkSession):
        merges = materialize(_choose_merge_targets(edges, seed=len(merge_history)))
        merge_history.append(merges)
        edges, edge_count = materialize_with_count(_contract_edges(edges, merges))

    labels = edges.coalesce(1).mapInArrow(
        _union_find, edges.toDF("node", "label").schema
    )
    # Compose the mappings in reverse so that each join is no larger than its own pass.
    for merges in reversed(merge_history):
        labels = _relabel(merges, "label", labels)
    return labels


def _build_star_edges(memberships: DataFrame, member_col: str) -> DataFrame:
    """Connect the members of each shared link to its smallest member, avoiding all-pairs edges."""
    hubs = (
        memberships.groupBy("link")
        .agg(F.min(member_col).alias("a"), F.max(member_col).alias("last"))
        .filter(F.col("a") != F.col("last"))
        .drop("last")
    )
    return skew_join(
        memberships.select("link", F.col(member_col).alias("b")), hubs, "link"
    )


def _choose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each `node` to the `label` of the node that it merges into."""

    def build_sort_key(node_col: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), node_col).alias("hash"),
            F.col(node_col).alias("label"),
        )

    endpoints = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.least(build_sort_key("a"), build_sort_key("b")).alias("best"),
    )
    return endpoints.groupBy("node").agg(F.min("best")["label"].alias("label"))


def _contract_edges(edges: DataFrame, merges: DataFrame) -> DataFrame:
    return _distinct_edges(_relabel(_relabel(edges, "a", merges), "b", merges))


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    lookup = labels.select(F.col("node").alias(column), F.col("label").alias("_label"))
    joined = skew_join(df, lookup, column, "left")
    return joined.withColumn(column, F.coalesce("_label", column)).drop("_label")


def _distinct_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter(F.col("a") != F.col("b"))
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def _union_find(edges: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label each node with the smallest node in its component, regardless of edge order."""
    parent: dict[Hashable, Hashable] = {}

    def find_root(node: Hashable) -> Hashable:
        while (parent_node := parent.setdefault(node, node)) != node:
            parent[node] = parent[parent_node]
            node = parent_node
        return node

    for batch in edges:
        for endpoints in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            smaller, larger = sorted(map(find_root, endpoints))
            parent[larger] = smaller
    if parent:
        yield pa.record_batch(
            {"node": list(parent), "label": [find_root(node) for node in parent]}
        )
