"""A positional inverted index for phrase search over a corpus.

The index is partitioned by document into shards of a few megabytes of text. This bounds the size
of every posting list, even for frequent terms, and keeps all lists needed for a match in one shard.
"""

import string
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cashtally.llm.arrays import (
    sizes_to_offsets,
    chunks,
    offsets_to_parent_indices,
    concat_ranges,
    merge_intervals,
)
from cashtally.llm.batches import (
    BATCH_BYTES,
    Batches,
    map_batches,
    slice_batches,
    group_sorted_batches,
)
from cashtally.llm.corpus import document_key, pick
from cashtally.llm.words import NOT_ALPHANUMERIC, split_words
from cashtally.operators.joins import bloom_prefilter, skew_join, union_by_name
from cashtally.session import materialize

# Sentinel term inserted before each document. It cannot collide with a word, as none is empty.
_DOCUMENT_MARKER = ""
_CANDIDATE_BATCH_SIZE = 1 << 18
_SENTINEL_POSITION = 1 << 31

_INDEX_FIELDS = """
    shard long, term string, frequency int, positions array<int>, origin int, n_words long
"""
_MATCH_FIELDS = "shard long, origin int, start long, end long, gaps int"


def extract_terms(text: Column) -> Column:
    """Tokenize text into index terms: lowercase ASCII and split on non-alphanumeric ASCII."""
    lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lowered, F.lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), 0)


@dataclass(frozen=True)
class PhraseIndex:
    """A materialized index table with one row per posting list and one row per document."""

    table: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, path: str | None = None, shard_bytes: int = BATCH_BYTES
    ) -> "PhraseIndex":
        """Index all documents without a shuffle, writing to the new directory `path` if given."""
        keyed_df = pick(docs, "doc_id", "text").select(
            document_key().alias("key"), "text"
        )
        schema = StructType.fromDDL(_INDEX_FIELDS).add(
            "key", keyed_df.schema["key"].dataType
        )
        schema = schema.toNullable()
        build_index = partial(
            _build_inverted_index,
            schema=to_arrow_schema(schema),
            shard_bytes=shard_bytes,
        )
        index_df = map_batches(keyed_df, build_index, schema)
        if path is None:
            return cls(materialize(index_df))
        index_df.write.parquet(path)
        return cls.load(docs.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PhraseIndex":
        """Load an index previously written to `path`."""
        return cls(spark.read.parquet(path))

    def documents(self) -> DataFrame:
        """Return each document's index location (`shard`, `origin`), `key` and `n_words`."""
        return self.table.where(F.isnotnull("origin")).select(
            "shard", "origin", "key", "n_words"
        )

    def search(self, phrases: DataFrame, max_gaps: int = 0) -> DataFrame:
        """Find in-order matches of each phrase's `terms` with at most `max_gaps` intervening words.

        Each row has the phrase's `item_id`, the document's `shard` and `origin`, the word offsets
        `start` and `end`, and the number of `gaps` (zero for an exact match). Overlapping matches
        with the same item and gap count may be merged. `phrases` is evaluated multiple times.
        """
        query_terms = phrases.select("terms", F.explode("terms").alias("term"))
        postings = bloom_prefilter(
            self.table.where(F.length("term") > 0), query_terms, "term"
        )
        shard_frequencies = materialize(postings.select("shard", "term", "frequency"))

        # Route each phrase only to the shards that contain its rarest term.
        term_totals = shard_frequencies.groupBy("term").agg(
            F.sum("frequency").alias("total")
        )
        rarest_terms = (
            skew_join(
                phrases.withColumn("term", F.explode("terms")),
                term_totals,
                "term",
                "left",
            )
            .groupBy("item_id", "terms")
            .agg(
                F.min(F.struct(F.coalesce("total", F.lit(0)), "term"))["term"].alias(
                    "term"
                )
            )
        )
        probes = skew_join(rarest_terms, shard_frequencies, "term").select(
            "shard", "item_id", "terms"
        )
        doc_markers = self.table.where(F.col("term") == _DOCUMENT_MARKER)
        search_input = (
            union_by_name(
                union_by_name(postings, doc_markers).select(
                    "shard", "term", "positions"
                ),
                probes,
            )
            .repartition("shard")
            .sortWithinPartitions("shard", F.isnotnull("terms"), "item_id")
        )
        schema = StructType.fromDDL(_MATCH_FIELDS).add(
            "item_id", search_input.schema["item_id"].dataType
        )
        return map_batches(
            search_input, partial(_search_shards, max_gaps=max_gaps), schema
        )


def _build_inverted_index(
    batches: Batches, schema: pa.Schema, shard_bytes: int
) -> Batches:
    def make_batch(shard_id: int, n_rows: int, **columns: object) -> pa.RecordBatch:
        null_columns = {field.name: pa.nulls(n_rows, field.type) for field in schema}
        return pa.record_batch(
            null_columns | {"shard": np.full(n_rows, shard_id)} | columns
        ).cast(schema)

    for batch_idx, batch in enumerate(slice_batches(batches, max_bytes=shard_bytes)):
        shard_id = TaskContext.get().partitionId() << 32 | batch_idx
        terms, term_ids = _encode_terms(batch)
        entries = term_ids.astype(np.int64) << 32
        entries |= np.arange(len(term_ids), dtype=np.int32)
        entries.sort()
        counts = np.bincount(term_ids)
        postings = pa.ListArray.from_arrays(
            sizes_to_offsets(counts), entries.astype(np.int32)
        )
        yield make_batch(
            shard_id, len(terms), term=terms, frequency=counts, positions=postings
        )

        origins = np.flatnonzero(term_ids == term_ids[0])
        n_words = np.diff(origins, append=len(term_ids)) - 1
        yield make_batch(
            shard_id, len(batch), origin=origins, n_words=n_words, key=batch["key"]
        )


def _encode_terms(shard: pa.RecordBatch) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode a shard, returning its distinct terms and the term id at each position."""

    def encode_batch(batch: pa.RecordBatch) -> pa.DictionaryArray:
        words = split_words(pc.ascii_lower(batch["text"]), NOT_ALPHANUMERIC)
        terms = pa.concat_arrays([words.vocabulary, pa.array([_DOCUMENT_MARKER])])
        term_ids = np.insert(words.ids, words.bounds[:-1], len(terms) - 1)
        return pa.DictionaryArray.from_arrays(term_ids, terms)

    encoded = (
        pa.chunked_array(map(encode_batch, slice_batches([shard])))
        .unify_dictionaries()
        .combine_chunks()
    )
    return encoded.dictionary, encoded.indices.to_numpy()


def _search_shards(batches: Batches, max_gaps: int) -> Batches:
    """Buffer each shard's posting lists, which sort first, then stream its phrases against them."""
    for shard_batches in group_sorted_batches(batches, "shard"):
        postings, shard = [], None
        for batch in shard_batches:
            phrases = batch[batch["terms"].null_count :]
            if shard is None:
                postings.append(batch[: batch["terms"].null_count])
            if len(phrases):
                shard = shard or _Shard(pa.concat_batches(postings))
                yield from shard.search(phrases, max_gaps)


class _Shard:
    """One shard's posting lists as a single sorted array of packed (term id, position) pairs."""

    def __init__(self, postings: pa.RecordBatch) -> None:
        self.terms = postings["term"]
        self.mark = self.terms.index(_DOCUMENT_MARKER).as_py()
        # Terms missing from the shard map to a trailing empty posting list.
        self.sizes = np.append(postings["positions"].value_lengths().to_numpy(), 0)
        self.bounds = sizes_to_offsets(self.sizes)
        self.positions = postings["positions"].flatten().to_numpy()
        self.entries = np.append(
            offsets_to_parent_indices(self.bounds) << 32 | self.positions, 1 << 62
        )
        self.origins = self.positions[
            self.bounds[self.mark] : self.bounds[self.mark + 1]
        ]

    def search(self, phrases: pa.RecordBatch, max_gaps: int) -> Batches:
        """Intersect each phrase's posting lists, shortest first, shifted by their term offsets."""
        term_indices = pc.index_in(phrases["terms"].flatten(), self.terms).fill_null(
            len(self.terms)
        )
        term_ids = term_indices.to_numpy().astype(np.int64)
        lengths = phrases["terms"].value_lengths().to_numpy()
        bounds = sizes_to_offsets(lengths)
        offsets = concat_ranges(np.zeros_like(lengths), lengths)
        rarity_order = np.lexsort(
            (self.sizes[term_ids], offsets_to_parent_indices(bounds))
        )
        rarest_idx = rarity_order[bounds[:-1]]

        for chunk in chunks(self.sizes[term_ids[rarest_idx]], _CANDIDATE_BATCH_SIZE):
            anchors = term_ids[rarest_idx[chunk]]
            phrase_idx = np.repeat(
                np.arange(chunk.start, chunk.stop), self.sizes[anchors]
            )
            anchor_positions = self.positions[
                concat_ranges(self.bounds[anchors], self.sizes[anchors])
            ]
            start = np.subtract.outer(
                anchor_positions - offsets[rarest_idx[phrase_idx]], range(max_gaps + 1)
            )
            phrase_idx = np.repeat(phrase_idx, max_gaps + 1)
            start = np.maximum(start.ravel(), 0)
            for rank in range(1, lengths.max()):
                flat_idx = rarity_order[
                    bounds[phrase_idx] + np.minimum(rank, lengths[phrase_idx] - 1)
                ]
                expected_pos = start + offsets[flat_idx]
                is_match = (
                    self._next(term_ids[flat_idx], expected_pos)
                    <= expected_pos + max_gaps
                )
                phrase_idx = phrase_idx[is_match]
                start = start[is_match]

            # Remaining candidates have every term near its expected position. Verify term order.
            end = start
            for step in range(lengths.max()):
                term_id = term_ids[
                    bounds[phrase_idx] + np.minimum(step, lengths[phrase_idx] - 1)
                ]
                end = np.where(
                    step < lengths[phrase_idx], self._next(term_id, end) + 1, end
                )
            gaps = end - start - lengths[phrase_idx]
            first_term_matches = (
                self._next(term_ids[bounds[phrase_idx]], start) == start
            )
            is_match = (
                first_term_matches
                & (gaps <= max_gaps)
                & (self._next(self.mark, start) >= end)
            )
            yield self._passages(
                phrases,
                phrase_idx[is_match],
                start[is_match],
                end[is_match],
                gaps[is_match],
            )

    def _next(self, term_ids: np.ndarray | int, min_position: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after `min_position`, or `_SENTINEL_POSITION`."""
        next_entries = self.entries[
            np.searchsorted(self.entries, term_ids << 32 | min_position)
        ]
        return np.minimum(next_entries - (term_ids << 32), _SENTINEL_POSITION)

    def _passages(
        self,
        phrases: pa.RecordBatch,
        phrase_idx: np.ndarray,
        start: np.ndarray,
        end: np.ndarray,
        gaps: np.ndarray,
    ) -> pa.RecordBatch:
        """Merge overlapping matches per item and gap count, and map them to document offsets."""
        items = phrases["item_id"].dictionary_encode(null_encoding="encode")
        group_key = (
            gaps * len(items.dictionary) + items.indices.to_numpy()[phrase_idx]
        ) << 32
        order = np.argsort(group_key | start)
        start, end = merge_intervals(
            (group_key | start)[order], (group_key | end)[order]
        )
        gaps, item_idx = np.divmod(start >> 32, len(items.dictionary))
        start, end = start & 0xFFFFFFFF, end & 0xFFFFFFFF
        origin = self.origins[np.searchsorted(self.origins, start) - 1]
        return pa.record_batch(
            {
                "shard": pa.repeat(phrases["shard"][0], len(start)),
                "origin": origin,
                "start": start - origin - 1,
                "end": end - origin - 1,
                "gaps": gaps.astype(np.int32),
                "item_id": items.dictionary.take(item_idx),
            }
        )
