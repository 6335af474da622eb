"""Detect and remove training documents that overlap with a benchmark."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cashtally.llm.corpus import document_key, pick
from cashtally.llm.phrase_index import PhraseIndex, extract_terms
from cashtally.llm.spans import let
from cashtally.operators.joins import sparse_join
from cashtally.session import materialize

WINDOW_WORDS = 13
MAX_GAPS = 2
MIN_HIT_PERCENT = 5

_DOCUMENT_LOCATION_KEY = ["shard", "origin"]


def benchmark_windows(items: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Return one (`item_id`, `terms`) row per sliding window of `window_words` words.

    A shorter item yields a single window, and an item with no words yields none.
    """

    def build_windows(words: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(words) - window_words + 1, F.lit(1))
        )
        ngrams = F.transform(starts, lambda start: F.slice(words, start, window_words))
        return F.when(F.size(words) > 0, ngrams)

    terms = F.explode(let(extract_terms(F.col("text")), build_windows))
    return pick(items, "item_id", "text").select("item_id", terms.alias("terms"))


def measure_contamination(
    index: PhraseIndex,
    items: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_gaps: int = MAX_GAPS,
    min_hit_percent: int = MIN_HIT_PERCENT,
) -> DataFrame:
    """Return each indexed row's `key` (with `doc_id`), `n_words` and benchmark overlap metrics.

    - `n_hit`, `item_ids`: the count of words covered by exact window matches, and the items hit.
    - `contaminated`: whether `n_hit` is positive and at least `min_hit_percent` of `n_words`.
    - `n_near`: the count of words covered by matches with zero to `max_gaps` inserted words.

    Null or empty text has no words and is clean; long text is not truncated. Duplicate rows and
    null ids are preserved. Duplicate items count once, and an item with a null id contributes hits
    but is omitted from `item_ids`. With no items every row is clean. An empty index yields no rows.
    """
    matches = index.search(
        materialize(benchmark_windows(items, window_words)), max_gaps
    )
    preceding_matches = (
        Window.partitionBy(*_DOCUMENT_LOCATION_KEY)
        .orderBy("start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def count_newly_covered(condition: Column) -> Column:
        uncovered_start = F.greatest(
            "start", F.max(F.when(condition, F.col("end"))).over(preceding_matches)
        )
        return F.when(condition, F.greatest(F.col("end") - uncovered_start, F.lit(0)))

    is_exact = F.col("gaps") == 0
    overlap_stats = (
        matches.withColumns(
            {
                "hit": count_newly_covered(is_exact),
                "near": count_newly_covered(F.lit(True)),
            }
        )
        .groupBy(*_DOCUMENT_LOCATION_KEY)
        .agg(
            F.sum("hit").alias("n_hit"),
            F.sum("near").alias("n_near"),
            F.sort_array(F.collect_set(F.when(is_exact, F.col("item_id")))).alias(
                "item_ids"
            ),
        )
    )
    n_hit = F.col("n_hit")
    return (
        index.documents()
        .join(overlap_stats, _DOCUMENT_LOCATION_KEY, "left")
        .fillna(0, ["n_hit", "n_near"])
        .select(
            "key",
            "n_words",
            "n_hit",
            F.coalesce("item_ids", F.array()).alias("item_ids"),
            ((n_hit > 0) & (100 * n_hit >= min_hit_percent * F.col("n_words"))).alias(
                "contaminated"
            ),
            "n_near",
        )
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
    keep: Sequence[str] = ("doc_id", "text"),
) -> DataFrame:
    """Drop the rows flagged by `measure_contamination` and return the `keep` columns.

    Duplicates among the clean rows are preserved.
    """
    metrics = measure_contamination(
        PhraseIndex.build(docs), items, window_words, 0, min_hit_percent
    )
    contaminated_keys = materialize(
        metrics.filter("contaminated").select("key").distinct()
    )
    keyed_docs = pick(docs, "doc_id", "text", *keep).select(
        document_key().alias("key"), F.struct(*keep).alias("row")
    )
    return sparse_join(keyed_docs, contaminated_keys, "key", "anti").select("row.*")
