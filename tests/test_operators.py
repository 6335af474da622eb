"""Test that skew-aware operators match native windows and joins, and split hot keys."""

import random
from datetime import timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from cashtally.operators.components import find_member_components
from cashtally.operators.joins import (
    filter_by_keys,
    bloom_prefilter,
    sparse_join,
    skew_join,
)
from cashtally.operators.neighbours import band_join, with_counterpart
from cashtally.operators.quantiles import with_rank
from cashtally.operators.salting import apply_with_skew_handling, salted_join
from cashtally.operators.timeline import SLICE_COLUMN, Running, Timeline
from cashtally.session import TASK_ROWS_CONF
from tests.support.compare import assert_tables_equal, collect_sorted_rows
from tests.support.tables import at


@pytest.fixture(scope="module")
def skewed(strained):
    """Key 0 and the null key hold a third of the rows each; some values are null."""
    return strained.range(1200).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 100 + 1 END AS key",
        "nullif(id, 0) AS place",
        "nullif(hash(id) % 20, 3) AS value",
    )


def test_only_hot_keys_are_split_into_small_slices(skewed):
    timeline = Timeline.of(skewed, ["key"], ["place"])
    slice_sizes = collect_sorted_rows(
        timeline.sliced.groupBy(*timeline.slice_keys).count()
    )
    assert {key for key, slice_id, _ in slice_sizes if slice_id > 0} == {None, 0}
    assert max(size for *_, size in slice_sizes) < 70


@pytest.mark.parametrize("size", [20_000, 400_000])
def test_slice_size_is_stable_as_data_grows(spark, size):
    session = spark.newSession()
    session.conf.set(TASK_ROWS_CONF, "320")
    df = session.range(size).selectExpr("if(id % 10 = 0, 0, id) AS wallet", "id")
    sizes_df = Timeline.of(df, ["wallet"], ["id"]).cut.groupBy(SLICE_COLUMN).count()
    mean_size, max_size = sizes_df.agg(F.avg("count"), F.max("count")).first()
    assert mean_size == pytest.approx(320, rel=0.3)
    assert max_size < 3 * 320


def test_groups_that_fit_in_one_task_are_not_split(spark):
    df = spark.range(1000).selectExpr("id % 2 AS key", "id")
    assert not Timeline.of(df, ["key"], ["id"]).crowded


def test_running_aggregates_match_native_windows(skewed):
    start = Window.unboundedPreceding
    end = Window.unboundedFollowing
    frames = {
        "before": (start, -1),
        "so_far": (start, 0),
        "from_here": (0, end),
        "after": (1, end),
        "whole": (start, end),
    }
    cases = [(agg, frame) for agg in ("sum", "min", "max") for frame in frames]
    window = Window.partitionBy("key").orderBy("place")
    sliced_aggs = {
        agg + frame: getattr(Running, agg)("value", frame) for agg, frame in cases
    }
    native_aggs = {
        agg + frame: getattr(F, agg)("value").over(window.rowsBetween(*frames[frame]))
        for agg, frame in cases
    }
    timeline = Timeline.of(skewed, ["key"], ["place"])
    assert_tables_equal(
        timeline.add(**sliced_aggs).rows, skewed.withColumns(native_aggs)
    )


def test_ties_share_a_rank_across_slices(skewed):
    df = skewed.dropna(subset="value")
    native_rank = F.rank().over(Window.partitionBy("key").orderBy("value")).cast("long")
    ranked_df = with_rank(df, ["key"], "place", F.col("value"), "rank")
    assert_tables_equal(ranked_df, df.withColumn("rank", native_rank))


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_matches_native_join_with_empty_salt_buckets(strained, skewed, how):
    left = strained.range(8).selectExpr("nullif(id % 4 * 40, 40) AS key", "id")
    duplicates_df = strained.range(300).selectExpr(
        "80L AS key", "id % 4 AS place", "1 AS value"
    )
    right = skewed.union(duplicates_df)
    joined_df = salted_join(left, right, ["key"], how, right_by=["place"])
    assert_tables_equal(joined_df, left.join(right, "key", how))


def test_full_join_is_salted_on_both_sides(strained, skewed):
    """Key 0 is skewed on both sides, key 1 only on the left, and key 999 has no match."""
    left = strained.range(500).selectExpr(
        "array(0L, 1L, 999L, NULL, id)[id % 5] AS key", "id"
    )
    joined_df = salted_join(
        left, skewed, ["key"], "full", left_by=["id"], right_by=["place"]
    )
    assert_tables_equal(joined_df, left.join(skewed, "key", "full"))


def test_isolating_hot_keys_preserves_results(strained, skewed):
    def build_plan(join, df, labels_df):
        return join(df.groupBy("key", "value").count(), labels_df, "full")

    labels_df = strained.range(300).selectExpr("nullif(id % 150, 7) AS key", "id")
    expected_df = build_plan(
        lambda left, right, how: left.join(right, "key", how), skewed, labels_df
    )
    assert_tables_equal(
        apply_with_skew_handling(build_plan, [skewed, labels_df], "key", census=skewed),
        expected_df,
    )


def test_skew_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="bigint and int"):
        skew_join(spark.range(1), spark.range(1).selectExpr("int(id) AS id"), "id")


def test_bloom_filter_has_few_false_positives(spark):
    filtered_df = bloom_prefilter(
        spark.range(1_000_000), spark.range(0, 1_000_000, 10), "id"
    )
    assert filtered_df.filter("id % 10 = 0").count() == 100_000
    assert filtered_df.count() < 100_100


def test_saturated_bloom_filter_has_no_false_negatives(skewed):
    expected_df = skewed.filter("key IS NULL OR key % 2 = 0")
    assert bloom_prefilter(skewed, expected_df, "key").count() > expected_df.count()
    assert_tables_equal(
        filter_by_keys(skewed, expected_df.select("key").distinct()), expected_df
    )


@pytest.mark.parametrize("how", ["left", "anti"])
def test_sparse_join_matches_native_join(strained, skewed, how):
    small_df = strained.range(6).selectExpr("nullif(id % 5 * 5, 20) AS key", "id")
    assert_tables_equal(
        sparse_join(skewed, small_df, "key", how), skewed.join(small_df, "key", how)
    )


def test_aqe_splits_skew_join_even_when_one_side_is_aggregated(strained):
    session = strained.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    df = session.range(50_000, numPartitions=8).selectExpr(
        "if(id % 8 > 0, 0, id) AS key", "id"
    )
    joined_df = skew_join(df, df.groupBy("key").count(), "key", "left")
    totals_df = joined_df.groupBy("key").agg(F.sum("id"), F.max("count"))
    totals_df.collect()
    assert "skew=true" in totals_df._jdf.queryExecution().executedPlan().toString()


def test_connected_components_include_chain_and_star_but_not_singletons(strained):
    nodes = [f"n{i:03}" for i in range(150)]
    random.Random(1).shuffle(nodes)
    chain = nodes[:100]
    star = nodes[100:147]
    singletons = nodes[147:]
    edges = [
        (node, f"step{i + offset}") for i, node in enumerate(chain) for offset in (0, 1)
    ]
    edges += [(node, "hub") for node in star] + [(singletons[0], "own")]
    labelled_df = find_member_components(
        strained.createDataFrame(edges, "member string, link string"), "member"
    )
    components = collect_sorted_rows(
        labelled_df.groupBy("component").agg(F.collect_list("member"))
    )
    assert all(label in members for label, members in components)
    assert sorted(sorted(members) for _, members in components) == sorted(
        [sorted(chain), sorted(star)]
    )


KEY_TIME_PAIRS = st.lists(
    st.tuples(st.integers(0, 5), st.integers(-30, 30)), min_size=20, max_size=60
)


@settings(max_examples=3)
@given(KEY_TIME_PAIRS, KEY_TIME_PAIRS, st.integers(0, 7))
def test_band_join_and_its_complement_match_native_joins(
    strained, probes, events, seconds
):
    tolerance = timedelta(seconds=seconds)
    probes, events = (
        strained.createDataFrame(
            [(key, at(s)) for key, s in side], "key int, time timestamp_ntz"
        )
        for side in (probes, events)
    )
    right = events.toDF("other_key", "other")
    join_condition = F.expr("key = other_key") & (
        F.expr("abs(time - other)") <= tolerance
    )
    joined_df = band_join(
        probes, events.toDF("key", "other"), "key", ("time", "other"), tolerance
    )
    assert_tables_equal(joined_df, probes.join(right, join_condition).drop("other_key"))
    combined_df = probes.selectExpr("*", "true AS probe").union(
        events.selectExpr("*", "false")
    )
    flagged_df = with_counterpart(combined_df, ["key"], "time", "probe", tolerance)
    unmatched_df = flagged_df.filter("probe AND NOT has_counterpart").select(
        "key", "time"
    )
    assert_tables_equal(unmatched_df, probes.join(right, join_condition, "anti"))
