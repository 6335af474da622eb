"""Test the physical plan properties that the jobs rely on to scale."""

import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cashtally import defaults
from cashtally.books import Books
from cashtally.functions.times import Period
from cashtally.plans.reports.reconciliation import reconcile
from cashtally.plans.reports.summaries import compute_bank_totals, request_log_summary
from cashtally.sources.tables import DATE_PARTITION
from cashtally.streaming.totals import stream_request_summary
from tests.support.compare import assert_matches_sql_definition
from tests.support.tables import DAY, get_sample_dir

MONTH = Period(defaults.MONTH_START, defaults.MONTH_END)


@pytest.fixture
def books(spark):
    """Return the sample tables with auto-broadcast disabled to simulate large inputs."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return Books(session, get_sample_dir("sf0.01"))


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_report_date_filter_is_pushed_down_below_deduplication(books, plan_of):
    plan = plan_of(compute_bank_totals(books, Period.day(DAY)))
    (pushed_filters,) = re.findall("PushedFilters: .*", plan)
    assert "GreaterThanOrEqual(transaction_date,2022-07-15" in pushed_filters
    assert "LessThan(transaction_date,2022-07-16" in pushed_filters
    assert "time_of_deposit" not in plan


def test_reconciliation_shuffles_each_table_by_id_once_and_broadcasts_only_bloom_filter(
    books, plan_of
):
    plan = plan_of(reconcile(books, MONTH))
    assert len(re.findall(r"hashpartitioning\(log_id#\d+, stray#\d+, 8\)", plan)) == 5
    assert len(re.findall(r"\(\d+\) BroadcastExchange", plan)) == 1
    assert not re.search("Cartesian|NestedLoop|SinglePartition", plan)


def test_null_ids_are_salted_without_a_separate_hot_key_plan(books, plan_of):
    ledger_df = books.table("wallet_ledger")
    null_id_df = ledger_df.withColumn(
        "unique_identification_no", F.lit(None).cast("string")
    )
    null_id_df = null_id_df.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.lit(200)))
    ).drop("copy")
    plan = plan_of(
        reconcile(books.with_tables(wallet_ledger=ledger_df.union(null_id_df)), MONTH)
    )
    assert len(re.findall(r"hashpartitioning\(log_id#\d+, stray#\d+, 8\)", plan)) == 5
    assert "LeftAnti" not in plan


def test_reconciliation_does_not_broadcast_statement_based_on_size_estimate(
    spark, plan_of
):
    plan = plan_of(reconcile(Books(spark, get_sample_dir("sf0.01")), MONTH))
    assert re.findall(r"(\w+Join)\nLeft keys .*ref_no", plan) == ["SortMergeJoin"]


def test_single_day_report_filters_out_most_of_request_log(books):
    log_df = books.table("request_log")
    assert (
        0
        < books.credited_requests(Period.day(DAY), log_df).count()
        < log_df.count() / 20
    )


def test_date_partitioned_source_uses_partition_pruning(spark, messy, tmp_path):
    table_path = tmp_path / "request_log.parquet"
    log_df = Books(spark, messy).table("request_log")
    dated_df = log_df.withColumn(DATE_PARTITION, F.to_date("log_date_time"))
    dated_df.write.parquet(str(table_path), partitionBy=DATE_PARTITION)
    assert Books(spark, str(tmp_path)).table("request_log").schema == log_df.schema
    assert_matches_sql_definition(
        stream_request_summary(spark, str(tmp_path)), "stream_request_summary", messy
    )

    # Corrupted on purpose: reading this file would fail the job.
    Path(table_path, f"{DATE_PARTITION}=2022-07-16", "broken.parquet").write_text(
        "not Parquet"
    )
    assert_matches_sql_definition(
        request_log_summary(spark, str(tmp_path)), "request_log_summary", messy
    )
