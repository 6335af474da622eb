"""Recharge totals per agent, maintained by appending the totals that change in each batch.

Agents are hashed evenly into buckets, so even a small batch touches every bucket and an in-place
update would rewrite every agent. Instead, reads take the latest `version` for each agent, and
compaction removes older versions once a bucket has accumulated many batches.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cashtally.books import Books, Source
from cashtally.functions.columns import sum_counts
from cashtally.functions.money import total_or_zero
from cashtally.operators.joins import filter_by_keys, union_by_name
from cashtally.plans.wallets.owners import join_wallet_owners
from cashtally.session import materialize, resolve_output_dir, scratch_space
from cashtally.sinks.tables import BatchTable
from cashtally.streaming.runner import AVAILABLE_NOW, TriggerConfig

_NUM_BUCKETS = 4
_TOTALS_COLUMNS = ("recharge_rows", "recharge_amount", "last_recharge")
_TOTALS_SCHEMA = """
    recharge_rows bigint, recharge_amount decimal(38,2), last_recharge timestamp_ntz,
    bucket int, batch_id bigint
"""


def stream_client_recharges(
    spark: SparkSession,
    source: Source,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
    out_dir: str | None = None,
) -> DataFrame:
    """Maintain recharge totals per agent, grouping unknown wallets under a null agent.

    Each batch is pre-aggregated by wallet, so a high-volume wallet is looked up only once. Wallet
    totals are also stored: the client dimension is reloaded at startup, and the first batch of
    each run reassigns all wallet totals to their current owners.
    """
    books = pace.streaming(Books.open(spark, source), "wallet_ledger")
    books = books.with_tables(client_dim=materialize(books.table("client_dim")))
    out_dir = resolve_output_dir(spark, out_dir)
    wallet_table = _build_batch_table(
        spark, out_dir, "wallet_recharges", "wallet_id string"
    )
    agent_table = _build_batch_table(
        spark, out_dir, "client_recharges", "retailer_id string, version bigint"
    )
    needs_full_refresh = True

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal needs_full_refresh
        deltas_df = _sum_recharges(batch_df, "wallet_id")
        wallet_table.append(
            _assign_bucket(deltas_df, "wallet_id"), batch_id, _compact_wallets
        )
        existing_df = agent_table.read().filter(F.col("batch_id") < batch_id)
        with scratch_space(spark):
            if needs_full_refresh:
                updates_df = _restate_totals(
                    _get_latest_records(existing_df),
                    _aggregate_by_agent(wallet_table.read(), books),
                )
            else:
                deltas_df = _aggregate_by_agent(
                    wallet_table.read().filter(F.col("batch_id") == batch_id), books
                )
                updates_df = _increment_totals(existing_df, materialize(deltas_df))
            updates_df = _assign_bucket(updates_df, "retailer_id").selectExpr(
                "*", f"{batch_id}L AS version"
            )
            agent_table.append(
                updates_df, batch_id, lambda rows: _get_latest_records(rows, "batch_id")
            )
        needs_full_refresh = False

    recharges_df = books.recharges().selectExpr(
        "wallet_id", "1", "credit_amount", "credit_time"
    )
    writer = recharges_df.toDF("wallet_id", *_TOTALS_COLUMNS).writeStream.foreachBatch(
        upsert_batch
    )
    pace.run(writer, agent_table.path, books)
    return (
        _get_latest_records(agent_table.read())
        .filter(F.col("recharge_rows") > 0)
        .select("retailer_id", *_TOTALS_COLUMNS)
    )


def _increment_totals(existing_df: DataFrame, deltas_df: DataFrame) -> DataFrame:
    """Return updated totals for the agents in `deltas_df`."""
    previous_df = _get_latest_records(
        filter_by_keys(existing_df, deltas_df.select("retailer_id"))
    )
    return _sum_recharges(union_by_name(previous_df, deltas_df), "retailer_id")


def _restate_totals(existing_df: DataFrame, recomputed_df: DataFrame) -> DataFrame:
    """Return the recomputed totals that changed, with zeros for agents left without recharges."""
    recomputed_df = _sum_recharges(
        union_by_name(recomputed_df, existing_df.select("retailer_id")), "retailer_id"
    )
    return recomputed_df.subtract(existing_df.select(*recomputed_df.columns))


def _aggregate_by_agent(wallets_df: DataFrame, books: Books) -> DataFrame:
    return _sum_recharges(
        join_wallet_owners(_sum_recharges(wallets_df, "wallet_id"), books),
        "retailer_id",
    )


def _sum_recharges(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(
        sum_counts("recharge_rows").alias("recharge_rows"),
        total_or_zero("recharge_amount").alias("recharge_amount"),
        F.max("last_recharge").alias("last_recharge"),
    )


def _get_latest_records(agents_df: DataFrame, *extra_keys: str) -> DataFrame:
    window_spec = Window.partitionBy("retailer_id", *extra_keys).orderBy(
        F.desc("version")
    )
    return (
        agents_df.withColumn("age", F.row_number().over(window_spec))
        .filter("age = 1")
        .drop("age")
    )


def _compact_wallets(rows: DataFrame) -> DataFrame:
    return _sum_recharges(rows, "wallet_id", "bucket", "batch_id")


def _assign_bucket(rows: DataFrame, key: str) -> DataFrame:
    return rows.withColumn("bucket", F.pmod(F.hash(key), _NUM_BUCKETS))


def _build_batch_table(
    spark: SparkSession, out_dir: str, name: str, key_schema: str
) -> BatchTable:
    template_df = spark.createDataFrame([], f"{key_schema}, {_TOTALS_SCHEMA}")
    return BatchTable.like(template_df, out_dir, name, "bucket")
