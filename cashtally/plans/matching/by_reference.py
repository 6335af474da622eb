"""Matching by the bank's reference, which the operator logs with each request."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashtally.books import Books, Source
from cashtally.functions.columns import first_matching_label, sum_counts
from cashtally.functions.identifiers import PLACEHOLDER_VALUES, normal_form
from cashtally.functions.money import difference, total, total_or_zero
from cashtally.operators.components import find_member_components
from cashtally.operators.joins import bloom_prefilter, skew_join, union_by_name
from cashtally.session import materialize


def request_bank_match(spark: SparkSession, source: Source) -> DataFrame:
    """Match requests and bank rows by reference in both directions to include unlogged deposits."""
    books = Books.open(spark, source)
    requests = books.requests().filter(books.profile.concluded)
    deposits = books.deposits().withColumnsRenamed(
        {"transaction_id": "ref_no", "cdm_card_num": "card_no"}
    )
    card_totals = (
        union_by_name(requests, deposits)
        .filter(F.isnotnull("ref_no"))
        .groupBy("ref_no", "card_no")
        .agg(
            F.count("agg_id").alias("logged_rows"),
            F.count("deposit_second").alias("banked_rows"),
            total("amount").alias("logged"),
            total("transaction_amount").alias("banked"),
        )
    )
    amount_diff = difference(total("logged"), total("banked"))
    card_matches = F.isnotnull("card_no") & (F.least("logged_rows", "banked_rows") > 0)
    outcome = first_matching_label(
        {
            "missing_in_log": sum_counts("logged_rows") == 0,
            "missing_at_bank": sum_counts("banked_rows") == 0,
            "amount_differs": amount_diff != 0,
            "card_differs": ~F.bool_or(card_matches),
        },
        "matched",
    )
    return card_totals.groupBy(F.col("ref_no").alias("reference")).agg(
        sum_counts("logged_rows").alias("request_rows"),
        sum_counts("banked_rows").alias("bank_rows"),
        total_or_zero("logged").alias("request_amount"),
        total_or_zero("banked").alias("bank_amount"),
        amount_diff.alias("difference"),
        outcome.alias("outcome"),
    )


def reference_repair_match(spark: SparkSession, source: Source) -> DataFrame:
    """Recover matches by normalizing references corrupted by spreadsheet formatting."""
    books = Books.open(spark, source)
    unmatched_refs = (
        union_by_name(
            books.requests().selectExpr("ref_no AS value", "true AS logged"),
            books.table("bank_statement").selectExpr(
                "transaction_id AS value", "false AS logged"
            ),
        )
        .groupBy("value")
        .agg(
            F.bool_or("logged").alias("logged"),
            F.count_if(~F.col("logged")).alias("bank_rows"),
        )
        .filter(F.col("logged") != (F.col("bank_rows") > 0))
        .withColumn("normal_form", normal_form("value"))
    )
    unmatched_refs = materialize(unmatched_refs).filter(
        ~F.col("normal_form").isin(*PLACEHOLDER_VALUES)
    )
    candidates = (
        unmatched_refs.filter("logged")
        .groupBy("normal_form")
        .agg(F.min("value").alias("ref_no"), F.count("*").alias("candidates"))
    )
    return skew_join(
        unmatched_refs.filter("NOT logged"), candidates, "normal_form"
    ).select(
        F.col("value").alias("transaction_id"),
        "normal_form",
        "ref_no",
        "candidates",
        "bank_rows",
    )


def match_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Net each connected component of request ids and references against its bank deposits.

    A retry reuses a reference, and a request may have more than one. Matched individually, these
    rows look like breaks even when their group balances. One-to-one matches are excluded.
    """
    books = Books.open(spark, source)
    profile = books.profile
    links = materialize(
        books.requests()
        .filter(F.isnotnull("log_id"))
        .groupBy("log_id", F.when(profile.has_reference, F.col("ref_no")).alias("link"))
        .agg(total("amount", profile.concluded).alias("amount"))
    )
    edges = links.filter(F.isnotnull("link"))
    # Only the few ids that share a reference or have more than one need further processing.
    group_members = materialize(
        links.groupBy("log_id")
        .agg(F.count("link").alias("links"), total("amount").alias("amount"))
        .join(find_member_components(edges, "log_id"), "log_id", "left")
        .filter(F.isnotnull("component") | (F.col("links") > 1))
        .select(
            "log_id", "amount", F.coalesce("component", "log_id").alias("component")
        )
    )
    references = materialize(
        skew_join(
            bloom_prefilter(edges, group_members, "log_id"), group_members, "log_id"
        )
        .selectExpr("component", "link AS ref_no")
        .distinct()
    )
    bank_amounts = references.join(
        books.around(references).cash_per_reference(), "ref_no", "left"
    )
    return (
        union_by_name(group_members, bank_amounts)
        .groupBy("component")
        .agg(
            F.min("log_id").alias("group_id"),
            F.count("log_id").alias("id_count"),
            F.count("ref_no").alias("reference_count"),
            total_or_zero("amount").alias("request_amount"),
            total_or_zero("bank_amount").alias("bank_amount"),
        )
        .withColumn("difference", difference("request_amount", "bank_amount"))
        .drop("component")
    )
