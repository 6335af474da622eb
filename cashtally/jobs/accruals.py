"""Accrual journal postings for reconciliation breaks that are open at period close."""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cashtally import defaults
from cashtally.books import Books, Source
from cashtally.functions.columns import first_matching_label
from cashtally.functions.money import multiply_amount, amount_or_zero, total_or_zero
from cashtally.functions.times import Period
from cashtally.plans.credits.breaks import credit_gap, union_requests_and_credits
from cashtally.sinks.tables import PartitionedTable


def break_accrual_journal(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = defaults.MONTH_END,
    write_off_limit: Decimal = Decimal("10.00"),
    out_dir: str | None = None,
) -> DataFrame:
    """Write balanced journal postings for every credit break that is open at period close.

    The postings move each discrepancy out of the clearing account. The part caused by exact
    duplicate log rows goes to a suspense account. Of the remainder, money owed to an agent is
    always payable; an excess credit is receivable, or written off if it does not exceed
    `write_off_limit`. Each journal is a full snapshot of open breaks, so it must replace the
    previous journal rather than be posted in addition to it.
    """
    books = Books.open(spark, source)
    period = Period(last=as_of)
    requests_df = books.requests(period)
    is_successful = books.profile.succeeded
    deduped_df = requests_df.groupBy(*requests_df.columns).agg(
        (F.count("*") - 1).alias("copies")
    )
    gap = F.col("gap")
    duplicate_amount = F.col("copied")
    offset_account = first_matching_label(
        {"agent_payable": gap > 0, "write_off": -gap <= write_off_limit},
        "agent_receivable",
    )
    journal_lines = F.array(
        _build_journal_line(F.lit("deposit_clearing"), gap + duplicate_amount),
        _build_journal_line(F.lit("log_suspense"), -duplicate_amount),
        _build_journal_line(offset_account, -gap),
    )
    postings_df = (
        union_requests_and_credits(deduped_df, books.credits(period))
        .groupBy("log_id")
        .agg(
            F.min("client_id").alias("client_id"),
            F.count("copies").alias("request_rows"),
            credit_gap(books.profile).alias("gap"),
            total_or_zero(multiply_amount("amount", "copies"), is_successful).alias(
                "copied"
            ),
        )
        .filter(F.col("request_rows") > 0)
        .select(
            F.lit(as_of).alias("posting_date"),
            "log_id",
            "client_id",
            F.inline(journal_lines),
        )
        .filter(F.col("debit") != F.col("credit"))
    )
    journal = PartitionedTable.like(
        postings_df, out_dir, "accrual_journal", "posting_date"
    )
    journal.replace_partitions(postings_df, [as_of])
    return journal.read([as_of])


def _build_journal_line(account: Column, debit: Column) -> Column:
    """Build a journal line struct, recording a negative debit as a credit."""
    return F.struct(
        account.alias("account"),
        amount_or_zero(F.when(debit > 0, debit)).alias("debit"),
        amount_or_zero(F.when(debit < 0, -debit)).alias("credit"),
    )
