"""Replay of deposits against a proposed daily limit per card.

Whether a deposit is allowed depends on all earlier decisions, but a hot card-day key must not be
processed sequentially in one task. While more than half of the remaining limit (`room`) is unused,
every deposit of at most half of it is allowed, so running sums decide all deposits up to the one
that crosses the halfway point. Starting at that pivot, a bounded batch is replayed sequentially.
Later deposits that still fit are deferred to the next pass. Each pass at least halves the
remaining limit, and nearly all card-days need only one pass.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cashtally import defaults
from cashtally.books import Books, Source
from cashtally.functions.columns import sum_counts
from cashtally.functions.money import (
    TOTAL_TYPE,
    difference,
    from_cents,
    to_cents,
    total,
)
from cashtally.functions.times import ALL_DATES
from cashtally.operators.joins import filter_by_keys, skew_join, union_by_name
from cashtally.operators.timeline import Running, Timeline
from cashtally.session import materialize, get_rows_per_task

_CARD_DAY_KEY = ("card_no", "report_date")
_SORT_COLUMNS = ("time", "cents")
_MAX_DEPOSITS_PER_PASS = 4096


def card_limit_replay(
    spark: SparkSession,
    source: Source,
    *,
    amount_limit: Decimal = defaults.DAILY_AMOUNT_LIMIT,
) -> DataFrame:
    """Replay each card's deposits against a daily amount limit to find what would be refused.

    A refused deposit does not count toward the limit, so a later, smaller one may still be allowed.
    """
    books = Books.open(spark, source)
    deposits = (
        books.requests(ALL_DATES)
        .filter(
            books.profile.succeeded & (F.col("amount") > 0) & F.isnotnull("card_no")
        )
        .withColumn("report_date", F.to_date("log_date_time"))
    )
    daily_totals = materialize(
        deposits.groupBy(*_CARD_DAY_KEY).agg(
            F.count("*").alias("allowed_count"),
            total("amount").alias("allowed_amount"),
            F.lit(0).cast("long").alias("refused_count"),
            F.lit(0).cast(TOTAL_TYPE).alias("refused_amount"),
        )
    )
    # Nearly all daily totals are within the limit, in which case deposit order does not matter.
    within_limit = F.col("allowed_amount") <= amount_limit
    sort_exprs = (
        F.col("log_date_time").alias("time"),
        to_cents("amount").alias("cents"),
    )
    grouped_deposits = deposits.groupBy(*_CARD_DAY_KEY, *sort_exprs).agg(
        F.count("*").alias("copies"), total("amount").alias("amount")
    )
    deposits_to_replay = filter_by_keys(
        grouped_deposits, daily_totals.filter(~within_limit).select(*_CARD_DAY_KEY)
    )
    return union_by_name(
        daily_totals.filter(within_limit),
        _replay_deposits(deposits_to_replay, amount_limit),
    )


def _replay_deposits(deposits: DataFrame, amount_limit: Decimal) -> DataFrame:
    """Count and sum the allowed and refused deposits per card and day."""
    limit_cents = F.lit(max(int(amount_limit * 100), 0)).cast("long")
    pending = materialize(deposits.withColumn("room", limit_cents))
    pass_results = [materialize(_replay_pass(pending))]
    while not (
        unfinished := pass_results[-1].filter("smallest_ahead <= room")
    ).isEmpty():
        state = unfinished.select(*_CARD_DAY_KEY, "room", "reached")
        pending = skew_join(pending.drop("room"), state, _CARD_DAY_KEY)
        needs_replay = (F.struct(*_SORT_COLUMNS) > F.col("reached")) & (
            F.col("cents") <= F.col("room")
        )
        pending = materialize(pending.filter(needs_replay).drop("reached"))
        pass_results.append(materialize(_replay_pass(pending)))

    # Only the first pass covers every deposit of the day; later passes add only their allowed totals.
    first_pass, *later_passes = pass_results
    allowed_amount = from_cents(F.sum("allowed_cents")).cast(TOTAL_TYPE)
    return (
        union_by_name(
            first_pass,
            *(
                df.select(*_CARD_DAY_KEY, "allowed", "allowed_cents")
                for df in later_passes
            ),
        )
        .groupBy(*_CARD_DAY_KEY)
        .agg(
            F.sum("allowed").alias("allowed_count"),
            allowed_amount.alias("allowed_amount"),
            (F.sum("deposits") - F.sum("allowed")).alias("refused_count"),
            difference(total("amount"), allowed_amount).alias("refused_amount"),
            F.min("first_refused_at").alias("first_refused_at"),
        )
    )


def _replay_pass(pending: DataFrame) -> DataFrame:
    """Run one replay pass and return one row per card and day.

    Each row holds the allowed totals, the remaining limit (`room`) and the sort key of the last
    replayed deposit (`reached`).
    """
    batch_size = min(_MAX_DEPOSITS_PER_PASS, get_rows_per_task(pending.sparkSession))
    cents, remaining, row_number, pivot_row = map(
        F.col, ("cents", "room", "place", "turn")
    )
    requested_cents = cents.cast("decimal(18,0)") * F.col("copies")
    is_small = cents * 2 <= remaining
    crosses_half = F.when(is_small, F.col("spent") * 2 > remaining).otherwise(
        F.col("spent") + cents <= remaining
    )
    timeline = (
        Timeline.of(pending, _CARD_DAY_KEY, _SORT_COLUMNS)
        .add(
            place=Running.sum(F.lit(1)),
            asked=Running.sum(requested_cents),
            spent=Running.sum(F.when(is_small, requested_cents).otherwise(0)),
        )
        .add(turn=Running.min(F.when(crosses_half, row_number)))
    )
    allowed_before_pivot = is_small & pivot_row.isNull()
    in_batch = row_number < pivot_row + batch_size
    step = F.when(
        in_batch, F.struct(*_SORT_COLUMNS, "copies")
    )  # at most `batch_size` per card and day
    card_days = timeline.rows.groupBy(*_CARD_DAY_KEY, "room").agg(
        F.sum("copies").alias("deposits"),
        total("amount").alias("amount"),
        F.min(F.when(F.col("asked") > remaining, F.col("time"))).alias(
            "first_refused_at"
        ),
        sum_counts(F.when(allowed_before_pivot, F.col("copies"))).alias("safe"),
        sum_counts(F.when(allowed_before_pivot, requested_cents))
        .cast("long")
        .alias("safe_cents"),
        F.sort_array(F.collect_list(step)).alias("steps"),
        F.min(F.when(~in_batch, cents)).alias("smallest_ahead"),
    )
    initial_state = F.struct(
        (remaining - F.col("safe_cents")).alias("room"), F.col("safe").alias("allowed")
    )
    return card_days.withColumn(
        "end", F.aggregate("steps", initial_state, _apply_deposit)
    ).select(
        *_CARD_DAY_KEY,
        "deposits",
        "amount",
        "first_refused_at",
        "smallest_ahead",
        (remaining - F.col("end.room")).alias("allowed_cents"),
        F.try_element_at("steps", F.lit(-1)).dropFields("copies").alias("reached"),
        "end.*",
    )


def _apply_deposit(state: Column, deposit: Column) -> Column:
    """Update the replay state, allowing as many copies of a deposit as fit in the remaining limit."""
    allowed_copies = F.least(
        deposit["copies"], F.call_function("div", state["room"], deposit["cents"])
    )
    return F.struct(
        (state["room"] - allowed_copies * deposit["cents"]).alias("room"),
        (state["allowed"] + allowed_copies).alias("allowed"),
    )
