"""Break register that tracks credit breaks across review dates."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashtally import defaults
from cashtally.books import Books, Source
from cashtally.functions.columns import first_matching_label
from cashtally.functions.money import amount_or_zero
from cashtally.functions.times import Period
from cashtally.plans.credits.breaks import compute_request_gaps
from cashtally.session import resolve_output_dir
from cashtally.sinks.tables import PartitionedTable


def break_register_merge(
    spark: SparkSession,
    source: Source,
    *,
    opened_on: date = defaults.REPORT_DATE,
    as_of: date = defaults.MONTH_END,
    out_dir: str | None = None,
) -> DataFrame:
    """Initialize the break register at `opened_on`, then merge in the breaks at `as_of`."""
    out_dir = resolve_output_dir(spark, out_dir)
    update_break_register(spark, source, as_of=opened_on, out_dir=out_dir)
    return update_break_register(spark, source, as_of=as_of, out_dir=out_dir)


def update_break_register(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = defaults.MONTH_END,
    out_dir: str | None = None,
) -> DataFrame:
    """Merge end-of-day breaks into the register as new, changed, unchanged or cleared.

    Each date's snapshot is retained and built from the previous snapshot, so reruns are
    idempotent. A cleared break stays in the register with its last open gap.
    """
    books = Books.open(spark, source)
    period = Period(last=as_of)
    breaks_df = (
        compute_request_gaps(
            books.requests(period), books.credits(period), books.profile
        )
        .filter(F.col("gap") != 0)
        .select("log_id", "gap")
    )
    template_df = breaks_df.selectExpr(
        "log_id", "gap AS previous_gap", "gap AS current_gap", "'new' AS break_state"
    ).withColumn("as_of", F.lit(as_of))
    register = PartitionedTable.like(template_df, out_dir, "break_register", "as_of")
    prior_dates = [
        partition
        for partition in register.partitions()
        if partition < as_of.isoformat()
    ]

    open_gap = F.nullif("current_gap", F.lit(0))
    is_cleared = F.isnull("gap")
    state = first_matching_label(
        {
            "cleared": is_cleared,
            "new": open_gap.isNull(),
            "unchanged": open_gap == F.col("gap"),
        },
        "changed",
    )
    snapshot_df = register.read(prior_dates[-1:]).join(breaks_df, "log_id", "full")
    snapshot_df = snapshot_df.select(
        "log_id",
        F.coalesce(open_gap, F.when(is_cleared, F.col("previous_gap"))).alias(
            "previous_gap"
        ),
        amount_or_zero("gap").alias("current_gap"),
        state.alias("break_state"),
        F.lit(as_of).alias("as_of"),
    )
    register.replace_partitions(snapshot_df, [as_of])
    return register.read([as_of]).drop("as_of")
