"""Daily roll-forward and time-to-clearance analysis for credit breaks."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cashtally import defaults
from cashtally.books import Books, Source
from cashtally.functions.columns import first_matching_label
from cashtally.functions.money import amount_or_zero, total
from cashtally.functions.times import ALL_DATES, Period
from cashtally.operators.calendar import fill_calendar, cumulative_total
from cashtally.plans.credits.breaks import credit_gap, union_requests_and_credits


def break_roll_forward(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the daily roll-forward of credit breaks: opening, opened, cleared and closing counts.

    A request is evaluated only on days with deposit or credit activity. The number of open breaks
    is the running total of breaks opened minus breaks cleared.
    """
    daily_changes = (
        _compute_gap_changes(Books.open(spark, source), ALL_DATES)
        .groupBy("report_date")
        .agg(
            F.count_if("opens").alias("opened"),
            F.count_if("clears").alias("cleared"),
            total("change").alias("change"),
        )
    )
    net_opened = F.col("opened") - F.col("cleared")
    closing_count = cumulative_total(net_opened, "report_date")
    return (
        fill_calendar(daily_changes, "report_date")
        .fillna(0, ["opened", "cleared"])
        .select(
            "report_date",
            (closing_count - net_opened).alias("opening"),
            "opened",
            "cleared",
            closing_count.alias("closing"),
            cumulative_total(amount_or_zero("change"), "report_date").alias(
                "closing_gap"
            ),
        )
    )


def break_clearance_curve(
    spark: SparkSession, source: Source, *, as_of: date = defaults.MONTH_END
) -> DataFrame:
    """Estimate the share of breaks still open by age in days, to help decide when to intervene.

    This is the Kaplan-Meier survival curve for each request's first break. Breaks still open on
    `as_of` are right-censored. Once the curve flattens, waiting is unlikely to clear more breaks.
    """
    opened_on = F.when(F.col("opens"), F.col("report_date"))
    first_breaks = (
        _compute_gap_changes(Books.open(spark, source), Period(last=as_of))
        .filter("opens OR clears")
        .groupBy("log_id")
        .agg(
            F.min(opened_on).alias("opened_on"),
            F.min(F.when(F.col("clears"), F.col("report_date"))).alias("cleared_on"),
            F.min_by("gap", opened_on).alias("gap"),
        )
    )
    counts_by_age = first_breaks.groupBy(
        first_matching_label(
            {"under_credited": F.col("gap") > 0}, "over_credited"
        ).alias("kind"),
        F.datediff(F.coalesce("cleared_on", F.lit(as_of)), "opened_on").alias(
            "age_days"
        ),
    ).agg(F.count("*").alias("leaving"), F.count("cleared_on").alias("cleared"))

    # Window partitions stay small: one row per age in days, bounded by the date range.
    kind_window = Window.partitionBy("kind")
    at_risk = F.sum("leaving").over(kind_window.orderBy(F.desc("age_days")))
    survival_rate = F.product(1 - F.col("cleared") / F.col("at_risk")).over(
        kind_window.orderBy("age_days")
    )
    risk_table = counts_by_age.select(
        "kind", "age_days", at_risk.alias("at_risk"), "cleared"
    )
    return risk_table.withColumn("open_share", survival_rate)


def _compute_gap_changes(books: Books, period: Period) -> DataFrame:
    """Return `change`, running `gap` and `opens`/`clears` break flags per request and activity date."""
    profile = books.profile
    daily_changes = (
        union_requests_and_credits(books.requests(period), books.credits(period))
        .withColumn(
            "report_date", F.to_date(F.coalesce("log_date_time", "credit_time"))
        )
        .groupBy("log_id", "report_date")
        .agg(
            credit_gap(profile).alias("change"),
            F.count("log_date_time").alias("request_rows"),
            F.count_if(profile.succeeded | F.isnotnull("route")).alias("summed_rows"),
        )
    )
    # Window partitions have one row per date, even for a hot `log_id`.
    request_window = Window.partitionBy("log_id")
    is_open = F.col("gap") != 0
    was_open = F.col("gap") != F.col("change")
    return (
        daily_changes.withColumn(
            "gap", F.sum("change").over(request_window.orderBy("report_date"))
        )
        .withColumn("request_rows", F.sum("request_rows").over(request_window))
        .filter((F.col("request_rows") > 0) & (F.col("summed_rows") > 0))
        .withColumns({"opens": is_open & ~was_open, "clears": was_open & ~is_open})
    )
