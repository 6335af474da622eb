"""Upsert late, corrected and duplicate rows, rewriting only the affected date partitions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashtally import defaults
from cashtally.books import Books, Source
from cashtally.functions.columns import first_matching_label, present
from cashtally.functions.times import DAY, Period
from cashtally.jobs.history import StatementHistory
from cashtally.operators.joins import bloom_prefilter
from cashtally.session import resolve_output_dir
from cashtally.sinks.tables import PartitionedTable
from cashtally.sources.schemas import STATEMENT_COLUMNS

# A request's current state is its latest row, with ties broken by the greatest of these values.
_STATE_COLUMNS = ("processing_status", "amount", "ref_no", "agg_id")


def statement_history_upsert(
    spark: SparkSession,
    source: Source,
    *,
    delivered_from: date | None = None,
    delivered_until: date | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Upsert delivered statement lines into the history, deduplicated by card and second.

    A new history is seeded from the staged statement. Delivered lines take precedence over staged
    rows, and later files over earlier ones. `merge_action` compares each deposit with the staged
    rows. Files outside the given delivery dates are not read.
    """
    history = StatementHistory.open(
        Books.open(spark, source), resolve_output_dir(spark, out_dir)
    )
    delivery_period = Period(delivered_from, delivered_until)
    history.merge(history.lines(delivery_period), delivery_period)
    action = first_matching_label(
        {"kept": F.isnull("file_path"), "updated": F.col("staged")}, "inserted"
    )
    deposits_df = history.table.read()
    return deposits_df.select(
        *STATEMENT_COLUMNS, "deposit_second", action.alias("merge_action")
    )


def request_state_upsert(
    spark: SparkSession,
    source: Source,
    *,
    late_from: date = defaults.REFRESH_FROM,
    late_until: date = defaults.MONTH_END,
    out_dir: str | None = None,
) -> DataFrame:
    """Load the full request log into the request state table in three batches.

    The batch from `late_from` to `late_until` is merged last and then replayed, simulating a
    delayed extract that is delivered twice.
    """
    books = Books.open(spark, source)
    out_dir = resolve_output_dir(spark, out_dir)
    late_period = Period(late_from, late_until)
    for period in (
        Period.before(late_from),
        Period(first=late_until + DAY),
        late_period,
        late_period,
    ):
        states_df = upsert_request_states(books.table("request_log", period), out_dir)
    return states_df


def upsert_request_states(log_df: DataFrame, out_dir: str) -> DataFrame:
    """Upsert the latest state of each request in `log_df` and return the request state table.

    An older state never overwrites a newer one, so batches can arrive out of order or be replayed.
    A request stays in the date partition to which it was first written.
    """
    incoming_df = (
        log_df.filter(present("log_id", "log_date_time"))
        .groupBy("log_id")
        .agg(
            F.max(
                F.struct(F.col("log_date_time").alias("last_seen"), *_STATE_COLUMNS)
            ).alias("state"),
            F.min("log_date_time").alias("earliest"),
        )
    )
    template_df = incoming_df.selectExpr(
        "log_id",
        "state.*",
        "earliest AS first_seen",
        "to_date(earliest) AS filed_under",
    )
    table = PartitionedTable.like(template_df, out_dir, "request_state", "filed_under")

    stored_state = F.struct("last_seen", *_STATE_COLUMNS)
    changes_df = (
        incoming_df.join(
            bloom_prefilter(table.read(), log_df, "log_id"), "log_id", "left"
        )
        .filter(
            (F.col("state") > stored_state) | (F.col("earliest") < F.col("first_seen"))
        )
        .withColumn("state", F.greatest("state", stored_state))
        .select(
            "log_id",
            "state.*",
            F.least("earliest", "first_seen").alias("first_seen"),
            F.coalesce("filed_under", F.to_date("earliest")).alias("filed_under"),
        )
    )
    table.upsert(changes_df, "log_id")
    return table.read().select("log_id", *_STATE_COLUMNS, "first_seen", "last_seen")
