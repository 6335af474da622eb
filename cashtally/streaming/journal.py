"""Event journal that keeps a stream's full history in a table instead of the state store.

Rows can arrive arbitrarily late, so a state store could never evict them. With a journal, date
partitions unaffected by a batch are not read, and the rest cost only a scan: rows whose keys are
not in the batch are filtered out before any shuffle.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cashtally.books import Books
from cashtally.functions.times import DAY
from cashtally.operators.joins import filter_by_keys
from cashtally.sinks.tables import BatchTable, PartitionedTable
from cashtally.streaming.runner import TriggerConfig


@dataclass(frozen=True)
class BatchUpdate:
    """The `keys` and `dates` a batch affects, and the `events` needed to recompute them."""

    batch_id: int
    keys: DataFrame
    dates: set[str]
    events: DataFrame

    @property
    def is_new(self) -> Column:
        """Whether the row arrived in this batch."""
        return F.col("batch_id") == self.batch_id

    def restate(self, table: PartitionedTable, results_df: DataFrame) -> None:
        """Overwrite the affected keys and dates with `results_df`, recomputed from `events`."""
        is_affected_date = F.col("report_date").cast("string").isin(self.dates)
        table.replace_keys(self.keys, results_df.filter(is_affected_date), self.dates)


@dataclass(frozen=True)
class Journal:
    """Events stored by `report_date` and `batch_id`, with a `serial` to distinguish duplicates.

    A result may only depend on events that share its `keys` and fall within `reach` of its date.
    """

    table: BatchTable
    keys: Sequence[str]
    reach: timedelta

    @classmethod
    def like(
        cls,
        events_df: DataFrame,
        out_dir: str,
        name: str,
        keys: Sequence[str],
        reach: timedelta = timedelta(0),
    ) -> "Journal":
        """Open the journal for table `name`. The journal does not have to exist yet."""
        template_df = events_df.selectExpr("*", "0L AS serial", "0L AS batch_id")
        return cls(
            BatchTable.like(template_df, out_dir, f"{name}_journal", "report_date"),
            keys,
            reach,
        )

    def take_in(self, batch_df: DataFrame, batch_id: int) -> BatchUpdate:
        """Write a batch, replacing any earlier attempt, and return its `BatchUpdate`."""
        numbered_df = batch_df.withColumn("serial", F.monotonically_increasing_id())
        dates = self._around(self.table.append(numbered_df, batch_id))
        events_df = self.table.read(self._around(dates))
        keys_df = (
            events_df.filter(F.col("batch_id") == batch_id)
            .select(*self.keys)
            .distinct()
        )
        return BatchUpdate(
            batch_id,
            keys_df,
            dates,
            filter_by_keys(events_df, keys_df) if batch_id else events_df,
        )

    def _around(self, dates: Iterable[str]) -> set[str]:
        """Expand `dates` in both directions by `reach`, rounded up to whole days.

        Dates remain strings because PySpark cannot pass a sentinel such as 0001-01-01 to the JVM.
        """
        num_days = -(-self.reach // DAY)
        ordinals = (date.fromisoformat(day).toordinal() for day in dates)
        expanded = {
            ordinal + offset
            for ordinal in ordinals
            for offset in range(-num_days, num_days + 1)
        }
        return {
            str(date.fromordinal(n)) for n in expanded if 1 <= n <= date.max.toordinal()
        }


def to_events(df: DataFrame, key: str) -> DataFrame:
    """Drop rows with a null `key` and derive `report_date` from `time`."""
    return df.filter(F.isnotnull(key)).withColumn("report_date", F.to_date("time"))


def maintain_derived_table(
    events_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
    *,
    name: str,
    out_dir: str,
    pace: TriggerConfig,
    books: Books,
    reach: timedelta = timedelta(0),
    **parameters: object,
) -> DataFrame:
    """Incrementally maintain table `name` as `transform` applied to all events, and return it.

    Both the events and the derived rows must have the `keys` columns and a non-null `report_date`.
    Each batch recomputes only its own keys, for dates within `reach` of its events. `parameters`
    are the settings that `transform` depends on.
    """
    journal = Journal.like(events_df, out_dir, name, keys, reach)
    table = PartitionedTable.like(
        transform(journal.table.read([])), out_dir, name, "report_date"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        update = journal.take_in(batch_df, batch_id)
        update.restate(table, transform(update.events))

    pace.run(
        events_df.writeStream.foreachBatch(process_batch),
        table.path,
        books,
        reach=reach,
        **parameters,
    )
    return table.read()
