"""Trigger configuration and execution of streaming queries."""

import json
from dataclasses import asdict, dataclass
from datetime import timedelta
from decimal import Decimal

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter

from cashtally import files
from cashtally.books import Books
from cashtally.sources.tables import stream_table


class ChangedParametersError(ValueError):
    """Raised when a stream's parameters differ from those that produced its stored results."""


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings for a stream. `max_files` limits the files per source and micro-batch.

    If `every` is set, the query polls for new files at that interval until stopped. Otherwise it
    processes all available files and terminates.
    """

    max_files: int | None = None
    every: timedelta | None = None

    def streaming(self, books: Books, *table_names: str) -> Books:
        """Return `books` with the given tables read as streams, keeping any existing overrides."""
        streams = {
            name: stream_table(books.spark, books.location, name, self.max_files)
            for name in table_names
            if name not in books.tables
        }
        return books.with_tables(**streams)

    def run(
        self,
        writer: DataStreamWriter,
        table_path: str,
        books: Books,
        **parameters: object,
    ) -> None:
        """Run a streaming query until it terminates, checkpointing next to its output table.

        Stored results depend on `books.profile` and `parameters`, so a query can only be resumed
        with the values it was first started with.
        """
        _record_or_validate_parameters(
            books.spark, f"{table_path}.parameters", asdict(books.profile) | parameters
        )
        if self.every:
            writer = writer.trigger(
                processingTime=f"{self.every.total_seconds()} seconds"
            )
        else:
            writer = writer.trigger(availableNow=True)
        query = writer.option("checkpointLocation", f"{table_path}.checkpoint").start()
        try:
            query.awaitTermination()
        finally:
            query.stop()


AVAILABLE_NOW = TriggerConfig()


def _record_or_validate_parameters(
    spark: SparkSession, path: str, parameters: dict[str, object]
) -> None:
    """Record the parameters on a stream's first run and check they are unchanged on restart."""

    def serialize(value: object) -> str:
        return f"{value.normalize():f}" if isinstance(value, Decimal) else str(value)

    current = {name: serialize(value) for name, value in parameters.items()}
    if not files.exists(spark, path):
        files.write_text(spark, path, json.dumps(current, indent=2))
    recorded = json.loads(files.read_text(spark, path))
    changes = [
        f"{name} was {old}"
        for name, old in recorded.items()
        if current.get(name) != old
    ]
    if changes:
        raise ChangedParametersError(
            f"{', '.join(changes)}; start anew in another output folder"
        )
