"""Batch and streaming readers for the source tables.

A location is either a directory containing a `<table>.parquet` file or directory for each table,
or `catalog:<database>`. A bare `catalog:` refers to the session's current database and its
temporary views.

Tables with a long history should be partitioned by `event_date`, the date of their timestamp
column, so that batch jobs can prune partitions outside the reporting period.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from cashtally.functions.times import Period
from cashtally.sources.schemas import SCHEMAS

DATE_PARTITION = "event_date"
_CATALOG_PREFIX = "catalog:"


class SchemaError(ValueError):
    """Raised when a declared column is missing from a source table or has the wrong type."""


def read_table(
    spark: SparkSession, location: str, name: str, period: Period | None = None
) -> DataFrame:
    """Read the declared columns of a source table, pruning partitions outside `period`."""
    schema = SCHEMAS[name]
    if location.startswith(_CATALOG_PREFIX):
        df = spark.table(_qualify_table_name(location, name))
    else:
        df = spark.read.schema(schema).parquet(f"{location}/{name}.parquet")
    if period and DATE_PARTITION in df.columns:
        df = df.filter(period.holds(DATE_PARTITION))
    return df if df.schema == schema else df.to(schema)


def stream_table(
    spark: SparkSession, location: str, name: str, max_files: int | None = None
) -> DataFrame:
    """Read a source table as a file stream, with at most `max_files` files per micro-batch."""
    reader = build_stream_reader(spark, max_files)
    if location.startswith(_CATALOG_PREFIX):
        return reader.table(_qualify_table_name(location, name)).to(SCHEMAS[name])
    # The file stream source rejects a path to a single file unless it is written as a glob.
    path_glob = f"{location}/{{{name}.parquet}}"
    return reader.schema(SCHEMAS[name]).parquet(path_glob, recursiveFileLookup=True)


def build_stream_reader(spark: SparkSession, max_files: int | None) -> DataStreamReader:
    """Build a reader that processes every file once, at most `max_files` per micro-batch."""
    # By default, Spark skips files more than a week older than the newest file it has seen.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return reader.option("maxFilesPerTrigger", max_files) if max_files else reader


def read_stored_schema(spark: SparkSession, location: str, name: str) -> StructType:
    """Return the actual schema of a source table."""
    if location.startswith(_CATALOG_PREFIX):
        return spark.table(_qualify_table_name(location, name)).schema
    return spark.read.parquet(f"{location}/{name}.parquet").schema


def check_schemas(actual_schemas: Mapping[str, StructType]) -> None:
    """Raise `SchemaError` unless every table has its declared columns and types.

    Reading Parquet with an explicit schema fills missing columns with nulls, which would show up
    as false reconciliation breaks in every report.
    """
    errors = []
    for name, schema in actual_schemas.items():
        actual_types = {
            field.name.lower(): field.dataType.simpleString() for field in schema
        }
        for field in SCHEMAS[name]:
            actual = actual_types.get(field.name, "missing")
            expected = field.dataType.simpleString()
            if actual != expected:
                errors.append(f"{name}.{field.name} is {actual}, expected {expected}")
    if errors:
        raise SchemaError("; ".join(errors))


def _qualify_table_name(location: str, name: str) -> str:
    database = location.removeprefix(_CATALOG_PREFIX)
    return f"{database}.{name}" if database else name
