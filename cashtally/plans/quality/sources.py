"""Data profiling for the six source tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField

from cashtally.books import Books, Source
from cashtally.functions.columns import sum_counts
from cashtally.functions.money import AMOUNT, to_cents
from cashtally.functions.times import to_micros
from cashtally.operators.joins import union_by_name
from cashtally.sources.schemas import TABLE_SCHEMAS, TEXT, TIME

# Join keys for each table. Duplicate values cause row fan-out in the reconciliation.
MATCHING_KEYS = {
    "request_log": ["log_id", "ref_no"],
    "client_dim": ["ret_wallet_id"],
    "limit_accept_log": ["identificationnumber"],
    "limit_credit_ledger": ["source_txn_id"],
    "bank_statement": ["transaction_id"],
}

_SOURCE_COLUMNS = [
    (table, field.name) for table, schema in TABLE_SCHEMAS.items() for field in schema
]
_NUMERIC_CONVERTERS = {AMOUNT: to_cents, TIME: to_micros, DateType(): F.unix_date}


def source_quality_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Count null, blank, space-padded and distinct values in every source table column.

    Raises `SchemaError` if a declared column is missing or has the wrong type.
    """
    books = Books.open(spark, source)
    books.check_schemas(TABLE_SCHEMAS)
    unpivoted = union_by_name(
        *(_unpivot_columns(books.table(name), name) for name in TABLE_SCHEMAS)
    )
    value_counts = unpivoted.groupBy("place", "text", "number").count()
    # Add a placeholder row (null count) per column so that empty tables still appear in the result.
    value_counts = union_by_name(
        value_counts, spark.range(len(_SOURCE_COLUMNS), numPartitions=1).toDF("place")
    )

    trimmed = F.trim("text")
    is_null = F.isnull("text") & F.isnull("number")

    def count_rows_where(condition: Column) -> Column:
        return sum_counts(F.when(condition, F.col("count")))

    table_name, column_name = (
        F.lit(list(names))[F.col("place")] for names in zip(*_SOURCE_COLUMNS)
    )
    return (
        value_counts.groupBy("place")
        .agg(
            table_name.alias("table_name"),
            column_name.alias("column_name"),
            sum_counts("count").alias("row_count"),
            count_rows_where(is_null).alias("null_count"),
            count_rows_where(trimmed == "").alias("blank_count"),
            count_rows_where((trimmed != "") & (trimmed != F.col("text"))).alias(
                "padded_count"
            ),
            F.count_if(~is_null).alias("distinct_count"),
        )
        .drop("place")
    )


def source_key_audit(spark: SparkSession, source: Source) -> DataFrame:
    """List duplicate join key values with their total and distinct row counts."""
    books = Books.open(spark, source)
    key_counts = (
        books.table(name)
        .groupBy(*TABLE_SCHEMAS[name].fieldNames())
        .count()
        .unpivot(
            [F.lit(name).alias("table_name"), "count"], keys, "column_name", "key_value"
        )
        for name, keys in MATCHING_KEYS.items()
    )
    return (
        union_by_name(*key_counts)
        .filter(F.isnotnull("key_value"))
        .groupBy("table_name", "column_name", "key_value")
        .agg(F.sum("count").alias("row_count"), F.count("*").alias("distinct_rows"))
        .filter(F.col("row_count") > 1)
    )


def _unpivot_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Unpivot to one row per cell so that a single aggregation counts values in all columns."""

    def build_cell_struct(field: StructField) -> Column:
        text, number = F.col(field.name), F.lit(None)
        if field.dataType != TEXT:
            text = F.lit(None)
            number = _NUMERIC_CONVERTERS[field.dataType](field.name)
        return F.struct(
            F.lit(_SOURCE_COLUMNS.index((table_name, field.name))).alias("place"),
            text.cast(TEXT).alias("text"),
            number.cast("long").alias("number"),
        )

    return df.select(
        F.inline(F.array(*map(build_cell_struct, TABLE_SCHEMAS[table_name])))
    )
