"""Catalog table sink for consumers that query by table name instead of by path."""

from pyspark.sql import DataFrame


def publish(df: DataFrame, table_name: str, *, append: bool = False) -> DataFrame:
    """Write `df` to a catalog table in overwrite or append mode, and return the table.

    Appends are not idempotent. Use `PartitionedTable` to keep history without duplicates on reruns.
    """
    df.write.saveAsTable(table_name, mode="append" if append else "overwrite")
    return df.sparkSession.table(table_name)
