"""Parquet table sinks that support overwrite, append and upsert."""
