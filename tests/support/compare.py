"""Helpers for comparing Spark results against reference SQL."""

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from cashtally.definitions import render_sql_definition
from cashtally.sources.schemas import SCHEMAS


def run_sql(location: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the source tables at `location`."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(location, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted with nulls first, optionally selecting only `columns`."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    values = (table[name].to_pylist() for name in columns or table.column_names)
    return sorted(
        zip(*values), key=lambda row: [(cell is not None, cell) for cell in row]
    )


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both tables have the same columns, types and rows, ignoring row order."""
    actual, expected = (
        table if isinstance(table, pa.Table) else table.toArrow()
        for table in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(expected)
    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    if len(actual_rows) == len(expected_rows) and all(
        map(_rows_match, actual_rows, expected_rows)
    ):
        return
    extra = Counter(actual_rows) - Counter(expected_rows)
    missing = Counter(expected_rows) - Counter(actual_rows)
    raise AssertionError(
        f"{len(actual_rows)} rows, expected {len(expected_rows)}\n"
        f"unexpected: {list(extra)[:3]}\nmissing: {list(missing)[:3]}"
    )


def assert_matches_sql_definition(
    actual: DataFrame | pa.Table, name: str, location: str, **dates
) -> None:
    """Assert that `actual` matches the SQL definition `name` run on the tables at `location`."""
    assert_tables_equal(actual, run_sql(location, render_sql_definition(name, **dates)))


def _get_column_types(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [(field.name, field.type) for field in table.schema]


def _rows_match(found: tuple, wanted: tuple) -> bool:
    return found == wanted or all(map(_values_close, found, wanted))


def _values_close(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, abs_tol=1e-6)
    return a == b
