"""Helpers for reading results and comparing them regardless of row order."""

import csv
import io
import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a query in DuckDB with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for table in Path(data_dir).glob("*.parquet"):
            files = table / "*.parquet" if table.is_dir() else table
            connection.execute(
                f"CREATE VIEW {table.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(result: DataFrame, query: str, data_dir: str) -> None:
    """Assert that ``result`` has the same column names, types and rows as the DuckDB query."""
    expected = run_sql(query, data_dir)
    schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert result.dtypes == [
        (field.name, field.dataType.simpleString()) for field in schema
    ]
    assert_same_rows(
        collect_sorted_rows(result),
        [tuple(row.values()) for row in expected.to_pylist()],
    )


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, with structs as dicts."""
    rows = [tuple(row.values()) for row in df.toArrow().to_pylist()]
    return sorted(rows, key=_sort_key)


def read_csv_parts(folder: Path) -> list[list[list[str]]]:
    """Parse each part file under ``folder`` with ``csv.reader``, including its header row."""
    parts = sorted(folder.rglob("part-*.csv"))
    return [
        list(csv.reader(io.StringIO(part.read_bytes().decode(), newline="")))
        for part in parts
    ]


def read_csv_rows(folder: Path) -> list[dict[str, str]]:
    """Read the rows of a CSV table as dicts, in part file order."""
    parts = read_csv_parts(folder)
    return [
        dict(zip(header, row, strict=True)) for header, *rows in parts for row in rows
    ]


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that rows match in any order, tolerating floating-point error from summation order."""
    assert len(actual) == len(expected)
    pairs = zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key), strict=True
    )
    mismatches = [
        (left, right) for left, right in pairs if not _values_match(left, right)
    ]
    assert not mismatches, f"{len(mismatches)} rows differ, such as {mismatches[0]}"


def _sort_key(row: tuple) -> tuple:
    """Build a sort key with exact values first, so floating-point error cannot reorder rows."""
    exact_values = [
        repr(value) for value in row if not isinstance(value, float | list | dict)
    ]
    return exact_values, [
        f"{value + 0.0:.12g}" for value in row if isinstance(value, float)
    ]


def _values_match(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(_values_match(a[key], b[key]) for key in a)
    if isinstance(a, list | tuple) and isinstance(b, list | tuple):
        return len(a) == len(b) and all(map(_values_match, a, b))
    return a == b
