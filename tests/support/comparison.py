"""Helpers for reading job output and comparing it with DuckDB reference results."""

import csv
import math
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples (nulls first), optionally selecting the given columns."""
    return sort_rows(as_tuples((df.select(*columns) if columns else df).toArrow()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows by their scalar values, comparing floats last as they may differ by rounding."""

    def sort_key(row: tuple) -> tuple:
        exact = [value for value in row if not isinstance(value, (float, list, dict))]
        floats = [value for value in row if isinstance(value, float)]
        return [
            () if value is None else (type(value).__name__, value) for value in exact
        ], floats

    return sorted(rows, key=sort_key)


def as_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*[column.to_pylist() for column in table.columns], strict=True))


def read_csv_rows(
    directory: str, header: str | None, separator: str = "|"
) -> list[tuple]:
    """Return sorted records from a directory's CSV part files, checking each header if given."""
    assert Path(directory).is_dir(), f"{directory} was not written"
    records = []
    for part_file in Path(directory).glob("part-*"):
        with part_file.open(encoding="utf-8", newline="") as csv_file:
            assert header is None or csv_file.readline() == f"{header}\n"
            records += map(tuple, csv.reader(csv_file, delimiter=separator))
    return sorted(records)


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.sql(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{table_path}'"
            )
        return pa.table(connection.sql(query).arrow())


def assert_matches_sql(actual_df: DataFrame, data_dir: str, query: str) -> None:
    """Assert column names and rows match the query result, ignoring row order and float rounding."""
    expected = run_sql(data_dir, query)
    assert expected.num_rows > 0, "the tables give this job nothing to find"
    assert actual_df.columns == expected.column_names
    assert_same_rows(as_tuples(actual_df.toArrow()), as_tuples(expected))


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    if Counter(map(repr, actual)) == Counter(map(repr, expected)):
        return
    for got, wanted in zip(sort_rows(actual), sort_rows(expected), strict=False):
        assert _is_close(got, wanted), f"got {got}, expected {wanted}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-11)
    if isinstance(got, list | tuple) and isinstance(wanted, list | tuple):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    return got == wanted
