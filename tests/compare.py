"""Helpers for comparing DataFrames with DuckDB results or expected rows, ignoring row order."""

import csv
import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    connection.execute("SET timezone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def read_csv_rows(path: str | Path) -> list[list[str]]:
    """Read all rows of a CSV file, including the header, with the standard library parser."""
    with open(path, newline="", encoding="utf-8") as file:
        return list(csv.reader(file))


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `result` has the same column names, types and rows as `sql` returns in DuckDB."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql).to_arrow_table()
    assert (
        result.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    _assert_same_rows(_to_tuples(result.toArrow()), _to_tuples(expected))


def assert_rows_equal(result: DataFrame, expected: Iterable[tuple]) -> None:
    _assert_same_rows(map(tuple, result.collect()), map(tuple, expected))


def get_physical_plan(df: DataFrame) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def _to_tuples(table: pa.Table) -> Iterable[tuple]:
    return zip(*(column.to_pylist() for column in table.columns))


def _assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for got, wanted in zip(actual, expected):
        assert got == wanted or (
            len(got) == len(wanted) and all(map(_is_close, got, wanted))
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"unmatched: {actual[len(expected) :][:3] or expected[len(actual) :][:3]}"


def _sort_key(row: tuple) -> tuple[str, str]:
    return repr([value for value in row if not isinstance(value, float)]), repr(row)


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
