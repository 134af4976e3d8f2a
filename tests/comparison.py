"""Helpers for comparing Spark results with their SQL specifications."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from stallbook.sources.schemas import SCHEMAS
from stallbook.specification import expand_references, load_specification

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def connect_duckdb(source_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``source_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(source_dir, f"{name}.parquet")
        if path.exists():
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{pattern}')"
            )
    return connection


def query_duckdb(source_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query, which may reference the library's specifications, and return its rows."""
    with connect_duckdb(source_dir) as connection:
        return connection.sql(expand_references(sql)).fetchall()


def list_data_files(folder: Path | str) -> set[str]:
    """List data files recursively. Spark's file names are unique, so a rewrite changes the set."""
    return {str(path.relative_to(folder)) for path in Path(folder).rglob("part-*")}


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows match, including duplicates, ignoring order and float rounding error."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_is_close, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_specification(result: DataFrame, name: str, source_dir: str) -> int:
    """Assert that the schema and rows match specification ``name``, and return the row count."""
    with connect_duckdb(source_dir) as connection:
        expected = connection.sql(load_specification(name))
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert result.dtypes == list(zip(expected.columns, types))
        expected_rows = expected.fetchall()
    assert_same_rows(result.collect(), expected_rows)
    return len(expected_rows)


def _sort_key(row: tuple) -> tuple[list[str], list[float]]:
    exact = ["" if isinstance(value, float) else repr(value) for value in row]
    floats = [value for value in row if isinstance(value, float)]
    return exact, [
        math.inf if math.isnan(value) else round(value, 6) for value in floats
    ]


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
