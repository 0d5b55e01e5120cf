"""Helpers for comparing Spark results with their reference SQL."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyloom.definitions import build_sql_query


def run_sql(sql: str, source_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(source_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def run_reference_sql(result_name: str, source_dir: str) -> pa.Table:
    return run_sql(build_sql_query(result_name), source_dir)


def assert_matches_reference(
    actual: DataFrame, result_name: str, source_dir: str
) -> None:
    assert_same_rows(actual.toArrow(), run_reference_sql(result_name, source_dir))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match in any order, with a tolerance for doubles."""
    assert {f.name: f.type for f in actual.schema} == {
        f.name: f.type for f in expected.schema
    }
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    columns = sorted(
        actual.column_names, key=lambda name: actual[name].type == pa.float64()
    )
    for actual_row, expected_row in zip(
        _sort_rows(actual, columns), _sort_rows(expected, columns), strict=True
    ):
        if actual_row != expected_row:
            cells = zip(columns, actual_row, expected_row, strict=True)
            mismatches = {
                name: (a, b) for name, a, b in cells if not _values_equal(a, b)
            }
            assert not mismatches, (mismatches, actual_row)


def _sort_rows(table: pa.Table, columns: list[str]) -> list[tuple]:
    def sort_key(value):
        return (
            value is not None,
            round(value, 4) if isinstance(value, float) else value,
        )

    rows = zip(*(table[name].to_pylist() for name in columns), strict=True)
    return sorted(rows, key=lambda row: tuple(map(sort_key, row)))


def _values_equal(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b
