"""Helpers for comparing Spark results with DuckDB or plain Python reference results."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

INPUT_TABLES = "shipment_events landing_lines stored_state shipment_bookings shipment_disputes documents".split()


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a statement in an in-process DuckDB over the input tables of a dataset."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def to_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Convert a result to plain tuples, with timestamps as naive UTC datetimes."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(
        zip(
            *(
                column.cast(_strip_timezone(column.type)).to_pylist()
                for column in table.columns
            ),
            strict=True,
        )
    )


def to_records(result: DataFrame | pa.Table) -> list[dict]:
    """Like :func:`to_rows`, but return dicts keyed by column name."""
    return [dict(zip(result.schema.names, row, strict=True)) for row in to_rows(result)]


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that rows match in any order, including duplicates. Floats are compared with a small tolerance."""
    actual_rows, expected_rows = (
        sorted(
            to_rows(result) if isinstance(result, DataFrame) else result, key=_sort_key
        )
        for result in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``actual`` has the same columns, types and rows as the result of a DuckDB query."""
    actual_table = actual.toArrow()
    expected_table = run_sql(sql, data_dir)
    assert _comparable_schema(actual_table) == _comparable_schema(
        expected_table
    ), f"{_comparable_schema(actual_table)} != {_comparable_schema(expected_table)}"
    assert_same_rows(to_rows(actual_table), to_rows(expected_table))


def _comparable_schema(table: pa.Table) -> list[tuple]:
    return [(field.name, _strip_timezone(field.type)) for field in table.schema]


def _strip_timezone(data_type: pa.DataType) -> pa.DataType:
    return pa.timestamp("us") if pa.types.is_timestamp(data_type) else data_type


def _sort_key(row: tuple) -> list[str]:
    return [
        f"{value + 0.0:.6g}" if isinstance(value, float) else repr(value)
        for value in row
    ]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right
