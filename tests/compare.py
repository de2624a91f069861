"""Helpers for comparing a DataFrame with a DuckDB query result over the same Parquet files."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tickframe.schemas import INPUT_SCHEMAS


def run_sql(input_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in INPUT_SCHEMAS:
            path = Path(input_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                conn.sql(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return conn.sql(sql).to_arrow_table()


def _type_name(data_type: pa.DataType) -> str:
    return (
        f"list<{data_type.value_type}>"
        if pa.types.is_list(data_type)
        else str(data_type)
    )


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Return rows sorted by non-float columns first, so that floating-point error cannot reorder them."""
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return list(
        zip(*(column.to_pylist() for column in sorted_table.columns), strict=True)
    )


def _values_match(actual, expected) -> bool:
    if actual == expected:
        return True
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(
            map(_values_match, actual, expected)
        )
    return False


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, order and types match, and that rows match regardless of order."""
    schemas = [
        [(field.name, _type_name(field.type)) for field in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"columns {schemas[0]} instead of {schemas[1]}"
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=False
    ):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} instead of {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, input_dir: str, sql: str) -> None:
    assert_same_table(df.toArrow(), run_sql(input_dir, sql))


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    assert_same_table(actual.toArrow(), expected.toArrow())
