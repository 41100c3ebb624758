"""Helpers for comparing Spark results with DuckDB results."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB, registering each Parquet table in the snapshot as a view."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            conn.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
        return conn.sql(statement).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table, ordered: bool = False
) -> None:
    """Assert that columns, types and rows match, comparing floats with a small tolerance."""
    actual, expected = (
        data if isinstance(data, pa.Table) else data.toArrow()
        for data in (actual, expected)
    )
    assert _normalize_schema(actual) == _normalize_schema(expected)
    assert actual.num_rows == expected.num_rows
    for got, wanted in zip(
        _rows(actual, ordered), _rows(expected, ordered), strict=True
    ):
        assert all(
            map(_values_match, got, wanted)
        ), f"\n got    {got}\n wanted {wanted}"


def _normalize_schema(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).split("[")[0].split("<")[0])
        for field in table.schema
    ]


def _rows(table: pa.Table, ordered: bool) -> list[tuple]:
    if not ordered:
        sortable_fields = [
            field for field in table.schema if not pa.types.is_nested(field.type)
        ]
        sort_keys = sorted(
            sortable_fields, key=lambda field: pa.types.is_floating(field.type)
        )
        table = table.sort_by([(field.name, "ascending") for field in sort_keys])
    normalized_columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    return list(
        zip(*[column.to_pylist() for column in normalized_columns], strict=True)
    )


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
