"""Assertion helpers that compare Spark results with expected rows or with DuckDB results on the same files."""

import math
import tomllib
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

RESULT_SCHEMAS = tomllib.loads(
    Path(__file__).with_name("result_shapes.toml").read_text(encoding="utf-8")
)


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def assert_matches_sql(
    result: DataFrame, sql: str, data_dir: str | Path, query_name: str | None = None
) -> int:
    """Assert that ``result`` has the same columns and rows as ``sql``, ignoring row order. Return the row count."""
    expected = connect(data_dir).sql(sql)
    assert result.columns == list(expected.columns)
    rows = (
        validate_and_collect(result, query_name)
        if query_name in RESULT_SCHEMAS
        else result.collect()
    )
    assert_same_rows(rows, expected.fetchall())
    return len(rows)


def validate_and_collect(result: DataFrame, query_name: str) -> list:
    """Validate ``result`` against the query's declared schema and unique key, and return the collected rows."""
    schema_spec = RESULT_SCHEMAS[query_name]
    rows = result.collect()
    assert (
        result.schema.simpleString()
        == StructType.fromDDL(schema_spec["columns"]).simpleString()
    )
    assert not schema_spec["key"] or len(
        {tuple(row[name] for name in schema_spec["key"]) for row in rows}
    ) == len(rows)
    return rows


def assert_rows(result: DataFrame, *expected: Sequence) -> None:
    """Assert that ``result`` contains exactly the expected rows, in any order."""
    assert_same_rows(result.collect(), expected)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected, strict=False):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"got {got}, expected {wanted}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _sort_key(row: tuple) -> list:
    return [
        (
            value is not None,
            float(f"{value:.6g}") if isinstance(value, float) else value,
        )
        for value in row
    ]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
