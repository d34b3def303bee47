"""Helpers for comparing job output with a reference SQL query over the same tables."""

from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

from tallyline.plans.definitions import prepend_views

SPARK_TYPES = {
    "BIGINT": "bigint",
    "BIGINT[]": "array<bigint>",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
}


def connect_duckdb(data_dir: Path | str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(table_path)).create_view(table_path.stem)
    return connection


def sql_rows(data_dir: Path | str, views: str, query: str) -> list[tuple]:
    """Run a query that depends on the named views from the jobs' SQL and return its rows."""
    return (
        connect_duckdb(data_dir)
        .sql(prepend_views(f"-- uses: {views}\n{query}"))
        .fetchall()
    )


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match in any order, comparing floats within a small tolerance."""

    def sort_key(row: tuple) -> str:
        return repr([value for value in row if not isinstance(value, float)])

    actual = sorted(
        map(tuple, actual.collect() if isinstance(actual, DataFrame) else actual),
        key=sort_key,
    )
    expected = sorted(map(tuple, expected), key=sort_key)
    for row, expected_row in zip(actual, expected):
        if row != expected_row:
            assert row == tuple(
                pytest.approx(v, rel=1e-9, abs=1e-18) if isinstance(v, float) else v
                for v in expected_row
            )
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, query: str, data_dir: Path | str) -> None:
    """Assert that `df` has the same column names, types and rows as the query's result in DuckDB."""
    relation = connect_duckdb(data_dir).sql(query)
    assert df.dtypes == [
        (name, SPARK_TYPES[str(dtype)])
        for name, dtype in zip(relation.columns, relation.types)
    ]
    assert_same_rows(df, relation.fetchall())
