"""Run a query's reference SQL in DuckDB over the same files that Spark reads."""

from pathlib import Path

import duckdb

from statlake.sources.schemas import TABLE_SCHEMAS
from tests.tables import to_multiset

# Map DuckDB type names to Spark type names where they differ.
SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
}


def _execute_sql(sql: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            if (path := Path(data_dir, f"{table}.parquet")).exists():
                connection.execute(
                    f"CREATE VIEW {table} AS FROM read_parquet('{path}')"
                )
        result = connection.sql(sql)
        types = [
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, types)), result.fetchall()


def run_duckdb(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run `sql` over the tables in `data_dir` and return the column names and rows."""
    dtypes, rows = _execute_sql(sql, data_dir)
    return [name for name, _ in dtypes], rows


def assert_matches_sql(
    dtypes: list[tuple[str, str]], rows: list, sql: str, data_dir: str
) -> None:
    """Assert that the schema and rows match the result of `sql`, which must be non-empty."""
    expected_dtypes, expected_rows = _execute_sql(sql, data_dir)
    assert dtypes == expected_dtypes
    assert expected_rows
    actual = to_multiset(rows)
    expected = to_multiset(expected_rows)
    assert (list(actual - expected)[:5], list(expected - actual)[:5]) == ([], [])
