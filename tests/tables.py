"""Helpers for building small test tables. All leagues, people, hosts and responses are fictional."""

import json
import re
from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from statlake.sources.folders import TablePaths
from statlake.sources.schemas import TABLE_SCHEMAS

# Maps each declared table to {column name: type}.
COLUMN_TYPES_BY_TABLE = {
    table: dict(column.split() for column in re.split(r",\s", ddl))
    for table, ddl in TABLE_SCHEMAS.items()
}

START = datetime(2026, 2, 10)

LEAGUES = [
    dict(
        league_name="Apex",
        league_id="03",
        full_name="Apex Union",
        season_format="two_year",
        start_year=1993,
    ),
    dict(
        league_name="Sol-2",
        league_id="14",
        full_name="Summer Series",
        season_format="single_year",
        start_year=2021,
    ),
]

_STRING_LIST_TYPE = pa.list_(pa.string())
_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": _STRING_LIST_TYPE,
    COLUMN_TYPES_BY_TABLE["endpoints"]["param_sources"]: pa.list_(
        pa.struct({"param_name": pa.string(), "param_source": pa.string()})
    ),
    COLUMN_TYPES_BY_TABLE["endpoints"]["expected_data"]: pa.list_(
        pa.struct({"dataset_name": pa.string(), "headers": _STRING_LIST_TYPE})
    ),
}


def write_file(path: Path, table: str, rows: list[dict]) -> None:
    """Write rows to Parquet using the table's declared schema, filling omitted columns with null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    schema = pa.schema(
        {
            name: _ARROW_TYPES[dtype]
            for name, dtype in COLUMN_TYPES_BY_TABLE[table].items()
        }
    )
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write a collection with one Parquet file per table, and return its path."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table, rows in tables.items():
        write_file(data_dir / f"{table}.parquet", table, rows)
    return str(data_dir)


def read_stored_table(spark, table: str, *data_dirs):
    """Read a table's current state from a collection and its output directory, merging schemas."""
    paths = TablePaths(spark, *map(str, data_dirs))[table]
    return spark.read.option("mergeSchema", True).parquet(*paths)


def append_responses(data_dir: str, *responses: dict) -> None:
    """Append a Parquet file to an `api_responses` table that is stored as a directory."""
    filename = f"{responses[0]['response_id']}.parquet"
    write_file(
        Path(data_dir, "api_responses.parquet", filename),
        "api_responses",
        list(responses),
    )


def list_all_paths(directory: str) -> set[Path]:
    """List all paths under a directory recursively, to detect whether a job wrote anything."""
    return set(Path(directory).rglob("*"))


@contextmanager
def failing_writes(table: str):
    """Make every Parquet write to the table's load directory fail before writing any data."""
    original_parquet = DataFrameWriter.parquet

    def patched_parquet(writer, path, *args, **kwargs):
        if f"/loads/{table}/" in path:
            raise InterruptedError("stopped by the test")
        original_parquet(writer, path, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", patched_parquet)
        yield


@contextmanager
def stopped_before_writing(table: str):
    """Interrupt the enclosed job just before it writes `table`, and assert that it raises."""
    with failing_writes(table), pytest.raises(InterruptedError):
        yield


def endpoint(name: str, *required_params: str | None, **overrides) -> dict:
    """Build an endpoint catalog row, defaulting to high priority and the latest version."""
    row = dict(endpoint_name=name, catalog_pos=0, priority="high", latest_version=True)
    return {**row, "required_params": list(required_params), **overrides}


def body(*datasets: tuple[list, list]) -> str:
    """Build a valid JSON response body from (headers, rows) pairs."""
    return json.dumps(
        {"datasets": [{"headers": h, "rows": rows} for h, rows in datasets]}
    )


def make_response(
    seq_num: int,
    endpoint_name: str,
    params: dict,
    response_body: str | None,
    **overrides,
) -> dict:
    """Build a first-attempt response for the Apex league, fetched `seq_num` minutes after START."""
    fetched_at = overrides.get("fetched_at", START + timedelta(minutes=seq_num))
    row = {
        "response_id": seq_num,
        "request_id": seq_num,
        "attempt": 1,
        "endpoint_name": endpoint_name,
        "league_name": "Apex",
        "params": json.dumps(params),
        "worker_ip": "w1.invalid",
        "collection_run_id": f"run-{seq_num}",
        "fetched_at": fetched_at,
        "landed_at": fetched_at,
        "body": response_body,
    }
    return {**row, **overrides}


def _normalize_value(value):
    if isinstance(value, float | Decimal):
        return round(float(f"{value:.10g}"), 9)
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, list | tuple)
        else value
    )


def to_multiset(rows) -> Counter:
    """Convert rows or a DataFrame to a multiset that ignores row order and floating-point noise."""
    return Counter(
        map(_normalize_value, rows.collect() if hasattr(rows, "collect") else rows)
    )


def deduplicate_responses(rows: list[dict]) -> list[dict]:
    """Deduplicate rows by `response_id`, keeping the last occurrence."""
    return list({row["response_id"]: row for row in rows}.values())


def parse_body_datasets(response_body: str | None) -> list[dict] | None:
    """Parse a body's datasets with Python's JSON parser; return None if it is null or malformed."""
    try:
        datasets = json.loads(response_body)["datasets"]
        is_well_formed = isinstance(datasets, list) and all(
            isinstance(dataset["headers"], list)
            and isinstance(dataset["rows"], list)
            and all(isinstance(header, str) for header in dataset["headers"])
            and all(isinstance(row, list) for row in dataset["rows"])
            for dataset in datasets
        )
    except (TypeError, KeyError, ValueError):
        return None
    return datasets if is_well_formed else None
