"""Helpers for building small test tables and comparing results."""

import csv
import hashlib
import io
import json
import math
import os
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, date, datetime, time, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from chartlens.definitions import build_sql_query
from chartlens.schemas import TABLES, TableSchema

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}

FIRST_DAY = date(2025, 3, 3)


def day(number: int) -> date:
    """Return the date for a 1-based day number. Day 1 is a Monday."""
    return FIRST_DAY + timedelta(days=number - 1)


def landed_on(number: int) -> datetime:
    """Return 23:00 UTC on the given day, which is already the next day in the tests' time zone."""
    return datetime.combine(day(number), time(23), UTC)


def reference_match_key(text: str | None) -> str:
    """Compute the match key without Spark."""
    return "".join(
        char for char in (text or "").lower() if char.isascii() and char.isalnum()
    )


def reference_track_id(artist: str | None, title: str | None) -> str:
    """Compute the hashed track ID without Spark."""
    return (
        "trk_"
        + hashlib.sha1(
            f"{reference_match_key(artist)}|{reference_match_key(title)}".encode()
        ).hexdigest()[:12]
    )


def _to_arrow_table(table_or_ddl: str, rows: Iterable[Mapping | Sequence]) -> pa.Table:
    """Convert rows to an Arrow table. Mappings may omit columns: IDs auto-increment and the rest default to null."""
    column_types = (TABLES.get(table_or_ddl) or TableSchema(table_or_ddl, key=())).types
    records = [
        (
            {"row_id": row_number, "file_id": row_number, **row}
            if isinstance(row, Mapping)
            else dict(zip(column_types, row, strict=True))
        )
        for row_number, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(
        records,
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in column_types.items()}),
    )


def make_df(
    spark: SparkSession, table_or_ddl: str, rows: Iterable[Mapping | Sequence] = ()
) -> DataFrame:
    """Create a DataFrame with the schema of a named table or a DDL string."""
    return spark.createDataFrame(_to_arrow_table(table_or_ddl, rows))


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Append one Parquet file to each given table and return the data directory. Other tables start empty."""
    for name in TABLES:
        (data_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
    return write_only_tables(data_dir, **tables)


def write_only_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Append to the given tables like ``write_tables``, without creating the others."""
    for name, rows in tables.items():
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            _to_arrow_table(name, rows),
            table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet",
        )
    return str(data_dir)


def response(feed: str, key: str, body: object, **columns: object) -> dict:
    """Build a landed response row. A non-null body that is not a string is serialized as JSON."""
    text = (
        body
        if body is None or isinstance(body, str)
        else json.dumps(body, ensure_ascii=False)
    )
    return {
        "feed": feed,
        "run_date": day(1),
        "request_key": key,
        "http_status": 200,
        "body": text,
        **columns,
    }


def csv_file(
    feed: str, file_name: str, records: Iterable[Sequence], **columns: object
) -> dict:
    """Build a row for a landed CSV file. The first record is the header."""
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    return {
        "feed": feed,
        "run_date": day(1),
        "request_key": file_name,
        "body": buffer.getvalue(),
        **columns,
    }


def read_csv(directory: Path) -> list[dict[str, str]]:
    """Read all CSV files under a directory with the standard library, as a non-Spark consumer would."""
    records = []
    for path in sorted(directory.rglob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            records += csv.DictReader(file)
    return records


def read_parquet(directory: Path) -> list[dict]:
    """Read the rows of all Parquet files under a directory, excluding partition columns."""
    return [
        row
        for path in sorted(directory.rglob("*.parquet"))
        for row in pq.ParquetFile(path).read().to_pylist()
    ]


def list_parquet_files(directory: Path) -> set[Path]:
    """List the Parquet files under a directory. Every write produces new file names."""
    return set(directory.rglob("*.parquet"))


def rows_to_dict(df: DataFrame, key: str, *value_columns: str) -> dict:
    """Collect a DataFrame into a dict that maps a unique key column to one value or a tuple of values."""
    rows = df.select(key, *value_columns).collect()
    assert len({row[0] for row in rows}) == len(rows), f"{key} is not unique"
    return {
        row[0]: row[1] if len(value_columns) == 1 else tuple(row[1:]) for row in rows
    }


def get_sample_data_dir(name: str) -> str:
    """The folder of one of the sample data sets. The test is skipped where they are not available."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder of the sample data sets")
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def connect_duckdb(
    data_dir: str, relation_type: str = "VIEW"
) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB with each table in ``data_dir`` exposed as a ``VIEW`` or copied into a ``TABLE``."""
    connection = duckdb.connect()
    for name in TABLES:
        table_path = Path(data_dir) / f"{name}.parquet"
        file_pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.sql(
            f"CREATE {relation_type} {name} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return connection


def run_sql(query_name: str, data_dir: str) -> list[tuple]:
    """Run one of the library's SQL queries in DuckDB and return its rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(build_sql_query(query_name)).fetchall()


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string. Capturing the output of ``explain`` would not be thread-safe."""
    return df._jdf.queryExecution().executedPlan().toString()


def _sort_key(row: Sequence) -> tuple:
    """Build a sort key with non-float values first, so floating-point error cannot reorder rows."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [value for value in row if isinstance(value, float)]


def _same(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_same, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result_df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that a job's result has the same columns and rows as a DuckDB query over the same tables."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(query)
        assert result_df.columns == expected.columns
        assert_same_rows(result_df.collect(), expected.fetchall())
