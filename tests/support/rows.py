"""Helpers for working with rows as plain dicts, with timestamps normalized to naive UTC."""

import math
import os
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from cellgauge.catalog import get_job_sql
from cellgauge.sources.tables import SCHEMAS, table_path

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def collect_rows(result) -> list[dict]:
    """Collect a DataFrame, Arrow table or list into a list of normalized dicts."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = result.to_pylist()
    return [
        {name: _normalize_value(value) for name, value in row.items()} for row in result
    ]


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return collect_rows(pq.read_table(table_path(data_dir, table_name)))


def to_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the given input table's schema. Missing columns are null."""
    fields = (column.split() for column in SCHEMAS[table_name].split(", "))
    return pa.Table.from_pylist(
        rows, pa.schema((field, _ARROW_TYPES[data_type]) for field, data_type in fields)
    )


def create_dataframe(
    spark: SparkSession, table_name: str, rows: list[dict]
) -> DataFrame:
    """Create a DataFrame with the given input table's schema."""
    return spark.createDataFrame(to_arrow_table(table_name, rows))


def collect_sorted_column(result, column_name: str) -> list:
    """Return the values of one column in ascending order."""
    return sorted(row[column_name] for row in collect_rows(result))


def append_part_file(
    data_dir, table_name: str, rows: list[dict], days_back: int = 0
) -> None:
    """Append a part file to an input table, with a later mtime than existing parts unless backdated by `days_back`."""
    table_dir = Path(table_path(data_dir, table_name))
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    part_path = table_dir / f"part-{part_number:04d}.parquet"
    pq.write_table(to_arrow_table(table_name, rows), part_path)
    os.utime(part_path, (1_700_000_000 + part_number - days_back * 86400,) * 2)


def run_reference_sql(job, data_dir: str) -> list[dict]:
    """Run the job's reference SQL in DuckDB and return the rows."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            path = Path(table_path(data_dir, table_name))
            connection.register(
                table_name,
                (
                    pq.read_table(path)
                    if path.exists()
                    else to_arrow_table(table_name, [])
                ),
            )
        result = connection.execute(get_job_sql(job))
        column_names = [column[0] for column in result.description]
        return collect_rows([dict(zip(column_names, row)) for row in result.fetchall()])


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a 1e-9 tolerance."""
    actual = sorted(collect_rows(actual), key=_row_sort_key)
    expected = sorted(collect_rows(expected), key=_row_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row.keys() == expected_row.keys()
        assert all(
            _values_equal(actual_row[name], expected_row[name]) for name in actual_row
        ), f"{actual_row}\nis not\n{expected_row}"
    assert len(actual) == len(expected)


def _row_sort_key(row: dict) -> tuple:
    values = [row[name] for name in sorted(row)]
    non_numeric = [
        repr(value) for value in values if not isinstance(value, int | float)
    ]
    return non_numeric, [
        round(value, 6) for value in values if isinstance(value, int | float)
    ]


def _values_equal(actual, expected) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
