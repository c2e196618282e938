"""Helpers for building test DataFrames and comparing results regardless of row order."""

from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from chesslake.sources.datasets import DATASETS


def create_df(spark, rows: Iterable[dict], schema) -> DataFrame:
    """Create a DataFrame from dicts, filling missing columns with null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def collect_rows(result) -> list[dict]:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    return result.to_pylist() if isinstance(result, pa.Table) else list(result)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for dataset in DATASETS:
            connection.read_parquet(f"{data_dir}/{dataset.name}.parquet").create_view(
                dataset.name
            )
        return connection.sql(query).to_arrow_table()


def _normalize_to_utc(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _sorted_rows(result) -> list[dict]:
    def sort_key(row):
        values = [row[name] for name in sorted(row)]
        floats = [value for value in values if isinstance(value, float)]
        return repr([value for value in values if not isinstance(value, float)]), floats

    rows = (
        {name: _normalize_to_utc(value) for name, value in row.items()}
        for row in collect_rows(result)
    )
    return sorted(rows, key=sort_key)


def assert_same_rows(actual, expected) -> None:
    """Assert that both results contain the same rows, including duplicates, in any order.

    Floats are compared with a relative tolerance of 1e-9.
    """
    actual = _sorted_rows(actual)
    expected = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            approx_row = {
                name: (
                    pytest.approx(value, rel=1e-9)
                    if isinstance(value, float)
                    else value
                )
                for name, value in expected_row.items()
            }
            assert actual_row == approx_row, f"got {actual_row}\nwanted {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, wanted {len(expected)}"


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def select_columns(rows: Iterable[dict], *columns: str) -> list[dict]:
    return [{column: row[column] for column in columns} for row in rows]


def values(df: DataFrame, column: str) -> list:
    """Collect a column's values in ascending order, with nulls last."""
    column_values = df.select(column).toArrow().column(0).to_pylist()
    return sorted(column_values, key=lambda value: (value is None, value))


def list_visible_files(location: str) -> list[Path]:
    """Recursively list the files in a local directory whose names do not start with ``.`` or ``_``."""
    paths = Path(location.removeprefix("file:")).rglob("[!._]*")
    return sorted(path for path in paths if path.is_file())
