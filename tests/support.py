"""Helpers for building small tables and comparing results."""

import math
import os
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from adloom.schemas import INPUT_SCHEMAS
from adloom.sinks.warehouse import Warehouse


def get_data_dir(scale: str) -> str:
    """Return the test data directory for a scale factor."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def make_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named input schema; omitted fields are null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_SCHEMAS[name]))


def table(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Build a DataFrame with the named input schema."""
    return spark.createDataFrame(make_arrow_table(name, rows), INPUT_SCHEMAS[name])


def write_data_dir(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write every input table as Parquet; unspecified tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in INPUT_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def reopen_warehouse(warehouse: Warehouse, grain: str = "month") -> Warehouse:
    """Reopen a warehouse under a new database name to simulate a session with an empty catalog."""
    return Warehouse(
        warehouse.spark, f"{warehouse.database}_again", warehouse.location, grain
    )


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        if os.path.exists(path := f"{data_dir}/{name}.parquet"):
            connection.execute(f"CREATE VIEW {name} AS FROM '{path}'")
    return connection


def _row_sort_key(row: tuple) -> tuple:
    exact_values = [... if type(value) is float else value for value in row]
    return repr(exact_values), [value for value in row if type(value) is float]


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    selected_df = df.selectExpr(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )


def read_stored_values(warehouse: Warehouse, name: str, *columns: str) -> list[tuple]:
    """Read a warehouse table or view as sorted tuples (see ``values``)."""
    return values(warehouse.spark.table(warehouse.qualified(name)), *columns)


def simulate_interrupted_commit(table_dir: Path) -> None:
    """Simulate a crash mid-commit by moving a table's partitions into a staging directory."""
    staging_dir = table_dir / ".spark-staging-1"
    staging_dir.mkdir()
    for partition in list(table_dir.glob("*=*")):
        partition.rename(staging_dir / partition.name)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows match in any order, comparing floats within a tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_row_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert all(
            (
                math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
                if type(a) is float and type(b) is float
                else a == b
            )
            for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``df`` has the columns and rows DuckDB returns for ``sql`` on ``data_dir``."""
    expected = connect_duckdb(data_dir).execute(sql)
    assert df.columns == [column[0] for column in expected.description]
    assert_same_rows(df.collect(), expected.fetchall())


def final_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
