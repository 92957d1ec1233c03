"""Readers for the input tables in a data directory, each stored as ``<name>.parquet``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from adloom.operators.accounts import resolve_accounts, get_resolved_tenants
from adloom.schemas import INPUT_SCHEMAS

# Default as-of date for the predefined queries.
DEFAULT_AS_OF = date(2024, 1, 30)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a data directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    """Read multiple input tables into a dict keyed by table name."""
    return {name: read_table(spark, data_dir, name) for name in names}


def read_tenants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the tenants whose ad account is accessible."""
    tables = read_tables(spark, data_dir, "tenants", "ad_accounts")
    return get_resolved_tenants(resolve_accounts(**tables))
