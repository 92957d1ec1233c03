"""The landing zone: API records stored as JSON Lines, with every leaf value as a string.

Strings preserve malformed values for inspection, and keep 64-bit IDs exact in tools that parse
JSON numbers as doubles. The files are always read with an explicit schema, never an inferred one.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from adloom.functions.parsing import quote, is_well_formed
from adloom.runtime import path_exists
from adloom.schemas import DATE, INPUT_SCHEMAS, to_string_type

# Partition value for report rows with a missing or malformed date.
UNDATED = "undated"


def land_records(df: DataFrame, path: str) -> None:
    """Append rows to a directory of JSON Lines files."""
    _cast_columns(df, to_string_type(df.schema)).write.mode("append").json(path)


def read_records(spark: SparkSession, path: str | list[str], table: str) -> DataFrame:
    """Read JSON Lines directories using the input schema of ``table``."""
    schema = INPUT_SCHEMAS[table]
    return _cast_columns(
        spark.read.json(path, to_string_type(schema), mode="FAILFAST"), schema
    )


def land_reports(df: DataFrame, path: str) -> None:
    """Append report rows partitioned by ``date_start``, with undated rows in their own partition."""
    day = expr(f"if({is_well_formed('date_start', DATE)}, date_start, '{UNDATED}')")
    output_df = _cast_columns(df, to_string_type(df.schema)).withColumn("day", day)
    output_df.hint("rebalance", "day").write.mode("append").partitionBy("day").json(
        path
    )


def read_reports(spark: SparkSession, path: str, since: date, until: date) -> DataFrame:
    """Read landed report rows for an inclusive date range, scanning only those partitions."""
    days = (
        since + timedelta(days=offset) for offset in range((until - since).days + 1)
    )
    day_paths = [
        day_path for day in days if path_exists(spark, day_path := f"{path}/day={day}")
    ]
    return read_records(spark, day_paths, "landed_insights")


def _cast_columns(df: DataFrame, schema: StructType) -> DataFrame:
    return df.withColumns(
        {
            field.name: col(quote(field.name)).try_cast(field.dataType)
            for field in schema
            if field.dataType != df.schema[field.name].dataType
        }
    )
