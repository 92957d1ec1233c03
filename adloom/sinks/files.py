"""Write results to plain Parquet directories."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from adloom.runtime import map_concurrently


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if ``path`` already exists."""
    output_df = df.hint("rebalance", *partition_by) if partition_by else df
    output_df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_tables(
    tables: Mapping[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    """Write new tables concurrently, each to ``<output_dir>/<name>``, and read them back."""
    spark = next(iter(tables.values())).sparkSession
    return map_concurrently(
        spark, lambda name: write_table(tables[name], f"{output_dir}/{name}"), tables
    )
