"""Distributed row numbering for groups that are too large for a single task."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, shiftright

from adloom.runtime import stage_join_side


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_positions(
    df: DataFrame,
    output_column: str,
    group_column: str,
    sort_hash: Column,
    *tiebreakers: Column
) -> DataFrame:
    """Add consecutive zero-based row numbers per group, ordered by the 64-bit ``sort_hash``.

    The leading hash bits split each group into buckets, which are numbered in parallel. Bucket
    offsets come from a row count that reads only the columns needed for the group and the hash.
    The output is range-partitioned by group and position. ``group_column`` must not be null.
    """
    bucket_column = unique_column_name(df, "lane")
    offset_column = unique_column_name(df, "before")
    bucket_bits = (
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")).bit_length() + 1
    )
    bucketed_df = df.withColumn(bucket_column, shiftright(sort_hash, 64 - bucket_bits))

    bucket_size = count("*")
    offset = (
        F.sum(bucket_size).over(Window.partitionBy(group_column).orderBy(bucket_column))
        - bucket_size
    )
    offsets_df = stage_join_side(
        bucketed_df.groupBy(group_column, bucket_column).agg(
            offset.alias(offset_column)
        ),
        "lanes",
    )

    row_number = F.row_number().over(
        Window.partitionBy(group_column, bucket_column).orderBy(sort_hash, *tiebreakers)
    )
    joined_df = bucketed_df.join(
        offsets_df, [group_column, bucket_column]
    ).repartitionByRange(group_column, bucket_column)
    return joined_df.withColumn(
        output_column, col(offset_column) + row_number - 1
    ).drop(bucket_column, offset_column)
