"""Skew-tolerant deduplication, join and union helpers."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod

from adloom.functions.parsing import quote
from adloom.runtime import broadcast_if_small, stage_join_side


def latest_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    count_col: str | None = None,
) -> DataFrame:
    """Deduplicate by ``key``, keeping the row that sorts highest by the ``order_by`` expressions.

    Nulls sort lowest, and null keys compare equal. ``count_col`` optionally adds a column with
    each key's row count. Using an aggregate instead of a ranking window lets each task reduce a
    hot key to one row before the shuffle.
    """
    value_cols_sql = ", ".join(quote(name) for name in df.columns if name not in key)
    latest_df = df.groupBy(*key).agg(
        expr(
            f"max_by(struct({value_cols_sql}), struct({', '.join(order_by)})) AS _row"
        ),
        expr("count(*) AS _count"),
    )
    return latest_df.selectExpr(
        *(quote(name) if name in key else f"_row.{quote(name)}" for name in df.columns),
        *([f"_count AS {count_col}"] if count_col else []),
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``key`` with null-safe equality, keeping the left side's key columns.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. Also use this when ``left`` may
    have hot keys. Adaptive query execution splits a skewed join only if both sides come directly
    from a shuffle. That holds with null-safe keys, but not for a plain join to an aggregate on
    the same key. A small right side is broadcast once Spark has measured its size.
    """
    aliases = {name: f"_right_{name}" for name in key}
    join_condition = " AND ".join(
        f"{name} <=> {alias}" for name, alias in aliases.items()
    )
    joined = left.join(right.withColumnsRenamed(aliases), expr(join_condition), how)
    return joined.drop(*aliases.values())


def filter_by_batch_keys(
    existing_df: DataFrame, batch_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Filter ``existing_df`` to keys in ``batch_df``, without shuffling it for a small batch."""
    return null_safe_join(
        existing_df,
        stage_join_side(batch_df.select(*key).distinct(), "keys"),
        key,
        "left_semi",
    )


def with_group_aggregates(
    df: DataFrame, key: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Join group aggregates onto each row without moving a whole group into one task."""
    return null_safe_join(df, df.groupBy(*key).agg(*aggregates), key)


def repartition_with_overflow(
    df: DataFrame, key: Sequence[str], max_rows: float
) -> tuple[DataFrame, DataFrame]:
    """Repartition by ``key``, splitting off the rows of partitions larger than ``max_rows``.

    The first DataFrame can be grouped by ``key`` and additional columns without another shuffle.
    The second holds the unshuffled rows of oversized partitions and costs nothing if there are
    none. No key appears in both. The key columns are scanned eagerly to count rows per partition,
    and only the IDs of the oversized partitions are broadcast.
    """
    # Target half of max_rows per partition to leave headroom for uneven key sizes.
    min_partitions = ceil(2 * df.count() / max_rows)
    num_partitions = max(
        min_partitions, df.sparkSession.sparkContext.defaultParallelism
    )
    bucketed_df = df.withColumn("_task", pmod(F.hash(*key), lit(num_partitions)))
    partition_counts = bucketed_df.groupBy("_task").count()
    oversized_partitions = broadcast_if_small(
        partition_counts.filter(col("count") > max_rows).select("_task")
    )
    regular_df, overflow_df = (
        null_safe_join(bucketed_df, oversized_partitions, ["_task"], how).drop("_task")
        for how in ("left_anti", "left_semi")
    )
    return regular_df.repartition(num_partitions, *key), overflow_df


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union named DataFrames, prepending a ``label_col`` column with each row's source name."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )
