"""Running aggregates per key, with skew handling for keys too large for a single task."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, spark_partition_id

from adloom.operators.keyed import null_safe_join, union_all
from adloom.runtime import broadcast_if_small, materialize, stage_dataframe

MAX_UNSLICED_ROWS = 10_000
_MAX_ROWS_PER_SLICE = 5_000_000
_SAMPLED_ROWS_AT_LIMIT = 100

# Maps each column name to its aggregate function.
Aggregators = Mapping[str, Callable[[str], Column]]


class Timelines:
    """Compute running aggregates over each key's ordered rows, such as a person's events.

    A window partitioned by key sends all rows of a hot key (e.g. a bot) to one task. Hot keys are
    therefore range-partitioned into consecutive, equally sized slices, however their rows are
    distributed over time. Each slice is scanned independently, seeded from one summary row per
    preceding slice. All other keys need only a single window. Both paths give the same results,
    so a 1% sample is enough to detect hot keys.
    """

    def __init__(self, df: DataFrame, key: Sequence[str]):
        self._key = list(key)
        fraction = min(1.0, _SAMPLED_ROWS_AT_LIMIT / MAX_UNSLICED_ROWS)
        sampled = df.select(*key).sample(fraction, seed=0).groupBy(*key)
        estimated_counts = sampled.agg(
            (count("*") / fraction).cast("long").alias("count")
        )
        self._long = materialize(
            estimated_counts.filter(col("count") > MAX_UNSLICED_ROWS)
        )

    def with_preceding(
        self,
        df: DataFrame,
        order: Sequence[str],
        *,
        highest: Mapping[str, str] | None = None,
        total: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Add running aggregates over each key's preceding rows, excluding the current row.

        ``highest`` and ``total`` map new column names to SQL expressions for a running maximum
        (default null) and a running sum (default zero), respectively. The ``order`` columns must
        be non-null and, in combination, unique within a key.
        """
        highest, total = highest or {}, total or {}
        aggregators = dict.fromkeys(highest, F.max) | dict.fromkeys(total, F.sum)
        values_df = df.withColumns(
            {name: expr(sql) for name, sql in {**highest, **total}.items()}
        )
        partition_cols = self._key
        if not self._long.isEmpty():
            values_df = self._sliced(values_df, order, aggregators)
            partition_cols = [*self._key, "_slice"]
        total_exprs = [f"coalesce({name}, 0) AS {name}" for name in total]
        running_df = _with_running_aggregates(
            values_df, partition_cols, order, aggregators
        ).filter(isnotnull(order[0]))
        return running_df.selectExpr(*df.columns, *highest, *total_exprs)

    def _sliced(
        self, df: DataFrame, order: Sequence[str], aggregators: Aggregators
    ) -> DataFrame:
        """Split hot keys into numbered slices, each with a seed row aggregating earlier slices.

        Seed rows have null ``order`` columns, so they sort first.
        """
        hot_row_count = self._long.agg(F.sum("count")).first()[0]
        hot_keys = broadcast_if_small(self._long)
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        partitioned_df = null_safe_join(
            df, hot_keys, self._key, "left_semi"
        ).repartitionByRange(
            max(2 * parallelism, hot_row_count // _MAX_ROWS_PER_SLICE),
            *self._key,
            *order,
        )
        # Range boundaries are nondeterministic, so stage the result to keep slice IDs stable.
        slices = stage_dataframe(
            partitioned_df.withColumn("_slice", spark_partition_id()), "slices"
        )
        summaries = slices.groupBy(*self._key, "_slice").agg(
            *(agg_func(name).alias(name) for name, agg_func in aggregators.items())
        )
        unsliced_df = null_safe_join(df, hot_keys, self._key, "left_anti")
        return union_all(
            [
                unsliced_df,
                slices,
                _with_running_aggregates(summaries, self._key, ["_slice"], aggregators),
            ]
        )


def _with_running_aggregates(
    df: DataFrame, key: Sequence[str], order: Sequence[str], aggregators: Aggregators
) -> DataFrame:
    """Replace each column in ``aggregators`` with its aggregate over the key's preceding rows."""
    window = (
        Window.partitionBy(*key)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return df.withColumns(
        {name: agg_func(name).over(window) for name, agg_func in aggregators.items()}
    )
