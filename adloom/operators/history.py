"""Track changes between snapshots that would otherwise be lost when a table is overwritten."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    lag,
    lit,
    max_by,
    row_number,
    struct,
)

from adloom.operators.keyed import null_safe_join, latest_per_key
from adloom.operators.snapshots import OBJECT_KEY
from adloom.runtime import broadcast_if_small

_RUN_KEY = ("account_id", "load_seq")


def _rank_account_runs(raw_df: DataFrame) -> DataFrame:
    """Return each account's runs with their recency rank ``age`` (0 is latest) and ``next_run``."""
    recency_window = Window.partitionBy("account_id").orderBy(desc("load_seq"))
    return (
        raw_df.select(*_RUN_KEY)
        .distinct()
        .withColumn("age", row_number().over(recency_window) - 1)
        .withColumn("next_run", lag("load_seq").over(recency_window))
    )


def _get_snapshots_by_run(
    raw_df: DataFrame, runs: DataFrame, fields: Sequence[str]
) -> DataFrame:
    objects = raw_df.filter("id IS NOT NULL").select(
        "record_id", "load_seq", *OBJECT_KEY, struct(*fields).alias("tracked")
    )
    return null_safe_join(objects, broadcast_if_small(runs), _RUN_KEY)


def diff_snapshots(raw_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return the objects ``added``, ``removed`` or ``changed`` in each account's latest run.

    Only ``fields`` are compared. Each produces an ``old_`` and a ``new_`` column, which is null if
    the object is absent from that snapshot.
    """
    recent_snapshots = _get_snapshots_by_run(
        raw_df, _rank_account_runs(raw_df).filter("age <= 1"), fields
    )
    comparison_df = recent_snapshots.groupBy(*OBJECT_KEY).agg(
        expr("max_by(tracked, record_id) FILTER (WHERE age = 1) AS old"),
        expr("max_by(tracked, record_id) FILTER (WHERE age = 0) AS new"),
    )
    return comparison_df.filter("NOT old <=> new").selectExpr(
        *OBJECT_KEY,
        """CASE WHEN old IS NULL THEN 'added'
                WHEN new IS NULL THEN 'removed'
                ELSE 'changed' END AS change""",
        *(
            f"{side}.{name} AS {side}_{name}"
            for name in fields
            for side in ("old", "new")
        ),
    )


def build_version_history(raw_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Build an SCD Type 2 history of ``fields`` with one row per object version.

    A version spans consecutive runs with unchanged values. ``to_load_seq`` is the account's first
    run after that span, or null for the current version. Records are deduplicated first, so the
    window processes one row per object and run.
    """
    snapshots = _get_snapshots_by_run(raw_df, _rank_account_runs(raw_df), fields)
    deduplicated = latest_per_key(snapshots, [*OBJECT_KEY, "load_seq"], ["record_id"])
    run_window = Window.partitionBy(*OBJECT_KEY).orderBy("load_seq")
    is_consecutive = lag("next_run").over(run_window) == col("load_seq")
    is_unchanged = lag("tracked").over(run_window) == col("tracked")
    return (
        deduplicated.withColumn(
            "continues", coalesce(is_consecutive & is_unchanged, lit(False))
        )
        .withColumn(
            "from_load_seq", expr("max(if(continues, NULL, load_seq))").over(run_window)
        )
        .groupBy(*OBJECT_KEY, "from_load_seq", "tracked")
        .agg(max_by("next_run", "load_seq").alias("to_load_seq"))
        .selectExpr(
            *OBJECT_KEY,
            "from_load_seq",
            "to_load_seq",
            "tracked.*",
            "to_load_seq IS NULL AS is_current",
        )
    )
