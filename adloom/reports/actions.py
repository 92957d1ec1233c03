"""Action reports with four arrays per row: counts, values, costs and click-through rates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from adloom.functions.events import (
    EVENT_DATE_EXPR,
    IS_ACTION,
    IS_CLICK,
    IS_IMPRESSION,
    deduplicate_events,
)
from adloom.functions.numbers import rounded_ratio, sum_columns, sum_columns_or_zero
from adloom.operators.keyed import repartition_with_overflow, union_all
from adloom.operators.normalize import child_rows
from adloom.vocabulary import (
    ACTION_BREAKDOWNS,
    ACTION_LISTS,
    level_ids,
    validate_choices,
)

# Maximum number of events a single task aggregates into final report rows.
MAX_EVENTS_PER_TASK = 60_000

# Column name for each array's value field in the flattened report.
_VALUE_NAMES = {
    "actions": "actions",
    "action_values": "action_value",
    "cost_per_action_type": "cost_per_action",
    "website_ctr": "website_ctr",
}


def build_action_report(
    events: DataFrame, level: str = "ad", split_by: Sequence[str] = ACTION_BREAKDOWNS
) -> DataFrame:
    """Build the four action arrays per account, ``level`` IDs and day.

    Each array has one entry per combination of the ``split_by`` fields, regardless of event count.
    Costs and rates use the entry's count and the whole row's spend or impressions.

    A row's events are shuffled once and aggregated in a single task. Events that would exceed the
    task limit are distributed across the cluster and aggregated in stages instead.
    """
    validate_choices("action breakdown", split_by, ACTION_BREAKDOWNS)
    split_by = split_by or ["action_type"]
    key = ["account_id", *level_ids(level), "date_start"]
    dated_events = events.withColumn("date_start", expr(EVENT_DATE_EXPR))
    event_splits = repartition_with_overflow(dated_events, key, MAX_EVENTS_PER_TASK)
    aggregated = union_all(_aggregate_actions(df, key, split_by) for df in event_splits)

    def build_array_expr(value_expr: str, predicate: str = "true") -> str:
        breakdown_fields = ", ".join(f"kind.{name} AS {name}" for name in split_by)
        filter_expr = f"filter(kinds, kind -> {predicate})"
        return f"transform({filter_expr}, kind -> struct({breakdown_fields}, {value_expr} AS value))"

    cost_expr = rounded_ratio("spend", "kind.actions", places=6)
    ctr_expr = rounded_ratio("kind.clicks", "impressions", 100, places=6)
    return aggregated.selectExpr(
        *key,
        f"{build_array_expr('kind.actions')} AS actions",
        f"{build_array_expr('kind.revenue', 'kind.revenue IS NOT NULL')} AS action_values",
        f"{build_array_expr(cost_expr)} AS cost_per_action_type",
        f"{build_array_expr(ctr_expr, 'kind.clicks > 0')} AS website_ctr",
    )


def flatten_action_report(report: DataFrame) -> DataFrame:
    """Flatten to one row per report row and action breakdown, with a value column per array."""
    key = [name for name in report.columns if name not in ACTION_LISTS]
    entries = union_all(
        child_rows(report, key, name)
        .drop("pos")
        .withColumnRenamed("value", value_column)
        for name, value_column in _VALUE_NAMES.items()
    )
    value_columns = _VALUE_NAMES.values()
    group_columns = [name for name in entries.columns if name not in value_columns]
    return entries.groupBy(*group_columns).agg(
        *(F.max(name).alias(name) for name in value_columns)
    )


def _aggregate_actions(
    events: DataFrame, key: Sequence[str], split_by: Sequence[str]
) -> DataFrame:
    """Aggregate impressions and spend by ``key``, with per-breakdown action totals in ``kinds``."""
    deduplicated = deduplicate_events(
        events.withColumn("action_type", col("event_type")),
        *key,
        *(f"if({IS_ACTION}, {name}, NULL) AS {name}" for name in split_by),
        "event_type",
        "amount",
        "purchase_value",
    )
    breakdown_totals = deduplicated.groupBy(*key, *split_by).agg(
        expr(f"count_if({IS_IMPRESSION}) AS impressions"),
        expr("sum(amount) AS spend"),
        expr(f"count_if({IS_ACTION}) AS actions"),
        expr(f"count_if({IS_CLICK}) AS clicks"),
        expr("sum(purchase_value) FILTER (WHERE event_type = 'purchase') AS revenue"),
    )
    action_struct = f"struct({', '.join(split_by)}, actions, clicks, revenue)"
    return breakdown_totals.groupBy(*key).agg(
        *sum_columns("impressions"),
        *sum_columns_or_zero("spend"),
        expr(
            f"sort_array(collect_list({action_struct}) FILTER (WHERE actions > 0)) AS kinds"
        ),
    )
