"""Delivery reports at any level, period and breakdown.

Reach is a distinct count of people and cannot be summed from a finer grain, so every report
starts from the events. They are pre-aggregated by report key and person, then counted. This limits
skew: a popular ad is distributed across the cluster by person, and a bot's events are reduced to
one row per task.
"""

from collections.abc import Mapping, Sequence
from datetime import date
from itertools import zip_longest
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, hour, isnull, to_date, when

from adloom.functions.dates import hour_label, period_start, timezone_or_utc
from adloom.functions.events import (
    EVENT_DATE_EXPR,
    IS_CLICK,
    IS_IMPRESSION,
    deduplicate_events,
)
from adloom.functions.numbers import (
    DERIVED_MEASURES,
    rounded_ratio,
    sum_columns,
    sum_columns_or_zero,
)
from adloom.operators.accounts import build_account_lookup
from adloom.operators.keyed import repartition_with_overflow, null_safe_join
from adloom.runtime import broadcast_if_small
from adloom.vocabulary import (
    DIMENSION_SLOTS,
    HIERARCHY_IDS,
    HOUR_DIMENSION,
    LEVELS,
    PRESETS,
    level_ids,
    preset_dimensions,
    validate_choices,
)

# Presets whose dimensions are available directly as event columns.
EVENT_PRESETS = tuple(name for name in PRESETS if HOUR_DIMENSION not in PRESETS[name])

# Approximate number of rows a task aggregates after exploding by level or preset.
REPEATED_ROWS_PER_TASK = 250_000

_EVENT_MEASURE_EXPRS = (
    f"if({IS_IMPRESSION}, 1, 0) AS impressions",
    f"if({IS_CLICK}, 1, 0) AS clicks",
    "amount AS spend",
)


def build_delivery_report(
    events: DataFrame,
    level: str = "ad",
    preset: str = "ads_insights",
    period_days: int = 1,
    anchor: date | None = None,
    ad_accounts: DataFrame | None = None,
) -> DataFrame:
    """Compute the eleven measures by account, ``level`` IDs, period and ``preset`` dimensions.

    Multi-day periods are aligned to ``anchor`` and extend in both directions. Dates and hours use
    the advertiser's time zone if ``ad_accounts`` is given, and UTC otherwise.
    """
    if period_days < 1 or (period_days > 1 and anchor is None):
        raise ValueError("period_days must be 1, or more together with an anchor day")
    id_columns = level_ids(level)
    dimensions = preset_dimensions(preset)
    if ad_accounts is not None:
        events = to_advertiser_time(events, ad_accounts)
    day = to_date("ts")
    events_with_period = events.withColumns(
        {
            "date_start": (
                day if period_days == 1 else period_start(day, period_days, anchor)
            ),
            HOUR_DIMENSION: hour("ts"),
        }
    )
    key = ["account_id", *id_columns, "date_start", *dimensions]
    report = _aggregate_measures(
        _aggregate_events_by_person(events_with_period, *key), key
    )
    if HOUR_DIMENSION in dimensions:
        report = report.withColumn(HOUR_DIMENSION, hour_label(HOUR_DIMENSION))
    return report.selectExpr(
        "*",
        *(
            f"{rounded_ratio(*operands, places=6)} AS {name}"
            for name, operands in DERIVED_MEASURES.items()
        ),
        f"date_add(date_start, {period_days - 1}) AS date_stop",
    )


def delivery_by_levels(
    events: DataFrame, levels: Sequence[str] = tuple(LEVELS)
) -> DataFrame:
    """Compute daily counts and spend at several levels in one pass; IDs below a level are null."""
    person_totals = _partition_person_totals(
        events, ["account_id"], HIERARCHY_IDS, len(levels)
    )
    key = ["report_level", "account_id", *HIERARCHY_IDS, "date_start"]
    return _aggregate_measures(
        _sum_by_person(explode_by_level(person_totals, levels), [*key, "lane"]), key
    )


def delivery_by_presets(
    events: DataFrame, presets: Sequence[str] = EVENT_PRESETS, level: str = "campaign"
) -> DataFrame:
    """Compute daily counts and spend for several presets at once, grouped by ``dim1`` to ``dim3``.

    Events for each day and entity at ``level`` are shuffled once and aggregated in a single task.
    Events that would exceed the task limit are partitioned by person instead.
    """
    validate_choices("preset", presets, EVENT_PRESETS)
    dimensions_by_preset = {name: PRESETS[name] for name in presets}
    dimensions = [name for names in dimensions_by_preset.values() for name in names]
    entity_key = ["account_id", *level_ids(level)]
    key = ["preset", *entity_key, "date_start", *DIMENSION_SLOTS]

    def aggregate_by_preset(df: DataFrame) -> DataFrame:
        exploded = _explode_by_variant(
            df, "preset", dimensions_by_preset, DIMENSION_SLOTS, "string(NULL)"
        )
        return _sum_by_person(exploded, [*key, "lane"])

    colocated_events, overflow = _partition_events_by_day(
        events, entity_key, dimensions, len(dimensions_by_preset)
    )
    person_totals = _partition_person_totals(
        overflow, entity_key, dimensions, len(dimensions_by_preset)
    )
    colocated_report = _aggregate_measures(
        aggregate_by_preset(colocated_events), [*key, "lane"]
    ).drop("lane")
    return colocated_report.unionByName(
        _aggregate_measures(aggregate_by_preset(person_totals), key)
    )


def explode_by_level(df: DataFrame, levels: Sequence[str] = tuple(LEVELS)) -> DataFrame:
    """Explode each row by level, adding ``report_level`` and setting lower-level IDs to null."""
    ids_by_level = {level: level_ids(level) for level in levels}
    return _explode_by_variant(
        df, "report_level", ids_by_level, HIERARCHY_IDS, "bigint(NULL)"
    )


def to_advertiser_time(events: DataFrame, ad_accounts: DataFrame) -> DataFrame:
    """Convert ``ts`` from UTC to each account's time zone, keeping UTC if the zone is unknown."""
    zone = timezone_or_utc("time_zone").alias("zone")
    account_zones = broadcast_if_small(
        build_account_lookup(ad_accounts).select("account_id", zone)
    )
    local_ts = F.expr("convert_timezone('UTC', coalesce(zone, 'UTC'), ts)")
    return (
        null_safe_join(events, account_zones, ["account_id"], "left")
        .withColumn("ts", local_ts)
        .drop("zone")
    )


def _explode_by_variant(
    df: DataFrame,
    label_column: str,
    variants: Mapping[str, Sequence[str]],
    slots: Sequence[str],
    fill_expr: str,
) -> DataFrame:
    """Explode each row by variant, mapping the variant's columns to ``slots``."""

    def build_struct_expr(name: str) -> str:
        column_pairs = zip_longest(variants[name], slots, fillvalue=fill_expr)
        return f"struct('{name}' AS {label_column}, {', '.join(f'{expr} AS {slot}' for expr, slot in column_pairs)})"

    passthrough_columns = [name for name in df.columns if name not in slots]
    return df.selectExpr(
        *passthrough_columns,
        f"inline(array({', '.join(map(build_struct_expr, variants))}))",
    )


def _aggregate_events_by_person(events: DataFrame, *key: str) -> DataFrame:
    """Deduplicate events and aggregate them by person and the ``key`` expressions."""
    deduplicated = deduplicate_events(events, *key, "person_id", *_EVENT_MEASURE_EXPRS)
    return _sum_by_person(deduplicated, events.selectExpr(*key).columns)


def _partition_events_by_day(
    events: DataFrame,
    entity_key: Sequence[str],
    dimensions: Sequence[str],
    repeats: int,
) -> tuple[DataFrame, DataFrame]:
    """Return deduplicated event measures partitioned by entity and day, plus the overflow events.

    Partitions are sized for a fan-out of ``repeats``. Rows with the same ``entity_key`` and day
    share a ``lane`` partition key, which colocates duplicates and each person's rows. A task that
    also deduplicates and runs the final aggregation holds each row twice as many times as one
    that only sums by person, so the row limit is halved.
    """
    dated_events = events.withColumn("date_start", F.expr(EVENT_DATE_EXPR))
    keyed_events = dated_events.withColumn("lane", F.hash(*entity_key, "date_start"))
    colocated_events, overflow = repartition_with_overflow(
        keyed_events, ["lane"], REPEATED_ROWS_PER_TASK / repeats / 2
    )
    deduplicated = deduplicate_events(
        colocated_events,
        "lane",
        *entity_key,
        "date_start",
        *dimensions,
        "person_id",
        *_EVENT_MEASURE_EXPRS,
    )
    return deduplicated, overflow


def _partition_person_totals(
    events: DataFrame,
    entity_key: Sequence[str],
    dimensions: Sequence[str],
    repeats: int,
) -> DataFrame:
    """Aggregate by person, ``entity_key``, day and ``dimensions``, then repartition for fan-out.

    Spark sizes tasks by input rather than output, so the partition count is derived from the
    event count times ``repeats``. A person's rows for one entity and day share a ``lane``
    partition key, so grouping by it aggregates the exploded rows without a shuffle. Rows without
    a person do not contribute to reach and need not be colocated.
    """
    anonymous_salt = (when(isnull("person_id"), col(name)) for name in dimensions)
    partition_key = F.hash(*entity_key, "date_start", "person_id", *anonymous_salt)
    required_partitions = ceil(events.count() * repeats / REPEATED_ROWS_PER_TASK)
    num_partitions = max(
        required_partitions, events.sparkSession.sparkContext.defaultParallelism
    )
    person_totals = _aggregate_events_by_person(
        events, *entity_key, EVENT_DATE_EXPR, *dimensions
    )
    return person_totals.withColumn("lane", partition_key).repartition(
        num_partitions, "lane"
    )


def _sum_by_person(df: DataFrame, key: Sequence[str]) -> DataFrame:
    return df.groupBy(*key, "person_id").agg(
        *sum_columns("impressions", "clicks", "spend")
    )


def _aggregate_measures(person_totals: DataFrame, key: Sequence[str]) -> DataFrame:
    return person_totals.groupBy(*key).agg(
        *sum_columns("impressions", "clicks"),
        F.expr("count(person_id) FILTER (WHERE impressions > 0) AS reach"),
        *sum_columns_or_zero("spend"),
        F.expr("count(person_id) FILTER (WHERE clicks > 0) AS unique_clicks"),
    )
