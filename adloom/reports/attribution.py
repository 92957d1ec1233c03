"""Attribute conversions to preceding impressions.

Events are ordered by ``ts``, then ``event_id``. Joining conversions to their candidate
impressions would cause a row explosion for highly active people, so attribution uses running
aggregates over each person's timeline instead.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr

from adloom.functions.events import (
    HAS_JOURNEY_KEY,
    IS_CLICK,
    IS_CONVERSION,
    IS_IMPRESSION,
    JOURNEY_KEY,
    PERSON_KEY,
    deduplicate_events,
)
from adloom.operators.keyed import union_all
from adloom.operators.timelines import Timelines
from adloom.runtime import stage_dataframe
from adloom.vocabulary import ATTRIBUTION_WINDOWS, WINDOW_COLUMNS, validate_choices

MAX_WINDOW_DAYS = 28

# A window's start sorts before all events at that timestamp; its end sorts at the purchase event.
_BOUNDARY_ORDER = ("ts", "after_openings", "event_id")


def _within_lookback(touch_column: str, days: int) -> str:
    return f"{touch_column}.ts >= ts - INTERVAL {days} DAYS"


def last_touches(events: DataFrame) -> DataFrame:
    """Return each conversion that has a campaign and a person, with its last-touch impression.

    The last touch is the person's latest click on the campaign in the preceding 28 days, falling
    back to the latest such view. ``touch`` holds its ``ts``, ``event_id``, ``event_type`` and
    ``ad_id``, and ``window_days`` is the shortest attribution window containing it. Both are null
    for unattributed conversions.
    """
    eligible_events = events.filter(
        f"({IS_IMPRESSION} OR {IS_CONVERSION}) AND {HAS_JOURNEY_KEY}"
    )
    touch_struct = "struct(ts, event_id, event_type, ad_id)"
    with_touches = Timelines(eligible_events, JOURNEY_KEY).with_preceding(
        deduplicate_events(eligible_events, *JOURNEY_KEY, "ts", "event_type", "ad_id"),
        order=["ts", "event_id"],
        highest={
            "click": f"if({IS_CLICK}, {touch_struct}, NULL)",
            "view": f"if(event_type = 'view', {touch_struct}, NULL)",
        },
    )
    conversions = with_touches.filter(IS_CONVERSION).selectExpr(
        "event_id",
        "event_type",
        "ts",
        *JOURNEY_KEY,
        f"""CASE WHEN {_within_lookback("click", MAX_WINDOW_DAYS)} THEN click
                 WHEN {_within_lookback("view", MAX_WINDOW_DAYS)} THEN view END AS touch""",
    )
    when_clauses = (
        f"WHEN {_within_lookback('touch', days)} THEN {days}" for days in (1, 7, 28)
    )
    return conversions.withColumn(
        "window_days", expr(f"CASE {' '.join(when_clauses)} END")
    )


def conversions_by_window(
    events: DataFrame, windows: Sequence[str] = ATTRIBUTION_WINDOWS
) -> DataFrame:
    """Count attributed conversions in each of ``windows`` by ad, touch date and conversion type."""
    validate_choices("attribution window", windows, ATTRIBUTION_WINDOWS)

    def count_in_window(window: str) -> Column:
        days, touch_type = window.split("d_")
        in_window = expr(f"touch.event_type = '{touch_type}' AND window_days <= {days}")
        return count_if(in_window).alias(WINDOW_COLUMNS[window])

    attributed = last_touches(events).filter("touch IS NOT NULL")
    return attributed.groupBy(
        "account_id",
        "campaign_id",
        expr("touch.ad_id AS ad_id"),
        expr("to_date(touch.ts) AS date_start"),
        expr("event_type AS action_type"),
    ).agg(*map(count_in_window, windows))


def conversions_by_lag(events: DataFrame) -> DataFrame:
    """Count conversions by campaign, last-touch type and conversion lag in whole days.

    ``share_so_far`` is the cumulative share of conversions for that campaign and touch type.
    """
    key = ["account_id", "campaign_id", "touch_type"]
    lag_counts = (
        last_touches(events)
        .filter("touch IS NOT NULL")
        .withColumn("touch_type", col("touch.event_type"))
        .groupBy(*key, expr("int(timestampdiff(DAY, touch.ts, ts)) AS lag_days"))
        .agg(expr("count(*) AS conversions"))
    )
    window_spec = Window.partitionBy(*key)
    running_total = F.sum("conversions").over(window_spec.orderBy("lag_days"))
    return lag_counts.withColumn(
        "share_so_far", running_total / F.sum("conversions").over(window_spec)
    )


def linear_credits(events: DataFrame) -> DataFrame:
    """Attribute each purchase evenly to the person's same-account impressions in the prior 28 days.

    Each purchase adds two boundary rows to the person's timeline, at the start and end of its
    lookback window. The first pass counts the impressions between them. In the second pass, the
    start boundary adds the per-impression share to a running total and the end boundary subtracts
    it, so the total at each impression is its credit. Shares are decimals so they cancel exactly.
    """
    eligible_events = events.filter(
        f"{IS_IMPRESSION} OR event_type = 'purchase'"
    ).dropna(subset=PERSON_KEY)
    deduplicated = deduplicate_events(
        eligible_events,
        *PERSON_KEY,
        "ts",
        "event_type",
        "campaign_id",
        "ad_id",
        "purchase_value",
    )
    # side is 1 for a window start, -1 for a window end and 0 for an impression.
    timeline_rows = deduplicated.selectExpr(
        "*", "explode(if(event_type = 'purchase', array(1, -1), array(0))) AS side"
    ).selectExpr(
        *PERSON_KEY,
        f"if(side = 1, ts - INTERVAL {MAX_WINDOW_DAYS} DAYS, ts) AS ts",
        "side != 1 AS after_openings",
        "event_id",
        "side",
        "campaign_id",
        "ad_id",
        "purchase_value",
    )
    timelines = Timelines(eligible_events, PERSON_KEY)
    running_credits = timelines.with_preceding(
        union_all(
            [
                timeline_rows.filter("side = 0"),
                _boundaries_with_credit(timeline_rows, timelines),
            ]
        ),
        order=_BOUNDARY_ORDER,
        total={
            "open_windows": "side",
            "purchases": "if(side = 1, share, -share)",
            "value": "if(side = 1, value_share, -value_share)",
        },
    )
    return (
        running_credits.filter("side = 0 AND open_windows > 0")
        .groupBy("account_id", "campaign_id", "ad_id")
        .agg(
            F.sum("purchases").alias("credited_purchases"),
            F.sum("value").alias("credited_value"),
        )
    )


def _boundaries_with_credit(
    timeline_rows: DataFrame, timelines: Timelines
) -> DataFrame:
    """Return both window boundaries and per-impression credit for purchases with impressions."""
    purchases = (
        timelines.with_preceding(
            timeline_rows, order=_BOUNDARY_ORDER, total={"seen": "int(side = 0)"}
        )
        .filter("side != 0")
        .groupBy(*PERSON_KEY, "event_id", "purchase_value")
        .agg(
            expr("min(ts) AS opens"),
            expr("max(ts) AS closes"),
            expr("max(seen) - min(seen) AS touches"),
        )
    )
    return stage_dataframe(purchases.filter("touches > 0"), "purchases").selectExpr(
        *PERSON_KEY,
        "event_id",
        "stack(2, 1, opens, false, -1, closes, true) AS (side, ts, after_openings)",
        "CAST(1BD / touches AS DECIMAL(32, 20)) AS share",
        "CAST(coalesce(purchase_value, 0) / touches AS DECIMAL(32, 20)) AS value_share",
    )
