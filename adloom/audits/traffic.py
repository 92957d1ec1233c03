"""Event log quality checks: bot traffic and late-arriving events."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from adloom.functions.events import (
    CAMPAIGN_KEY,
    IS_CLICK,
    IS_IMPRESSION,
    PERSON_KEY,
    deduplicate_events,
)
from adloom.functions.numbers import safe_ratio, sum_columns, sum_columns_or_zero
from adloom.operators.keyed import null_safe_join
from adloom.runtime import broadcast_if_small


def invalid_traffic(events: DataFrame, min_clicks: int = 20) -> DataFrame:
    """Compute each campaign's bot clicks, bot spend and click-through rate excluding bots.

    A person is flagged as a bot if they have at least ``min_clicks`` clicks in the account and a
    click-through rate above 50%. Only the few who reach the click threshold are checked in full.
    """
    impressions = events.filter(IS_IMPRESSION)
    click_counts = (
        impressions.filter(f"{IS_CLICK} AND person_id IS NOT NULL")
        .groupBy(*PERSON_KEY)
        .count()
    )
    # Duplicate events can only add false positives, which the deduplicated count below removes.
    bot_candidates = broadcast_if_small(click_counts.filter(col("count") >= min_clicks))
    bots = (
        deduplicate_events(
            null_safe_join(impressions, bot_candidates, PERSON_KEY, "left_semi"),
            *PERSON_KEY,
            "event_type",
        )
        .groupBy(*PERSON_KEY)
        .agg(expr(f"count_if({IS_CLICK}) AS clicks"), expr("count(*) AS shown"))
        .filter(f"clicks >= {min_clicks} AND 2 * clicks > shown")
        .selectExpr(*PERSON_KEY, "person_id AS robot")
    )
    with_bot_id = null_safe_join(
        impressions, broadcast_if_small(bots), PERSON_KEY, "left"
    )
    totals_by_bot = (
        deduplicate_events(with_bot_id, *CAMPAIGN_KEY, "robot", "event_type", "amount")
        .groupBy(*CAMPAIGN_KEY, "robot")
        .agg(
            expr("count(*) AS impressions"),
            expr(f"count_if({IS_CLICK}) AS clicks"),
            expr("sum(amount) AS spend"),
        )
    )
    bot_filter = "FILTER (WHERE robot IS NOT NULL)"
    non_bot_filter = "FILTER (WHERE robot IS NULL)"
    return totals_by_bot.groupBy(*CAMPAIGN_KEY).agg(
        *sum_columns("impressions", "clicks"),
        expr("count(robot) AS robots"),
        expr(f"coalesce(sum(clicks) {bot_filter}, 0) AS robot_clicks"),
        expr(f"coalesce(sum(spend) {bot_filter}, 0) AS robot_spend"),
        safe_ratio("sum(clicks)", "sum(impressions)", 100).alias("ctr"),
        safe_ratio(
            f"sum(clicks) {non_bot_filter}", f"sum(impressions) {non_bot_filter}", 100
        ).alias("clean_ctr"),
    )


def event_lateness(events: DataFrame) -> DataFrame:
    """Aggregate each account's events and spend by arrival delay in calendar days.

    ``share_arrived`` is the cumulative share of events captured by a lookback of that many days.
    """
    delay_expr = "datediff(to_date(received_at), to_date(ts)) AS days_late"
    totals_by_delay = (
        deduplicate_events(events, "account_id", delay_expr, "amount AS spend")
        .groupBy("account_id", "days_late")
        .agg(expr("count(*) AS events"), *sum_columns_or_zero("spend"))
    )
    account_window = Window.partitionBy("account_id")
    cumulative_events = F.sum("events").over(account_window.orderBy("days_late"))
    return totals_by_delay.withColumn(
        "share_arrived", cumulative_events / F.sum("events").over(account_window)
    )
