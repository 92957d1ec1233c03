"""Exact reach, frequency and funnel metrics for campaigns."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, desc, expr

from adloom.functions.events import (
    CAMPAIGN_KEY,
    EVENT_DATE_EXPR,
    HAS_JOURNEY_KEY,
    IS_CLICK,
    IS_CONVERSION,
    IS_IMPRESSION,
    JOURNEY_KEY,
    deduplicate_events,
)
from adloom.functions.numbers import safe_ratio, sum_columns_or_zero
from adloom.operators.keyed import null_safe_join, union_all
from adloom.operators.timelines import Timelines
from adloom.runtime import stage_dataframe


def filter_identified_impressions(events: DataFrame) -> DataFrame:
    """Return impressions that have both a campaign ID and a person ID, without deduplicating."""
    return events.filter(f"{IS_IMPRESSION} AND {HAS_JOURNEY_KEY}")


def frequency_distribution(events: DataFrame) -> DataFrame:
    """Count people and unique clickers by campaign and impression frequency."""
    person_stats = (
        deduplicate_events(
            filter_identified_impressions(events),
            *JOURNEY_KEY,
            f"{IS_CLICK} AS clicked",
        )
        .groupBy(*JOURNEY_KEY)
        .agg(expr("count(*) AS frequency"), expr("any(clicked) AS clicked"))
    )
    histogram = person_stats.groupBy(*CAMPAIGN_KEY, "frequency").agg(
        expr("count(*) AS people"), expr("count_if(clicked) AS clickers")
    )
    frequency_desc_window = Window.partitionBy(*CAMPAIGN_KEY).orderBy(desc("frequency"))
    return histogram.withColumn(
        "people_at_least", F.sum("people").over(frequency_desc_window)
    )


def ad_fatigue(events: DataFrame) -> DataFrame:
    """Compute each campaign's click-through rate by exposure number.

    Exposures are bucketed by powers of two: ``from_exposure`` 4 covers each person's fourth to
    seventh impressions. A drop in the rate shows where a frequency cap would save money.
    """
    impressions = filter_identified_impressions(events)
    with_prior_count = Timelines(impressions, JOURNEY_KEY).with_preceding(
        deduplicate_events(
            impressions, *JOURNEY_KEY, "ts", f"{IS_CLICK} AS clicked", "amount AS spend"
        ),
        order=["ts", "event_id"],
        total={"earlier": "1"},
    )
    exposure_bucket = expr(
        "shiftleft(1L, length(bin(earlier + 1)) - 1) AS from_exposure"
    )
    bucket_totals = with_prior_count.groupBy(*CAMPAIGN_KEY, exposure_bucket).agg(
        expr("count(*) AS impressions"),
        expr("count_if(clicked) AS clicks"),
        *sum_columns_or_zero("spend"),
    )
    return bucket_totals.withColumn("ctr", safe_ratio("clicks", "impressions", 100))


def cumulative_reach(events: DataFrame) -> DataFrame:
    """Compute daily, incremental, cumulative and summed daily reach per campaign and day.

    Cumulative reach is a running sum of first impressions, so no set of person IDs is carried
    between days. Each person's collected set of dates is bounded by the length of the date range.
    """
    person_dates = (
        filter_identified_impressions(events)
        .selectExpr(*JOURNEY_KEY, EVENT_DATE_EXPR)
        .groupBy(*JOURNEY_KEY)
        .agg(
            expr("collect_set(date_start) AS days"),
            expr("min(date_start) AS first_day"),
        )
    )
    daily_reach = (
        person_dates.selectExpr(
            *CAMPAIGN_KEY, "first_day", "explode(days) AS date_start"
        )
        .groupBy(*CAMPAIGN_KEY, "date_start")
        .agg(
            expr("count(*) AS reach"),
            expr("count_if(date_start = first_day) AS new_people"),
        )
    )
    cumulative_window = Window.partitionBy(*CAMPAIGN_KEY).orderBy("date_start")
    return daily_reach.withColumns(
        {
            "cumulative_reach": F.sum("new_people").over(cumulative_window),
            "summed_reach": F.sum("reach").over(cumulative_window),
        }
    )


def conversion_funnel(events: DataFrame) -> DataFrame:
    """Count people per campaign in the ordered funnel: impression, click, signup, purchase.

    Events do not need sorting: a person completes the funnel if any of their signups falls between
    their first click and their last purchase.
    """
    event_order_expr = "struct(ts, event_id)"
    # A single aggregation yields one row per signup, plus one for each person's other events.
    aggregated_events = (
        events.filter(f"({IS_IMPRESSION} OR {IS_CONVERSION}) AND {HAS_JOURNEY_KEY}")
        .groupBy(
            *JOURNEY_KEY,
            expr(f"if(event_type = 'signup', {event_order_expr}, NULL) AS signup"),
        )
        .agg(
            expr(f"any({IS_IMPRESSION}) AS reached"),
            expr(f"min({event_order_expr}) FILTER (WHERE {IS_CLICK}) AS first_click"),
            expr(
                f"max({event_order_expr}) FILTER (WHERE event_type = 'purchase') AS last_purchase"
            ),
        )
    )
    journeys = stage_dataframe(aggregated_events, "funnel")
    signups = journeys.filter("signup IS NOT NULL").select(*JOURNEY_KEY, "signup")
    post_click_signups = (
        null_safe_join(
            signups,
            journeys.filter("first_click IS NOT NULL").drop("signup"),
            JOURNEY_KEY,
        )
        .filter("signup > first_click")
        .groupBy(*JOURNEY_KEY)
        .agg(expr("any(signup < last_purchase) AS purchased"))
    )
    step_flags = [
        journeys.selectExpr(
            *CAMPAIGN_KEY, "reached", "first_click IS NOT NULL AS clicked"
        ),
        post_click_signups.selectExpr(*CAMPAIGN_KEY, "true AS signed_up", "purchased"),
    ]
    steps = ("reached", "clicked", "signed_up", "purchased")
    step_counts = [count_if(step).alias(step) for step in steps]
    return (
        union_all(step_flags)
        .groupBy(*CAMPAIGN_KEY)
        .agg(*step_counts)
        .filter("reached > 0")
    )
