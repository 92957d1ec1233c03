"""Approximate reach using compact, mergeable HyperLogLog sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    unix_date,
)

from adloom.audiences.reach import filter_identified_impressions
from adloom.functions.events import (
    CAMPAIGN_KEY,
    EVENT_DATE_EXPR,
    IS_CLICK,
    IS_IMPRESSION,
)
from adloom.reports.delivery import explode_by_level
from adloom.vocabulary import HIERARCHY_IDS

# 4,096 registers: about 2 KB per sketch, and a standard error of 1.6%.
SKETCH_BITS = 12


def estimate_reach(events: DataFrame, lg_config_k: int = SKETCH_BITS) -> DataFrame:
    """Estimate reach and unique clickers per ad, ad set, campaign and account.

    Only sketches are shuffled: two per ad, which are merged to roll up to the higher levels.
    """
    ad_key = ["account_id", *HIERARCHY_IDS]
    ad_sketches = (
        events.filter(f"{IS_IMPRESSION} AND person_id IS NOT NULL")
        .groupBy(*ad_key)
        .agg(
            expr(f"hll_sketch_agg(person_id, {lg_config_k}) AS reach"),
            expr(
                f"hll_sketch_agg(if({IS_CLICK}, person_id, NULL), {lg_config_k}) AS unique_clicks"
            ),
        )
    )
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name)
        for name in ("reach", "unique_clicks")
    ]
    return (
        explode_by_level(ad_sketches).groupBy("report_level", *ad_key).agg(*estimates)
    )


def build_daily_sketches(
    events: DataFrame, lg_config_k: int = SKETCH_BITS
) -> DataFrame:
    """Build one ``audience`` sketch per campaign and day."""
    return (
        filter_identified_impressions(events)
        .groupBy(*CAMPAIGN_KEY, expr(EVENT_DATE_EXPR))
        .agg(hll_sketch_agg("person_id", lg_config_k).alias("audience"))
    )


def rolling_reach(
    sketches: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Estimate reach over the trailing ``window_days`` calendar days by merging daily sketches."""
    date_window = Window.partitionBy(*CAMPAIGN_KEY).orderBy(unix_date("date_start"))

    def estimate_window_reach(days: int) -> Column:
        merged_sketch = hll_union_agg("audience").over(
            date_window.rangeBetween(1 - days, 0)
        )
        return hll_sketch_estimate(merged_sketch).alias(f"reach_{days}d")

    return sketches.select(
        *CAMPAIGN_KEY, "date_start", *map(estimate_window_reach, window_days)
    )
