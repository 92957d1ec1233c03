"""Campaign trends: rolling KPIs, week-over-week comparisons and spend anomalies.

All windows run over a campaign's daily or weekly aggregates, so partition size is bounded by the
date range regardless of how many ads the campaign has.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    expr,
    size,
    sort_array,
    trunc,
    unix_date,
)
from pyspark.sql.window import WindowSpec

from adloom.functions.columns import prevent_pushdown
from adloom.functions.numbers import safe_ratio, sum_columns, sum_columns_or_zero

CLIENT_CAMPAIGN_KEY = ("client_id", "campaign_id")


def aggregate_by_campaign_day(facts: DataFrame, *measures: str) -> DataFrame:
    """Sum ``measures`` for each campaign and day that has facts, treating nulls as zero."""
    campaign_facts = facts.filter("campaign_id IS NOT NULL")
    return campaign_facts.groupBy(*CLIENT_CAMPAIGN_KEY, "date_start").agg(
        *sum_columns_or_zero(*measures)
    )


def rolling_kpis(facts: DataFrame, window_sizes: Sequence[int] = (7, 28)) -> DataFrame:
    """Compute spend, CTR, CPC and active days over trailing windows of ``window_sizes`` days."""
    measures = ("spend", "clicks", "impressions")
    aggregates = {"days": count("*")} | {name: F.sum(name) for name in measures}
    rolling_totals = aggregate_by_campaign_day(facts, *measures).withColumns(
        {
            f"{name}_{days}d": aggregate.over(_day_range_window(1 - days, 0))
            for days in window_sizes
            for name, aggregate in aggregates.items()
        }
    )
    kpi_cols = []
    for days in window_sizes:
        kpi_cols += [
            f"spend_{days}d",
            safe_ratio(f"clicks_{days}d", f"impressions_{days}d", 100).alias(
                f"ctr_{days}d"
            ),
            safe_ratio(f"spend_{days}d", f"clicks_{days}d").alias(f"cpc_{days}d"),
            f"days_{days}d",
        ]
    return rolling_totals.select(*CLIENT_CAMPAIGN_KEY, "date_start", *kpi_cols)


def week_over_week(facts: DataFrame) -> DataFrame:
    """Compare weekly spend and clicks with the previous calendar week. Weeks start on Monday."""
    weekly_totals = (
        aggregate_by_campaign_day(facts, "spend", "clicks")
        .groupBy(*CLIENT_CAMPAIGN_KEY, trunc("date_start", "week").alias("week_start"))
        .agg(expr("count(*) AS days"), *sum_columns("spend", "clicks"))
    )
    prev_week_window = _day_range_window(-7, -7, "week_start")
    measures = ("spend", "clicks")
    return weekly_totals.withColumns(
        {f"prev_{name}": F.max(name).over(prev_week_window) for name in measures}
    ).withColumns(
        {f"{name}_ratio": safe_ratio(name, f"prev_{name}") for name in measures}
    )


def spend_anomalies(
    facts: DataFrame,
    lookback_days: int = 28,
    min_observations: int = 7,
    mad_threshold: int = 5,
) -> DataFrame:
    """Return the days when a campaign's spend is over ``mad_threshold`` MADs from its median.

    The median (``usual_spend``) and median absolute deviation (MAD, ``spread``) cover the preceding
    ``lookback_days``. Unlike the mean and standard deviation, both are robust to earlier spikes.
    """
    spend_history = collect_list("spend").over(_day_range_window(-lookback_days, -1))
    deviations_expr = "sort_array(transform(history, day -> abs(day - usual_spend)))"
    spend_with_baseline = (
        aggregate_by_campaign_day(facts, "spend")
        .withColumn("history", sort_array(spend_history))
        .filter(size("history") >= min_observations)
        .withColumn("usual_spend", prevent_pushdown(_median_of_sorted("history")))
        .withColumn("distances", prevent_pushdown(expr(deviations_expr)))
        .withColumn("spread", _median_of_sorted("distances"))
    )
    return spend_with_baseline.filter(
        f"abs(spend - usual_spend) > {mad_threshold} * spread"
    ).selectExpr(
        *CLIENT_CAMPAIGN_KEY,
        "date_start",
        "spend",
        "usual_spend",
        "spread",
        "if(spend > usual_spend, 'high', 'low') AS direction",
        "bigint(size(history)) AS history_days",
    )


def _day_range_window(
    start_offset: int, end_offset: int, date_col: str = "date_start"
) -> WindowSpec:
    return (
        Window.partitionBy(*CLIENT_CAMPAIGN_KEY)
        .orderBy(unix_date(date_col))
        .rangeBetween(start_offset, end_offset)
    )


def _median_of_sorted(array_col: str) -> Column:
    lower_index = f"int((size({array_col}) - 1) DIV 2)"
    upper_index = f"int(size({array_col}) DIV 2)"
    return expr(
        f"(get({array_col}, {lower_index}) + get({array_col}, {upper_index})) * 0.5BD"
    )
