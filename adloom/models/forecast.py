"""Forecast each campaign's daily spend as its recent level times a day-of-week factor."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    dayofweek,
    explode,
    expr,
    lit,
    log,
    median,
    sequence,
)

from adloom.dashboards.trends import CLIENT_CAMPAIGN_KEY
from adloom.operators.keyed import null_safe_join

_BLOCK_DAYS = 14
_HALF_LIFE_DAYS = 7
_ACTIVE_WINDOW_DAYS = 7
# Daily spend is clipped to within this distance of its block's median, on a natural log scale.
_MAX_DEVIATION = 0.8
# Number of observed days at which a client's day-of-week effect is shrunk by half.
_WEEKDAY_PRIOR_DAYS = 4


def aggregate_daily_spend(facts: DataFrame) -> DataFrame:
    """Sum spend by campaign and day. Days with only null spend are unknown and are omitted."""
    valid_facts = facts.filter("campaign_id IS NOT NULL AND spend IS NOT NULL")
    return valid_facts.groupBy(*CLIENT_CAMPAIGN_KEY, "date_start").agg(
        expr("double(sum(spend)) AS spend")
    )


def forecast_spend(
    facts: DataFrame, cutoff_date: date, horizon_days: int = 7
) -> DataFrame:
    """Return daily ``forecast_spend`` after ``cutoff_date`` for campaigns seen in the last week.

    The model works in log space. Each day is first clipped around the median of its 14-day block,
    so outages and spikes distort neither the day-of-week effects (shared by a client's campaigns)
    nor the level (an exponentially weighted mean). Facts after ``cutoff_date`` are ignored.
    """
    age = datediff(lit(cutoff_date), "date_start")
    history = aggregate_daily_spend(
        facts.filter(col("date_start") <= cutoff_date)
    ).withColumns(
        {"age": age, "weekday": dayofweek("date_start"), "log_spend": log("spend")}
    )
    block_window = Window.partitionBy(
        *CLIENT_CAMPAIGN_KEY, expr(f"age DIV {_BLOCK_DAYS}")
    )
    clipped_deviation = (
        f"greatest(least(log_spend - usual, {_MAX_DEVIATION}), -{_MAX_DEVIATION})"
    )
    history = history.withColumn(
        "usual", median("log_spend").over(block_window)
    ).withColumn("deviation", expr(f"if(spend > 0, {clipped_deviation}, NULL)"))
    weekday_key = ["client_id", "weekday"]
    weekday_effects = history.groupBy(*weekday_key).agg(
        expr(f"sum(deviation) / (count(deviation) + {_WEEKDAY_PRIOR_DAYS}) AS effect")
    )
    weight = f"pow(0.5, age / {_HALF_LIFE_DAYS})"
    level = f"""try_divide(sum({weight} * (usual + deviation - effect)),
                           sum({weight}) FILTER (WHERE spend > 0))"""
    active_campaigns = (
        null_safe_join(history, weekday_effects, weekday_key)
        .groupBy(*CLIENT_CAMPAIGN_KEY)
        .agg(expr(f"{level} AS level"), expr("min(age) AS idle_days"))
        .filter(col("idle_days") < _ACTIVE_WINDOW_DAYS)
    )
    forecast_dates = sequence(
        date_add(lit(cutoff_date), 1), date_add(lit(cutoff_date), horizon_days)
    )
    campaign_days = active_campaigns.withColumn("date_start", explode(forecast_dates))
    campaign_days = campaign_days.withColumn("weekday", dayofweek("date_start"))
    return null_safe_join(
        campaign_days, weekday_effects, weekday_key, "left"
    ).selectExpr(
        *CLIENT_CAMPAIGN_KEY,
        "date_start",
        "coalesce(exp(level + coalesce(effect, 0)), 0) AS forecast_spend",
    )


def backtest_forecast(
    facts: DataFrame, cutoff_date: date, horizon_days: int = 7
) -> DataFrame:
    """Join the forecast as of ``cutoff_date`` to each day's ``actual_spend``, where available."""
    join_key = [*CLIENT_CAMPAIGN_KEY, "date_start"]
    actuals = aggregate_daily_spend(facts.filter(col("date_start") > cutoff_date))
    joined = forecast_spend(facts, cutoff_date, horizon_days).join(
        actuals, join_key, "left"
    )
    return joined.selectExpr(*join_key, "spend AS actual_spend", "forecast_spend")
