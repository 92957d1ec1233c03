"""Fit campaign spend response curves and optimize budgets under diminishing returns."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from adloom.dashboards.trends import CLIENT_CAMPAIGN_KEY, aggregate_by_campaign_day
from adloom.functions.numbers import sum_columns_or_zero
from adloom.operators.keyed import null_safe_join, with_group_aggregates
from adloom.operators.snapshots import get_current_objects
from adloom.runtime import stage_dataframe

# Fitted elasticities are shrunk towards a prior and clipped to keep the curve concave.
_PRIOR_ELASTICITY = 0.7
_ELASTICITY_PRIOR_DAYS = 14
_ELASTICITY_RANGE = (0.2, 0.9)
# Conversion count at which campaign-level and client-level cost per conversion have equal weight.
_PRIOR_CONVERSIONS = 5
_PRICE_STEPS = 200


def fit_response_curves(facts: DataFrame, min_days: int = 7) -> DataFrame:
    """Fit ``ln(clicks) = a + elasticity * ln(spend)`` per campaign by least squares on daily data.

    ``doubling_gain`` is the factor by which clicks grow when spend doubles. ``typical_spend`` is
    the geometric mean of daily spend, and ``typical_clicks`` is the fitted value at that spend.
    """
    daily_totals = aggregate_by_campaign_day(facts, "spend", "clicks").filter(
        "spend > 0 AND clicks > 0"
    )
    fits = daily_totals.groupBy(*CLIENT_CAMPAIGN_KEY).agg(
        expr("count(*) AS days"),
        expr("regr_slope(ln(clicks), ln(spend)) AS elasticity"),
        expr("exp(avg(ln(spend))) AS typical_spend"),
        expr("exp(avg(ln(clicks))) AS typical_clicks"),
        expr("min(spend) < max(spend) AS varies"),
    )
    return fits.filter(f"days >= {min_days} AND varies").selectExpr(
        *CLIENT_CAMPAIGN_KEY,
        "days",
        "elasticity",
        "pow(2, elasticity) AS doubling_gain",
        "typical_spend",
        "typical_clicks",
    )


def reallocate_budgets(
    facts: DataFrame,
    campaigns: DataFrame,
    as_of: date,
    lookback_days: int = 28,
    max_factor: float = 2.0,
) -> DataFrame:
    """Propose a daily spend per active campaign to maximize conversions at a fixed client total.

    Conversions are modeled as a power function of spend, anchored at the campaign's daily mean
    over the last ``lookback_days``. Spend is scaled up or down by at most ``max_factor``, since
    the curves do not extrapolate reliably beyond that.
    """
    curves = stage_dataframe(
        _estimate_conversion_curves(facts, campaigns, as_of, lookback_days),
        "conversion_curves",
    )
    growth_factor = "pow(proposed_spend / current_spend, elasticity)"
    return equalize_marginal_returns(curves, max_factor).selectExpr(
        "client_id",
        "account_id",
        "campaign_id",
        "name",
        "elasticity",
        "current_spend",
        "proposed_spend",
        "proposed_spend - current_spend AS spend_change",
        "current_conversions",
        f"current_conversions * {growth_factor} AS expected_conversions",
    )


def equalize_marginal_returns(curves: DataFrame, max_factor: float) -> DataFrame:
    """Add the ``proposed_spend`` that equalizes marginal returns across each client's campaigns.

    ``curves`` has each campaign's ``current_spend``, ``current_conversions`` and ``elasticity``.
    Total spend falls as the target marginal return rises. A single aggregation evaluates it over
    a grid of returns. The result is interpolated between the two grid points that bracket the
    client's budget, so that it matches the budget exactly.
    """
    log_return = "coalesce(ln(elasticity * current_conversions / current_spend), 0)"
    max_log_change = f"ln({max_factor})"
    with_grid = with_group_aggregates(
        curves.withColumn("log_return", expr(log_return)),
        ["client_id"],
        expr(f"min(log_return) - {max_log_change} AS lowest"),
        expr(
            f"(max(log_return) - min(log_return) + 2 * {max_log_change}) / {_PRICE_STEPS} AS stride"
        ),
    )

    def spend_change_at(step: str) -> str:
        log_change = f"(log_return - lowest - stride * {step}) / (1 - elasticity)"
        return f"current_spend * expm1(greatest(least({log_change}, {max_log_change}), -{max_log_change}))"

    brackets = (
        with_grid.withColumn("step", expr(f"explode(sequence(0, {_PRICE_STEPS}))"))
        .groupBy("client_id", "step")
        .agg(expr(f"sum({spend_change_at('step')}) AS excess"))
        .groupBy("client_id")
        .agg(
            expr("max(struct(step, excess)) FILTER (WHERE excess > 0) AS above"),
            expr("min(struct(step, excess)) FILTER (WHERE excess <= 0) AS below"),
        )
    )
    weight = "above.excess / (above.excess - below.excess)"
    spend_change = f"(1 - {weight}) * {spend_change_at('above.step')} + {weight} * {spend_change_at('below.step')}"
    return null_safe_join(with_grid, brackets, ["client_id"]).selectExpr(
        *curves.columns,
        f"current_spend + coalesce({spend_change}, 0) AS proposed_spend",
    )


def _estimate_conversion_curves(
    facts: DataFrame, campaigns: DataFrame, as_of: date, lookback_days: int
) -> DataFrame:
    history = facts.filter(col("date_start") <= as_of)
    conversions = expr(
        """aggregate(filter(actions, entry -> entry.action_type IN ('lead', 'purchase')),
                     0D, (total, entry) -> total + greatest(entry.value, 0))"""
    )
    recent_totals = (
        history.filter(col("date_start") > as_of - timedelta(lookback_days))
        .withColumn("conversions", conversions)
        .groupBy("client_id", "account_id", "campaign_id")
        .agg(
            *sum_columns_or_zero("spend", "conversions"),
            expr("count(DISTINCT date_start) days_run"),
        )
        .filter("spend > 0")
    )
    current_campaigns = get_current_objects(
        campaigns, "campaign_id", "name", "effective_status"
    )
    active_campaigns = null_safe_join(
        recent_totals,
        current_campaigns.filter("effective_status = 'ACTIVE'"),
        ["account_id", "campaign_id"],
    )
    with_client_cost = with_group_aggregates(
        active_campaigns,
        ["client_id"],
        expr("try_divide(sum(spend), sum(conversions)) AS client_cost"),
    )
    smoothed_elasticity = f"""(coalesce(elasticity * days, 0) + {_PRIOR_ELASTICITY * _ELASTICITY_PRIOR_DAYS})
                 / (coalesce(days, 0) + {_ELASTICITY_PRIOR_DAYS})"""
    conversions_per_spend = f"(conversions + {_PRIOR_CONVERSIONS}) / (spend + {_PRIOR_CONVERSIONS} * client_cost)"
    min_elasticity, max_elasticity = _ELASTICITY_RANGE
    return with_client_cost.join(
        fit_response_curves(history), list(CLIENT_CAMPAIGN_KEY), "left"
    ).selectExpr(
        "client_id",
        "account_id",
        "campaign_id",
        "name",
        f"greatest(least({smoothed_elasticity}, {max_elasticity}), {min_elasticity}) AS elasticity",
        "double(spend) / days_run AS current_spend",
        f"coalesce({conversions_per_spend}, 0) * double(spend) / days_run AS current_conversions",
    )
