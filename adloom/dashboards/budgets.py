"""Budget pacing and lifetime budget usage for current campaigns and ad sets."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from adloom.functions.numbers import safe_ratio, sum_columns_or_zero
from adloom.functions.parsing import parse
from adloom.operators.keyed import null_safe_join, union_all
from adloom.operators.snapshots import get_current_objects
from adloom.schemas import LONG

_CLIENT_ACCOUNT_KEY = ("client_id", "account_id")


def get_current_budgets(
    snapshots: DataFrame, budget_col: str, id_alias: str
) -> DataFrame:
    """Return current objects with a positive ``budget_col``, converted from cents to ``budget``."""
    budget_cents = get_current_objects(
        snapshots, id_alias, f"{parse(budget_col, LONG)} AS cents"
    )
    return budget_cents.filter("cents > 0").selectExpr(
        "account_id", id_alias, "cents * 0.01BD AS budget"
    )


def budget_pacing(
    facts: DataFrame, campaigns: DataFrame, ad_sets: DataFrame
) -> DataFrame:
    """Compute daily spend as a share of budget for campaigns and ad sets with a daily budget."""

    def join_spend_to_budgets(level: str, snapshots: DataFrame) -> DataFrame:
        daily_spend = _aggregate_daily_spend(
            facts.withColumnRenamed(f"{level}_id", "object_id"), "object_id"
        )
        budgets = get_current_budgets(snapshots, "daily_budget", "object_id")
        return null_safe_join(
            daily_spend, budgets, ["account_id", "object_id"]
        ).selectExpr(
            *_CLIENT_ACCOUNT_KEY,
            f"'{level}' AS budget_level",
            "object_id",
            "date_start",
            "budget",
            "spend",
        )

    spend_with_budgets = union_all(
        [
            join_spend_to_budgets("campaign", campaigns),
            join_spend_to_budgets("adset", ad_sets),
        ]
    )
    return spend_with_budgets.withColumns(
        {"pacing": safe_ratio("spend", "budget"), "overspent": expr("spend > budget")}
    )


def lifetime_budget_burn(facts: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Compute each lifetime budget's spend, remaining amount and the date it was first exhausted."""
    campaign_key = [*_CLIENT_ACCOUNT_KEY, "campaign_id"]
    budgets = get_current_budgets(campaigns, "lifetime_budget", "campaign_id")
    daily_spend = null_safe_join(
        _aggregate_daily_spend(facts, "campaign_id"),
        budgets,
        ["account_id", "campaign_id"],
    )
    cumulative_spend = F.sum("spend").over(
        Window.partitionBy(*campaign_key).orderBy("date_start")
    )
    return (
        daily_spend.withColumn("spent_so_far", cumulative_spend)
        .groupBy(*campaign_key, "budget")
        .agg(
            expr("sum(spend) AS spend"),
            expr("budget - sum(spend) AS remaining"),
            expr(
                "min(date_start) FILTER (WHERE spent_so_far >= budget) AS exhausted_on"
            ),
        )
    )


def _aggregate_daily_spend(facts: DataFrame, id_col: str) -> DataFrame:
    return facts.groupBy(*_CLIENT_ACCOUNT_KEY, id_col, "date_start").agg(
        *sum_columns_or_zero("spend")
    )
