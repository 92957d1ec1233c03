"""Predefined dashboard queries over the facts stored in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from adloom.dashboards import budgets, performance, trends
from adloom.functions.numbers import cast_decimals_to_double
from adloom.sources.tables import read_table, read_tables, read_tenants


def campaign_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's totals and costs with its name, objective, status and spend share."""
    facts, campaigns = read_tables(spark, data_dir, "insights", "campaigns").values()
    return cast_decimals_to_double(performance.campaign_scorecard(facts, campaigns))


def creative_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate facts by creative to compare formats and calls to action."""
    facts, ads, creatives = read_tables(
        spark, data_dir, "insights", "ads", "ad_creatives"
    ).values()
    return cast_decimals_to_double(
        performance.creative_performance(facts, ads, creatives)
    )


def spend_by_url_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily clicks and spend by UTM source, medium and campaign, to join to web analytics."""
    facts, ads, creatives = read_tables(
        spark, data_dir, "insights", "ads", "ad_creatives"
    ).values()
    return cast_decimals_to_double(performance.spend_by_url_tag(facts, ads, creatives))


def roas_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's purchases, revenue and ROAS for the six attribution windows."""
    return cast_decimals_to_double(
        performance.return_on_spend(read_table(spark, data_dir, "insights"))
    )


def cost_per_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's daily spend, lead count and cost per lead."""
    facts, leads = read_tables(spark, data_dir, "insights", "leads").values()
    return cast_decimals_to_double(
        performance.cost_per_lead(facts, leads, read_tenants(spark, data_dir))
    )


def top_ads(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` ads by spend for each client, account and month."""
    facts, ads = read_tables(spark, data_dir, "insights", "ads").values()
    return cast_decimals_to_double(performance.top_ads(facts, ads, top_n))


def budget_pacing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily spend with the daily budget of each campaign or ad set."""
    tables = read_tables(spark, data_dir, "insights", "campaigns", "ad_sets")
    facts, campaigns, ad_sets = tables.values()
    return cast_decimals_to_double(budgets.budget_pacing(facts, campaigns, ad_sets))


def lifetime_budget_burn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's lifetime budget usage and the date the budget was exhausted."""
    facts, campaigns = read_tables(spark, data_dir, "insights", "campaigns").values()
    return cast_decimals_to_double(budgets.lifetime_budget_burn(facts, campaigns))


def rolling_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's rolling 7-day and 28-day spend, CTR and CPC."""
    return cast_decimals_to_double(
        trends.rolling_kpis(read_table(spark, data_dir, "insights")).drop("days_7d")
    )


def week_over_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each campaign's weekly spend and clicks with the previous calendar week."""
    return cast_decimals_to_double(
        trends.week_over_week(read_table(spark, data_dir, "insights"))
    )


def spend_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days when a campaign's spend spiked or dropped relative to its recent history."""
    return cast_decimals_to_double(
        trends.spend_anomalies(read_table(spark, data_dir, "insights"))
    )
