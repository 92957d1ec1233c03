"""Performance metrics for campaigns, ads and creatives.

Facts are aggregated before names are joined, so the large table is shuffled once, after partial
aggregation. Entity arguments are landed snapshot tables; only their current rows are used.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, expr, row_number, trunc

from adloom.functions.numbers import safe_ratio, sum_columns, sum_columns_or_zero
from adloom.functions.parsing import is_well_formed
from adloom.functions.text import extract_url_tag
from adloom.operators.accounts import route_to_tenants
from adloom.operators.keyed import null_safe_join, union_all
from adloom.operators.snapshots import get_current_objects
from adloom.runtime import broadcast_if_small, stage_dataframe
from adloom.schemas import TIMESTAMP_NTZ
from adloom.vocabulary import ATTRIBUTION_WINDOWS

_CLIENT_ACCOUNT_KEY = ("client_id", "account_id")
_DELIVERY_MEASURES = ("impressions", "clicks", "spend")


def campaign_scorecard(facts: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Summarize each campaign's attributes, active days, totals, costs and share of client spend."""
    campaign_facts = facts.filter("campaign_id IS NOT NULL")
    totals = campaign_facts.groupBy(*_CLIENT_ACCOUNT_KEY, "campaign_id").agg(
        expr("min(date_start) AS first_day"),
        expr("max(date_start) AS last_day"),
        expr("count(DISTINCT date_start) AS days"),
        *sum_columns(*_DELIVERY_MEASURES),
    )
    totals = stage_dataframe(totals, "campaign_totals")
    client_totals = totals.groupBy("client_id").agg(expr("sum(spend) AS client_spend"))
    attribute_cols = ["name", "objective", "effective_status"]
    enriched_totals = null_safe_join(
        null_safe_join(totals, broadcast_if_small(client_totals), ["client_id"]),
        get_current_objects(campaigns, "campaign_id", *attribute_cols),
        ["account_id", "campaign_id"],
        "left",
    )
    return enriched_totals.select(
        *_CLIENT_ACCOUNT_KEY,
        "campaign_id",
        *attribute_cols,
        "first_day",
        "last_day",
        "days",
        *_DELIVERY_MEASURES,
        safe_ratio("clicks", "impressions", 100).alias("ctr"),
        safe_ratio("spend", "clicks").alias("cpc"),
        safe_ratio("spend", "client_spend").alias("spend_share"),
    )


def creative_performance(
    facts: DataFrame, ads: DataFrame, creatives: DataFrame
) -> DataFrame:
    """Aggregate facts by creative, grouping unmatched facts under a null creative."""
    ad_totals = facts.groupBy(*_CLIENT_ACCOUNT_KEY, "ad_id").agg(
        *sum_columns(*_DELIVERY_MEASURES)
    )
    creative_totals = (
        null_safe_join(
            ad_totals, _build_ad_creative_lookup(ads), ["account_id", "ad_id"], "left"
        )
        .groupBy(*_CLIENT_ACCOUNT_KEY, "creative_id")
        .agg(expr("count(ad_id) AS ad_count"), *sum_columns(*_DELIVERY_MEASURES))
    )
    attribute_cols = ["name", "object_type", "call_to_action_type"]
    creative_attributes = get_current_objects(creatives, "creative_id", *attribute_cols)
    return null_safe_join(
        creative_totals, creative_attributes, ["account_id", "creative_id"], "left"
    ).select(
        *_CLIENT_ACCOUNT_KEY,
        "creative_id",
        *attribute_cols,
        "ad_count",
        *_DELIVERY_MEASURES,
        safe_ratio("clicks", "impressions", 100).alias("ctr"),
    )


def spend_by_url_tag(
    facts: DataFrame,
    ads: DataFrame,
    creatives: DataFrame,
    tags: Sequence[str] = ("utm_source", "utm_medium", "utm_campaign"),
) -> DataFrame:
    """Aggregate daily clicks and spend by the URL ``tags`` of each ad's creative."""
    tagged_creatives = creatives.withColumns(
        {tag: extract_url_tag("url_tags", tag) for tag in tags}
    )
    ad_tags = null_safe_join(
        _build_ad_creative_lookup(ads),
        get_current_objects(tagged_creatives, "creative_id", *tags),
        ["account_id", "creative_id"],
    )
    return (
        null_safe_join(facts, ad_tags, ["account_id", "ad_id"], "left")
        .groupBy("client_id", "date_start", *tags)
        .agg(*sum_columns("clicks", "spend"))
    )


def return_on_spend(
    facts: DataFrame, windows: Sequence[str] = ATTRIBUTION_WINDOWS
) -> DataFrame:
    """Compute totals, ROAS and cost per purchase for each campaign and attribution window."""
    campaign_key = ["client_id", "campaign_id"]
    campaign_facts = facts.filter("campaign_id IS NOT NULL")

    def explode_purchases(column: str, measure: str) -> DataFrame:
        purchases = campaign_facts.selectExpr(
            *campaign_key, f"inline({column})"
        ).filter("action_type = 'purchase'")
        return purchases.selectExpr(
            *campaign_key, *(f"`{w}` AS {measure}_{w}" for w in windows)
        )

    amounts = union_all(
        [
            campaign_facts.select(*campaign_key, "spend"),
            explode_purchases("actions", "purchases"),
            explode_purchases("action_values", "revenue"),
        ]
    )
    totals = amounts.groupBy(*campaign_key).agg(
        *sum_columns_or_zero(*amounts.drop(*campaign_key).columns)
    )
    stack_args = ", ".join(f"'{w}', purchases_{w}, revenue_{w}" for w in windows)
    return totals.selectExpr(
        *campaign_key,
        f"stack({len(windows)}, {stack_args}) AS (attribution_window, purchases, revenue)",
        "spend",
    ).withColumns(
        {
            "roas": safe_ratio("revenue", "spend"),
            "cost_per_purchase": safe_ratio("spend", "purchases"),
        }
    )


def cost_per_lead(facts: DataFrame, leads: DataFrame, tenants: DataFrame) -> DataFrame:
    """Compute lead count, spend and cost per lead for each tenant, campaign and day.

    A lead's date is taken from ``created_time`` without time zone conversion, so it is the
    advertiser's local date, as in the facts.
    """
    group_key = ["client_id", "campaign_id", "date_start"]
    is_valid_timestamp = is_well_formed("created_time", TIMESTAMP_NTZ)
    date_expr = (
        f"if({is_valid_timestamp}, try_cast(left(created_time, 10) AS DATE), NULL)"
    )
    current_leads = get_current_objects(
        leads, "lead_id", "campaign_id", f"{date_expr} AS date_start"
    )
    client_ids = broadcast_if_small(tenants.select("client_id"))
    union_inputs = [
        route_to_tenants(current_leads, tenants).select(*group_key, "lead_id"),
        facts.join(client_ids, "client_id", "left_semi").select(*group_key, "spend"),
    ]
    return (
        union_all(union_inputs)
        .dropna(subset=group_key)
        .groupBy(*group_key)
        .agg(expr("count(lead_id) AS lead_count"), *sum_columns_or_zero("spend"))
        .withColumn("cost_per_lead", safe_ratio("spend", "lead_count"))
    )


def top_ads(facts: DataFrame, ads: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top ads by spend per client, account and month, breaking ties by lowest ID.

    Spark applies the ``top_n`` limit within each task before the ranking shuffle, so no task
    has to collect all of an account's ads for a month.
    """
    month_key = [*_CLIENT_ACCOUNT_KEY, "month_start"]
    totals = (
        facts.filter("ad_id IS NOT NULL")
        .withColumn("month_start", trunc("date_start", "month"))
        .groupBy(*month_key, "ad_id")
        .agg(*sum_columns_or_zero("spend", "impressions", "clicks"))
    )
    spend_rank = row_number().over(
        Window.partitionBy(*month_key).orderBy(desc("spend"), "ad_id")
    )
    top_ranked = totals.withColumn("place", spend_rank).filter(col("place") <= top_n)
    ad_names = get_current_objects(ads, "ad_id", "name AS ad_name")
    return null_safe_join(top_ranked, ad_names, ["account_id", "ad_id"], "left").select(
        *month_key, "place", "ad_id", "ad_name", "spend", "impressions", "clicks"
    )


def _build_ad_creative_lookup(ads: DataFrame) -> DataFrame:
    return get_current_objects(ads, "ad_id", "creative.id AS creative_id")
