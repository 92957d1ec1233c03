"""Referential integrity and targeting compliance checks against current objects."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from adloom.functions.events import IS_IMPRESSION, deduplicate_events
from adloom.operators.keyed import null_safe_join, union_with_label, union_all
from adloom.operators.snapshots import get_current_objects
from adloom.runtime import map_concurrently

# Child table -> {foreign key field: parent table}.
FOREIGN_KEYS = {
    "ad_sets": {"campaign_id": "campaigns"},
    "ads": {
        "campaign_id": "campaigns",
        "adset_id": "ad_sets",
        "creative.id": "ad_creatives",
    },
    "leads": {"ad_id": "ads"},
    "insights": {"campaign_id": "campaigns", "ad_id": "ads"},
}


def check_referential_integrity(
    snapshots: Mapping[str, DataFrame], facts: DataFrame
) -> DataFrame:
    """Count child rows, null references and orphans per account and foreign key.

    Child rows are pre-aggregated by parent, so one join on unique keys checks every foreign key.
    """
    current_objects = map_concurrently(
        facts.sparkSession,
        lambda table: get_current_objects(
            snapshots[table], "id", *_foreign_key_exprs(table)
        ),
        snapshots,
    )
    tables = {
        **current_objects,
        "insights": facts.selectExpr("account_id", *_foreign_key_exprs("insights")),
    }
    child_refs = union_all(
        tables[name].selectExpr("account_id", "inline(links)") for name in FOREIGN_KEYS
    )
    parent_tables = sorted(
        {name for fields in FOREIGN_KEYS.values() for name in fields.values()}
    )
    parent_ids = {
        name: current_objects[name].selectExpr(
            "account_id", "string(id) AS target", "true AS found"
        )
        for name in parent_tables
    }
    join_key = ["account_id", "parent", "target"]
    ref_counts = child_refs.groupBy("link", *join_key).count()
    joined = null_safe_join(
        ref_counts, union_with_label(parent_ids, "parent"), join_key, "left"
    )
    is_orphan = "target IS NOT NULL AND found IS NULL"
    return joined.groupBy("account_id", "link").agg(
        expr("sum(count) AS child_rows"),
        expr("sum(if(target IS NULL, count, 0)) AS null_refs"),
        expr(f"sum(if({is_orphan}, count, 0)) AS orphan_rows"),
        expr(f"count_if({is_orphan}) AS missing_parents"),
    )


def targeting_compliance(events: DataFrame, ad_sets: DataFrame) -> DataFrame:
    """Report total impressions and off-target impressions and spend per country-targeted ad set."""
    ad_set_key = ["account_id", "adset_id"]
    target_countries = get_current_objects(
        ad_sets,
        "adset_id",
        "array_compact(targeting.geo_locations.countries) AS countries",
    ).filter("array_size(countries) > 0")
    delivery_by_country = (
        deduplicate_events(
            events.filter(IS_IMPRESSION), *ad_set_key, "country", "amount"
        )
        .groupBy(*ad_set_key, "country")
        .agg(expr("count(*) AS shown"), expr("sum(amount) AS spend"))
    )
    off_target_filter = "FILTER (WHERE NOT array_contains(countries, country))"
    return (
        null_safe_join(target_countries, delivery_by_country, ad_set_key, "left")
        .groupBy(*ad_set_key)
        .agg(
            expr("coalesce(sum(shown), 0) AS impressions"),
            expr(
                "coalesce(sum(shown) FILTER (WHERE country IS NULL), 0) AS unknown_impressions"
            ),
            expr(f"coalesce(sum(shown) {off_target_filter}, 0) AS outside_impressions"),
            expr(f"coalesce(sum(spend) {off_target_filter}, 0) AS outside_spend"),
        )
    )


def _foreign_key_exprs(table: str) -> list[str]:
    """Build the select expression that lists a row's foreign keys, if the table has any."""
    fk_structs = ", ".join(
        f"struct('{table}.{field}' AS link, '{parent}' AS parent, string({field}) AS target)"
        for field, parent in FOREIGN_KEYS.get(table, {}).items()
    )
    return [f"array({fk_structs}) AS links"] if fk_structs else []
