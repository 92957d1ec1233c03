"""Built-in audit queries over a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adloom.audits import links, measures, traffic
from adloom.functions.numbers import cast_decimals_to_double
from adloom.operators.accounts import route_to_tenants
from adloom.operators.keyed import union_all
from adloom.operators.validation import get_valid_reports
from adloom.plans.breakdowns import get_latest_breakdown_rows
from adloom.schemas import ENTITY_SCHEMAS, INPUT_SCHEMAS
from adloom.sinks.facts import FACT_TABLE, FactTable
from adloom.sinks.jdbc import Database
from adloom.sinks.warehouse import Warehouse
from adloom.sources.pages import summarize_request_completeness
from adloom.sources.tables import (
    DEFAULT_AS_OF,
    read_table,
    read_tables,
    read_tenants,
    table_path,
)

_ROW_COUNT_COLUMNS = {
    "campaigns": "campaign_rows",
    "ad_sets": "ad_set_rows",
    "ads": "ad_rows",
    "ad_creatives": "creative_rows",
    "leads": "lead_rows",
}


def withdrawn_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored facts that are missing from a newer report for the same date."""
    facts, landed = read_tables(spark, data_dir, "insights", "landed_insights").values()
    return cast_decimals_to_double(
        measures.find_withdrawn_facts(facts, landed, read_tenants(spark, data_dir))
    )


def hierarchy_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and orphaned references in the ad hierarchy, per account and foreign key."""
    snapshots = read_tables(spark, data_dir, *ENTITY_SCHEMAS)
    return links.check_referential_integrity(
        snapshots, read_table(spark, data_dir, "insights")
    )


def targeting_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each ad set's impressions and spend outside its target countries."""
    events, ad_sets = read_tables(spark, data_dir, "ad_events", "ad_sets").values()
    return cast_decimals_to_double(links.targeting_compliance(events, ad_sets))


def metric_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored facts whose reported ratios are inconsistent with their counts and spend."""
    return cast_decimals_to_double(
        measures.find_inconsistent_measures(read_table(spark, data_dir, "insights"))
    )


def page_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize attempts, failures, records and pagination completeness per report request."""
    return summarize_request_completeness(read_table(spark, data_dir, "report_pages"))


def breakdown_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each ad's breakdown rows sum to its stored daily fact."""
    page_attempts, facts = read_tables(
        spark, data_dir, "report_pages", "insights"
    ).values()
    breakdown_rows = get_latest_breakdown_rows(
        read_tenants(spark, data_dir), page_attempts, "impressions", "spend"
    )
    return cast_decimals_to_double(measures.reconcile_breakdowns(breakdown_rows, facts))


def restatement_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each account's restatements by the age of the report date."""
    reports = get_valid_reports(read_table(spark, data_dir, "landed_insights"))
    return cast_decimals_to_double(measures.restatement_by_age(reports))


def invalid_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each campaign's bot clicks, bot spend and click-through rate excluding bots."""
    return cast_decimals_to_double(
        traffic.invalid_traffic(read_table(spark, data_dir, "ad_events"))
    )


def event_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each account's event arrival delay in days, to help choose a lookback window."""
    return cast_decimals_to_double(
        traffic.event_lateness(read_table(spark, data_dir, "ad_events"))
    )
