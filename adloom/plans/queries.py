"""Entry points that run the load jobs on a data directory, each into a new warehouse."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from adloom.functions.columns import list_length
from adloom.functions.numbers import cast_decimals_to_double, sum_columns
from adloom.operators.keyed import union_with_label
from adloom.plans.api_objects import sync_open_objects
from adloom.plans.api_reports import (
    repair_gaps,
    union_level_tables,
    sync_levels,
    sync_report_fields,
)
from adloom.plans.backfill import backfill
from adloom.plans.breakdowns import union_breakdown_tables, sync_breakdowns
from adloom.runtime import materialize, staging
from adloom.schemas import ENTITY_SCHEMAS, INPUT_SCHEMAS, REPORT_SCHEMA
from adloom.sinks.facts import FACT_TABLE, FactTable
from adloom.sinks.jdbc import Database
from adloom.sinks.warehouse import Warehouse
from adloom.sources.lookups import make_replay_lookup_fetcher
from adloom.sources.tables import (
    DEFAULT_AS_OF,
    read_table,
    read_tables,
    read_tenants,
    table_path,
)
from adloom.vocabulary import DIMENSION_SLOTS, FACT_KEY, CORE_MEASURES

_PARENT_IDS = {"ad_sets": "campaign_id", "ads": "adset_id", "leads": "ad_id"}
_EXTRA_FIELDS = (
    "ad_name",
    "inline_link_clicks",
    "quality_ranking",
    "video_play_actions",
)


def breakdown_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load saved report pages into one table per preset and return the union of all seven."""
    tables = sync_breakdowns(
        Warehouse.scratch(spark, "breakdowns"),
        read_tenants(spark, data_dir),
        read_table(spark, data_dir, "report_pages"),
    )
    columns = (
        "client_id",
        "preset",
        *FACT_KEY,
        *DIMENSION_SLOTS,
        "load_seq",
        *CORE_MEASURES,
    )
    return cast_decimals_to_double(union_breakdown_tables(tables).select(*columns))


def level_period_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all saved reports into one table per level and period length and return their union."""
    tables = sync_levels(
        Warehouse.scratch(spark, "levels"),
        read_tenants(spark, data_dir),
        read_table(spark, data_dir, "api_responses"),
    )
    key = ("client_id", "report_level", "period_days", *FACT_KEY)
    return cast_decimals_to_double(
        union_level_tables(tables).select(*key, "date_stop", "load_seq", *CORE_MEASURES)
    )


def gap_repair(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Backfill missing days within each client's history and return the outcome for each day."""
    facts = _create_scratch_fact_table(spark, data_dir, "gaps")
    tenants = read_tenants(spark, data_dir)
    return cast_decimals_to_double(
        repair_gaps(facts, tenants, read_table(spark, data_dir, "api_responses"), as_of)
    )


def entity_fields_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load objects with all API-provided fields into flat tables and return every leaf value."""
    warehouse = Warehouse.scratch(spark, "objects")
    tenants = read_tenants(spark, data_dir)
    responses = read_table(spark, data_dir, "api_responses")
    return sync_open_objects(
        warehouse, tenants, responses, make_replay_lookup_fetcher(responses)
    ).read_leaves()


def _create_scratch_fact_table(
    spark: SparkSession, data_dir: str, label: str
) -> FactTable:
    return FactTable(Warehouse.scratch(spark, label)).adopt(
        read_table(spark, data_dir, "insights")
    )
