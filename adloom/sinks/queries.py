"""Predefined sink queries. Each writes tables from a data directory and reads back the result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from adloom.functions.numbers import cast_decimals_to_double
from adloom.functions.parsing import parse_columns
from adloom.operators.accounts import route_to_tenants
from adloom.operators.keyed import union_all
from adloom.operators.normalize import normalize
from adloom.operators.snapshots import get_current_rows, get_latest_runs
from adloom.operators.validation import get_valid_reports
from adloom.runtime import broadcast_if_small, run_concurrently, staging
from adloom.schemas import ENTITY_SCHEMAS
from adloom.sinks.evolving import EvolvingTable
from adloom.sinks.facts import FACT_TABLE, FactTable
from adloom.sinks.jdbc import Database
from adloom.sinks.warehouse import Warehouse
from adloom.sources.pages import UNTYPED_RECORD, read_page_records
from adloom.sources.tables import read_table, read_tenants
from adloom.vocabulary import FACT_KEY


def sink_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all landed report rows into a copy of the stored facts; return the change feed."""
    facts = FactTable(Warehouse.scratch(spark, "merge"))
    facts.adopt(read_table(spark, data_dir, "insights"))
    with staging(_read_incoming_facts(spark, data_dir), "incoming") as incoming_df:
        return cast_decimals_to_double(
            facts.merge_with_changes(incoming_df, ["impressions", "spend"])
        )


def merge_child_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all landed report rows into the fact table and return its ``actions`` child table."""
    facts = FactTable(Warehouse.scratch(spark, "children"), child_lists=["actions"])
    facts.adopt(read_table(spark, data_dir, "insights"))
    with staging(_read_incoming_facts(spark, data_dir), "incoming") as incoming_df:
        facts.merge(incoming_df)
    actions_df = facts.read_children("actions")
    return cast_decimals_to_double(
        actions_df.select(
            *facts.key, "pos", "load_seq", "action_type", "action_target_id", "value"
        )
    )


def union_evolving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all report records to one table with schema evolution, and profile its columns."""
    records_df = read_page_records(
        read_table(spark, data_dir, "report_pages"), UNTYPED_RECORD
    )
    metadata_schema = records_df.drop("record").schema
    table = EvolvingTable(
        Warehouse.scratch(spark, "evolving"), "report_records", metadata_schema
    )
    table.append(records_df)
    return table.profile()


def _read_incoming_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    valid_df = get_valid_reports(read_table(spark, data_dir, "landed_insights"))
    return route_to_tenants(valid_df, read_tenants(spark, data_dir))
