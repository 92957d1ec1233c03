"""Predefined queries that run individual load steps against a data directory."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, lit

from adloom.functions.numbers import DERIVED_MEASURES, cast_decimals_to_double
from adloom.functions.parsing import parse_columns
from adloom.operators import accounts, history, keyed, normalize, snapshots, validation
from adloom.operators.keyed import null_safe_join, union_with_label, union_all
from adloom.operators.snapshots import OBJECT_KEY, get_current_objects
from adloom.runtime import materialize, new_scratch_path, staging
from adloom.schemas import (
    AD_LOOKUP_FIELDS,
    ENTITY_SCHEMAS,
    REPORT_SCALAR_SCHEMA,
    string_struct,
)
from adloom.sinks.files import write_table, write_tables
from adloom.sources.pages import PAGE_KEY, read_page_records
from adloom.sources.tables import DEFAULT_AS_OF, read_table, read_tables, read_tenants
from adloom.vocabulary import (
    ACTION_BREAKDOWNS,
    ACTION_LISTS,
    FACT_KEY,
    CORE_MEASURES,
    WINDOW_COLUMNS,
)

_STATUS_TABLES = ("campaigns", "ad_sets", "ads")


def resolve_accounts(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return each client's account, time zone, destination and resolution state."""
    tables = read_tables(spark, data_dir, "tenants", "ad_accounts")
    resolution_df = accounts.resolve_accounts(**tables, strict=strict)
    return resolution_df.drop("configured_account", "initial_load_days")


def filter_status(
    spark: SparkSession,
    data_dir: str,
    statuses: Sequence[str] | None = ("ACTIVE", "PAUSED"),
) -> DataFrame:
    """Return the current campaigns, ad sets and ads whose effective status is in ``statuses``."""
    filtered_tables = {
        name: snapshots.filter_status(
            get_current_objects(raw_df, "id", "name", "status", "effective_status"),
            statuses,
        )
        for name, raw_df in read_tables(spark, data_dir, *_STATUS_TABLES).items()
    }
    return union_with_label(filtered_tables, "entity")


def leads_for_ads(
    spark: SparkSession, data_dir: str, statuses: Sequence[str] | None = ("ACTIVE",)
) -> DataFrame:
    """Return the current leads for current ads whose effective status is in ``statuses``."""
    ads = get_current_objects(
        read_table(spark, data_dir, "ads"), "id", "effective_status"
    )
    fields = ("ad_id", "campaign_id", "form_id", "created_time")
    leads = get_current_objects(read_table(spark, data_dir, "leads"), "id", *fields)
    matched_leads = snapshots.filter_leads_by_ads(
        leads, snapshots.filter_status(ads, statuses)
    )
    return parse_columns(matched_leads, ENTITY_SCHEMAS["leads"])


def enrich_objects(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Enrich the current ads with the result and state of their latest lookup."""
    ads = get_current_objects(
        read_table(spark, data_dir, "ads"), "id", "name", "effective_status"
    )
    lookups = read_table(spark, data_dir, "ad_lookups").withColumnRenamed("ad_id", "id")
    return snapshots.enrich_objects(ads, lookups, AD_LOOKUP_FIELDS, strict)


def entity_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the campaigns, ad sets and ads added, removed or changed in the latest snapshot."""
    changes = {
        name: history.diff_snapshots(raw_df, ["name", "effective_status"])
        for name, raw_df in read_tables(spark, data_dir, *_STATUS_TABLES).items()
    }
    return union_with_label(changes, "entity")


def campaign_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the version history of each campaign's status and daily budget."""
    campaigns = read_table(spark, data_dir, "campaigns")
    versions = history.build_version_history(
        campaigns, ["effective_status", "daily_budget"]
    )
    return write_table(versions, new_scratch_path(spark, "campaign_history"))


def fill_missing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw report keys with nulls replaced by placeholders and a ``real_campaign`` flag."""
    filled = validation.fill_missing_keys(_read_raw_records(spark, data_dir, *FACT_KEY))
    return filled.withColumn("real_campaign", validation.is_real_campaign())


def filter_real_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys and spend of raw report records with a non-placeholder campaign ID."""
    filled = validation.fill_missing_keys(
        _read_raw_records(spark, data_dir, *FACT_KEY, "spend")
    )
    return filled.filter(validation.is_real_campaign()).drop("filled_count")


def cast_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write raw report rows to a typed table and a rejects table, and return their typed union."""
    raw_df = read_table(spark, data_dir, "landed_insights")
    written = write_tables(
        {
            "accepted": validation.get_valid_reports(raw_df.distinct()),
            "rejects": validation.get_rejected_reports(raw_df).distinct(),
        },
        new_scratch_path(spark, "typed_reports"),
    )
    typed_dfs = [
        written["accepted"].withColumn("bad_fields", lit("")),
        parse_columns(written["rejects"], REPORT_SCALAR_SCHEMA),
    ]
    columns = (
        *(
            "record_id",
            *FACT_KEY,
            "date_stop",
            "reach",
            "impressions",
            "clicks",
            "unique_clicks",
        ),
        *(*DERIVED_MEASURES, "spend", "bad_fields = '' AS accepted", "bad_fields"),
    )
    return cast_decimals_to_double(
        union_all(df.selectExpr(*columns) for df in typed_dfs)
    )


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid version of each ingested fact and its number of valid versions."""
    key = ("account_id", *FACT_KEY)
    value_cols = ("record_id", "load_seq", *CORE_MEASURES)
    valid_df = validation.get_valid_reports(
        read_table(spark, data_dir, "landed_insights")
    )
    versions = valid_df.select(*key, *value_cols).distinct()
    return cast_decimals_to_double(
        keyed.latest_per_key(versions, key, ["load_seq", "record_id"], "versions")
    )


def flatten_structs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the current ad sets' promoted object and targeting into one column per leaf field."""
    ad_sets = get_current_objects(
        read_table(spark, data_dir, "ad_sets"),
        "id",
        "name",
        "promoted_object",
        "targeting",
    )
    flat_df = normalize.flatten_structs(
        parse_columns(ad_sets, ENTITY_SCHEMAS["ad_sets"])
    )
    countries_col = "targeting__geo_locations__countries"
    return flat_df.withColumn(countries_col, array_join(countries_col, ","))


def explode_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a child table for each action array in the stored facts and return their union."""
    facts = read_table(spark, data_dir, "insights")
    key = ("client_id", *FACT_KEY)
    children = {name: normalize.child_rows(facts, key, name) for name in ACTION_LISTS}
    written = write_tables(children, new_scratch_path(spark, "fact_children"))
    actions = union_with_label(written, "list_name").withColumnsRenamed(WINDOW_COLUMNS)
    fields = (*ACTION_BREAKDOWNS, "value", *WINDOW_COLUMNS.values())
    return cast_decimals_to_double(actions.select(*key, "list_name", "pos", *fields))


def explode_nested_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write child and grandchild tables of ad specs and lead answers; return the grandchildren."""
    raw_tables = read_tables(spark, data_dir, "ads", "leads")
    specs = get_current_objects(
        raw_tables["ads"], "id", "tracking_specs", "conversion_specs"
    )
    forms = get_current_objects(raw_tables["leads"], "id", "field_data")
    with staging(specs, "ads") as ads, staging(forms, "leads") as leads:
        tables = normalize.normalize(ads, "ads", OBJECT_KEY)
        tables |= normalize.normalize(leads, "leads", OBJECT_KEY)
        nested_tables = {
            name: df for name, df in tables.items() if name not in raw_tables
        }
        written = write_tables(nested_tables, new_scratch_path(spark, "nested_lists"))
    grandchildren = {name: df for name, df in written.items() if "pos_2" in df.columns}
    answers_table = "leads__field_data__values"
    grandchildren[answers_table] = null_safe_join(
        grandchildren[answers_table], written["leads__field_data"], [*OBJECT_KEY, "pos"]
    )
    return union_with_label(grandchildren, "table_name").selectExpr(
        "table_name",
        *OBJECT_KEY,
        "pos outer_pos",
        "pos_2 inner_pos",
        "name question",
        "value"
    )


def _read_raw_records(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    attempts = read_table(spark, data_dir, "report_pages").select(
        *PAGE_KEY, "record_id", "body"
    )
    return read_page_records(attempts, string_struct(*fields)).drop("record_id")


def _read_all_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    tenants = read_table(spark, data_dir, "tenants")
    return tenants.select("client_id", "initial_load_days").distinct()
