"""Predefined queries over the landed exports and saved API responses in a data directory."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_date

from adloom.functions.columns import list_length
from adloom.functions.parsing import parse, parse_columns
from adloom.functions.text import first_answer
from adloom.operators.normalize import flatten_structs
from adloom.operators.validation import malformed_count, report_fields
from adloom.runtime import new_scratch_path
from adloom.schemas import ENTITY_SCHEMAS, LANDING_METADATA_SCHEMA, LONG, string_struct
from adloom.sinks.files import write_table
from adloom.sources.fetch import (
    Fetcher,
    fetch_pages,
    filter_by_accounts_and_days,
    get_saved_requests,
    make_replay_fetcher,
)
from adloom.sources.landing import (
    land_records,
    land_reports,
    read_records,
    read_reports,
)
from adloom.sources.pages import PAGE_KEY, filter_attempts_by_page, read_page_records
from adloom.sources.tables import DEFAULT_AS_OF, read_table
from adloom.vocabulary import HIERARCHY_IDS

_IDENTITY_COLUMNS = (*LANDING_METADATA_SCHEMA.names, "id")
_BASIC_FIELDS = ("ad_id", "date_start", "impressions", "spend")


def scan_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read campaign exports as a typed table, counting malformed timestamps and budgets per row."""
    raw_df, scratch_dir = _round_trip_json(spark, data_dir, "campaigns")
    validated_df = raw_df.withColumn(
        "malformed_count", malformed_count(ENTITY_SCHEMAS["campaigns"])
    )
    typed_df = parse_columns(validated_df, ENTITY_SCHEMAS["campaigns"])
    return write_table(typed_df, f"{scratch_dir}/typed").select(
        *_IDENTITY_COLUMNS,
        *("name", "status", "effective_status", "objective"),
        *("updated_time", "created_time", "start_time", "stop_time"),
        *("daily_budget", "lifetime_budget", "malformed_count"),
    )


def scan_ad_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ad set exports as a typed, flattened table with bidding, budgets and targeting."""
    raw_df, scratch_dir = _round_trip_json(spark, data_dir, "ad_sets")
    typed_df = flatten_structs(parse_columns(raw_df, ENTITY_SCHEMAS["ad_sets"]))
    return write_table(typed_df, f"{scratch_dir}/typed").selectExpr(
        *_IDENTITY_COLUMNS,
        *("campaign_id", "name", "effective_status", "start_time", "end_time"),
        *("daily_budget", "lifetime_budget"),
        *("optimization_goal", "billing_event", "bid_amount", "bid_strategy"),
        *("promoted_object__page_id", "promoted_object__event_type"),
        *("targeting__age_min", "targeting__age_max"),
        "array_join(targeting__geo_locations__countries, ',') AS countries",
    )


def scan_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ad exports as a typed table with parent IDs, creative, targeting and array sizes."""
    raw_df, scratch_dir = _round_trip_json(spark, data_dir, "ads")
    typed_df = flatten_structs(parse_columns(raw_df, ENTITY_SCHEMAS["ads"]))
    return write_table(typed_df, f"{scratch_dir}/typed").selectExpr(
        *_IDENTITY_COLUMNS,
        *("adset_id", "campaign_id", "name", "status", "effective_status"),
        *("updated_time", "created_time"),
        f"{parse('creative__id', LONG)} AS creative__id",
        *("targeting__age_min", "targeting__age_max"),
        "array_size(targeting__geo_locations__countries) AS country_count",
        "array_size(tracking_specs) AS tracking_spec_count",
        "array_size(conversion_specs) AS conversion_spec_count",
    )


def scan_ad_creatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read creative exports, flattening nested story structs into top-level columns."""
    raw_df, scratch_dir = _round_trip_json(spark, data_dir, "ad_creatives")
    return write_table(flatten_structs(raw_df), f"{scratch_dir}/typed")


def scan_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read lead form submissions as a typed table, extracting contact answers into columns."""
    raw_df, scratch_dir = _round_trip_json(spark, data_dir, "leads")
    answer_columns = {
        name: first_answer(name) for name in ("full_name", "email", "phone_number")
    }
    derived_columns = {"question_count": list_length("field_data"), **answer_columns}
    typed_df = parse_columns(raw_df, ENTITY_SCHEMAS["leads"]).withColumns(
        derived_columns
    )
    return write_table(typed_df, f"{scratch_dir}/typed").select(
        *_IDENTITY_COLUMNS,
        *("created_time", "ad_id", "ad_name", "adset_id", "campaign_id", "form_id"),
        *derived_columns,
    )


def scan_insights(
    spark: SparkSession,
    data_dir: str,
    since: date = DEFAULT_AS_OF - timedelta(days=8),
    until: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Read landed reports for a date range (default: the daily run's). Measures remain strings."""
    scratch_dir = new_scratch_path(spark, "reports")
    land_reports(read_table(spark, data_dir, "landed_insights"), scratch_dir)
    reports_df = read_reports(spark, scratch_dir, since, until).select(
        *LANDING_METADATA_SCHEMA.names,
        *HIERARCHY_IDS,
        to_date("date_start").alias("date_start"),
        *("reach", "impressions", "clicks", "spend"),
        list_length("actions").alias("action_count"),
    )
    return reports_df.distinct()


def fetch_partitioned(
    spark: SparkSession,
    data_dir: str,
    accounts: Sequence[str] | None = None,
    since: date | None = None,
    until: date | None = None,
    fetcher: Fetcher | None = None,
) -> DataFrame:
    """Fetch all page records for the selected report requests, by default from saved responses."""
    saved_df = read_table(spark, data_dir, "report_pages")
    fetcher = fetcher or make_replay_fetcher(
        filter_by_accounts_and_days(saved_df, accounts, since, until)
    )
    attempts_df = fetch_pages(
        get_saved_requests(saved_df), fetcher, accounts, since, until
    )
    return read_page_records(attempts_df, string_struct(*_BASIC_FIELDS)).select(
        *PAGE_KEY, "pos", "account_id", "preset", "report_day", *_BASIC_FIELDS
    )


def select_fields(
    spark: SparkSession,
    data_dir: str,
    fields: Sequence[str] = (*_BASIC_FIELDS, "country", "placement", "spend"),
    preset: str = "ads_insights_age_and_gender",
) -> DataFrame:
    """Select the requested fields from a preset's records. Only the preset can add dimensions."""
    columns = report_fields(fields, preset)
    attempts_df = read_table(spark, data_dir, "report_pages").drop(
        "account_id", "report_day"
    )
    matches_preset = col("preset") == preset
    records_df = read_page_records(
        filter_attempts_by_page(attempts_df, matches_preset), string_struct(*columns)
    )
    return records_df.filter(matches_preset).select(*PAGE_KEY, "pos", *columns)


def _round_trip_json(
    spark: SparkSession, data_dir: str, entity: str
) -> tuple[DataFrame, str]:
    """Round-trip a table through JSON Lines; return distinct rows with IDs and the scratch path."""
    scratch_dir = new_scratch_path(spark, entity)
    land_records(read_table(spark, data_dir, entity), f"{scratch_dir}/landed")
    records_df = read_records(spark, f"{scratch_dir}/landed", entity)
    return records_df.filter("id IS NOT NULL").distinct(), scratch_dir
