"""Load raw breakdown report pages into one merged, typed table per preset."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, from_json, isnull, lit, when

from adloom.operators.accounts import route_to_tenants
from adloom.operators.keyed import null_safe_join, latest_per_key, union_all
from adloom.operators.validation import get_rejected_reports, get_valid_reports
from adloom.runtime import run_concurrently, map_concurrently, stage_dataframe, staging
from adloom.schemas import REPORT_SCHEMA, to_string_type, string_struct
from adloom.sinks.facts import FACT_VERSION_COLUMNS, FactTable, quarantine
from adloom.sinks.warehouse import Warehouse
from adloom.sources.pages import (
    complete_requests,
    decode_attempts,
    kept_pages,
    explode_page_records,
    filter_complete_request_pages,
)
from adloom.vocabulary import (
    ACTION_LISTS,
    DIMENSION_SLOTS,
    DIMENSIONS,
    FACT_KEY,
    PRESETS,
)

QUARANTINE_TABLE = "report_pages_set_aside"
REJECTS_TABLE = "report_records_rejects"

# Arrays are parsed in a second step so a malformed array does not affect the record's other fields.
_RECORD_SCHEMA = string_struct(*REPORT_SCHEMA.names, *DIMENSIONS)


def sync_breakdowns(
    warehouse: Warehouse, tenants: DataFrame, attempts: DataFrame
) -> dict[str, FactTable]:
    """Upsert records from complete requests into the table for their preset.

    Each table's key includes its dimensions, so an ad's rows for two countries don't overwrite
    each other. Unusable attempts are quarantined in ``report_pages_set_aside``, and malformed
    records in ``report_records_rejects``. Response bodies are parsed once for all nine tables.
    """
    tables = {
        name: FactTable(warehouse, name, dimensions)
        for name, dimensions in PRESETS.items()
    }
    with (
        staging(
            decode_attempts(attempts, _RECORD_SCHEMA).drop("body"), "pages"
        ) as decoded,
        staging(
            complete_requests(kept_pages(decoded.drop("records"))), "requests"
        ) as complete_ids,
    ):
        usable_pages = null_safe_join(
            kept_pages(decoded), complete_ids, ["request_id"], "left_semi"
        )
        records = _parse_tenant_records(usable_pages, tenants)
        run_concurrently(
            warehouse.spark,
            lambda: _merge_by_preset(tables, get_valid_reports(records)),
            lambda: quarantine(warehouse, REJECTS_TABLE, get_rejected_reports(records)),
            lambda: quarantine(
                warehouse,
                QUARANTINE_TABLE,
                _find_unusable_attempts(decoded, complete_ids),
            ),
        )
    return tables


def union_breakdown_tables(tables: dict[str, FactTable]) -> DataFrame:
    """Union all tables, adding ``preset`` and mapping its dimensions to ``dim1`` to ``dim3``."""
    return _with_dimension_slots(
        union_all(
            table.read().withColumn("preset", lit(name))
            for name, table in tables.items()
        )
    )


def get_latest_breakdown_rows(
    tenants: DataFrame, attempts: DataFrame, *measures: str
) -> DataFrame:
    """Return the keys and ``measures`` an empty warehouse would hold after loading ``attempts``."""
    scalar_schema = string_struct(
        *(name for name in _RECORD_SCHEMA.names if name not in ACTION_LISTS)
    )
    pages = stage_dataframe(
        kept_pages(decode_attempts(attempts, scalar_schema)), "pages"
    )
    records = _parse_tenant_records(filter_complete_request_pages(pages), tenants)
    valid_records = _with_dimension_slots(get_valid_reports(records))
    key = ["client_id", "preset", *FACT_KEY, *DIMENSION_SLOTS]
    return latest_per_key(
        valid_records.select(*key, *FACT_VERSION_COLUMNS, *measures),
        key,
        FACT_VERSION_COLUMNS,
    )


def _merge_by_preset(tables: dict[str, FactTable], records: DataFrame) -> None:
    with staging(records.sortWithinPartitions("preset"), "records") as staged_records:
        map_concurrently(
            records.sparkSession,
            lambda preset: tables[preset].merge(
                staged_records.filter(col("preset") == preset)
            ),
            tables,
        )


def _parse_tenant_records(pages: DataFrame, tenants: DataFrame) -> DataFrame:
    tenant_pages = route_to_tenants(pages.filter(col("preset").isin(*PRESETS)), tenants)
    records = explode_page_records(tenant_pages).withColumnRenamed("pos", "record_pos")
    array_columns = [name for name in ACTION_LISTS if name in records.columns]
    return records.withColumns(
        {
            name: from_json(name, to_string_type(REPORT_SCHEMA[name].dataType))
            for name in array_columns
        }
    )


def _find_unusable_attempts(decoded: DataFrame, complete_ids: DataFrame) -> DataFrame:
    flagged = null_safe_join(
        decoded,
        complete_ids.selectExpr("*", "true AS complete"),
        ["request_id"],
        "left",
    )
    reason = (
        when(~col("good"), "bad_body")
        .when(isnull("complete"), "incomplete_request")
        .when(~col("preset").isin(*PRESETS), "unknown_preset")
    )
    unusable = flagged.withColumn("reason", reason).filter("reason IS NOT NULL")
    return unusable.drop("records", "has_next", "good", "error_code", "complete")


def _with_dimension_slots(df: DataFrame) -> DataFrame:
    def build_when_clauses(index: int) -> str:
        dimension_by_preset = {
            name: dims[index] for name, dims in PRESETS.items() if len(dims) > index
        }
        return " ".join(
            f"WHEN '{name}' THEN {dimension}"
            for name, dimension in dimension_by_preset.items()
        )

    return df.withColumns(
        {
            name: expr(f"CASE preset {build_when_clauses(i)} END")
            for i, name in enumerate(DIMENSION_SLOTS)
        }
    )
