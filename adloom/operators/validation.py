"""Validate raw report rows and cast them to the report schema.

A row is valid if it has a ``date_start`` and none of its scalar report fields is malformed.
Array elements never make a row invalid: a malformed number inside one becomes null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructField, StructType

from adloom.functions.columns import prevent_pushdown
from adloom.functions.parsing import parse_columns, is_well_formed
from adloom.schemas import LONG, TIMESTAMP_NTZ, REPORT_SCHEMA, REPORT_SCALAR_SCHEMA
from adloom.vocabulary import DIMENSIONS, FACT_KEY, preset_dimensions

IS_REJECTED = "bad_fields != ''"

# The API supports these only as breakdowns and rejects them in a field list.
_BREAKDOWN_ONLY = {"placement", *DIMENSIONS}


def report_fields(fields: Sequence[str], preset: str = "ads_insights") -> list[str]:
    """Return the deduplicated non-breakdown ``fields``, followed by the preset's dimensions."""
    selected_fields = [
        name for name in dict.fromkeys(fields) if name not in _BREAKDOWN_ONLY
    ]
    return [*selected_fields, *preset_dimensions(preset)]


def fill_missing_keys(records: DataFrame) -> DataFrame:
    """Fill null key fields of raw records with ``no_<field>`` and add ``filled_count``."""
    null_count_sql = " + ".join(f"int({name} IS NULL)" for name in FACT_KEY)
    placeholders = {name: f"no_{name}" for name in FACT_KEY}
    return records.withColumn("filled_count", expr(null_count_sql)).fillna(placeholders)


def is_real_campaign() -> Column:
    """Check that ``campaign_id`` is neither null nor a placeholder (``no`` plus any suffix)."""
    return expr("campaign_id IS NOT NULL AND string(campaign_id) NOT LIKE 'no_%'")


def malformed_count(schema: StructType) -> Column:
    """Count the malformed top-level timestamp and amount fields in a raw object."""
    checked_fields = [
        f
        for f in schema
        if f.dataType in (LONG, TIMESTAMP_NTZ) and not f.name.endswith("id")
    ]
    return expr(
        " + ".join(
            f"int({is_well_formed(f.name, f.dataType)} IS FALSE)"
            for f in checked_fields
        )
    )


def validate_reports(raw_df: DataFrame) -> DataFrame:
    """Add ``bad_fields``: the sorted, comma-separated invalid field names, or empty if valid."""
    bad_fields_sql = ", ".join(
        f"if({condition}, '{name}', NULL)"
        for name, condition in _invalid_field_conditions(raw_df).items()
    )
    # A filter spanning all fields would make Spark's constraint inference prohibitively expensive.
    return raw_df.withColumn(
        "bad_fields", prevent_pushdown(expr(f"concat_ws(',', {bad_fields_sql})"))
    )


def get_rejected_reports(raw_df: DataFrame) -> DataFrame:
    """Return the rows that ``validate_reports`` flags as invalid."""
    return validate_reports(raw_df).filter(IS_REJECTED)


def parse_accepted_reports(validated_df: DataFrame) -> DataFrame:
    """Filter the output of ``validate_reports`` to valid rows and cast their report fields."""
    return _cast_report_columns(
        validated_df.filter(f"NOT {IS_REJECTED}").drop("bad_fields")
    )


def get_valid_reports(raw_df: DataFrame) -> DataFrame:
    """Filter to valid rows and cast their report fields. Other columns pass through unchanged."""
    return _cast_report_columns(
        raw_df.filter(
            " AND ".join(
                f"NOT {condition}"
                for condition in _invalid_field_conditions(raw_df).values()
            )
        )
    )


def _cast_report_columns(valid_df: DataFrame) -> DataFrame:
    casts = {
        field.name: expr(f"try_cast({field.name} AS {field.dataType.simpleString()})")
        for field in _string_scalar_fields(valid_df)
    }
    return parse_columns(valid_df.withColumns(casts), REPORT_SCHEMA)


def _string_scalar_fields(raw_df: DataFrame) -> list[StructField]:
    string_cols = {name for name, dtype in raw_df.dtypes if dtype == "string"}
    return [field for field in REPORT_SCALAR_SCHEMA if field.name in string_cols]


def _invalid_field_conditions(raw_df: DataFrame) -> dict[str, str]:
    """Map each field, sorted by name, to a never-null SQL predicate that detects invalid values."""
    return {
        field.name: f"({is_well_formed(field.name, field.dataType)} "
        + ("IS NOT TRUE)" if field.name == "date_start" else "IS FALSE)")
        for field in sorted(_string_scalar_fields(raw_df), key=lambda field: field.name)
    }
