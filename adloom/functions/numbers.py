"""Sum and safe division helpers. Monetary values stay decimal until the final output."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import DecimalType

from adloom.functions.parsing import quote

# The derived report measures as (numerator, divisor, factor).
DERIVED_MEASURES = {
    "frequency": ("impressions", "reach", 1),
    "ctr": ("clicks", "impressions", 100),
    "unique_ctr": ("unique_clicks", "reach", 100),
    "cpc": ("spend", "clicks", 1),
    "cpm": ("spend", "impressions", 1000),
    "cpp": ("spend", "reach", 1000),
}

_FACTOR_DIGITS = {1: 0, 100: 2, 1000: 3}


def rounded_ratio(numerator: str, divisor: str, factor: int = 1, *, places: int) -> str:
    """Build SQL for ``factor * numerator / divisor``, rounding half away from zero.

    ``divisor`` is a count; zero yields null. Spark reduces a quotient's scale to fit the
    numerator's precision, down to six decimal places for a sum. Casting the numerator to a lower
    precision and applying the factor after rounding preserves a scale of 19.
    """
    quotient = f"CAST({numerator} AS DECIMAL(25, 6)) / nullif({divisor}, 0)"
    rounded = f"round({quotient}, {places + _FACTOR_DIGITS[factor]}) * {factor}"
    return f"CAST({rounded} AS DECIMAL({22 + places}, {places}))"


def safe_ratio(numerator: str, divisor: str, factor: int = 1) -> Column:
    """Return ``factor * numerator / divisor`` as a double, or null for null input or a zero divisor."""
    return expr(f"try_divide(double({numerator}) * {factor}, double({divisor}))")


def sum_columns(*columns: str) -> list[Column]:
    """Sum each column, keeping its name. The sum is null if there are no non-null values."""
    return [expr(f"sum({quote(name)}) AS {quote(name)}") for name in columns]


def sum_columns_or_zero(*columns: str) -> list[Column]:
    """Sum each column, keeping its name. The sum is zero if there are no non-null values."""
    return [
        expr(f"coalesce(sum({quote(name)}), 0) AS {quote(name)}") for name in columns
    ]


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast the decimal columns of a final result to double, for charts and notebooks."""
    return df.selectExpr(
        *(
            (
                f"double({quote(field.name)}) AS {quote(field.name)}"
                if isinstance(field.dataType, DecimalType)
                else quote(field.name)
            )
            for field in df.schema
        )
    )
