"""Date and time expressions, independent of the system clock and the session time zone."""

from datetime import date
from zoneinfo import available_timezones

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    col,
    concat,
    date_sub,
    datediff,
    lit,
    lpad,
    pmod,
    split,
    to_date,
    trunc,
    try_reflect,
    when,
)

from adloom.vocabulary import validate_choices

GRAINS = ("month", "week", "day")

# IANA names that Spark accepts although ``java.time.ZoneId.of`` does not.
_FIXED_OFFSET_ZONES = ("EST", "HST", "MST")


def truncate_date(date_col: str, grain: str) -> Column:
    """Truncate ``date_col`` to the start of its month, week or day."""
    validate_choices("grain", [grain], GRAINS)
    return to_date(date_col) if grain == "day" else trunc(to_date(date_col), grain)


def period_start(date_col: Column, period_days: int, anchor: date) -> Column:
    """Return the start of the fixed-length period containing ``date_col``, aligned to ``anchor``."""
    return date_sub(date_col, pmod(datediff(date_col, lit(anchor)), lit(period_days)))


def epoch_micros(timestamp_expr: str) -> str:
    """Build SQL that converts ``timestamp_expr`` to microseconds since the Unix epoch."""
    return f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', {timestamp_expr})"


def timezone_or_utc(timezone_col: str) -> Column:
    """Return the time zone if it exactly matches an IANA name known to the JVM, else ``UTC``."""
    zone = col(timezone_col)
    is_iana = array_contains(
        split(lit(",".join(sorted(available_timezones()))), ","), zone
    )
    is_jvm_supported = try_reflect(lit("java.time.ZoneId"), lit("of"), zone).isNotNull()
    return when(
        is_iana & (is_jvm_supported | zone.isin(*_FIXED_OFFSET_ZONES)), zone
    ).otherwise("UTC")


def hour_label(hour_col: str) -> Column:
    """Format an hour of the day as an API label, such as ``09:00:00 - 09:59:59``."""
    padded = lpad(col(hour_col).cast("string"), 2, "0")
    return concat(padded, lit(":00:00 - "), padded, lit(":59:59"))
