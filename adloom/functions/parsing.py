"""Strict parsing of the API's string values.

A plain cast accepts padding, exponents and partial dates, and would turn a malformed value into a
plausible one. Here a value is parsed only if the entire string matches the expected format;
anything else becomes null and never fails the job. The functions return SQL expressions, so a
wide, nested record can be parsed in a single ``selectExpr``.
"""

import hashlib
import re
from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DataType, StructType

from adloom.schemas import DATE, DECIMAL, LONG, TIMESTAMP_NTZ, STRING, to_string_type

_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_HOUR_PATTERN = "(?:[01][0-9]|2[0-3])"
_TYPE_PATTERNS = {
    LONG: "-?[0-9]{1,18}",
    DECIMAL: "-?[0-9]{1,12}(?:[.][0-9]{1,6})?",
    DATE: _DATE_PATTERN,
    TIMESTAMP_NTZ: f"{_DATE_PATTERN}T{_HOUR_PATTERN}:[0-5][0-9]:[0-5][0-9][+-]{_HOUR_PATTERN}[0-5][0-9]",
}


def quote(name: str) -> str:
    """Quote a column or field name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sanitize_identifier(
    name: str, reserved_names: Collection[str] = (), max_length: int = 120
) -> str:
    """Return ``name`` if it is a valid, unreserved lowercase identifier, else a slug plus a hash."""
    if (
        re.fullmatch("[a-z0-9][a-z0-9_]*", name)
        and len(name) <= max_length
        and name not in reserved_names
    ):
        return name
    slug = re.sub("[^a-z0-9_]", "_", name.lower())[: max_length - 13]
    return f"{slug}_{hashlib.sha256(name.encode()).hexdigest()[:12]}"


def text_literal(text: str) -> str:
    """Encode an arbitrary string as a SQL literal."""
    is_safe = re.fullmatch(r"[\w /.:+-]*", text)
    return f"'{text}'" if is_safe else f"string(X'{text.encode().hex()}')"


def is_in_literals(
    expr: str, values: Iterable[str], data_type: DataType = STRING
) -> str:
    """Build a SQL predicate that checks whether ``expr`` is in ``values`` cast to ``data_type``."""
    literals = map(text_literal, sorted(values))
    if data_type != STRING:
        literals = (
            f"CAST({literal} AS {data_type.simpleString()})" for literal in literals
        )
    in_list = ", ".join(literals)
    return f"{expr} IN ({in_list})" if in_list else "false"


def is_well_formed(text: str, data_type: DataType) -> str:
    """Build SQL that checks if all of ``text`` is a valid scalar ``data_type``. Nulls propagate."""
    matches_pattern = rf"{text} RLIKE r'\A{_TYPE_PATTERNS[data_type]}\z'"
    if data_type in (DATE, TIMESTAMP_NTZ):
        return f"({matches_pattern} AND ({text} IS NULL OR try_cast({text} AS DATE) IS NOT NULL))"
    return f"({matches_pattern})"


def parse(text: str, data_type: DataType) -> str:
    """Build SQL to recursively parse ``text`` as ``data_type``. Malformed leaves become null."""
    if data_type == to_string_type(data_type):
        return text
    if isinstance(data_type, ArrayType):
        return f"transform({text}, entry -> {parse('entry', data_type.elementType)})"
    if isinstance(data_type, StructType):
        fields = ", ".join(
            f"{parse(f'{text}.{quote(f.name)}', f.dataType)} AS {quote(f.name)}"
            for f in data_type
        )
        return f"CASE WHEN {text} IS NOT NULL THEN struct({fields}) END"
    cast_expr = (
        _parse_utc_timestamp(text)
        if data_type == TIMESTAMP_NTZ
        else f"try_cast({text} AS {data_type.simpleString()})"
    )
    return f"CASE WHEN {is_well_formed(text, data_type)} THEN {cast_expr} END"


def parse_columns(df: DataFrame, target_schema: StructType) -> DataFrame:
    """Parse string-typed columns to their ``target_schema`` types, leaving the rest unchanged."""
    target_types = {field.name: field.dataType for field in target_schema}
    return df.selectExpr(
        *(
            (
                f"{parse(quote(field.name), target_types[field.name])} AS {quote(field.name)}"
                if field.name in target_types
                and field.dataType == to_string_type(field.dataType)
                else quote(field.name)
            )
            for field in df.schema.toNullable()
        )
    )


def _parse_utc_timestamp(text: str) -> str:
    offset = f"try_cast(right({text}, 5) AS INT)"
    offset_minutes = f"({offset} DIV 100) * 60 + {offset} % 100"
    return f"timestampadd(MINUTE, -({offset_minutes}), try_cast(left({text}, 19) AS TIMESTAMP_NTZ))"
