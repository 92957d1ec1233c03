"""Parse the API's paginated responses, ``{"data": [...], "paging": {"next": ...}}``.

An attempts table has one row per response: ``request_id``, ``page_no``, ``body`` and a
``record_id`` that increases with each attempt at the same page. Other columns pass through.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, from_json
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from adloom.functions.columns import prevent_pushdown
from adloom.operators.keyed import null_safe_join, latest_per_key
from adloom.runtime import broadcast_if_small
from adloom.schemas import STRING, struct, string_struct

PAGE_KEY = ("request_id", "page_no")

# A schemaless record; nested values remain JSON strings.
UNTYPED_RECORD = MapType(STRING, STRING)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}

# A request is complete if its valid pages are numbered 1 to n and page n has no next page.
_IS_COMPLETE = """coalesce(
    min(page_no) = 1 AND max(page_no) = count(page_no) AND NOT max_by(has_next, page_no), false
)"""


def decode_attempts(attempts: DataFrame, record_type: DataType) -> DataFrame:
    """Parse each body, adding ``records``, ``has_next``, a ``good`` flag and ``error_code``.

    A body is ``good`` if it is a complete JSON object whose ``data`` is an array of objects.
    Spark's parser stops after the first value and would accept trailing content, so the body is
    parsed as the first element of an array whose second must be a sentinel. The sentinel is the
    body's own hash, which the body cannot contain.
    """
    envelope = struct(
        entries=ArrayType(
            struct(data=ArrayType(record_type), paging=STRING, error=STRING)
        )
    )
    wrapped = expr(
        """concat('{"entries":[', body, ',{"paging":"', xxhash64(body), '"}]}')"""
    )
    parsed = prevent_pushdown(
        from_json(wrapped, struct(envelope, fault=STRING), _STRICT_JSON_OPTIONS)
    )
    body = "get(_json.entries, 0)"
    sentinel_matches = "get(_json.entries, 1).paging = string(xxhash64(body))"
    return attempts.withColumn("_json", parsed).selectExpr(
        *attempts.columns,
        f"{body}.data AS records",
        f"from_json({body}.paging, 'next STRING').next IS NOT NULL AS has_next",
        f"""(_json.fault IS NULL AND {sentinel_matches}
             AND forall({body}.data, entry -> entry IS NOT NULL)) IS TRUE AS good""",
        f"if({sentinel_matches}, from_json({body}.error, 'code DOUBLE').code, NULL) AS error_code",
    )


def filter_attempts_by_page(attempts: DataFrame, condition: Column) -> DataFrame:
    """Return attempts matching ``condition``, plus any other attempts at the same pages.

    The others may supersede the matches. They are rare, and are found without reading ``body``.
    """
    matched_df = attempts.filter(condition)
    unmatched_df = attempts.filter(~condition)
    shared_keys = unmatched_df.select(*PAGE_KEY).intersect(matched_df.select(*PAGE_KEY))
    return matched_df.unionByName(
        null_safe_join(
            unmatched_df, broadcast_if_small(shared_keys), PAGE_KEY, "left_semi"
        )
    )


def kept_pages(decoded_df: DataFrame) -> DataFrame:
    """Return the latest valid attempt per page. A failed retry never overrides a success."""
    valid_df = decoded_df.filter("good").drop("good", "error_code", "body")
    return latest_per_key(valid_df, PAGE_KEY, ["record_id"])


def complete_requests(pages: DataFrame) -> DataFrame:
    """Return each ``request_id`` with no missing pages, given the output of ``kept_pages``."""
    completeness_df = pages.groupBy("request_id").agg(
        expr(f"{_IS_COMPLETE} AS complete")
    )
    return completeness_df.filter("complete").select("request_id")


def filter_complete_request_pages(pages: DataFrame) -> DataFrame:
    """Filter the output of ``kept_pages`` to pages that belong to complete requests."""
    return null_safe_join(pages, complete_requests(pages), ["request_id"], "left_semi")


def explode_page_records(pages: DataFrame) -> DataFrame:
    """Explode ``kept_pages`` output to one row per record, with page columns and position ``pos``.

    Struct records are flattened into columns; schemaless records stay in the ``record`` map.
    """
    page_columns = [
        name for name in pages.columns if name not in ("records", "has_next")
    ]
    records = pages.selectExpr(*page_columns, "posexplode(records) AS (pos, record)")
    if isinstance(records.schema["record"].dataType, StructType):
        return records.select(*page_columns, "pos", "record.*")
    return records


def read_page_records(attempts: DataFrame, record_type: DataType) -> DataFrame:
    """Return the records from each page's latest valid attempt, even for incomplete requests."""
    return explode_page_records(kept_pages(decode_attempts(attempts, record_type)))


def summarize_request_completeness(attempts: DataFrame) -> DataFrame:
    """Count attempts, failures, valid pages and records per request, and flag complete requests."""
    outcomes = (
        decode_attempts(
            attempts.select(*PAGE_KEY, "record_id", "body"), string_struct("id")
        )
        .selectExpr(
            *PAGE_KEY, "record_id", "good", "has_next", "array_size(records) AS records"
        )
        .distinct()
    )
    pages = outcomes.groupBy(*PAGE_KEY).agg(
        expr("count(*) AS attempts"),
        expr("count_if(NOT good) AS failed_attempts"),
        expr("max_by(has_next, record_id) FILTER (WHERE good) AS has_next"),
        expr("max_by(records, record_id) FILTER (WHERE good) AS records"),
    )
    return (
        pages.withColumn(
            "page_no", expr("if(failed_attempts < attempts, page_no, NULL)")
        )
        .groupBy("request_id")
        .agg(
            expr("sum(attempts) AS attempts"),
            expr("sum(failed_attempts) AS failed_attempts"),
            expr("count(page_no) AS kept_pages"),
            expr("coalesce(sum(records), 0) AS records"),
            expr(f"{_IS_COMPLETE} AS complete"),
        )
    )
