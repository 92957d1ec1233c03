"""Look up API objects by ID: accounts individually, and all other objects in batches."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, from_json, monotonically_increasing_id
from pyspark.sql.types import MapType

from adloom.operators.keyed import null_safe_join, latest_per_key
from adloom.schemas import INT, VARIANT_MAP, STRING, struct, string_struct
from adloom.sources.fetch import Fetcher
from adloom.sources.requests import LOOKUP_EDGE, batch_requests, lookup_requests
from adloom.sources.responses import replay

# Error code for a response that contains neither the requested object nor an API error.
UNREADABLE_ERROR_CODE = -1
BATCH_SIZE = 50

# Maps batches, each an ``account_id`` and a list of ``ids``, to one row per returned object:
# its ``account_id``, its ``id`` and its fields in the schemaless map ``record``.
BatchFetcher = Callable[[DataFrame], DataFrame]


def batch_ids(objects: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Group each account's distinct IDs into string arrays ``ids`` of at most ``batch_size``.

    IDs are batched within each partition, so a large account is not collected into one task.
    """
    ids = objects.selectExpr("account_id", "string(id) AS id").distinct()
    batch_number = expr(f"monotonically_increasing_id() DIV {batch_size:d}")
    numbered_df = ids.sortWithinPartitions("account_id", "id").withColumn(
        "batch", batch_number
    )
    batches = numbered_df.groupBy("account_id", "batch").agg(
        expr("sort_array(collect_list(id)) ids")
    )
    return batches.drop("batch")


def make_replay_lookup_fetcher(responses: DataFrame) -> BatchFetcher:
    """Create a fetcher that replays each object's latest lookup record from ``api_responses``."""

    def fetch(batches: DataFrame) -> DataFrame:
        key = ["account_id", "id"]
        saved_df = replay(
            responses.filter(col("edge") == LOOKUP_EDGE), VARIANT_MAP
        ).records()
        requested_ids = batches.selectExpr("account_id", "explode(ids) AS id")
        matched_df = null_safe_join(
            saved_df.withColumnRenamed("object_id", "id"),
            requested_ids,
            key,
            "left_semi",
        )
        return latest_per_key(matched_df, key, ["load_seq", "record_id", "record_pos"])

    return fetch


def make_live_lookup_fetcher(fields: Sequence[str], fetcher: Fetcher) -> BatchFetcher:
    """Create a fetcher that requests ``fields`` from the API, with one request per batch.

    Objects missing from the response are returned with a null ``record`` and an ``error_code``.
    """

    def fetch(batches: DataFrame) -> DataFrame:
        latest_attempts = latest_per_key(
            fetcher(batch_requests(batches, fields)), ["request_id"], ["record_id"]
        )
        lookups = latest_attempts.select(
            "account_id",
            from_json("body", MapType(STRING, VARIANT_MAP)).alias("by_id"),
            from_json("body", struct(error=struct(code=INT)))["error"]["code"].alias(
                "code"
            ),
            expr("split(get_json_object(params, '$.ids'), ',') AS ids"),
        ).selectExpr("*", "explode(ids) AS id")
        return lookups.selectExpr(
            "account_id",
            "id",
            "by_id[id] AS record",
            f"if(by_id[id] IS NULL, coalesce(code, {UNREADABLE_ERROR_CODE}), NULL) AS error_code",
        )

    return fetch


def look_up_objects(
    objects: DataFrame, fields: Sequence[str], fetcher: Fetcher
) -> DataFrame:
    """Fetch ``fields`` or an ``error_code`` for each ``account_id`` and ``id`` in ``objects``.

    The ID is returned as a string.
    """
    requests = lookup_requests(objects, fields)
    latest_attempts = latest_per_key(fetcher(requests), ["request_id"], ["record_id"])
    parsed_body = from_json(
        "body", struct(string_struct("id", *fields), error=struct(code=INT))
    )
    responses = latest_attempts.select("request_id", parsed_body.alias("answer"))
    return requests.join(responses, "request_id", "left").selectExpr(
        "account_id",
        "path AS id",
        f"if(answer.id IS NULL, coalesce(answer.error.code, {UNREADABLE_ERROR_CODE}), NULL) AS error_code",
        *(f"answer.{name}" for name in fields),
    )


def fetch_accessible_accounts(tenants: DataFrame, fetcher: Fetcher) -> DataFrame:
    """Build the ``ad_accounts`` table from the client accounts whose API lookup succeeds."""
    account_ids = tenants.selectExpr("replace(account_id, 'act_', '') AS account_id")
    valid_ids = account_ids.filter(r"account_id RLIKE r'\A[0-9]+\z'")
    lookups = look_up_objects(
        valid_ids.selectExpr("*", "'act_' || account_id id"), ["timezone_name"], fetcher
    )
    return lookups.filter("error_code IS NULL").select(
        monotonically_increasing_id().alias("list_pos"),
        "id",
        "account_id",
        col("timezone_name").alias("time_zone"),
    )
