"""Load objects from saved API responses without a fixed schema."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, to_json

from adloom.operators.accounts import route_to_tenants
from adloom.operators.keyed import null_safe_join, latest_per_key
from adloom.operators.snapshots import OBJECT_KEY, IncompleteLookupsError
from adloom.plans.api_reports import quarantine_calls
from adloom.runtime import (
    broadcast_if_small,
    materialize,
    run_concurrently,
    scratch_scope,
    stage_dataframe,
)
from adloom.schemas import VARIANT_MAP
from adloom.sinks.facts import FACT_VERSION_COLUMNS, quarantine
from adloom.sinks.flat import FlatTables, leaves
from adloom.sinks.warehouse import Warehouse
from adloom.sources.lookups import BatchFetcher, batch_ids
from adloom.sources.responses import replay

LISTED_ENTITIES = ("campaigns", "ad_sets", "ads", "ad_creatives")
TABLE_PREFIX = "api"
REJECTS_TABLE = "objects_without_id"


@scratch_scope()
def sync_open_objects(
    warehouse: Warehouse,
    tenants: DataFrame,
    responses: DataFrame,
    fetch_batches: BatchFetcher,
    entities: Sequence[str] = LISTED_ENTITIES,
    strict: bool = False,
) -> FlatTables:
    """Overwrite each tenant's flat tables with its account's latest successful listings.

    Existing rows are kept where no listing succeeded. Objects are enriched via ``fetch_batches``:
    each non-null lookup field except ``id`` replaces the object's field entirely, with no deep
    merge. With ``strict``, a missing lookup result raises ``IncompleteLookupsError`` before
    anything is written.
    """
    tenant_responses = responses.join(
        broadcast_if_small(tenants.select("account_id")), "account_id", "left_semi"
    )
    listings = replay(
        tenant_responses.filter(col("edge").isin(list(entities))), VARIANT_MAP
    )
    successful_calls = listings.calls.filter("succeeded").groupBy("account_id", "edge")
    latest_runs = broadcast_if_small(
        successful_calls.agg(F.max("load_seq").alias("load_seq"))
    )
    records = (
        listings.records()
        .join(latest_runs, latest_runs.columns, "left_semi")
        .selectExpr(
            "account_id",
            "edge AS entity",
            "string(record['id']) AS id",
            *FACT_VERSION_COLUMNS,
            "record",
        )
    )
    valid_df = records.filter("id IS NOT NULL")
    lookup_results = fetch_batches(batch_ids(valid_df)).selectExpr(
        *OBJECT_KEY, "record AS answer"
    )
    objects = latest_per_key(valid_df, ["entity", *OBJECT_KEY], FACT_VERSION_COLUMNS)
    objects = stage_dataframe(
        null_safe_join(objects, lookup_results, OBJECT_KEY, "left"), "objects"
    )
    if strict and (
        example := objects.filter("answer IS NULL").select(*OBJECT_KEY).first()
    ):
        raise IncompleteLookupsError(
            f"no lookup of object {example.id} in account {example.account_id}"
        )

    use_lookup_value = "name != 'id' AND answer[name] IS NOT NULL AND NOT is_variant_null(answer[name])"
    fields = objects.selectExpr(
        "*",
        "explode(array_union(map_keys(record), coalesce(map_keys(answer), array()))) AS name",
    ).selectExpr(
        "entity",
        *OBJECT_KEY,
        "answer IS NOT NULL AS enriched",
        "name AS path",
        f"if({use_lookup_value}, answer[name], record[name]) AS node",
    )
    tenant_entities = materialize(
        route_to_tenants(
            latest_runs.selectExpr("account_id", "edge AS entity"), tenants
        )
    )
    rejected_df = (
        records.filter("id IS NULL").drop("id").withColumn("record", to_json("record"))
    )
    tables = FlatTables(warehouse, TABLE_PREFIX)
    run_concurrently(
        warehouse.spark,
        lambda: tables.replace(leaves(fields), tenant_entities),
        lambda: quarantine(
            warehouse, REJECTS_TABLE, route_to_tenants(rejected_df, tenants)
        ),
        lambda: quarantine_calls(warehouse, tenants, listings.failed_calls()),
    )
    return tables
