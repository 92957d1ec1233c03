"""Streaming jobs over landed listings: current ad snapshots and a feed of new leads."""

from pyspark.sql import DataFrame

from adloom.functions.parsing import parse_columns
from adloom.functions.text import first_answer
from adloom.operators.accounts import route_to_tenants
from adloom.operators.keyed import latest_per_key
from adloom.operators.snapshots import OBJECT_KEY, get_latest_runs, get_snapshot_rows
from adloom.runtime import materialize, staging
from adloom.schemas import (
    ENTITY_SCHEMAS,
    LANDING_METADATA_SCHEMA,
    LONG,
    STRING,
    pick,
    struct,
)
from adloom.sinks.warehouse import Warehouse
from adloom.streaming.job import StreamJob


class CurrentSnapshots(StreamJob):
    """Keep each account's objects in sync with its latest snapshot, regardless of arrival order.

    Each account's latest run is tracked in a separate table. An empty snapshot leaves no rows
    to identify its run, and an older snapshot that arrives late must not repopulate the account.
    """

    source = "ads"

    def __init__(self, warehouse: Warehouse, entity: str = source):
        super().__init__(warehouse)
        self.source = entity
        self.name = f"current_{entity}"
        schema = struct(LANDING_METADATA_SCHEMA, ENTITY_SCHEMAS[entity])
        self._objects = warehouse.table(self.name, schema, ["account_id"])
        self._runs = warehouse.table(
            f"{self.name}_runs", struct(account_id=STRING, load_seq=LONG)
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        runs_df = materialize(get_latest_runs(batch_df))
        self._runs.append(runs_df.hint("rebalance"))
        partitions = self._objects.partitions_of(runs_df)
        incoming_df = parse_columns(batch_df, ENTITY_SCHEMAS[self.source])
        combined_df = self._objects.read_for_rewrite(partitions).unionByName(
            incoming_df
        )
        self._objects.replace(
            get_snapshot_rows(combined_df, get_latest_runs(self._runs.read())),
            partitions,
        )

    def read(self) -> DataFrame:
        return self._objects.read()


class NewLeads(StreamJob):
    """Append the first landed version of each lead to its tenants' feeds exactly once."""

    name = "lead_feed"
    source = "leads"

    def __init__(self, warehouse: Warehouse, tenants: DataFrame):
        super().__init__(warehouse)
        self._tenants = tenants
        lead_schema = struct(
            struct(id=LONG, record_id=LONG),
            pick(ENTITY_SCHEMAS["leads"], "ad_id", "form_id", "created_time"),
            email=STRING,
        )
        self._fields = lead_schema.names
        self._feed = warehouse.table(
            self.name, struct(lead_schema, client_id=STRING), ["client_id"]
        )

    def prepare(self, df: DataFrame) -> DataFrame:
        leads_df = parse_columns(df.filter("id IS NOT NULL"), ENTITY_SCHEMAS["leads"])
        return leads_df.withColumn("email", first_answer("email")).select(
            "account_id", *self._fields
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        first_versions_df = route_to_tenants(
            latest_per_key(batch_df, OBJECT_KEY, ["-record_id"]), self._tenants
        )
        with staging(first_versions_df, "leads") as leads_df:
            self._feed.append_new(leads_df, ["client_id", "id"])

    def read(self) -> DataFrame:
        return self._feed.read().select("client_id", *self._fields)
