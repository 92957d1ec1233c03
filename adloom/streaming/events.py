"""Streaming jobs over the delivery log, handling duplicates and events that arrive weeks late."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from adloom.functions.events import (
    HAS_JOURNEY_KEY,
    IS_CLICK,
    IS_CONVERSION,
    IS_IMPRESSION,
    JOURNEY_KEY,
)
from adloom.operators.keyed import null_safe_join, latest_per_key, union_all
from adloom.reports.attribution import MAX_WINDOW_DAYS, last_touches
from adloom.runtime import run_concurrently, stage_join_side, staging
from adloom.schemas import (
    DATE,
    INPUT_SCHEMAS,
    INT,
    LONG,
    TIMESTAMP_NTZ,
    STRING,
    SUM_DECIMAL,
    pick,
    struct,
)
from adloom.sinks.warehouse import Warehouse
from adloom.streaming.job import StreamJob

_EVENT_SCHEMA = INPUT_SCHEMAS["ad_events"]
_HOUR_KEY_SCHEMA = struct(account_id=STRING, campaign_id=LONG, hour_start=TIMESTAMP_NTZ)
_HOURLY_TOTALS = {
    "impressions": f"bigint({IS_IMPRESSION})",
    "clicks": f"bigint({IS_CLICK})",
    "conversions": f"bigint({IS_CONVERSION})",
    "spend": "amount",
}
_ATTRIBUTION_SCHEMA = struct(
    event_id=LONG,
    event_type=STRING,
    touch_event_id=LONG,
    touch_type=STRING,
    touch_ad_id=LONG,
    window_days=INT,
)
_ATTRIBUTION_PRIORITY = ("touch_type = 'click'", "touch_ts", "touch_event_id")


class HourlyDelivery(StreamJob):
    """Aggregate delivery, conversions and spend per campaign and hour, counting each event once.

    Processed events are logged, partitioned by event date. Duplicates share a date, so
    deduplication scans only the batch's partitions, and the batch's IDs are broadcast to avoid
    shuffling the log. Log entries and totals record the ID of the batch that wrote them, which
    makes batch replays idempotent.
    """

    name = "hourly_delivery"
    source = "ad_events"
    columns = ("event_id", "ts", "account_id", "campaign_id", "event_type", "amount")

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        metadata_schema = struct(batch_id=LONG, day=DATE)
        event_schema = struct(
            _HOUR_KEY_SCHEMA,
            pick(_EVENT_SCHEMA, "event_id", "event_type", "amount"),
            metadata_schema,
        )
        totals_schema = struct(
            _HOUR_KEY_SCHEMA,
            impressions=LONG,
            clicks=LONG,
            conversions=LONG,
            spend=SUM_DECIMAL,
        )
        self._counted = warehouse.table(f"{self.name}_events", event_schema, ["day"])
        self._totals = warehouse.table(
            self.name, struct(totals_schema, metadata_schema), ["day"]
        )

    def prepare(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            "event_id",
            "account_id",
            "campaign_id",
            "timestampadd(HOUR, hour(ts), CAST(to_date(ts) AS TIMESTAMP_NTZ)) AS hour_start",
            "event_type",
            "amount",
            "to_date(ts) AS day",
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        partitions = self._counted.partitions_of(batch_df)
        events_df = batch_df.distinct().withColumn("batch_id", lit(batch_id))
        self._counted.append_new(events_df, ["event_id"])

        group_keys = [*_HOUR_KEY_SCHEMA.names, "day"]
        is_current_batch = f"batch_id = {batch_id}"
        measure_exprs = [f"{expr} AS {name}" for name, expr in _HOURLY_TOTALS.items()]
        increments_df = (
            self._counted.read(partitions)
            .filter(is_current_batch)
            .selectExpr(*group_keys, *measure_exprs)
        )
        # On replay, a stored total written by this batch already includes the increments.
        sum_exprs = [
            f"coalesce(sum({name}) FILTER (WHERE {is_current_batch}), sum({name}), 0) AS {name}"
            for name in _HOURLY_TOTALS
        ]
        stored_df = latest_per_key(
            self._totals.read_for_rewrite(partitions), group_keys, ["batch_id"]
        )
        grouped_by_hour = union_all([stored_df, increments_df]).groupBy(*group_keys)
        self._totals.overwrite(
            grouped_by_hour.agg(
                *map(F.expr, sum_exprs), lit(batch_id).alias("batch_id")
            )
        )

    def read(self) -> DataFrame:
        return self._totals.read().drop("batch_id", "day")


class LiveAttribution(StreamJob):
    """Attribute each conversion to its highest-priority impression, revising as late events arrive.

    Each batch is attributed together with logged events from the same journeys that fall within
    the attribution window. Impressions and conversions are logged in separate partitions, as each
    is matched only to the other kind. The batch's journeys are broadcast to avoid shuffling the log.

    Attribution priority only increases: from none to a view to a click, and to later touches. Only
    higher-priority rows are appended to ``<name>_revisions``, and the view ``<name>`` selects the
    highest. This tolerates reordered and replayed batches, and a crash cannot corrupt stored rows.
    """

    name = "attributed_conversions"
    source = "ad_events"
    columns = ("event_id", "event_type", "ts", *JOURNEY_KEY, "ad_id")

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        event_schema = struct(pick(_EVENT_SCHEMA, *self.columns), kind=STRING, day=DATE)
        self._log = warehouse.table(
            f"{self.name}_events", event_schema, ["kind", "day"]
        )
        revision_schema = struct(_ATTRIBUTION_SCHEMA, touch_ts=TIMESTAMP_NTZ, day=DATE)
        self._revisions = warehouse.table(
            f"{self.name}_revisions", revision_schema, ["day"]
        )
        best_revision_expr = f"max_by(struct({', '.join(_ATTRIBUTION_SCHEMA.names)}), struct({', '.join(_ATTRIBUTION_PRIORITY)}))"
        warehouse.spark.sql(
            f"CREATE OR REPLACE VIEW {warehouse.qualified(self.name)} AS SELECT best.* "
            f"FROM (SELECT {best_revision_expr} AS best FROM {self._revisions.name} GROUP BY event_id)"
        )

    def prepare(self, df: DataFrame) -> DataFrame:
        relevant_df = df.filter(
            f"{IS_CONVERSION} OR ({IS_IMPRESSION} AND {HAS_JOURNEY_KEY})"
        )
        kind_expr = f"if({IS_IMPRESSION}, 'shown', 'converted') AS kind"
        return relevant_df.selectExpr(*self.columns, kind_expr, "to_date(ts) AS day")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        related_df = self.logged_within_reach(batch_df.filter(HAS_JOURNEY_KEY))
        with staging(batch_df.unionByName(related_df), "journeys") as journeys_df:
            run_concurrently(
                self.warehouse.spark,
                lambda: self._revise(journeys_df),
                lambda: self._log.append(batch_df.filter(HAS_JOURNEY_KEY)),
            )

    def read(self) -> DataFrame:
        return self.warehouse.spark.table(self.warehouse.qualified(self.name))

    def logged_within_reach(self, incoming_df: DataFrame) -> DataFrame:
        """Return logged impressions that may match an incoming conversion, and vice versa."""
        day_offsets = f"explode(sequence(0, {MAX_WINDOW_DAYS})) AS days"
        partitions_df = (
            incoming_df.select("kind", "day")
            .distinct()
            .selectExpr("*", day_offsets)
            .selectExpr(
                "if(kind = 'shown', 'converted', 'shown') AS kind",
                "date_add(day, if(kind = 'shown', days, -days)) AS day",
            )
        )
        time_ranges_df = incoming_df.groupBy(*JOURNEY_KEY).agg(
            *(
                F.expr(
                    f"{agg_func}(ts) FILTER (WHERE kind = '{kind}') AS {agg_func}_{kind}"
                )
                for kind in ("shown", "converted")
                for agg_func in ("min", "max")
            )
        )
        window = f"INTERVAL {MAX_WINDOW_DAYS} DAYS"
        is_in_window = f"""if({IS_IMPRESSION},
                              ts BETWEEN min_converted - {window} AND max_converted,
                              ts BETWEEN min_shown AND max_shown + {window})"""
        logged_df = self._log.read(self._log.partitions_of(partitions_df))
        related_df = null_safe_join(
            logged_df, stage_join_side(time_ranges_df, "journey_spans"), JOURNEY_KEY
        )
        return related_df.filter(is_in_window).select(*incoming_df.columns)

    def _revise(self, events_df: DataFrame) -> None:
        conversions_df = events_df.filter(IS_CONVERSION).select(
            "event_id", "event_type", "day"
        )
        matched_df = last_touches(events_df).filter("touch IS NOT NULL")
        attributed_df = matched_df.selectExpr(
            "event_id",
            "event_type",
            "touch.event_id AS touch_event_id",
            "touch.event_type AS touch_type",
            "touch.ad_id AS touch_ad_id",
            "window_days",
            "touch.ts AS touch_ts",
            "to_date(ts) AS day",
        )
        best_attribution_df = latest_per_key(
            union_all([attributed_df, conversions_df]),
            ["event_id"],
            _ATTRIBUTION_PRIORITY,
        )
        with staging(best_attribution_df, "credits") as revisions_df:
            self._revisions.append_new(
                revisions_df, ["event_id"], _ATTRIBUTION_PRIORITY
            )
