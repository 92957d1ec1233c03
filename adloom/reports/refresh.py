"""A stored daily report, refreshed incrementally by reloading only its lookback window."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from adloom.functions.events import (
    EVENT_DATE_EXPR,
    IS_CLICK,
    IS_IMPRESSION,
    deduplicate_events,
)
from adloom.operators.keyed import null_safe_join
from adloom.runtime import staging
from adloom.schemas import DATE, INT, LONG, STRING, SUM_DECIMAL, struct
from adloom.sinks.warehouse import Warehouse
from adloom.vocabulary import FACT_KEY, HIERARCHY_IDS

_KEY = ("account_id", *FACT_KEY)
_ROW_SCHEMA = struct(
    account_id=STRING,
    **dict.fromkeys(HIERARCHY_IDS, LONG),
    date_start=DATE,
    load_no=INT,
    impressions=LONG,
    clicks=LONG,
    spend=SUM_DECIMAL,
    events=LONG,
)


class StoredDailyReport:
    """Impressions, clicks and spend per ad and day, with each row tagged by its load number."""

    def __init__(self, warehouse: Warehouse, name: str = "daily_delivery"):
        self._table = warehouse.table(name, _ROW_SCHEMA, ["date_start"])

    def load(self, events: DataFrame, load_no: int = 1) -> None:
        """Run the initial full load from ``events``, overwriting the table."""
        self._table.overwrite(self._report(events, load_no))

    def refresh(
        self, events: DataFrame, load_no: int, cursor: date, lookback_days: int = 7
    ) -> None:
        """Recompute the report from ``lookback_days`` before ``cursor`` onward and upsert it."""
        start_date = cursor - timedelta(days=lookback_days)
        recent_events = events.filter(f"ts >= TIMESTAMP_NTZ '{start_date}'")
        with staging(self._report(recent_events, load_no), "recent_days") as report:
            self._table.merge(report, _KEY, ["load_no"])

    def with_missed_events(self, events: DataFrame) -> DataFrame:
        """Return stored rows with a count of ``events`` that arrived too late for the lookback."""
        event_keys = deduplicate_events(
            events, "account_id", *HIERARCHY_IDS, EVENT_DATE_EXPR
        )
        joined_df = null_safe_join(
            self._table.read(), event_keys.groupBy(*_KEY).count(), _KEY, "left"
        )
        missed_expr = "coalesce(count, events) - events AS missed_events"
        return joined_df.selectExpr(*_ROW_SCHEMA.names, missed_expr).drop("events")

    def _report(self, events: DataFrame, load_no: int) -> DataFrame:
        deduplicated_df = deduplicate_events(
            events,
            "account_id",
            *HIERARCHY_IDS,
            EVENT_DATE_EXPR,
            "event_type",
            "amount",
        )
        report = deduplicated_df.groupBy(*_KEY).agg(
            expr(f"count_if({IS_IMPRESSION}) AS impressions"),
            expr(f"count_if({IS_CLICK}) AS clicks"),
            expr("coalesce(sum(amount), 0) AS spend"),
            expr("count(*) AS events"),
        )
        return report.withColumn("load_no", lit(load_no))
