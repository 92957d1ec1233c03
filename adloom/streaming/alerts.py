"""Streaming alerts for campaigns whose reported spend exceeds their daily budget."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, greatest

from adloom.dashboards.budgets import get_current_budgets
from adloom.functions.dates import truncate_date
from adloom.operators.keyed import null_safe_join, latest_per_key
from adloom.operators.timelines import Timelines
from adloom.operators.validation import get_valid_reports
from adloom.runtime import stage_dataframe, staging
from adloom.schemas import (
    DATE,
    LANDING_METADATA_SCHEMA,
    LONG,
    REPORT_SCALAR_SCHEMA,
    STRING,
    SUM_DECIMAL,
    pick,
    struct,
)
from adloom.sinks.warehouse import Warehouse
from adloom.streaming.job import StreamJob
from adloom.vocabulary import FACT_KEY

_ACCOUNT_FACT_KEY = ("account_id", *FACT_KEY)
_CAMPAIGN_DAY_KEY = ("account_id", "campaign_id", "date_start")
_VERSION_COLUMNS = ("load_seq", "record_id")
_ALERT_SCHEMA = struct(
    account_id=STRING,
    campaign_id=LONG,
    date_start=DATE,
    record_id=LONG,
    budget=SUM_DECIMAL,
    known_spend=SUM_DECIMAL,
)


class BudgetAlerts(StreamJob):
    """Emit one alert per campaign and day, identifying the first row that put spend over budget.

    ``budgets_df`` has ``account_id``, ``campaign_id`` and ``budget``. Rows must arrive in
    ``record_id`` order. Alerts are written before the spend they are derived from, so they
    already exist if a batch is replayed after its spend was stored.
    """

    name = "budget_alerts"
    source = "landed_insights"
    columns = (*LANDING_METADATA_SCHEMA.names, *REPORT_SCALAR_SCHEMA.names)

    def __init__(self, warehouse: Warehouse, budgets_df: DataFrame):
        super().__init__(warehouse)
        self._budgets = budgets_df
        spend_schema = struct(
            LANDING_METADATA_SCHEMA,
            pick(REPORT_SCALAR_SCHEMA, *FACT_KEY, "spend"),
            period=DATE,
        )
        self._spend = warehouse.table(
            f"{self.name}_spend", spend_schema, ["account_id", "period"]
        )
        self._alerts = warehouse.table(
            self.name, struct(_ALERT_SCHEMA, period=DATE), ["period"]
        )

    @classmethod
    def of_campaigns(
        cls, warehouse: Warehouse, campaigns_df: DataFrame
    ) -> "BudgetAlerts":
        """Create a job from a snapshot of the current daily budgets in ``campaigns_df``."""
        budgets_df = get_current_budgets(campaigns_df, "daily_budget", "campaign_id")
        return cls(warehouse, stage_dataframe(budgets_df, "budgets"))

    def prepare(self, df: DataFrame) -> DataFrame:
        period = truncate_date("date_start", self.warehouse.grain)
        spend_df = get_valid_reports(df).withColumn("period", period).fillna(0, "spend")
        return spend_df.select(*self._spend.schema.names)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        campaign_key = ["account_id", "campaign_id"]
        budgeted_df = null_safe_join(batch_df, self._budgets, campaign_key, "left_semi")
        with staging(budgeted_df.distinct(), "watched") as incoming_df:
            stored_df = self._spend.read_for_rewrite(
                self._spend.partitions_of(incoming_df)
            )
            running_spend_df = _compute_running_spend(
                latest_per_key(stored_df, _ACCOUNT_FACT_KEY, _VERSION_COLUMNS),
                incoming_df,
            )
            over_budget_df = null_safe_join(
                running_spend_df, self._budgets, campaign_key
            ).filter("known_spend > budget")
            with staging(
                latest_per_key(over_budget_df, _CAMPAIGN_DAY_KEY, ["-record_id"]),
                "alerts",
            ) as alerts_df:
                self._alerts.append_new(alerts_df, _CAMPAIGN_DAY_KEY)
            self._spend.merge(incoming_df, _ACCOUNT_FACT_KEY, _VERSION_COLUMNS)

    def read(self) -> DataFrame:
        return self._alerts.read().select(*_ALERT_SCHEMA.names)


def _compute_running_spend(stored_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Compute the campaign's daily ``known_spend`` after each row that adds or supersedes a fact.

    Each such row adjusts the running total by its delta from the fact's previous latest version.
    """
    version_expr = "struct(load_seq, record_id, spend)"
    versions_df = Timelines(incoming_df, _ACCOUNT_FACT_KEY).with_preceding(
        null_safe_join(
            incoming_df,
            stored_df.selectExpr(*_ACCOUNT_FACT_KEY, f"{version_expr} AS kept"),
            _ACCOUNT_FACT_KEY,
            "left",
        ),
        order=["record_id"],
        highest={"earlier": version_expr},
    )
    deltas_df = (
        versions_df.withColumn("newest", greatest("kept", "earlier"))
        .filter(f"newest IS NULL OR {version_expr} > newest")
        .withColumn("change", expr("spend - coalesce(newest.spend, 0)"))
    )
    running_deltas_df = Timelines(incoming_df, _CAMPAIGN_DAY_KEY).with_preceding(
        deltas_df, order=["record_id"], total={"earlier_changes": "change"}
    )
    opening_spend_df = stored_df.groupBy(*_CAMPAIGN_DAY_KEY).agg(
        expr("sum(spend) AS opening")
    )
    known_spend = expr("coalesce(opening, 0) + earlier_changes + change")
    return null_safe_join(
        running_deltas_df, opening_spend_df, _CAMPAIGN_DAY_KEY, "left"
    ).select(
        *_CAMPAIGN_DAY_KEY, "period", "record_id", known_spend.alias("known_spend")
    )
