"""Load reports from saved API responses: custom fields, additional levels and gap backfills.

Each load writes rejected records to ``<table>_record_rejects`` and quarantines failed or unusable
calls in ``calls_set_aside``.
"""

import logging
import re
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    add_months,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    when,
)

from adloom.audits.destination import coverage_gaps
from adloom.functions.numbers import sum_columns
from adloom.operators.accounts import route_to_tenants
from adloom.operators.incremental import LoadPolicy, report_windows
from adloom.operators.keyed import union_all
from adloom.operators.validation import IS_REJECTED, report_fields
from adloom.plans.facts import FactLoad
from adloom.plans.journal import Journal
from adloom.plans.views import publish_metric_views
from adloom.runtime import (
    broadcast_if_small,
    listed,
    materialize,
    map_concurrently,
    scratch_scope,
    stage_dataframe,
)
from adloom.schemas import REPORT_SCHEMA
from adloom.sinks.facts import FACT_TABLE, FactTable
from adloom.sinks.warehouse import Warehouse
from adloom.sources.responses import (
    CALL_KEY,
    validate_replay_records,
    get_latest_daily_reports,
    replay_reports,
)
from adloom.vocabulary import HIERARCHY_IDS, LEVELS, RETENTION_MONTHS

log = logging.getLogger(__name__)

QUARANTINE_TABLE = "calls_set_aside"

_REQUEST_DAY_KEY = ["account_id", "since_date"]


def quarantine_calls(
    warehouse: Warehouse,
    tenants: DataFrame,
    calls: DataFrame,
    reason: Column | str = "failed",
) -> None:
    """Idempotently append each tenant's ``calls`` and their ``reason`` to the quarantine table."""
    tenant_calls = materialize(
        route_to_tenants(calls.select(*CALL_KEY, lit(reason).alias("reason")), tenants)
    )
    warehouse.table(QUARANTINE_TABLE, tenant_calls.schema).append_new(
        tenant_calls, ["client_id", *CALL_KEY]
    )


@scratch_scope()
def sync_report_fields(
    warehouse: Warehouse,
    tenants: DataFrame,
    responses: DataFrame,
    policy: LoadPolicy,
    fields: Sequence[str],
) -> FactTable:
    """Load each tenant's pending days into the fact table, adding a column per extra field.

    Each day uses its latest saved report. If any of these failed, the tenant is logged and
    skipped, so its cursor does not advance and the next run retries the same days.
    """
    extra_fields = [
        name for name in report_fields(fields) if name not in REPORT_SCHEMA.names
    ]
    reserved_names = {
        *CALL_KEY,
        "client_id",
        "record_id",
        "record_pos",
        "pos",
        "bad_fields",
    }
    if invalid_fields := [
        name
        for name in extra_fields
        if name in reserved_names or not re.fullmatch("[a-z0-9_]+", name)
    ]:
        raise ValueError(f"not usable as report fields: {', '.join(invalid_fields)}")
    if policy.step_days != 1:
        raise ValueError(
            "the fact table holds single days; load longer periods by level"
        )
    load = FactLoad(FactTable(warehouse, further_fields=extra_fields), policy)
    runs = materialize(load.plan(tenants))
    windows = report_windows(runs, policy).filter("in_capped_run")
    days = materialize(windows.select("client_id", *_REQUEST_DAY_KEY))
    reports = replay_reports(get_latest_daily_reports(responses, days), extra_fields)

    quarantine_calls(warehouse, tenants, reports.failed_calls())
    failed_tenants = materialize(
        days.join(reports.failed_calls(), _REQUEST_DAY_KEY)
        .select("client_id")
        .distinct()
    )
    for tenant in listed(failed_tenants):
        log.warning("%s: a report call failed, so nothing was loaded", tenant.client_id)
    days_to_load = broadcast_if_small(
        days.join(failed_tenants, "client_id", "left_anti")
    )
    active_runs = load.save_plan(
        materialize(runs.join(failed_tenants, "client_id", "left_anti"))
    )
    load.finish(
        load.write_judged(
            active_runs,
            validate_replay_records(reports).join(days_to_load, _REQUEST_DAY_KEY),
        )
    )
    return load.facts


@scratch_scope()
def sync_levels(
    warehouse: Warehouse, tenants: DataFrame, responses: DataFrame
) -> dict[tuple[str, int], FactTable]:
    """Merge all saved reports into one table per grain (report level and period length in days).

    Reach is non-additive, and including coarser rows would double-count spend. Grains are
    therefore stored separately, and only daily ad-level rows go to the fact table behind the
    views. Tenant cursors advance in each table's journal after its rows are written.
    """
    reports = replay_reports(responses)
    is_known_level = col("report_level").isin(*LEVELS)
    rejected_calls = reports.calls.filter(
        ~(is_known_level & col("succeeded")).eqNullSafe(True)
    )
    quarantine_calls(
        warehouse,
        tenants,
        rejected_calls,
        when(is_known_level, "failed").otherwise("no_such_level"),
    )

    id_cols = {name: _hierarchy_id_for_level(name) for name in HIERARCHY_IDS}
    period_days = expr("datediff(until_date, since_date) + 1")
    records = route_to_tenants(
        validate_replay_records(reports).filter(is_known_level), tenants
    )
    normalized_df = records.withColumns(
        {**id_cols, "period_days": greatest(period_days, lit(1))}
    )
    validated_df = stage_dataframe(
        normalized_df.sortWithinPartitions("report_level", "period_days"),
        "level_records",
    )

    def load_grain(grain: tuple[str, int]) -> FactTable:
        table_name = (
            FACT_TABLE if grain == ("ad", 1) else "{}_{}_{}d".format(FACT_TABLE, *grain)
        )
        facts = FactTable(warehouse, table_name)
        grain_df = validated_df.filter(
            "report_level = '{}' AND period_days = {}".format(*grain)
        )
        Journal(warehouse, table_name).advance_cursors(
            facts.load(grain_df.drop("period_days"))
        )
        return facts

    grains = map(
        tuple, listed(validated_df.select("report_level", "period_days").distinct())
    )
    tables = map_concurrently(warehouse.spark, load_grain, sorted({("ad", 1), *grains}))
    publish_metric_views(warehouse)
    return tables


def repair_gaps(
    facts: FactTable, tenants: DataFrame, responses: DataFrame, as_of: date
) -> DataFrame:
    """Backfill missing days in each tenant's history, within the API's retention period.

    Existing rows and cursors are unchanged, and each day is loaded independently. Returns one row
    per client and day with its ``outcome`` (``filled``, ``empty``, ``failed`` or ``unanswered``)
    and its row count, impressions and spend after the load.
    """
    today = lit(as_of)
    start_date = greatest("gap_start", add_months(today, -RETENTION_MONTHS))
    end_date = least("gap_end", today)
    gaps = (
        coverage_gaps(facts.read())
        .filter(start_date <= end_date)
        .join(tenants, "client_id")
    )
    day = explode(sequence(start_date, end_date)).alias("since_date")
    missing_days = materialize(gaps.select("client_id", "account_id", day))
    reports = replay_reports(get_latest_daily_reports(responses, missing_days))
    quarantine_calls(facts.warehouse, tenants, reports.failed_calls())
    gap_records = validate_replay_records(reports).join(
        broadcast_if_small(missing_days), _REQUEST_DAY_KEY
    )
    affected_partitions = facts.load(stage_dataframe(gap_records, "gap_records"))

    facts_by_day = facts.read(affected_partitions).groupBy("client_id", "date_start")
    totals = facts_by_day.agg(
        expr("count(*) AS row_count"), *sum_columns("impressions", "spend")
    )
    call_results = missing_days.join(reports.calls, _REQUEST_DAY_KEY, "left")
    call_results = call_results.withColumnRenamed("since_date", "date_start")
    return call_results.join(totals, ["client_id", "date_start"], "left").selectExpr(
        "client_id",
        "date_start",
        """CASE WHEN succeeded IS NULL THEN 'unanswered'
                WHEN NOT succeeded THEN 'failed'
                WHEN row_count IS NULL THEN 'empty'
                ELSE 'filled' END AS outcome""",
        "coalesce(row_count, 0) AS row_count",
        "impressions",
        "spend",
    )


def union_level_tables(tables: dict[tuple[str, int], FactTable]) -> DataFrame:
    """Union the tables returned by ``sync_levels``, adding ``report_level`` and ``period_days``."""
    return union_all(
        facts.read().withColumns({"report_level": lit(level), "period_days": lit(days)})
        for (level, days), facts in tables.items()
    )


def _hierarchy_id_for_level(name: str) -> Column:
    """Null out a hierarchy ID that does not apply to the report level, except in rejected rows."""
    levels = [level for level, ids in LEVELS.items() if name in ids]
    return when(col("report_level").isin(levels) | expr(IS_REJECTED), col(name))
