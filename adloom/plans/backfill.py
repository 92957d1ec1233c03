"""Incremental historical backfill with a limit on the number of days per run."""

from itertools import count, islice

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, greatest, lit

from adloom.operators.incremental import LoadPolicy, rows_due, with_days_due
from adloom.operators.keyed import union_all
from adloom.operators.validation import IS_REJECTED, parse_accepted_reports
from adloom.plans.facts import FactLoad
from adloom.plans.journal import FINISHED
from adloom.runtime import (
    broadcast_if_small,
    listed,
    materialize,
    scratch_scope,
    stage_dataframe,
    staging,
)
from adloom.sinks.facts import FactTable


@scratch_scope()
def backfill(
    facts: FactTable,
    tenants: DataFrame,
    landed: DataFrame,
    policy: LoadPolicy,
    max_runs: int | None = None,
) -> DataFrame:
    """Run capped loads until all tenants reach ``policy.as_of`` or ``max_runs`` is reached.

    All tenants advance together, each from its saved cursor, so an interrupted backfill can be
    resumed. Landed rows are validated once for all runs. Returns the journal's finished runs,
    each with the number of keys loaded and the resulting row count and spend. These totals are
    tracked per partition, and a run recomputes them only for the partitions it rewrote.
    """
    if policy.max_days is None:
        raise ValueError("a backfill needs a cap: set max_days")
    load = FactLoad(facts, policy)
    runs = load.begin(tenants).drop("state")
    with staging(
        rows_due(landed, runs.withColumn("end_date", lit(policy.as_of))), "due"
    ) as due_rows:
        facts.quarantine(due_rows.filter(IS_REJECTED))
        # Sort the backlog by date so each run can skip data outside its date range.
        sorted_reports = facts.winners(
            parse_accepted_reports(due_rows)
        ).sortWithinPartitions("date_start")
        backlog = stage_dataframe(sorted_reports, "backlog")

    totals = materialize(_partition_totals(facts))
    for _ in islice(count(), max_runs):
        if runs.isEmpty():
            break
        incoming = _filter_to_run_ranges(runs, backlog)
        updated_partitions = facts.merge(incoming)
        if not updated_partitions.isEmpty():
            unchanged = totals.join(
                broadcast_if_small(updated_partitions), facts.partition_by, "left_anti"
            )
            totals = materialize(
                unchanged.unionByName(_partition_totals(facts, updated_partitions))
            )
        completed_runs = runs.withColumn(
            "cursor_date", greatest("cursor_date", "end_date")
        )
        load.finish(_summarize_runs(completed_runs, incoming, totals))
        lagging_runs = completed_runs.filter(col("end_date") < policy.as_of)
        runs = materialize(
            with_days_due(lagging_runs.withColumn("run_no", col("run_no") + 1), policy)
        )
    return load.journal.entries().filter(col("state") == FINISHED)


def _filter_to_run_ranges(runs: DataFrame, backlog: DataFrame) -> DataFrame:
    ranges = runs.select("client_id", "start_date", "end_date")
    start_dates, end_dates = zip(
        *listed(ranges.selectExpr("least(start_date, end_date)", "end_date"))
    )
    candidates = backlog.filter(
        col("date_start").between(min(start_dates), max(end_dates))
    )
    joined = candidates.join(broadcast_if_small(ranges), "client_id")
    return joined.filter("date_start BETWEEN start_date AND end_date").select(
        *backlog.columns
    )


def _partition_totals(
    facts: FactTable, partitions: DataFrame | None = None
) -> DataFrame:
    grouped = facts.read(partitions).groupBy(*facts.partition_by)
    return grouped.agg(expr("count(*) AS stored"), expr("sum(spend) AS spend"))


def _summarize_runs(
    runs: DataFrame, incoming: DataFrame, totals: DataFrame
) -> DataFrame:
    run_columns = ("run_no", "start_date", "end_date", "cursor_date", "seen_record_id")
    loaded = incoming.selectExpr("client_id", "true AS loaded")
    by_client = union_all(
        [runs.select("client_id", *run_columns), loaded, totals]
    ).groupBy("client_id")
    return by_client.agg(
        *(expr(f"max({name}) AS {name}") for name in run_columns),
        expr("count(loaded) AS keys_loaded"),
        expr("coalesce(sum(stored), 0) AS rows_after"),
        expr("coalesce(sum(spend), 0) AS spend_after"),
    ).filter("run_no IS NOT NULL")
