"""Tests for hot-key code paths and the query plan properties that large inputs depend on."""

import re
from decimal import Decimal
from functools import partial

import pytest

from adloom.audiences import queries as audiences
from adloom.audiences.overlap import audience_overlap
from adloom.audiences.reach import ad_fatigue
from adloom.audits import queries as audits
from adloom.dashboards import queries as dashboards
from adloom.functions.numbers import cast_decimals_to_double
from adloom.models.outcomes import labelled_clicks
from adloom.operators import queries as operators
from adloom.operators import timelines
from adloom.operators.keyed import (
    repartition_with_overflow,
    null_safe_join,
    latest_per_key,
    filter_by_batch_keys,
)
from adloom.reports import actions, delivery
from adloom.reports import queries as reports
from adloom.reports.attribution import last_touches, linear_credits
from adloom.reports.markov import path_steps
from adloom.result_sql import build_result_sql
from adloom.sinks.facts import FactTable
from adloom.sinks.table import Table
from adloom.sources import queries as sources
from adloom.sources.tables import read_table
from adloom.streaming.events import LiveAttribution
from tests.builders import TODAY, event, make_fact
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    final_plan,
    table,
    values,
    write_data_dir,
)

SMALL_CLUSTER_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.shuffle.partitions": "64",
}
REPORT_FANOUT = {reports.report_by_breakdown: 6, reports.report_by_level: 4}


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows share one key."""
    return spark.range(0, 300_000, 1, 8).selectExpr(
        "xxhash64(id) AS n", "if(id % 3 = 0, 0, id) AS key"
    )


@pytest.fixture
def busy_day(tmp_path):
    """Write a dataset with nulls, duplicates and a third of its events on one ad and day."""
    rows = [
        event(
            n,
            ("view", "click", "purchase", "signup", None)[n % 5],
            days=n % 3 and n % 17,
            campaign_id=(1, 2, None)[n % 3],
            person_id=n % 7 or None,
            amount=Decimal(n) if n % 11 else None,
            purchase_value=Decimal(n) if n % 2 else None,
            country=("AR", "", "BR", None)[n % 4],
            action_destination=("shop", None)[n % 13 % 2],
        )
        for n in range(900)
    ]
    return write_data_dir(tmp_path, ad_events=rows + rows[::10])


@pytest.mark.parametrize(
    "follow", [last_touches, linear_credits, path_steps, labelled_clicks, ad_fatigue]
)
@pytest.mark.parametrize("tables", ["ordinary", "odd"])
def test_slicing_long_timelines_preserves_results(
    spark, folders, monkeypatch, follow, tables
):
    events = read_table(spark, folders[tables], "ad_events")
    unsliced_df = follow(events)
    monkeypatch.setattr(timelines, "MAX_UNSLICED_ROWS", 5)
    assert_same_rows(
        cast_decimals_to_double(follow(events)).collect(),
        cast_decimals_to_double(unsliced_df).collect(),
    )


def test_timeline_with_identical_timestamps_is_sliced(spark):
    burst_df = spark.range(50_000).selectExpr("id", "'robot' AS key", "0 AS moment")
    numbered_df = timelines.Timelines(burst_df, ["key"]).with_preceding(
        burst_df, ["moment", "id"], total={"earlier": "1"}
    )
    assert values(numbered_df, "count(*)", "count_if(earlier != id)") == [(50_000, 0)]
    assert len(numbered_df.inputFiles()) > 1


@pytest.mark.parametrize("tables", ["ordinary", "odd"])
def test_tiling_large_campaign_sets_preserves_audience_overlap(spark, folders, tables):
    tiled_df = audience_overlap(
        read_table(spark, folders[tables], "ad_events"), tile_campaigns=2
    )
    assert_matches_sql(
        tiled_df, folders[tables], build_result_sql(audiences.audience_overlap)
    )


def test_overlap_counts_bot_without_generating_all_campaign_pairs(spark):
    # Generating every pair of the bot's campaigns would produce five billion rows.
    bot_events = table(spark, "ad_events", [event(0, "view", person_id=0)]).selectExpr(
        "* EXCEPT (campaign_id)", "explode(sequence(1L, 100000L)) AS campaign_id"
    )
    person_events = table(
        spark, "ad_events", [event(n, "view", campaign_id=n) for n in (5, 9)]
    )
    pairs = audience_overlap(bot_events.unionByName(person_events))
    assert values(pairs, "campaign_a", "campaign_b", "shared_people") == [(5, 9, 2)]


@pytest.mark.parametrize("query", REPORT_FANOUT)
def test_report_does_not_shuffle_by_person_after_fanout(spark, folders, query):
    plan_after_fanout = final_plan(query(spark, folders["odd"])).split("Generate")[0]
    assert not re.search("Exchange.*person_id", plan_after_fanout)


@pytest.mark.parametrize(("query", "repeats"), REPORT_FANOUT.items())
def test_report_partition_count_scales_with_fanout(
    spark, folders, monkeypatch, query, repeats
):
    event_count = read_table(spark, folders["odd"], "ad_events").count()
    cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(delivery, "REPEATED_ROWS_PER_TASK", event_count / cores)
    report = query(spark, folders["odd"])
    plan_before_fanout = final_plan(report).split("Generate")[1]
    num_partitions = re.search(
        r"Exchange hashpartitioning\(lane#\d+, (\d+)\)", plan_before_fanout
    )[1]
    assert int(num_partitions) >= cores * repeats
    assert_matches_sql(report, folders["odd"], build_result_sql(query))


def test_same_day_anonymous_events_are_spread_across_partition_keys(spark):
    rows = [
        event(n, "view", person_id=n % 2 or None, region=str(n)) for n in range(100)
    ]
    person_totals = delivery._partition_person_totals(
        table(spark, "ad_events", rows), ["account_id"], ["region"], repeats=2
    )
    key_counts = (
        person_totals.select("person_id", "lane")
        .distinct()
        .groupBy("person_id")
        .count()
    )
    assert values(key_counts) == [(None, 50), (1, 1)]


def test_breakdown_report_shuffles_once(spark, folders):
    plan = final_plan(reports.report_by_breakdown(spark, folders["ordinary"]))
    assert plan.count("Exchange") == 1


def test_skewed_day_is_repartitioned_by_person(spark, busy_day, monkeypatch):
    monkeypatch.setattr(delivery, "REPEATED_ROWS_PER_TASK", 2400)
    report = reports.report_by_breakdown(spark, busy_day)
    plan = final_plan(report)
    assert plan.count("Generate") == 2
    assert re.search("Exchange.*person_id", plan)
    assert_matches_sql(report, busy_day, build_result_sql(reports.report_by_breakdown))


def test_action_report_shuffles_once(spark, folders):
    report = actions.build_action_report(
        read_table(spark, folders["ordinary"], "ad_events")
    )
    assert final_plan(report).count("Exchange") == 1


def test_action_report_aggregates_skewed_day_in_stages(spark, busy_day, monkeypatch):
    events = read_table(spark, busy_day, "ad_events")
    expected = values(actions.build_action_report(events))
    monkeypatch.setattr(actions, "MAX_EVENTS_PER_TASK", 200)
    multistage_df = actions.build_action_report(events)
    assert re.search("Exchange.*event_id", final_plan(multistage_df))
    assert values(multistage_df) == expected
    query = reports.report_actions
    assert_matches_sql(query(spark, busy_day), busy_day, build_result_sql(query))


@pytest.mark.parametrize("hot", [0, None])
def test_repartition_routes_hot_key_to_overflow_and_caps_partition_size(skewed, hot):
    df = skewed.replace({0: hot}, subset="key")
    partitioned_df, overflow_df = repartition_with_overflow(
        df, ["key"], max_rows=20_000
    )
    partition_sizes = (
        partitioned_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
    )
    assert partition_sizes.filter("count > 20000").isEmpty()
    assert values(overflow_df.groupBy("key").count().filter("count > 1")) == [
        (hot, 100_000)
    ]
    assert overflow_df.count() < 120_000
    assert values(
        partitioned_df.union(overflow_df), "count(*)", "count(DISTINCT n)"
    ) == [(300_000, 300_000)]


def test_join_to_aggregate_uses_skew_join(skewed, settings):
    settings(SMALL_CLUSTER_CONF)
    joined_df = null_safe_join(skewed, skewed.groupBy("key").count(), ["key"], "left")
    assert "skew=true" in final_plan(
        joined_df.groupBy("key").agg({"n": "max", "count": "max"}).limit(1)
    )


def test_skewed_partition_is_written_by_multiple_tasks(skewed, settings, warehouse):
    settings(SMALL_CLUSTER_CONF)
    df = skewed.filter("key < 20")
    target_table = warehouse.table("t", df.schema, ["key"])
    target_table.overwrite(df)
    assert (
        len(target_table.read(df.filter("key = 0").select("key").limit(1)).inputFiles())
        > 1
    )
    assert len(target_table.read(df.filter("key = 1").select("key")).inputFiles()) == 1


def test_latest_per_key_partially_aggregates_before_shuffle(skewed):
    assert "partial_max_by" in final_plan(
        latest_per_key(skewed.filter("key < 9"), ["key"], ["n"])
    )


def test_top_ads_applies_group_limit_before_shuffle(spark, folders):
    assert re.search(
        "WindowGroupLimit.*Partial",
        final_plan(dashboards.top_ads(spark, folders["ordinary"])),
    )


def test_merge_reads_only_affected_partitions(spark, warehouse):
    rows = [
        make_fact(day, client_id=client)
        for client in "ab"
        for day in ("2023-12-01", "2024-01-01")
    ]
    facts = FactTable(warehouse).adopt(table(spark, "insights", rows))
    affected_partitions = facts.merge(table(spark, "insights", [rows[0], rows[3]]))
    assert len(facts.read(affected_partitions).inputFiles()) == 2


def test_merge_joins_only_affected_days(spark, warehouse, monkeypatch):
    rows = [make_fact(f"2024-01-{day:02d}") for day in range(1, 29)]
    facts = FactTable(warehouse).adopt(table(spark, "insights", rows))
    written_dfs = []
    monkeypatch.setattr(
        Table, "overwrite", lambda self, merged_df: written_dfs.append(merged_df)
    )
    facts.merge(table(spark, "insights", rows[-2:]))
    branches = written_dfs[0]._jdf.queryExecution().sparkPlan().children()
    unaffected_plan, affected_plan = (
        branches.apply(index).toString() for index in (0, 1)
    )
    assert "FileScan" in unaffected_plan
    assert not re.search("Anti|Aggregate|SortMerge|Shuffled", unaffected_plan)
    plan_above_scan = affected_plan.split("FileScan")[0]
    assert "LeftAnti" in plan_above_scan
    assert "Aggregate" not in plan_above_scan


def test_small_batch_does_not_shuffle_stored_log(spark, warehouse, settings):
    settings(SMALL_CLUSTER_CONF)
    job = LiveAttribution(warehouse)
    job.apply(
        job.prepare(
            table(spark, "ad_events", [event(n, "view", -n) for n in range(40)])
        ),
        0,
    )
    batch = job.prepare(table(spark, "ad_events", [event(99, "signup")]))
    related_events = job.logged_within_reach(batch)
    assert related_events.count() == 29
    for stored_df in (
        related_events,
        filter_by_batch_keys(related_events, batch, ["event_id"]),
    ):
        assert "hashpartitioning" not in final_plan(stored_df)


def test_account_filter_is_pushed_down_to_scan(spark, folders, settings):
    settings({"spark.sql.maxMetadataStringLength": "10000"})
    records = sources.fetch_partitioned(spark, folders["odd"], accounts=["1"])
    assert "EqualTo(account_id,1)" in final_plan(records)


def test_reconciliation_decodes_page_bodies_once(spark, folders):
    assert "from_json" not in final_plan(
        audits.breakdown_reconciliation(spark, folders["ordinary"])
    )


@pytest.mark.parametrize(
    ("query", "pushed", "unread"),
    [
        (operators.leads_for_ads, "IsNotNull(id)", "field_data"),
        (reports.attribute_conversions, "In(event_type", "region"),
        (
            sources.select_fields,
            "EqualTo(preset,ads_insights_age_and_gender)",
            "report_day",
        ),
        (
            partial(sources.fetch_partitioned, since=TODAY.replace(day=20)),
            "GreaterThanOrEqual(report_day,2024-01-20)",
            "actions",
        ),
    ],
)
def test_predicate_pushdown_and_column_pruning(
    spark, folders, settings, query, pushed, unread
):
    settings({"spark.sql.maxMetadataStringLength": "10000"})
    plan = final_plan(query(spark, folders["ordinary"]))
    assert pushed in plan
    assert unread not in plan
    assert not re.search("Python|CartesianProduct|NestedLoop", plan)
