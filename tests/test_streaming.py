"""Streaming output must not depend on batch boundaries, batch retries or restarts."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, rand

from adloom.runtime import map_concurrently
from adloom.sinks.warehouse import Warehouse
from adloom.sources.tables import read_table
from adloom.streaming.alerts import BudgetAlerts
from adloom.streaming.events import HourlyDelivery, LiveAttribution
from adloom.streaming.objects import CurrentSnapshots, NewLeads
from tests.builders import event, make_listed_object, report
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    reopen_warehouse,
    simulate_interrupted_commit,
    table,
    values,
)

DAY = "2024-01-05"


@pytest.fixture
def tenants(spark):
    return spark.sql("SELECT 'a' AS client_id, '1' AS account_id")


@pytest.fixture
def deliver(warehouse, tmp_path):
    """Write rows to Parquet and stream them through a new job restored from persisted state.

    Each batch fails once after it is applied but before it is committed to the checkpoint,
    so Spark reprocesses it on restart.
    """
    warehouses = [warehouse]

    def run_batch(make_job, *rows):
        warehouses.append(reopen_warehouse(warehouses[-1]))
        job = make_job(warehouses[-1])
        pq.write_table(
            make_arrow_table(job.source, rows), tmp_path / f"{len(warehouses)}.parquet"
        )
        applied_batch_ids, original_apply = [], job.apply

        def apply_and_fail_once(batch_df, batch_id):
            assert (
                batch_df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true"
            )
            original_apply(batch_df, batch_id)
            applied_batch_ids.append(batch_id)
            if len(applied_batch_ids) == 1:
                raise OSError("stopped before the batch was recorded")

        job.apply = apply_and_fail_once
        with pytest.raises(StreamingQueryException, match="stopped before"):
            job.start(str(tmp_path)).awaitTermination()
        job.start(str(tmp_path)).awaitTermination()
        assert applied_batch_ids == [len(warehouses) - 2] * 2
        return job.read()

    return run_batch


def test_late_snapshot_does_not_repopulate_emptied_account(deliver):
    deliver(
        CurrentSnapshots,
        make_listed_object(1, 10),
        make_listed_object(2, 20, account_id="2"),
    )
    deliver(CurrentSnapshots, make_listed_object(3, None, load_seq=3))
    ads_df = deliver(
        CurrentSnapshots,
        make_listed_object(4, 11, load_seq=2),
        make_listed_object(5, 21, account_id="2"),
    )
    assert values(ads_df, "id") == [(20,), (21,)]


def test_new_leads_deduplicates_keeping_first_record(deliver, tenants):
    def make_job(warehouse):
        return NewLeads(warehouse, tenants)

    deliver(
        make_job,
        make_listed_object(2, 10, form_id="later"),
        make_listed_object(1, 10, form_id="first"),
    )
    leads_df = deliver(
        make_job,
        make_listed_object(3, 10, load_seq=2),
        make_listed_object(4, 11, load_seq=2),
    )
    assert values(leads_df, "id", "form_id") == [(10, "first"), (11, None)]


def test_hourly_delivery_deduplicates_and_buckets_late_events_by_event_time(deliver):
    deliver(
        HourlyDelivery, event(1, "view"), event(1, "view"), event(2, "click", days=40)
    )
    hourly_df = deliver(
        HourlyDelivery, event(1, "view"), event(3, "click"), event(4, None, days=1)
    )
    assert values(hourly_df, "string(hour_start)", "impressions", "clicks") == [
        ("2024-01-01 12:00:00", 2, 1),
        ("2024-01-02 12:00:00", 0, 0),
        ("2024-02-10 12:00:00", 1, 1),
    ]


def test_conversion_is_reattributed_from_view_to_late_click(deliver):
    columns = ("event_id", "touch_event_id", "window_days")
    initial_df = deliver(LiveAttribution, event(1, "view", 27), event(2, "signup", 28))
    assert values(initial_df, *columns) == [(2, 1, 1)]
    late_events = [
        event(3, "click"),
        event(4, "purchase", 29),
        event(5, "signup", person_id=None),
    ]
    assert values(deliver(LiveAttribution, *late_events), *columns) == [
        (2, 3, 28),
        (4, 1, 7),
        (5, None, None),
    ]


def test_attribution_handles_sentinel_timestamps(deliver):
    sentinels = [datetime(1, 1, 1), datetime(9999, 12, 31)]
    rows = [
        event(n, "click" if n % 2 else "signup", ts=sentinels[n > 2])
        for n in (1, 2, 3, 4)
    ]
    assert values(deliver(LiveAttribution, *rows), "event_id", "touch_event_id") == [
        (2, 1),
        (4, 3),
    ]


@pytest.mark.parametrize(
    ("make_job", "rows"),
    [
        (HourlyDelivery, [event(1, "view"), event(2, "view", campaign_id=2)]),
        (CurrentSnapshots, [make_listed_object(1, 10), make_listed_object(2, 11)]),
    ],
)
def test_recovers_from_interrupted_commit_without_data_loss(
    spark, tmp_path, make_job, rows
):
    warehouse = Warehouse(spark, f"stopped_{make_job.source}", str(tmp_path))
    job = make_job(warehouse)
    batches = [job.prepare(table(spark, job.source, [row])) for row in rows]
    for batch_id, batch_df in enumerate(batches):
        job.apply(batch_df, batch_id)
    expected_rows = values(job.read())
    simulate_interrupted_commit(tmp_path / job.name)

    restarted_job = make_job(reopen_warehouse(warehouse))
    restarted_job.apply(batches[1], 1)
    assert values(restarted_job.read()) == expected_rows
    assert len(expected_rows) == 2


def test_alert_fires_once_on_first_record_over_budget_and_is_not_retracted(
    spark, deliver
):
    def make_job(warehouse):
        return BudgetAlerts(
            warehouse, spark.sql("SELECT '1' account_id, 1L campaign_id, 10.0 budget")
        )

    assert deliver(
        make_job, report(1, DAY, "6"), report(2, DAY, "10", load_seq=2)
    ).isEmpty()
    deliver(
        make_job,
        report(3, DAY, "50"),
        report(4, DAY, "1", ad_id=2),
        report(5, DAY, "0", load_seq=3),
    )
    alerts_df = deliver(make_job, report(6, DAY, "99", load_seq=4))
    assert values(alerts_df, "record_id", "known_spend") == [(4, 11)]


@pytest.mark.parametrize("job", [CurrentSnapshots, HourlyDelivery, LiveAttribution])
def test_randomly_ordered_batches_match_single_batch(spark, folders, job):
    source_df = read_table(spark, folders["odd"], job.source).withColumn(
        "turn", rand(seed=1)
    )

    def replay_in_batches(num_batches):
        return job(Warehouse.scratch(spark, "test")).replay(
            source_df, col("turn"), num_batches
        )

    results = map_concurrently(spark, replay_in_batches, [1, 4])
    assert_same_rows(results[4].collect(), results[1].collect())
